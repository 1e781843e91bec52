"""Predict categories from product names, to classify products that match no keyword rule."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    desc,
    expr,
    lit,
    size,
    zeroifnull,
)

from tillhouse.model.branch import (
    CATEGORY_JOIN_KEY,
    PRODUCT_JOIN_KEY,
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
)
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.sets import first_per_key
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.branches import BranchTables

_NAME_TOKENS_SQL = (
    "sort_array(array_distinct(array_remove(split(lower(product_name), r'\\s+'), '')))"
)

# Sum log odds as decimals so that ties do not depend on the order of addition.
_LOG_ODDS_TYPE = "decimal(18,9)"


def label_products(branches: BranchTables) -> DataFrame:
    """Return products with a ``label``: the category name of their first valid link, or null."""
    categories = branches.as_parent(CATEGORY, "category_name AS label")
    links = (
        branches[PRODUCT_CATEGORY]
        .select(*PRODUCT_JOIN_KEY, "category_id", "id")
        .distinct()
    )
    links = lookup_join(links, categories, CATEGORY_JOIN_KEY)
    labels = first_per_key(links, PRODUCT_JOIN_KEY, ["id"]).select(
        *PRODUCT_JOIN_KEY, "label"
    )
    products = branches.as_parent(PRODUCT, "product_name", "modified_date")
    return products.join(labels, list(PRODUCT_JOIN_KEY), "left")


class CategoryModel(NamedTuple):
    """Naive Bayes classifier over the words in a product name, with Laplace smoothing.

    The model is stored as two sparse DataFrames. MLlib would use a dense category-by-word matrix,
    and both dimensions grow with the size of the chain.
    """

    evidence: DataFrame
    labels: DataFrame
    commonest_label: str | None

    @classmethod
    def fit(cls, products: DataFrame) -> CategoryModel:
        """Fit the model on rows with ``product_name`` and ``label`` columns."""
        words = products.selectExpr("label", f"explode({_NAME_TOKENS_SQL}) AS word")
        word_counts = checkpoint(words.groupBy("word", "label").count())
        vocab_size = max(word_counts.select("word").distinct().count(), 1)
        words_per_label = word_counts.groupBy("label").agg(
            F.sum("count").alias("length")
        )
        labels = checkpoint(
            products.groupBy("label")
            .count()
            .join(words_per_label, "label", "left")
            .selectExpr(
                "label",
                "ln(count) AS prior",
                f"-ln(coalesce(length, 0) + {vocab_size}) AS unseen_word",
            )
        )
        most_common = labels.orderBy(desc("prior"), "label").first()
        evidence = word_counts.selectExpr(
            "word", "label", f"CAST(ln(count + 1) AS {_LOG_ODDS_TYPE}) AS lift"
        )
        return cls(evidence, labels, most_common and most_common.label)

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and ``confidence`` columns.

        Only labels that share a word with the name are candidates. The confidence is the top
        candidate's odds normalised over all labels. A name with no in-vocabulary words falls back
        to the most common label with confidence 0.
        """
        products = products.selectExpr("*", f"{_NAME_TOKENS_SQL} AS words")
        words = (
            products.select("words")
            .distinct()
            .selectExpr("words", "explode(words) AS word")
        )
        matched_words = lookup_join(words, self.evidence, ["word"])
        known_counts = matched_words.groupBy("words").agg(
            count_distinct("word").alias("known")
        )
        lifts = matched_words.groupBy("words", "label").agg(F.sum("lift").alias("lift"))
        candidates = lookup_join(
            lifts.join(known_counts, "words"),
            broadcast_if_small(self.labels),
            ["label"],
        )
        log_odds = candidates.selectExpr(
            "*", "prior + known * unseen_word AS base", "base + lift AS odds"
        )
        predictions = log_odds.groupBy("words", "known").agg(
            expr("min_by(label, (-odds, label)) AS predicted_category"),
            expr("exp(max(odds)) AS best"),
            expr("sum(exp(odds) - exp(base)) AS lifted"),
        )
        # The total base score of all labels (without lift) depends only on the known word count.
        max_words = products.agg(F.max(size("words"))).first()[0] or 1
        label_lengths = self.labels.selectExpr(
            "*", f"explode(sequence(1L, {max_words})) AS known"
        )
        base_total_expr = expr("sum(exp(prior + known * unseen_word)) AS bases")
        base_totals = label_lengths.groupBy("known").agg(base_total_expr)
        predictions = lookup_join(predictions, base_totals, ["known"]).selectExpr(
            "words",
            "predicted_category",
            "least(zeroifnull(try_divide(best, bases + lifted)), 1) AS confidence",
        )
        category_or_default = coalesce("predicted_category", lit(self.commonest_label))
        return (
            lookup_join(products, predictions, ["words"], "left")
            .withColumns(
                {
                    "predicted_category": category_or_default,
                    "confidence": zeroifnull("confidence"),
                }
            )
            .drop("words")
        )
