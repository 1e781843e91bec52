"""Assign categories and sampling weights to products based on keywords in their names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.dice import DeterministicRandom
from tillhouse.model.branch import PRODUCT_JOIN_KEY, CATEGORY, PRODUCT, PRODUCT_CATEGORY
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keywords import match_keywords
from tillhouse.operators.sampling import WeightedSampler
from tillhouse.operators.sets import first_per_key
from tillhouse.sources.branches import BranchTables

SECOND_CATEGORY_SHARE = 0.1

# Purchase likelihood multipliers for popular (by keyword), cheap and expensive products.
POPULARITY_MULTIPLIER = 3
CHEAP_BELOW, CHEAP_FACTOR = 500, 2
DEAR_ABOVE, DEAR_FACTOR = 10_000, 0.3


def classify_products(branches: BranchTables, rules: DataFrame, seed: int) -> DataFrame:
    """Assign each product a ``category_id`` from its branch.

    Of the matching rules whose category exists in the branch, the one with the lowest priority
    value sets ``rule_id`` and ``matched_category_id``. Keywords match as substrings, so priorities
    matter. Unmatched products get a random category.
    """
    products = branches.as_parent(PRODUCT, "product_name")
    join_key = ["branch_key", "category_name"]
    categories = (
        branches[CATEGORY]
        .groupBy(*join_key)
        .agg(F.min("id").alias("matched_category_id"))
    )
    matches = lookup_join(
        match_keywords(products, "product_name", rules), categories, join_key
    )
    best_matches = first_per_key(matches, PRODUCT_JOIN_KEY, ["priority", "rule_id"])
    fallbacks = _category_sampler(branches).draw(
        products, DeterministicRandom(seed, PRODUCT_JOIN_KEY).bits("category")
    )
    return fallbacks.join(best_matches, list(PRODUCT_JOIN_KEY), "left").selectExpr(
        *PRODUCT_JOIN_KEY,
        "rule_id",
        "matched_category_id",
        "coalesce(matched_category_id, category_id) AS category_id",
    )


def assign_secondary_categories(
    branches: BranchTables, seed: int, fraction: float = SECOND_CATEGORY_SHARE
) -> DataFrame:
    """Sample a category for a fraction of the categorized products and return only the new links."""
    rng = DeterministicRandom(seed, PRODUCT_JOIN_KEY)
    is_selected = rng.chance("gets second category", fraction)
    links = branches[PRODUCT_CATEGORY].select(*PRODUCT_JOIN_KEY, "category_id")
    links = links.where(is_selected).distinct()
    linked_products = links.select(*PRODUCT_JOIN_KEY).distinct()
    selected_products = (
        branches.as_parent(PRODUCT)
        .where(is_selected)
        .join(linked_products, list(PRODUCT_JOIN_KEY))
    )
    sampled_links = _category_sampler(branches).draw(
        selected_products, rng.bits("second category")
    )
    return sampled_links.where("category_id IS NOT NULL").join(
        links, links.columns, "left_anti"
    )


def with_keyword_flag(
    products: DataFrame, keywords: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, true if the product name contains any ``keyword``."""
    names = products.select("product_name").distinct()
    matches = match_keywords(names, "product_name", keywords.select("keyword"))
    flags = matches.selectExpr("product_name", f"true AS {flag_col}").distinct()
    return lookup_join(products, flags, ["product_name"], "left").fillna(
        False, [flag_col]
    )


def with_popularity(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_popular`` and a sampling ``weight`` based on popularity and price."""
    weight_sql = f"""if(is_popular, {POPULARITY_MULTIPLIER}, 1) * CASE
        WHEN price < {CHEAP_BELOW} THEN {CHEAP_FACTOR}
        WHEN price > {DEAR_ABOVE} THEN {DEAR_FACTOR}
        ELSE 1
    END"""
    flagged = with_keyword_flag(products, rules.where("is_popular"), "is_popular")
    return flagged.withColumn("weight", expr(weight_sql).cast("decimal(3,1)"))


def _category_sampler(branches: BranchTables) -> WeightedSampler:
    return WeightedSampler(
        branches.as_parent(CATEGORY), ["branch_key"], ["category_id"]
    )
