"""Recommend products that a customer has not bought yet.

The model uses hierarchical purchase rates estimated from all purchases. Each customer is assigned
to the branch they use most. A product's score is the probability that a customer of that branch
buys it: the branch's purchase rate, shrunk towards the chain-wide rate. Branches with fewer
customers are shrunk more.

The results are exact without scoring every customer-product pair. For a customer who has bought n
products, the top ``count`` unpurchased ones are within the first n + ``count`` entries of two
rankings: the branch ranking of products bought there, and the chain ranking, which orders the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    count_before,
    number_rows,
    with_running_aggregates,
)
from tillhouse.operators.ranges import explode_range
from tillhouse.operators.sets import first_per_key, top_n_per_key
from tillhouse.runtime.concurrency import map_concurrently, run_concurrently
from tillhouse.runtime.scratch import checkpoint

CHAIN_PRIOR_WEIGHT = 10
"""Weight of the chain-wide prior, as an equivalent number of branch customers."""

_PURCHASE_KEY = ["customer", "product"]


def recommend(
    facts: DataFrame, count: int = 10, chain_weight: float = CHAIN_PRIOR_WEIGHT
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, or all if there are fewer."""
    sale_lines = pack_uids(facts.select("branch_key", "customer_uid", "product_uid"))
    purchases = checkpoint(sale_lines.groupBy(*sale_lines.columns).count())

    def build_id_mapping(entity: str) -> DataFrame:
        """Assign integer ids in uid order, so that they break ties the same way as the uids."""
        uids = unpack_uids(purchases.select(f"{entity}_uid").distinct())
        return number_rows(uids, uids.columns, entity).rows

    id_mappings = map_concurrently(facts.sparkSession, build_id_mapping, _PURCHASE_KEY)
    for entity, id_mapping in id_mappings.items():
        uid_col = f"{entity}_uid"
        purchases = lookup_join(
            purchases, pack_uids(id_mapping), [uid_col], "left"
        ).drop(uid_col)
    recommendations = _top_unpurchased_products(
        checkpoint(purchases), count, chain_weight
    )
    for entity, id_mapping in id_mappings.items():
        recommendations = lookup_join(
            recommendations, pack_uids(id_mapping), [entity], "left"
        )
    return unpack_uids(
        recommendations.select("customer_uid", "position", "product_uid", "score")
    )


def _top_unpurchased_products(
    purchases: DataFrame, count: int, chain_weight: float
) -> DataFrame:
    """Compute recommendations for customers and products identified by integer ids."""
    purchased = purchases.select(*_PURCHASE_KEY).distinct()
    line_counts = purchases.groupBy("customer", "branch_key").agg(
        F.sum("count").alias("lines")
    )
    home_branches = first_per_key(
        line_counts, ["customer"], [desc("lines"), "branch_key"]
    ).drop("lines")
    product_counts = purchased.groupBy("customer").agg(F.count("*").alias("owned"))
    customers = checkpoint(
        product_counts.join(home_branches, "customer").withColumn("chain", lit(0))
    )

    # Both rankings use a product's buyer count at a branch plus the chain prior's pseudo-count.
    prior_buyers = (F.count("*") * (chain_weight / max(1, customers.count()))).alias(
        "buyers"
    )
    chain_buyers = purchased.groupBy(lit(0).alias("chain"), "product").agg(prior_buyers)
    branch_counts = (
        lookup_join(purchased, customers, ["customer"])
        .groupBy("branch_key", "product")
        .count()
    )
    branch_buyers = lookup_join(branch_counts, chain_buyers, ["product"])
    branch_buyers = branch_buyers.withColumn("buyers", col("count") + col("buyers"))

    candidate_ranks = explode_range(customers, col("owned") + count, "place")
    branch_candidates, chain_candidates = run_concurrently(
        purchases.sparkSession,
        lambda: _lookup_candidates(candidate_ranks, branch_buyers, ["branch_key"]),
        lambda: _lookup_candidates(candidate_ranks, chain_buyers, ["chain"]),
    )
    # Deduplicate products in both rankings with max: the branch value is the full, larger count.
    candidates = branch_candidates.union(chain_candidates).groupBy(
        "branch_key", *_PURCHASE_KEY
    )
    unpurchased = candidates.agg(F.max("buyers").alias("buyers")).join(
        purchased, _PURCHASE_KEY, "left_anti"
    )
    order_by = [desc("buyers"), "product"]
    top_products = top_n_per_key(unpurchased, ["customer"], order_by, count, "position")
    with_branch_size = lookup_join(
        top_products, customers.groupBy("branch_key").count(), ["branch_key"]
    )
    score = col("buyers") / (col("count") + chain_weight)
    return with_branch_size.select(
        "customer", "position", "product", score.alias("score")
    )


def _lookup_candidates(
    candidate_ranks: DataFrame, buyer_counts: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Rank products within ``partition_by`` and look up the one at each customer's candidate ranks."""
    entries = buyer_counts.selectExpr(
        *partition_by, "product", "buyers", "-buyers AS descending"
    )
    ordered = with_running_aggregates(
        entries, partition_by, ["descending", "product"], better=count_before()
    )
    ranking = ordered.withColumn("place", col("better") + 1)
    return lookup_join(candidate_ranks, ranking, [*partition_by, "place"]).select(
        "branch_key", *_PURCHASE_KEY, "buyers"
    )
