"""Approximate aggregates computed from mergeable, bounded-size sketches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tillhouse.functions.dates import to_utc_date, week_key
from tillhouse.functions.money import sum_revenue
from tillhouse.model.table import Field, Table
from tillhouse.sources.stored import AppendOnlyTable

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000

# Spark's frequent-items sketch has a maximum error of about 3 * row count / number of counters.
COUNTERS_PER_SHARE = 20

WEEKLY_BUYERS = Table(
    "weekly_buyers",
    (
        Field("week_key", "int"),
        Field("branch_key", "bigint"),
        Field("sketch", "binary"),
    ),
    primary_key="branch_key",
    scope=("week_key",),
)


class BuyerSketches:
    """HyperLogLog sketches of the customers per week and branch, stored in the mart directory."""

    def __init__(self, spark: SparkSession, mart_dir: str) -> None:
        self._stored = AppendOnlyTable(spark, mart_dir, WEEKLY_BUYERS)

    def add(self, facts: DataFrame) -> None:
        """Append sketches of ``facts``. Re-adding a fact is safe: sketch union is idempotent."""
        week = week_key(to_utc_date("sale_date")).alias("week_key")
        sketch = hll_sketch_agg("customer_uid", SKETCH_PRECISION).alias("sketch")
        self._stored.append(facts.groupBy(week, "branch_key").agg(sketch))

    def distinct_buyers(self, registry: DataFrame) -> DataFrame:
        """Estimate distinct buyers for the chain and each branch, overall and per ISO year and week."""
        branch_names = registry.select("branch_key", "database_name")
        stack_args = "'chain', 'all', 'branch', database_name"
        year_expr = "format_string('%04d', week_key div 100)"
        week_expr = "format_string('%04d-W%02d', week_key div 100, week_key % 100)"
        return (
            self._stored.read()
            .join(branch_names, "branch_key")
            .selectExpr("*", f"stack(2, {stack_args}) AS (place_level, place)")
            .selectExpr(
                "*", f"explode(array('all', {year_expr}, {week_expr})) AS period"
            )
            .groupBy("place_level", "place", "period")
            .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
        )


def sale_value_quantiles(facts: DataFrame) -> DataFrame:
    """Return the sale count and approximate sale value quantiles per branch and year."""
    year = F.year(to_utc_date("sale_date")).alias("year")
    sale_values = facts.groupBy("branch_key", year, "sale_uid").agg(
        sum_revenue().alias("value")
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return sale_values.groupBy("branch_key", "year").agg(
        count("*").alias("sales_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def best_sellers(facts: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every product with at least ``share`` of facts, none below ``share / 2``.

    Runs in a single pass with a fixed number of counters. The threshold is midway between the two
    bounds, so its distance from each exceeds the sketch's maximum error.
    """
    top_k = ceil(2 / share)
    num_counters = ceil(COUNTERS_PER_SHARE / share)
    summary = facts.selectExpr(
        f"approx_top_k(product_uid, {top_k}, {num_counters}) AS top",
        "count(*) AS total_facts",
    )
    candidates = summary.selectExpr(
        "inline(top) AS (product_uid, estimated_facts)", "total_facts"
    )
    return candidates.where(col("estimated_facts") >= 0.75 * share * col("total_facts"))
