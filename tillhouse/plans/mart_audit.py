"""Audit a stored mart against its constraints, its week dimension and the warehouse facts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    explode,
    expr,
    when,
    zeroifnull,
)

from tillhouse.functions.money import cast_revenue, sum_revenue
from tillhouse.model.star import DIM_PRODUCT, DIM_WEEK, FACT_WEEKLY_SALES, WEEKLY_GRAIN
from tillhouse.operators.integrity import violations
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.sets import union_all
from tillhouse.plans.mart import Mart, aggregate_weekly_sales
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.files import write_tables

_MEASURES = "(total_quantity, total_revenue, sales_count)"

# SQL condition for each finding type, evaluated per week, branch and product.
_FINDING_CONDITIONS = {
    "duplicate": "mart_rows > 1",
    "missing": "mart_rows IS NULL",
    "stale": "mart_rows > 0 AND truth IS NOT NULL AND NOT (lowest <=> truth AND highest <=> truth)",
    "unknown_week": "mart_rows > 0 AND is_in_calendar IS NULL",
    "without_facts": "truth IS NULL",
}


class MartAudit(NamedTuple):
    """Audit results: ``findings`` per week, branch, product and type, plus constraint ``violations``."""

    findings: DataFrame
    violations: DataFrame


def audit_mart(mart: Mart, warehouse: Warehouse, target_dir: str) -> MartAudit:
    """Write the audit results to an empty directory. The mart and warehouse are not modified."""
    tables = {
        "finding": _build_findings(mart, warehouse),
        "violation": find_mart_violations(mart),
    }
    return MartAudit(*write_tables(mart.spark, target_dir, tables).values())


def find_mart_violations(mart: Mart) -> DataFrame:
    """Return all not-null and unique key violations in the weekly sales and the week dimension."""
    dfs_by_table = {FACT_WEEKLY_SALES: mart.sales.read(), DIM_WEEK: mart.weeks.read()}
    return union_all(
        violations(df, table, dfs_by_table.get) for table, df in dfs_by_table.items()
    )


def _build_findings(mart: Mart, warehouse: Warehouse) -> DataFrame:
    expected = aggregate_weekly_sales(warehouse.facts()).selectExpr(
        *WEEKLY_GRAIN, f"{_MEASURES} AS truth"
    )
    grouped = mart.sales.read().groupBy(*WEEKLY_GRAIN)
    actual = grouped.agg(
        count("*").alias("mart_rows"),
        sum_revenue("total_revenue").alias("mart_revenue"),
        expr(f"min({_MEASURES}) AS lowest"),
        expr(f"max({_MEASURES}) AS highest"),
    )
    calendar = (
        mart.weeks.read().selectExpr("week_key", "true AS is_in_calendar").distinct()
    )
    finding_exprs = (
        when(expr(condition), name) for name, condition in _FINDING_CONDITIONS.items()
    )
    finding_names = array_compact(array(*finding_exprs))
    findings = (
        expected.join(actual, list(WEEKLY_GRAIN), "full")
        .join(broadcast_if_small(calendar), "week_key", "left")
        .withColumn("finding", explode(finding_names))
    )
    products = warehouse.read(DIM_PRODUCT).select("product_key", "product_uid")
    return lookup_join(findings, products, ["product_key"], "left").select(
        "week_key",
        "branch_key",
        "product_uid",
        "finding",
        zeroifnull("mart_rows").alias("mart_rows"),
        cast_revenue("mart_revenue").alias("mart_revenue"),
        cast_revenue("truth.total_revenue").alias("fact_revenue"),
    )
