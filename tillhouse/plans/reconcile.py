"""The end-to-end nightly pipeline, from branches to warehouse to mart, with revenue reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, expr

from tillhouse.functions.money import cast_revenue, line_total, sum_revenue
from tillhouse.model.branch import ROW_KEY, SALE_ITEM
from tillhouse.model.star import DIM_BRANCH
from tillhouse.operators.sets import drop_duplicate_rows, union_all
from tillhouse.plans.load import load_branches
from tillhouse.plans.mart import Mart
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.branches import BranchTables


class ReconciliationError(RuntimeError):
    """Raised when mart revenue does not match fact table revenue."""


def load_all_layers(
    registry: DataFrame,
    branches: BranchTables,
    warehouse_dir: str,
    mart_dir: str,
    now: datetime,
) -> DataFrame:
    """Load the warehouse, incrementally refresh the week dimension and the mart, then reconcile."""
    spark = registry.sparkSession
    warehouse = Warehouse(spark, warehouse_dir)
    mart = Mart(spark, mart_dir)
    load_branches(warehouse, registry, branches, now)
    mart.catch_up(warehouse, now)
    return reconcile(branches[SALE_ITEM], warehouse, mart)


def reconcile(lines: DataFrame, warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Return row counts and revenue per registered branch, computed independently for each layer.

    Source revenue may exceed fact revenue; the difference is reported as ``skipped_revenue``.
    Raises ``ReconciliationError`` if mart revenue and fact revenue differ.
    """
    distinct_lines = drop_duplicate_rows(
        lines.select(*ROW_KEY, "quantity", "unit_price"), ROW_KEY
    )
    layers = {
        ("source_lines", "source_revenue"): (distinct_lines, line_total()),
        ("fact_lines", "fact_revenue"): (warehouse.facts(), col("line_total")),
        ("mart_rows", "mart_revenue"): (mart.sales.read(), col("total_revenue")),
    }
    dfs = [warehouse.read(DIM_BRANCH).selectExpr("branch_key", "true AS registered")]
    measures: list[Column] = []
    for (count_name, revenue_name), (df, amount) in layers.items():
        dfs.append(df.select("branch_key", amount.alias(revenue_name)))
        measures.append(count(revenue_name).alias(count_name))
        measures.append(sum_revenue(revenue_name).alias(revenue_name))
    report = checkpoint(
        union_all(dfs)
        .groupBy("branch_key")
        .agg(*measures, bool_or("registered").alias("registered"))
        .where("registered")
        .drop("registered")
        .withColumn(
            "skipped_revenue", cast_revenue(expr("source_revenue - fact_revenue"))
        )
    )
    mismatch = report.where("mart_revenue != fact_revenue").first()
    if mismatch:
        raise ReconciliationError(
            f"branch {mismatch.branch_key} has a revenue of {mismatch.fact_revenue} in the facts "
            f"but {mismatch.mart_revenue} in the mart"
        )
    return report
