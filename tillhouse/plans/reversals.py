"""Reverse facts whose source lines have been deleted from the branches.

The warehouse is append-only, so each deleted line is offset by a reversal entry, as in accounting.
Weeks with reversals also get a separate set of aggregates, net of those reversals.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tillhouse.functions.money import sum_revenue
from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.branch import LINE_TOTAL, SALE_ITEM
from tillhouse.model.star import (
    DIM_BRANCH,
    FACT_SALES,
    FACT_WEEKLY_SALES,
    REVENUE_TYPE,
    WEEKLY_GRAIN,
)
from tillhouse.model.table import Field, Table
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import filter_by_keys
from tillhouse.plans.mart import filter_by_weeks, collect_week_starts, with_week_key
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime.scratch import materialize_to_parquet
from tillhouse.sources.branches import BranchTables
from tillhouse.sources.stored import AppendOnlyTable, PartitionedTable

_INHERITED_FACT_COLUMNS = (
    "sale_item_key",
    "sale_item_uid",
    "branch_key",
    "product_key",
    "sale_uid",
    "sale_date",
)

FACT_REVERSAL = Table(
    "fact_reversal",
    (
        *map(FACT_SALES.field, _INHERITED_FACT_COLUMNS),
        Field("week_key", "int"),
        Field("quantity_change", "int"),
        Field("revenue_change", LINE_TOTAL.type),
        FACT_SALES.field("load_date"),
    ),
    primary_key="sale_item_key",
)

NET_WEEKLY_SALES = Table(
    "net_weekly_sales",
    (
        *map(FACT_WEEKLY_SALES.field, WEEKLY_GRAIN),
        Field("net_quantity", "bigint"),
        Field("net_revenue", REVENUE_TYPE),
        Field("net_sales", "bigint"),
    ),
    primary_key="product_key",
    scope=("week_key", "branch_key"),
)


class Reversals:
    """A warehouse's reversal ``entries`` and the ``net_sales`` of the affected weeks."""

    def __init__(self, warehouse: Warehouse) -> None:
        spark, root = warehouse.spark, warehouse.root
        self.warehouse = warehouse
        self.entries = AppendOnlyTable(spark, root, FACT_REVERSAL)
        self.net_sales = PartitionedTable(
            spark, f"{root}/{NET_WEEKLY_SALES.name}", NET_WEEKLY_SALES, "week_key"
        )

    def reverse_vanished(self, branches: BranchTables, now: datetime) -> int:
        """Reverse facts whose uid no longer exists in any registered branch and return their count.

        ``branches`` must be a full snapshot, not an incremental extract. No fact is reversed twice
        and the net aggregates are recomputed, so the job is idempotent and safe to restart.
        """
        run_number = self.entries.last_run() + 1
        lines = branches.registered_in(self.warehouse.read(DIM_BRANCH))[SALE_ITEM]
        facts = self.warehouse.facts()
        fact_uids, source_uids = (
            pack_uids(df.select("sale_item_uid")) for df in (facts, lines)
        )
        deleted_uids = fact_uids.join(
            source_uids.distinct(), "sale_item_uid", "left_anti"
        )
        reversals = (
            filter_by_keys(facts, materialize_to_parquet(unpack_uids(deleted_uids)))
            .join(self.entries.read(), "sale_item_key", "left_anti")
            .selectExpr(
                "*", "-quantity AS quantity_change", "-line_total AS revenue_change"
            )
            .drop("load_date")
        )
        row_count = self.entries.append(
            conform_to_schema(with_week_key(reversals), FACT_REVERSAL, now), run_number
        )
        self.net_sales.replace(self._net_figures().hint("rebalance", "week_key"))
        return row_count

    def _net_figures(self) -> DataFrame:
        entries = self.entries.read()
        facts = filter_by_weeks(self.warehouse.facts(), collect_week_starts(entries))
        reversed_keys = entries.selectExpr("sale_item_key", "true AS is_reversed")
        is_active = col("is_reversed").isNull()
        return (
            with_week_key(lookup_join(facts, reversed_keys, ["sale_item_key"], "left"))
            .groupBy(*WEEKLY_GRAIN)
            .agg(
                F.sum(when(is_active, col("quantity")).otherwise(0)).alias(
                    "net_quantity"
                ),
                sum_revenue(when(is_active, col("line_total"))).alias("net_revenue"),
                count_distinct(when(is_active, col("sale_key"))).alias("net_sales"),
            )
        )
