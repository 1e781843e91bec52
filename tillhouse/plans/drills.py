"""Disaster recovery drills: simulate a failure on real data and report whether recovery worked."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from tillhouse.functions.money import sum_revenue
from tillhouse.functions.uids import pack_uids
from tillhouse.model.branch import CUSTOMER, PRODUCT, SALE, SALE_ITEM, uid_column
from tillhouse.model.star import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALE,
    FACT_SALES,
)
from tillhouse.model.table import Table
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import find_missing_ids, filter_by_keys, union_all
from tillhouse.plans.load import LoadRun
from tillhouse.plans.restore import restore_branches
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime.folders import Folder
from tillhouse.sources.branches import BranchTables, read_branches, read_registry
from tillhouse.sources.stored import AppendOnlyTable

COMPARED_TABLES = (CUSTOMER, PRODUCT, SALE, SALE_ITEM)

_DIMENSION_BY_COUNT_COLUMN = {
    "sales_count": DIM_SALE,
    "customer_count": DIM_CUSTOMER,
    "product_count": DIM_PRODUCT,
}


class _InjectedFailure(Exception):
    """Raised to abort a load deliberately."""


class _FailingTable(AppendOnlyTable):
    """A table that fails the load after its files are staged but before they are published."""

    def publish(self, staging_dir: Folder, run: int) -> None:
        # A real crash skips cleanup, so leave the staged files behind in a hidden directory.
        staging_dir.move_to(self.folder / f"_staging-stopped-run-{run}")
        raise _InjectedFailure


def simulate_interrupted_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    now: datetime,
    stop_at: Table,
) -> None:
    """Start a full load and abort it partway through writing the table ``stop_at``."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.tables[stop_at] = _FailingTable(spark, warehouse_dir, stop_at)
    with suppress(_InjectedFailure):
        run = LoadRun(warehouse, now)
        registry = run.register(read_registry(spark, source_dir))
        run.load(read_branches(spark, source_dir).registered_in(registry))


def audit_fact_keys(warehouse: Warehouse) -> DataFrame:
    """Report revenue and counts of facts, referenced dimension rows and orphan facts per branch."""
    facts = warehouse.facts()

    def count_referenced_uids(dimension: Table, count_col: str) -> DataFrame:
        key_col = dimension.primary_key
        uid_col = uid_column(dimension)
        uids = pack_uids(warehouse.read(dimension).select(key_col, uid_col))
        referenced = lookup_join(
            facts.select("branch_key", key_col).distinct(), uids, [key_col]
        )
        return referenced.groupBy("branch_key").agg(
            count_distinct(uid_col).alias(count_col)
        )

    def sum_or_zero(column: str) -> Column:
        return zeroifnull(F.sum(column)).alias(column)

    metric_dfs = [
        warehouse.read(DIM_BRANCH).select("branch_key"),
        facts.select("branch_key", "sale_item_key", "line_total"),
        *(
            count_referenced_uids(dimension, count_col)
            for count_col, dimension in _DIMENSION_BY_COUNT_COLUMN.items()
        ),
        _find_orphan_facts(warehouse, facts).selectExpr(
            "branch_key", "1L AS orphan_facts"
        ),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("branch_key")
        .agg(
            count("sale_item_key").alias("fact_count"),
            *map(sum_or_zero, _DIMENSION_BY_COUNT_COLUMN),
            sum_revenue().alias("revenue"),
            sum_or_zero("orphan_facts"),
        )
    )


def _find_orphan_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Return facts with a null or dangling foreign key, without shuffling the other facts."""
    id_cols = ["branch_key", "sale_item_key", "sale_item_uid"]
    orphan_dfs = []
    for fk in FACT_SALES.foreign_keys:
        parent_keys = warehouse.read(fk.parent).select(
            col(fk.parent.primary_key).alias(fk.column)
        )
        cast_facts = facts.withColumn(fk.column, col(fk.column).cast("long"))
        orphan_dfs.append(
            filter_by_keys(
                cast_facts, find_missing_ids(cast_facts, parent_keys, [fk.column])
            )
        )
        orphan_dfs.append(facts.where(isnull(fk.column)))
    return union_all(df.select(*id_cols) for df in orphan_dfs).distinct()


def run_disaster_recovery_drill(
    warehouse: Warehouse, original_branches: BranchTables, work_dir: str, now: datetime
) -> DataFrame:
    """Restore every branch, load the result into a fresh warehouse and compare.

    Returns the number of uids that would be lost per registered branch and table, along with
    ``changed_facts``: the branch's facts that differ after the round trip, which must be 0.
    """
    registry = warehouse.read(DIM_BRANCH)
    restored = restore_branches(warehouse, f"{work_dir}/restored", now)
    reload_run = LoadRun(
        Warehouse(warehouse.spark, f"{work_dir}/reloaded"), now, [FACT_SALES]
    )
    reload_run.load(restored.registered_in(reload_run.register(registry)))

    table_names = explode(lit([table.name for table in COMPARED_TABLES])).alias(
        "table_name"
    )
    join_key = ["branch_key", "table_name"]
    return (
        registry.select("branch_key", table_names)
        .join(_count_uids(original_branches, "source_uids"), join_key, "left")
        .join(_count_uids(restored, "restored_uids"), join_key, "left")
        .join(
            count_changed_facts(warehouse, reload_run.warehouse), "branch_key", "left"
        )
        .fillna(0)
        .selectExpr(
            *join_key,
            "source_uids",
            "restored_uids",
            "source_uids - restored_uids AS lost_uids",
            "changed_facts",
        )
    )


def count_changed_facts(before: Warehouse, after: Warehouse) -> DataFrame:
    """Count added, removed or modified facts per branch, omitting branches with no differences."""

    def select_fact_values(warehouse: Warehouse, alias: str) -> DataFrame:
        facts = pack_uids(warehouse.facts())
        facts = pack_uids(warehouse.with_attributes(facts, DIM_PRODUCT, "product_uid"))
        values = struct("sale_uid", "product_uid", "quantity", "unit_price")
        return facts.select("sale_item_uid", "branch_key", values.alias(alias))

    return (
        select_fact_values(before, "before")
        .join(
            select_fact_values(after, "after"), ["sale_item_uid", "branch_key"], "full"
        )
        .where("NOT (before <=> after)")
        .groupBy("branch_key")
        .agg(count("*").alias("changed_facts"))
    )


def _count_uids(branches: BranchTables, count_col: str) -> DataFrame:
    uids = union_all(
        branches[table].selectExpr(
            "branch_key",
            f"'{table.name}' AS table_name",
            f"{uid_column(table)} AS row_uid",
        )
        for table in COMPARED_TABLES
    )
    grouped = pack_uids(uids).groupBy("branch_key", "table_name")
    return grouped.agg(count_distinct("row_uid").alias(count_col))
