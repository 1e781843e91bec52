"""Land source extracts as typed snapshots, one per table and partitioned by branch.

The snapshots use the same layout as the source extracts, so every other job can read them, and a
job that filters on one branch reads only that branch's partitions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from tillhouse.model.branch import BRANCH_TABLES
from tillhouse.model.feeds import BRANCH_REGISTRY
from tillhouse.model.table import Table
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.sets import union_all
from tillhouse.runtime.concurrency import map_concurrently, run_concurrently
from tillhouse.sources.branches import (
    BranchTables,
    get_extract_name,
    read_branches,
    read_registry,
)
from tillhouse.sources.files import (
    resolve_current_version,
    new_version,
    table_path,
    verify_schema,
)
from tillhouse.sources.stored import PartitionedTable

UNREGISTERED_DIR = "unregistered"


def land_extracts(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Validate the extracts' schemas, write them as snapshots and return the manifest."""
    source_dir = resolve_current_version(spark, source_dir)
    expected_tables = {get_extract_name(table): table for table in BRANCH_TABLES}
    expected_tables[BRANCH_REGISTRY.name] = BRANCH_REGISTRY
    map_concurrently(
        spark,
        lambda name: verify_schema(
            spark, table_path(source_dir, name), expected_tables[name]
        ),
        expected_tables,
    )
    registry = read_registry(spark, source_dir)
    branches = read_branches(spark, source_dir)
    return build_manifest(
        registry, branches, write_snapshots(registry, branches, target_dir)
    )


def write_snapshots(
    registry: DataFrame, branches: BranchTables, target_dir: str
) -> BranchTables:
    """Write the registry and each branch's deduplicated rows, and return the snapshots.

    Each landing is published atomically as a new version of the folder, so no stale data is
    visible. Rows of unregistered branches go to its ``unregistered`` subfolder.
    """
    spark = registry.sparkSession
    branch_keys = broadcast_if_small(registry.select("branch_key"))

    def write_snapshot(table: Table, folder: str, join_type: str) -> None:
        rows = branches[table].join(branch_keys, "branch_key", join_type).distinct()
        writer = rows.hint("rebalance", "branch_key").write.partitionBy("branch_key")
        writer.parquet(table_path(folder, get_extract_name(table)))

    with new_version(spark, target_dir) as folder:
        unregistered_dir = f"{folder}/{UNREGISTERED_DIR}"
        run_concurrently(
            spark,
            *(
                partial(write_snapshot, table, folder, "left_semi")
                for table in reversed(BRANCH_TABLES)
            ),
            *(
                partial(write_snapshot, table, unregistered_dir, "left_anti")
                for table in BRANCH_TABLES
            ),
            partial(registry.write.parquet, table_path(folder, BRANCH_REGISTRY.name)),
        )
    return read_snapshots(spark, target_dir)


def read_snapshots(spark: SparkSession, folder: str) -> BranchTables:
    """Read the snapshots of the latest landing, treating a missing snapshot as empty."""
    folder = resolve_current_version(spark, folder)
    return BranchTables(lambda table: _snapshot_table(spark, folder, table).read())


def read_unregistered(spark: SparkSession, folder: str) -> BranchTables:
    """Read the rows of unregistered branches from the latest landing."""
    return read_snapshots(
        spark, f"{resolve_current_version(spark, folder)}/{UNREGISTERED_DIR}"
    )


def build_manifest(
    registry: DataFrame, received: BranchTables, stored: BranchTables
) -> DataFrame:
    """Report rows received and stored, max id and last modification per registered branch and table."""
    entries = union_all(
        branches[table].selectExpr(
            "branch_key", f"'{table.name}' AS table_name", *columns
        )
        for table in BRANCH_TABLES
        for branches, columns in (
            (received, ["1 AS received"]),
            (stored, ["id", "modified_date"]),
        )
    )
    stats = entries.groupBy("branch_key", "table_name").agg(
        count("received").alias("rows_received"),
        count("id").alias("rows_stored"),
        F.max("id").alias("max_id"),
        F.max("modified_date").alias("last_modified"),
    )
    table_names = explode(lit([table.name for table in BRANCH_TABLES])).alias(
        "table_name"
    )
    return (
        registry.select("branch_key", "database_name", table_names)
        .join(stats, ["branch_key", "table_name"], "left")
        .fillna(0, ["rows_received", "rows_stored"])
        .select("database_name", *stats.columns[1:])
    )


def _snapshot_table(spark: SparkSession, folder: str, table: Table) -> PartitionedTable:
    path = table_path(folder, get_extract_name(table))
    return PartitionedTable(spark, path, table.as_delivered(), "branch_key")
