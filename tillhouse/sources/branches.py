"""A source-independent interface to the six branch tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from tillhouse.functions.dates import instant
from tillhouse.model.branch import BRANCH_TABLES
from tillhouse.model.feeds import BRANCH_REGISTRY
from tillhouse.model.table import Table
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sources.files import resolve_current_version, read_table, table_path

MAX_BRANCHES_IN_FILTER = 100


class BranchTables:
    """Lazily loaded branch tables, accessed by table definition, e.g. ``branches[SALE]``.

    Each table contains the rows of all branches, identified by ``branch_key``, so a job runs as one
    query plan regardless of the number of branches. Tables may contain duplicate rows.
    """

    def __init__(
        self,
        table_reader: Callable[[Table], DataFrame],
        incremental_reader: (
            Callable[[Table, Mapping[int, int]], DataFrame] | None
        ) = None,
    ) -> None:
        self.read = cache(table_reader)
        self._open_for_changes = incremental_reader

    def __getitem__(self, table: Table) -> DataFrame:
        return self.read(table)

    def for_changes(self, table: Table, watermarks: Mapping[int, int]) -> DataFrame:
        """Return the table for an incremental read, given per-branch watermarks in microseconds.

        The watermarks are a hint that lets the source partition the read by the changed rows only.
        The caller must still filter out unchanged rows.
        """
        return (
            self._open_for_changes(table, watermarks)
            if self._open_for_changes
            else self[table]
        )

    def where(self, condition: Column) -> BranchTables:
        return BranchTables(lambda table: self[table].where(condition))

    def as_of(self, cutoff: datetime) -> BranchTables:
        """Filter every table to rows last modified before ``cutoff``."""
        return self.where(col("modified_date") < instant(cutoff))

    def replace(self, **tables: DataFrame) -> BranchTables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return BranchTables(
            lambda table: tables[table.name] if table.name in tables else self[table]
        )

    def registered_in(self, registry: DataFrame) -> BranchTables:
        """Filter to registered branches and add the branch name as ``source_system``."""
        tag_source = _make_source_tagger(registry)
        return BranchTables(
            lambda table: tag_source(self[table]),
            lambda table, watermarks: tag_source(self.for_changes(table, watermarks)),
        )

    def as_parent(self, table: Table, *columns: str) -> DataFrame:
        """Return one row per ``(branch_key, <table>_id)`` for joining to child tables.

        Rows are deduplicated first to avoid join fan-out.
        """
        return (
            self[table]
            .selectExpr("branch_key", f"id AS {table.name}_id", *columns)
            .distinct()
        )

    def as_files(self) -> dict[str, DataFrame]:
        """Return the tables keyed by the extract names that ``read_branches`` expects."""
        return {get_extract_name(table): self[table] for table in BRANCH_TABLES}


def _make_source_tagger(registry: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters to registered branches and adds ``source_system``.

    A small registry becomes an ``IN`` filter, which is pushed down to the scan and prunes other
    branches' partitions. A large registry is joined instead.
    """
    lookup_df = registry.selectExpr("branch_key", "branch_name AS source_system")
    names_by_key = dict(lookup_df.take(MAX_BRANCHES_IN_FILTER + 1))
    if not 0 < len(names_by_key) <= MAX_BRANCHES_IN_FILTER:
        lookup_df = broadcast_if_small(lookup_df)
        return lambda df: lookup_join(df, lookup_df, ["branch_key"])
    keys_sql = ", ".join(f"{key}L" for key in names_by_key)
    key_index = expr(f"int(array_position(array({keys_sql}), branch_key)) - 1")
    name = get(lit(list(names_by_key.values())), key_index)
    return lambda df: df.where(f"branch_key IN ({keys_sql})").withColumn(
        "source_system", name
    )


def get_extract_name(table: Table) -> str:
    return f"branch_{table.name}"


def read_branches(spark: SparkSession, folder: str) -> BranchTables:
    """Read a folder's ``branch_<table>.parquet`` extracts with their declared schemas."""
    folder = resolve_current_version(spark, folder)

    def read_extract(table: Table) -> DataFrame:
        reader = spark.read.schema(table.as_delivered().ddl)
        return reader.parquet(table_path(folder, get_extract_name(table)))

    return BranchTables(read_extract)


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the registry of branches to load."""
    return read_table(spark, folder, BRANCH_REGISTRY)


def read_registered_branches(spark: SparkSession, folder: str) -> BranchTables:
    """Read a folder's extracts, filtered to the branches in its registry."""
    return read_branches(spark, folder).registered_in(read_registry(spark, folder))
