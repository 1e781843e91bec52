"""Change data capture: extract only changed rows to reduce load on the branch servers.

A watermark per table and branch records the latest ``modified_date`` extracted so far. Each
extraction re-reads an overlap window before it, because transactions can commit out of order.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillhouse.functions.dates import to_micros
from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.branch import BRANCH_TABLES
from tillhouse.model.table import Field, Table
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.sets import union_all
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import temporary_table
from tillhouse.sources.branches import BranchTables
from tillhouse.sources.stored import AppendOnlyTable, MonotonicCounter

DEFAULT_OVERLAP = timedelta(hours=24)

MAX_MARKS_IN_FILTER = 6_000
"""Maximum number of watermarks to push down as a source filter; above this, a join is used."""

PARENT_TABLES = {key.parent for table in BRANCH_TABLES for key in table.foreign_keys}

WATERMARK_KEY = ("table_name", "branch_key")

WATERMARK = Table(
    "mark",
    (
        Field("table_name", "string"),
        Field("branch_key", "bigint"),
        Field("mark", "timestamp"),
    ),
    primary_key="branch_key",
    scope=("table_name",),
)


class ChangeCapture:
    """Stores extracted rows and their watermarks under one root directory.

    An extraction takes effect only once it is committed. If it crashes before the commit, the next
    run extracts the same rows again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.committed = MonotonicCounter(spark, f"{root}/_committed")
        self._marks = AppendOnlyTable(spark, root, WATERMARK)
        self._pulled = {
            table: AppendOnlyTable(spark, root, table.as_delivered())
            for table in BRANCH_TABLES
        }

    def next_run(self) -> int:
        tables = (self._marks, *self._pulled.values())
        return max(self.committed.value(), *(table.last_run() for table in tables)) + 1

    def marks(self) -> DataFrame:
        """Return the current watermark (``mark``) per ``table_name`` and ``branch_key``."""
        committed = self._marks.read().where(col("load_run") <= self.committed.value())
        return committed.groupBy(*WATERMARK_KEY).agg(F.max("mark").alias("mark"))

    def history(self) -> BranchTables:
        """Return all versions of every row stored so far."""
        return BranchTables(lambda table: self._pulled[table].read())

    def extract(
        self, source: BranchTables, run: int, overlap: timedelta = DEFAULT_OVERLAP
    ) -> BranchTables:
        """Read each source table once, then store and return its deduplicated changed rows."""
        changes = filter_changed_since(source, self.marks(), overlap)
        stored = map_concurrently(
            self.spark,
            lambda table: self._store(table, changes[table], run),
            BRANCH_TABLES,
        )
        return BranchTables(stored.__getitem__)

    @contextmanager
    def extract_for_load(
        self, source: BranchTables, run: int, overlap: timedelta = DEFAULT_OVERLAP
    ) -> Iterator[BranchTables]:
        """Like ``extract``, but keep sale items and category links only until the context exits.

        No later row references them, and the warehouse either loads or quarantines them. They are
        not deduplicated here, because the load does that more cheaply.
        """
        changes = filter_changed_since(source, self.marks(), overlap)
        with ExitStack() as stack:

            def extract_table(table: Table) -> DataFrame:
                if table in PARENT_TABLES:
                    return self._store(table, changes[table], run)
                df = changes[table].select(*table.as_delivered().columns)
                return stack.enter_context(temporary_table(df))

            yield BranchTables(
                map_concurrently(self.spark, extract_table, BRANCH_TABLES).__getitem__
            )

    def commit(self, processed: BranchTables, run: int) -> None:
        """Advance the watermarks past rows already persisted, here or by an initial full load."""
        watermarks = (
            _select_change_times(processed)
            .groupBy(*WATERMARK_KEY)
            .agg(F.max("modified_date").alias("mark"))
        )
        self._marks.append(watermarks, run)
        self.committed.advance_to(run)

    def _store(self, table: Table, df: DataFrame, run: int) -> DataFrame:
        """Deduplicate and append rows, sorted by id so that lookups can skip most Parquet pages."""
        df = unpack_uids(pack_uids(df).distinct())
        self._pulled[table].append(df.sortWithinPartitions("id"), run)
        return self._pulled[table].read_run(run)


def filter_changed_since(
    source: BranchTables, watermarks: DataFrame, overlap: timedelta
) -> BranchTables:
    """Return rows modified at or after their watermark minus the overlap, or with no watermark."""
    cutoffs_df = watermarks.selectExpr(
        *WATERMARK_KEY, f"unix_micros(mark) - {to_micros(overlap)} AS _start"
    )
    cutoff_rows = cutoffs_df.take(MAX_MARKS_IN_FILTER + 1)
    cutoffs_by_table = defaultdict(dict)
    for table_name, branch_key, cutoff in cutoff_rows:
        cutoffs_by_table[table_name][branch_key] = cutoff

    def filter_with_predicate(table: Table) -> DataFrame:
        table_cutoffs = cutoffs_by_table[table.name]
        return source.for_changes(table, table_cutoffs).where(
            _change_filter(table_cutoffs)
        )

    def filter_with_join(table: Table) -> DataFrame:
        table_cutoffs = cutoffs_df.where(col("table_name") == table.name)
        joined = lookup_join(source[table], table_cutoffs, ["branch_key"], "left")
        changes = joined.where("_start IS NULL OR unix_micros(modified_date) >= _start")
        return changes.select(*source[table].columns)

    return BranchTables(
        filter_with_predicate
        if len(cutoff_rows) <= MAX_MARKS_IN_FILTER
        else filter_with_join
    )


def extract_changes(
    capture: ChangeCapture, source: BranchTables, overlap: timedelta = DEFAULT_OVERLAP
) -> DataFrame:
    """Run one extraction and report row counts and old and new watermarks per table and branch."""
    old_watermarks = capture.marks().withColumnRenamed("mark", "old_mark")
    run = capture.next_run()
    extracted = capture.extract(source, run, overlap)
    capture.commit(extracted, run)
    return (
        lookup_join(
            _select_change_times(extracted),
            broadcast_if_small(old_watermarks),
            WATERMARK_KEY,
            "left",
        )
        .groupBy(*WATERMARK_KEY, "old_mark")
        .agg(
            count("*").alias("rows_extracted"),
            expr("count_if(modified_date <= old_mark)").alias("rows_seen_before"),
            F.max("modified_date").alias("new_mark"),
        )
    )


def _change_filter(cutoffs: Mapping[int, int]) -> Column:
    """Build the change predicate from the cutoffs, in microseconds, of branches with a watermark.

    The first condition is implied by the second. It is included for Parquet row group skipping,
    since the second is pushed down only when each branch is scanned separately.
    """
    if not cutoffs:
        return lit(True)
    branch_keys_sql = ", ".join(f"{key}L" for key in cutoffs)
    map_entries_sql = ", ".join(
        f"{key}L, timestamp_micros({cutoff})" for key, cutoff in cutoffs.items()
    )
    min_cutoff_sql = f"timestamp_micros({min(cutoffs.values())})"
    return expr(
        f"""(branch_key NOT IN ({branch_keys_sql}) OR modified_date >= {min_cutoff_sql})
        AND modified_date >= coalesce(try_element_at(map({map_entries_sql}), branch_key), modified_date)"""
    )


def _select_change_times(branches: BranchTables) -> DataFrame:
    return union_all(
        branches[table].selectExpr(
            f"'{table.name}' AS table_name", "branch_key", "modified_date"
        )
        for table in BRANCH_TABLES
    )
