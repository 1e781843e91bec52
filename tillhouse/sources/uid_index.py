"""A secondary index for looking up a few uids in a large table without a full scan."""

import threading
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.branch import uid_column
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.pruning import MAX_STRETCHES, prune_by_key_ranges
from tillhouse.runtime.parquet import parquet_writer
from tillhouse.sources.stored import AppendOnlyTable

UNINDEXED_ROWS = 1_000_000
"""Maximum number of unindexed rows to scan directly. Above this, they are indexed first."""

ROWS_PER_PAGE = 1024


class _Segment(NamedTuple):
    """An index segment for runs in ``(after_run, last_run]``, with maximum key ``last_key``."""

    after_run: int
    last_run: int
    last_key: int

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


class UidIndex:
    """A covering index of a table's uids and selected ``columns``, sorted by uid hash.

    Segments are built lazily, so the index adds no cost to full loads. Lookups are never stale:
    rows that no segment covers are read from the base table.
    """

    def __init__(self, base_table: AppendOnlyTable, columns: Sequence[str]) -> None:
        self._stored = base_table
        self._uid = uid_column(base_table.table)
        self._columns = [self._uid, *columns]
        self._folder = base_table.folder / "_uid_index"
        self._lock = threading.Lock()

    def find(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose uid appears in ``df``, possibly with false positives.

        A batch too large to benefit from page skipping bypasses the index and builds no segment.
        """
        is_large_table = self._stored.highest_key() > MAX_STRETCHES
        if is_large_table and not df.select().offset(MAX_STRETCHES).isEmpty():
            return prefilter_by_keys(
                self._stored.read().select(*self._columns), df, [self._uid]
            )
        with self._lock:
            segments = self._extended(self._segments())
        if not segments:
            return self._stored.read().select(*self._columns)
        fields = map(self._stored.table.field, self._columns)
        ddl = ", ".join(
            ["uid_hash bigint", *(f"{field.name} {field.type}" for field in fields)]
        )
        paths = ((self._folder / segment.name).path for segment in segments)
        index_df = self._stored.spark.read.schema(ddl).parquet(*paths)
        hashes_df = df.select(xxhash64(self._uid).alias("uid_hash"))
        pruned_df = prune_by_key_ranges(index_df, hashes_df, "uid_hash", bits=0).drop(
            "uid_hash"
        )
        return prefilter_by_keys(
            pruned_df.union(self._rows_after(segments[-1].last_run)), df, [self._uid]
        )

    def merge(self) -> None:
        """Compact a large table's index into one segment, so a uid lookup reads a single page."""
        if len(self._segments()) != 1:
            self._extended([])

    def _segments(self) -> list[_Segment]:
        """Return contiguous segments from the first run on, choosing the longest at each step."""
        segments = sorted(
            _Segment(*map(int, name.split("-"))) for name in self._folder.names()
        )
        longest_by_start = {segment.after_run: segment for segment in segments}
        chain = []
        while segment := longest_by_start.get(chain[-1].last_run if chain else 0):
            chain.append(segment)
        return chain

    def _extended(self, segments: list[_Segment]) -> list[_Segment]:
        previous = segments[-1] if segments else _Segment(0, 0, 0)
        new_segment = _Segment(
            previous.last_run, self._stored.last_run(), self._stored.highest_key()
        )
        if new_segment.last_key - previous.last_key <= UNINDEXED_ROWS:
            return segments
        df = self._rows_after(previous.last_run).withColumn(
            "uid_hash", xxhash64(self._uid)
        )
        writer = parquet_writer(unpack_uids(pack_uids(df).orderBy("uid_hash")))
        writer = writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        with self._folder.staging() as staging:
            writer.parquet((staging / "rows").path)
            (staging / "rows").move_to(self._folder / new_segment.name)
        return [*segments, new_segment]

    def _rows_after(self, run: int) -> DataFrame:
        return self._stored.read().where(col("load_run") > run).select(*self._columns)
