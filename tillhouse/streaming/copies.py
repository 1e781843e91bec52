"""Persist streaming rows for deduplication and lookup by event time."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.table import Table
from tillhouse.operators.pruning import RangeSet
from tillhouse.operators.sets import first_per_key
from tillhouse.sources.stored import AppendOnlyTable


class TimeRange(NamedTuple):
    """Lower and upper bounds on a micro-batch's event times, in microseconds."""

    batch_id: int
    first: int
    last: int


class DeduplicationStore:
    """A stream's distinct rows, stored per micro-batch and sorted by ``time_column``.

    Duplicates share an event time, so each batch is compared only with stored rows in overlapping
    time ranges, and non-overlapping batches are never read. Unlike watermark-based deduplication,
    this detects duplicates however late or old they are, and drops them before the shuffle.
    """

    def __init__(
        self, spark: SparkSession, root: str, table: Table, time_column: str
    ) -> None:
        self.table, self.time = table, time_column
        self._rows = AppendOnlyTable(spark, root, table)
        self._spans = self._rows.folder / "_spans"

    def admit(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, RangeSet]:
        """Deduplicate a batch, store its new rows and return them with the batch's time ranges.

        Idempotent: replaying a batch returns the rows already stored for it.
        """
        key = self.table.row_key
        times = RangeSet.of_instants(batch_df, self.time)
        if times.ranges and batch_id not in self._rows.runs():
            (
                self._spans / f"{batch_id}_{times.ranges[0][0]}_{times.ranges[-1][1]}"
            ).create()
            deduped_df = first_per_key(
                batch_df.select(*self.table.columns), key, [self.time]
            )
            new_df = deduped_df.join(
                self.within(times, before=batch_id), key, "left_anti"
            )
            self._rows.append(new_df.sortWithinPartitions(self.time), batch_id)
        return self._rows.read_run(batch_id), times

    def within(self, time_ranges: RangeSet, before: int) -> DataFrame:
        """Return the stored rows in ``time_ranges`` from batches with an id below ``before``."""
        spans = self.spans(before)
        batch_ids = {
            span.batch_id for span in spans if time_ranges.meets(span.first, span.last)
        }
        return self._rows.read_run(*batch_ids).where(time_ranges.touches(self.time))

    def spans(self, before: int) -> list[TimeRange]:
        spans = (TimeRange(*map(int, name.split("_"))) for name in self._spans.names())
        return [span for span in spans if span.batch_id < before]
