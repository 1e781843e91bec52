"""Stream-stream join of sale lines and sale headers, which may arrive in either order."""

import sys
import time
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_micros, micros_between
from tillhouse.functions.money import line_total
from tillhouse.model.branch import SALE_JOIN_KEY, LINE_TOTAL, ROW_KEY, SALE, SALE_ITEM
from tillhouse.model.table import Field, Table
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pruning import RangeSet
from tillhouse.operators.sets import union_all
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.sources.stored import AppendOnlyTable
from tillhouse.streaming.copies import DeduplicationStore
from tillhouse.streaming.sinks import append_batch_idempotent, start

MATCH_WINDOW = timedelta(hours=24)
DEFAULT_WATERMARK_DELAY = timedelta(weeks=8)

_MIN_TIMESTAMP = -sys.maxsize

MATCHED_LINE = Table(
    "matched_line",
    (
        Field("branch_key", "bigint"),
        Field("id", "bigint"),
        Field("sale_uid", "string"),
        Field("customer_id", "bigint"),
        Field("sale_date", "timestamp"),
        Field("line_total", LINE_TOTAL.type),
        Field("line_came_first", "boolean"),
    ),
    primary_key="id",
    scope=("branch_key",),
)

LATE_ROW = replace(
    MATCHED_LINE,
    name="late_row",
    fields=(
        Field("table_name", "string"),
        *map(SALE.field, (*ROW_KEY, "modified_date")),
        Field("reason", "string"),
    ),
)


class LineMatcher:
    """Joins lines to headers modified within ``MATCH_WINDOW`` of them, expiring state by watermark.

    ``disorder`` is the watermark delay: how far a row may lag behind the slower of the two streams.
    Later rows are recorded in ``late_rows``, since the state they would join with has expired.

    Join state is stored in files and each micro-batch runs a batch join, so a skewed sale with many
    lines can be split across tasks, which Spark's built-in stream-stream join would not do.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        disorder: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        self.spark = spark
        self.root = root
        self._disorder = disorder
        self.late_rows = AppendOnlyTable(spark, root, LATE_ROW)
        self._matched = AppendOnlyTable(spark, root, MATCHED_LINE)
        self._seen = {
            table: DeduplicationStore(
                spark, f"{root}/waiting", table.as_delivered(), "modified_date"
            )
            for table in (SALE_ITEM, SALE)
        }

    def read(self) -> DataFrame:
        """Return the lines matched so far."""
        return self._matched.read().drop("load_run")

    def waiting(self, table: Table) -> DataFrame:
        """Return the lines or headers that future rows can still match. No others are re-read."""
        on_time_range = RangeSet(
            ((self._cutoff(sys.maxsize), sys.maxsize),), of_times=True
        )
        return self._seen[table].within(
            on_time_range.widened(MATCH_WINDOW), before=sys.maxsize
        )

    def start(
        self, lines_df: DataFrame, sales_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query, appending each line to the output as soon as its header is available."""
        streams = {SALE_ITEM: lines_df, SALE: sales_df}
        union_df = union_all(
            df.withColumn("table_name", lit(table.name))
            for table, df in streams.items()
        )
        return [
            start(
                union_df.writeStream.foreachBatch(self.store),
                f"{self.root}/_progress",
                every,
            )
        ]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join a micro-batch of lines and headers. All writes are idempotent on ``batch_id``."""
        is_late = unix_micros("modified_date") < self._cutoff(batch_id)

        def store_new_rows(table: Table) -> tuple[DataFrame, RangeSet]:
            on_time_df = batch_df.where((col("table_name") == table.name) & ~is_late)
            return self._seen[table].admit(on_time_df, batch_id)

        late_df = batch_df.where(is_late).withColumn("reason", lit("too_late"))
        late_df = late_df.select(*LATE_ROW.columns).distinct()
        (lines_df, line_ranges), (sales_df, sale_ranges), _ = run_concurrently(
            self.spark,
            lambda: store_new_rows(SALE_ITEM),
            lambda: store_new_rows(SALE),
            lambda: append_batch_idempotent(self.late_rows, late_df, batch_id),
        )
        prior_sales_df = self._seen[SALE].within(
            line_ranges.widened(MATCH_WINDOW), batch_id
        )
        prior_lines_df = self._seen[SALE_ITEM].within(
            sale_ranges.widened(MATCH_WINDOW), batch_id
        )
        matched_df = match_lines(lines_df, sales_df.union(prior_sales_df))
        matched_df = matched_df.union(match_lines(prior_lines_df, sales_df))
        append_batch_idempotent(self._matched, matched_df, batch_id)

    def _cutoff(self, batch_id: int) -> int:
        """Return the batch's watermark in microseconds. Rows older than the watermark are late.

        A stream's progress is the highest minimum event time among its earlier batches, ignoring
        future times, so a few rows with clock skew cannot cause other rows to be marked late.
        """
        now = time.time_ns() // 1000
        progress = (
            max(
                [
                    _MIN_TIMESTAMP,
                    *(
                        span.first
                        for span in state.spans(batch_id)
                        if span.first <= now
                    ),
                ]
            )
            for state in self._seen.values()
        )
        return max(min(progress) - to_micros(self._disorder), _MIN_TIMESTAMP)


def match_lines(lines_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Join deduplicated lines to their headers where both were modified within ``MATCH_WINDOW``."""
    headers_df = sales_df.withColumnsRenamed(
        {"id": "sale_id", "modified_date": "sale_modified"}
    )
    header_lag_micros = micros_between("modified_date", "sale_modified")
    return (
        lookup_join(lines_df, headers_df, SALE_JOIN_KEY)
        .where(F.abs(header_lag_micros) <= to_micros(MATCH_WINDOW))
        .withColumns(
            {"line_total": line_total(), "line_came_first": header_lag_micros > 0}
        )
        .select(*MATCHED_LINE.columns)
    )
