"""Sessionize a stream of sales into customer visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.branch import CUSTOMER_JOIN_KEY, ROW_KEY, SALE
from tillhouse.model.table import Field, Table
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.pruning import RangeSet
from tillhouse.operators.sessions import aggregate_to_spans, with_session_start
from tillhouse.runtime.scratch import checkpoint
from tillhouse.streaming.copies import DeduplicationStore
from tillhouse.streaming.sinks import UpsertTable, start

VISIT_GAP = timedelta(minutes=30)

SEEN_SALE = Table(
    "seen_sale",
    tuple(map(SALE.field, (*ROW_KEY, "customer_id", "sale_date", "modified_date"))),
    primary_key="id",
    scope=("branch_key",),
)

VISIT = Table(
    "visit",
    (
        Field("branch_key", "bigint"),
        Field("customer_id", "bigint"),
        Field("visit_start", "timestamp"),
        Field("visit_end", "timestamp"),
        Field("sales_count", "bigint"),
    ),
    primary_key="visit_start",
    scope=CUSTOMER_JOIN_KEY,
)


class VisitSessionizer:
    """Group each customer's sales into visits, with consecutive sales at most ``gap`` apart.

    Built-in session windows are unsuitable: sales can arrive years late, so no watermark could
    safely close a window, and a walk-in customer's sales would be skewed into a single task.
    Instead, each micro-batch is merged with the stored visits for its customers and time ranges.
    A late sale may extend a visit or merge adjacent visits.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = VISIT_GAP
    ) -> None:
        self.root = root
        self.visits = UpsertTable(spark, root, VISIT)
        self._seen = DeduplicationStore(spark, root, SEEN_SALE, "modified_date")
        self._gap = gap

    def start(
        self, sales_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start a query that keeps ``visits`` up to date."""
        return [
            start(
                sales_df.writeStream.foreachBatch(self.store),
                f"{self.root}/_progress",
                every,
            )
        ]

    def store(self, sales_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch of sales and merge it into the stored visits.

        Both writes are keyed by ``batch_id``, so replaying a batch is idempotent.
        """
        deduped_df, _ = self._seen.admit(sales_df, batch_id)
        # Filtering before versions are merged is safe: a visit only grows and its tombstone keeps
        # its end time, so if any version matches the filter, the latest version matches too.
        time_ranges = RangeSet.of_instants(deduped_df, "sale_date").widened(self._gap)
        overlaps_batch = time_ranges.touches("visit_start", "visit_end")
        stored_df = self.visits.read(
            lambda df: prefilter_by_keys(
                df.where(overlaps_batch), deduped_df, CUSTOMER_JOIN_KEY
            )
        )
        spans_df = aggregate_to_spans(
            deduped_df, CUSTOMER_JOIN_KEY, "sale_date", self._gap
        )
        spans_df = spans_df.selectExpr("*", "true AS is_new")
        spans_df = spans_df.union(stored_df.selectExpr("*", "false"))
        spans_df = checkpoint(
            with_session_start(spans_df, CUSTOMER_JOIN_KEY, self._gap)
        )

        visits_df = spans_df.groupBy(
            *CUSTOMER_JOIN_KEY, col("session_start").alias("visit_start")
        ).agg(
            F.max("end").alias("visit_end"),
            F.sum("events").alias("sales_count"),
            bool_or("is_new").alias("has_changed"),
        )
        superseded_df = spans_df.where("NOT is_new AND start != session_start")
        self.visits.upsert(
            visits_df.where("has_changed").drop("has_changed"),
            batch_id,
            deleted=superseded_df.selectExpr(
                *CUSTOMER_JOIN_KEY, "start AS visit_start", "end AS visit_end"
            ),
        )
