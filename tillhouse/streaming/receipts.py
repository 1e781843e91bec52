"""Count incoming till receipts per branch and hour."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_micros, micros_between
from tillhouse.model.feeds import TILL_RECEIPT
from tillhouse.model.table import Field, Table
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.sources.stored import AppendOnlyTable
from tillhouse.streaming.copies import DeduplicationStore
from tillhouse.streaming.sinks import UpsertTable, append_batch_idempotent, start

HOUR = timedelta(hours=1)
OVERDUE_AFTER = timedelta(hours=24)
DELAYED_AFTER = timedelta(minutes=10)

HOURLY_INTAKE = Table(
    "hourly_intake",
    (
        Field("branch_key", "bigint"),
        Field("hour_start", "timestamp"),
        Field("receipts", "bigint"),
        Field("without_customer", "bigint"),
        Field("delayed", "bigint"),
    ),
    primary_key="hour_start",
    scope=("branch_key",),
)

REJECTED_RECEIPT = replace(
    TILL_RECEIPT,
    name="set_aside",
    fields=(*TILL_RECEIPT.fields, Field("reason", "string")),
)


class ReceiptIntake:
    """Maintain hourly receipt counts by sale time, along with a table of rejected receipts.

    Receipts may arrive out of order with any sale date. Each is counted or rejected exactly once.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.counts = UpsertTable(spark, root, HOURLY_INTAKE)
        self.set_aside = AppendOnlyTable(spark, root, REJECTED_RECEIPT)
        self._seen = DeduplicationStore(
            spark, f"{root}/seen", TILL_RECEIPT, "received_at"
        )

    def start(
        self, receipts_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start a query that updates ``counts`` and appends rejected receipts to ``set_aside``."""
        writer = receipts_df.writeStream.foreachBatch(self.store)
        return [start(writer, f"{self.root}/_progress", every)]

    def store(self, receipts_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch, update the hourly counts and store rejected receipts.

        All writes are keyed by ``batch_id``, so replaying a batch is idempotent.
        """
        deduped_df, time_ranges = self._seen.admit(receipts_df, batch_id)
        delay = micros_between("sale_date", "received_at")
        rejection_reason = (
            when(isnull("sale_date"), "missing_sale_date")
            .when(delay > to_micros(OVERDUE_AFTER), "overdue")
            .when(delay < -to_micros(OVERDUE_AFTER), "dated_ahead")
        )
        flagged_df = deduped_df.withColumn("reason", rejection_reason)
        hour_filter = time_ranges.widened(OVERDUE_AFTER + HOUR).touches("hour_start")
        stored_df = self.counts.read(lambda df: df.where(hour_filter))
        counts_df = _add_stored_counts(
            _aggregate_hourly(flagged_df.where("reason IS NULL")), stored_df
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.upsert(counts_df, batch_id),
            lambda: append_batch_idempotent(
                self.set_aside, flagged_df.where("reason IS NOT NULL"), batch_id
            ),
        )


def _aggregate_hourly(receipts_df: DataFrame) -> DataFrame:
    sale_micros = unix_micros("sale_date")
    hour_start = timestamp_micros(sale_micros - pmod(sale_micros, lit(to_micros(HOUR))))
    is_delayed = micros_between("sale_date", "received_at") > to_micros(DELAYED_AFTER)
    return receipts_df.groupBy("branch_key", hour_start.alias("hour_start")).agg(
        count("*").alias("receipts"),
        count_if(isnull("customer_id")).alias("without_customer"),
        count_if(is_delayed).alias("delayed"),
    )


def _add_stored_counts(counts_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    join_key = HOURLY_INTAKE.row_key
    measures = [column for column in HOURLY_INTAKE.columns if column not in join_key]
    joined_df = counts_df.join(
        stored_df.select(*join_key, struct(*measures).alias("stored")), join_key, "left"
    )
    sums = {name: col(name) + zeroifnull(f"stored.{name}") for name in measures}
    return joined_df.withColumns(sums).drop("stored")
