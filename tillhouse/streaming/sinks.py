"""Idempotent sinks and query helpers for Structured Streaming."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.model.table import Field, Table
from tillhouse.operators.sets import first_per_key, union_all
from tillhouse.sources.stored import AppendOnlyTable

BATCHES_PER_SNAPSHOT = 50


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with the trigger interval ``every``, such as "1 minute".

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def append_batch_idempotent(
    table: AppendOnlyTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to ``table`` unless ``batch_id`` has already been written."""
    if batch_id not in table.runs():
        table.append(batch_df, batch_id)


class UpsertTable:
    """A keyed, merge-on-read table that a stream updates exactly once per micro-batch.

    Each batch writes only its changed rows, so write cost does not grow with the table, and readers
    take the latest version of each key. Every ``BATCHES_PER_SNAPSHOT``-th write stores a full
    snapshot instead, which bounds the number of versions that readers have to merge.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table) -> None:
        self.table = table
        versioned_table = replace(
            table, fields=(*table.fields, Field("is_deleted", "boolean"))
        )
        self._versions = AppendOnlyTable(spark, root, versioned_table)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest version of each row, excluding deleted keys.

        ``prefilter`` runs before versions are merged, so it should keep or drop all versions of
        a key together.
        """
        versions_df = self._live_versions()
        return self._latest(
            prefilter(versions_df) if prefilter else versions_df
        ).select(*self.table.columns)

    def upsert(
        self, updates_df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert a micro-batch's rows and write tombstones for the keys in ``deleted``."""
        committed_batch_ids = self._versions.runs()
        if batch_id in committed_batch_ids:
            # A replayed batch must still be evaluated, or a stateful query cannot commit its state.
            updates_df.write.format("noop").mode("append").save()
            return
        changes_df = updates_df.withColumn("is_deleted", lit(False))
        if deleted is not None:
            changes_df = union_all(
                [changes_df, deleted.withColumn("is_deleted", lit(True))]
            )
        if committed_batch_ids and len(committed_batch_ids) % BATCHES_PER_SNAPSHOT == 0:
            changes_df = changes_df.withColumn("load_run", lit(batch_id))
            changes_df = self._latest(
                union_all([self._live_versions(), changes_df]), batch_id
            )
        self._versions.append(
            changes_df.sortWithinPartitions(self.table.primary_key), batch_id
        )

    def _live_versions(self) -> DataFrame:
        last_snapshot_id = max(self._versions.runs()[::BATCHES_PER_SNAPSHOT], default=0)
        return self._versions.read().where(col("load_run") >= last_snapshot_id)

    def _latest(
        self, versions_df: DataFrame, keep_tombstones_batch_id: int = -1
    ) -> DataFrame:
        latest_df = first_per_key(versions_df, self.table.row_key, [desc("load_run")])
        return latest_df.where(
            f"NOT is_deleted OR load_run = {keep_tombstones_batch_id}"
        )
