"""Stream files from an inbox (landing directory) and replay stored tables into it."""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.table import Table
from tillhouse.operators.sets import union_all
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.parquet import parquet_writer

DEFAULT_DELIVERIES = 3
ROWS_PER_DELIVERY = 500_000_000

SPLIT_QUANTILE_ERROR = 0.03
"""Allowed error in each split point, as a fraction of the delivery size."""

MAX_BYTES_PER_BATCH = 8 << 30


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table: Table,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that arrive under ``<inbox_dir>/<table>`` as a stream.

    Each micro-batch takes the oldest files up to ``batch_bytes``, so a backlog is processed
    incrementally.
    """
    folder = Folder(spark, f"{inbox_dir}/{table.name}").create()
    reader = spark.readStream.schema(table.as_delivered().ddl)
    reader = reader.options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
    return reader.parquet(folder.path)


def deliver_in_order(
    tables: Mapping[Table, DataFrame],
    arrival_column: str,
    inbox_dir: str,
    deliveries: int,
) -> Iterator[int]:
    """Write tables to an inbox in ``arrival_column`` order, yielding after each delivery.

    All tables are split at the same quantiles into deliveries of roughly equal size. Each delivery
    consists of many files, so a large table is replayed in parallel across the cluster.
    """
    arrival = col(arrival_column).cast("long")
    arrivals_df = union_all(
        df.select(arrival.alias("position")) for df in tables.values()
    )
    spark = arrivals_df.sparkSession
    quantiles = [i / deliveries for i in range(1, deliveries)]
    splits = (
        arrivals_df.approxQuantile(
            "position", quantiles, SPLIT_QUANTILE_ERROR / deliveries
        )
        if quantiles
        else []
    )
    bounds = expr(f"array({', '.join(f'{split}D' for split in splits)})").cast(
        "array<double>"
    )
    delivery_index = size(F.filter(bounds, lambda bound: arrival > bound))

    with Folder(spark, inbox_dir).staging() as staging:

        def stage_table(table: Table) -> None:
            writer = parquet_writer(
                tables[table].withColumn("delivery", delivery_index)
            )
            writer.partitionBy("delivery").parquet((staging / table.name).path)

        map_concurrently(spark, stage_table, tables)
        for index in range(deliveries):
            for table in tables:
                staged = staging / f"{table.name}/delivery={index}"
                if staged.exists():
                    staged.move_to(
                        Folder(spark, f"{inbox_dir}/{table.name}").create() / str(index)
                    )
            yield index


def replay(
    tables: Mapping[Table, DataFrame],
    arrival_column: str,
    inbox_dir: str,
    start_job: Callable[..., Sequence[StreamingQuery]],
    deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Backfill a streaming job from stored tables in ``deliveries`` steps, or more if they're large.

    After each delivery, ``start_job`` is called with one stream per table. The job resumes from its
    checkpoint, processes the delivery as one micro-batch and stops. This bounds the batch size and
    splits batches by arrival order rather than by file.
    """
    arrivals_df = union_all(df.select(arrival_column) for df in tables.values())
    spark = arrivals_df.sparkSession
    deliveries = max(deliveries, math.ceil(arrivals_df.count() / ROWS_PER_DELIVERY))
    for _ in deliver_in_order(tables, arrival_column, inbox_dir, deliveries):
        await_all(
            start_job(
                *(read_inbox(spark, inbox_dir, table, sys.maxsize) for table in tables)
            )
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
