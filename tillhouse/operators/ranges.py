"""Explode a count into that many rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame, count: Column | str, name: str, spread: bool = False
) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 1 in column ``name``.

    The sequence is generated in chunks, so a large count never builds a large array. Set ``spread``
    to repartition the chunks across the cluster first when a few rows have very large counts.
    """
    chunks = (
        df.withColumn(
            "_count", (col(count) if isinstance(count, str) else count).cast("long")
        )
        .where("_count > 0")
        .selectExpr("*", f"explode(sequence(1L, _count, {CHUNK_SIZE})) AS _first")
    )
    if spread:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, *chunks.columns)
    index_expr = (
        f"explode(sequence(_first, least(_first + {CHUNK_SIZE - 1}, _count))) AS {name}"
    )
    return chunks.selectExpr(*df.columns, index_expr)
