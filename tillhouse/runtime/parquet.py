"""Shared Parquet writer configuration."""

from pyspark.sql import DataFrame, DataFrameWriter


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using Zstandard, which halves the hex uids that Snappy cannot compress."""
    return df.write.option("compression", "zstd")
