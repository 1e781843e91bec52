"""Read, write and version folders of Parquet tables named ``<table>.parquet``."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.table import Table
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.parquet import parquet_writer

VERSIONS_DIR = "versions"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def resolve_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or ``folder`` if it is unversioned."""
    version = _get_latest_version(spark, folder)
    return f"{folder}/{VERSIONS_DIR}/{version}" if version else folder


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty staging path and, on success, atomically publish it as the current version."""
    versions = Folder(spark, folder) / VERSIONS_DIR
    version = _get_latest_version(spark, folder) + 1
    with versions.staging() as staging:
        yield (staging / "tables").create().path
        (staging / "tables").move_to(versions / str(version))


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{ddl}>>)) LIMIT 0")


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(resolve_current_version(spark, folder), table.name)
    return spark.read.schema(table.ddl).parquet(path)


def verify_schema(spark: SparkSession, path: str, table: Table) -> None:
    """Validate the Parquet files' schema against the declared schema.

    Reading with an explicit schema alone would silently fill a missing column with nulls.
    """
    require_column_types(spark.read.parquet(path), table.as_delivered(), path)


def require_column_types(df: DataFrame, table: Table, path: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every declared column with its declared type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder already contains data."""
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} already holds data")


def write_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    audit: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Write tables to an empty folder and return DataFrames that read the written files.

    Uses write-audit-publish: no table is published until all are written and ``audit``, which is
    called with the staging path, has passed.
    """
    require_empty_folder(spark, folder)
    with Folder(spark, folder).staging() as staging:
        writers = {name: parquet_writer(df) for name, df in tables.items()}
        map_concurrently(
            spark,
            lambda name: writers[name].parquet(table_path(staging.path, name)),
            tables,
        )
        if audit:
            audit(staging.path)
        for name in staging.names():
            (staging / name).move_to(Folder(spark, folder) / name)
    return {
        name: spark.read.schema(df.schema).parquet(table_path(folder, name))
        for name, df in tables.items()
    }


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    return max(map(int, Folder(spark, f"{folder}/{VERSIONS_DIR}").names()), default=0)
