"""Helpers for inspecting results and comparing them with reference SQL run in DuckDB."""

import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.deliveries import arrow_table
from tillhouse.queries.sql import prepend_shared_ctes


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(ddl, rows))


def sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    records = (table.selectExpr(*columns) if columns else table).toArrow().to_pylist()
    rows = (tuple(map(_to_utc, row.values())) for row in records)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_parquet_bytes(directory: str | Path) -> dict[Path, bytes]:
    """Read every Parquet file under a directory, to detect whether a job modified any."""
    return {
        path: path.read_bytes()
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def get_executed_plan(table: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(directory).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(directory: str, sql: str) -> pa.Table:
    with connect_duckdb(directory) as connection:
        return pa.table(connection.sql(sql))


def select(directory: str, sql: str) -> pd.DataFrame:
    """Run a SELECT that may reference the shared CTEs."""
    return run_sql(directory, prepend_shared_ctes(sql)).to_pandas()


def assert_matches(
    result: DataFrame | pa.Table, expected: pa.Table, surrogate_keys: Sequence[str] = ()
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    ``surrogate_keys`` columns are only checked for unique, positive values.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    for key in surrogate_keys:
        values = actual[key].to_pylist()
        assert len(set(values)) == len(values) and all(value > 0 for value in values)
    actual = actual.drop_columns(list(surrogate_keys))
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"

    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            diff_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            diff_rows = [
                table.slice(diff_index, 1).to_pylist()[0]
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: got {diff_rows[0]}, expected {diff_rows[1]}"
            )


def _to_utc(value: object) -> object:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring the display time zone of timestamps."""
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]
