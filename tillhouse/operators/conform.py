"""Conform DataFrames to a table's declared schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions.dates import instant
from tillhouse.model.table import RUN_TIME, Field, Table

# A numeric string: an optional sign, digits and an optional fraction, possibly padded with spaces.
# Spark's own cast is more permissive and would accept "1e3" or ".5".
NUMBER_PATTERN = r"\A *[+-]?[0-9]+([.][0-9]+)? *\z"


def is_numeric(field: Field) -> bool:
    return field.type in ("int", "bigint") or field.type.startswith("decimal")


def is_numeric_string(column: str) -> str:
    """Return a SQL predicate that tests whether ``column`` holds a plain decimal number."""
    return f"{column} RLIKE r'{NUMBER_PATTERN}'"


def coerce_sql(field: Field, source_type: str) -> str:
    """Return SQL that casts the column to its declared type, or to null if invalid or out of range.

    Extra decimal places are rounded half away from zero.
    """
    if source_type == field.type:
        return field.name
    cast = f"try_cast({field.name} AS {field.type})"
    if source_type == "string" and is_numeric(field):
        return f"if({is_numeric_string(field.name)}, {cast}, NULL)"
    return cast


def conform_to_schema(
    df: DataFrame, table: Table, now: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the table's columns cast to their declared types, followed by those in ``keep``.

    Columns missing from ``df`` get their default, with ``now`` as the run time; existing nulls
    stay null. Computed columns are recomputed. Values that cannot be cast become null instead of
    raising an error, and are left for the integrity checks to report.
    """
    source_types = dict(df.dtypes)
    typed_columns, computed_exprs = {}, {}
    for field in table.fields:
        if field.computed:
            computed_exprs[field.name] = (
                f"try_cast({field.computed} AS {field.type}) AS {field.name}"
            )
        elif field.name not in source_types:
            typed_columns[field.name] = _default_value(field, now).cast(field.type)
        elif source_types[field.name] != field.type:
            typed_columns[field.name] = expr(
                coerce_sql(field, source_types[field.name])
            )
    columns = [computed_exprs.get(name, name) for name in table.columns]
    return df.withColumns(typed_columns).selectExpr(*columns, *keep)


def _default_value(field: Field, now: datetime | None) -> Column:
    if field.default is not RUN_TIME:
        return lit(field.default)
    if now is None:
        raise ValueError(f"{field.name} defaults to the run time, but none was given")
    return instant(now)
