"""Compact binary encoding of uids, to reduce shuffle size.

A UUID string takes 36 bytes and compresses poorly, so uid columns dominate shuffle data. The
encoding is lossless: it preserves equality, has no collisions and round-trips any string. Sort
order is preserved among UUIDs and among other strings, but non-UUID strings sort before UUIDs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_UUID_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))

# Non-UUID strings are padded beyond the size of a UUID, so length distinguishes the two encodings.
_PADDING = _UUID_BYTES + 1


def pack_uids(df: DataFrame) -> DataFrame:
    """Encode every ``*_uid`` string column as binary. A lowercase UUID takes 16 bytes."""
    return _convert_uid_columns(df, "string", _pack_uid)


def unpack_uids(df: DataFrame) -> DataFrame:
    """Decode every packed uid column back to its original string."""
    return _convert_uid_columns(df, "binary", _unpack_uid)


def _convert_uid_columns(
    df: DataFrame, source_type: str, convert: Callable[[str], Column]
) -> DataFrame:
    uid_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == source_type and name.endswith("_uid")
    ]
    return (
        df.withColumns({name: convert(name) for name in uid_cols}) if uid_cols else df
    )


def _pack_uid(uid: str) -> Column:
    padded_sql = f"concat(X'{'00' * _PADDING}', binary({uid}))"
    return expr(
        f"if({uid} RLIKE r'{_UUID_PATTERN}', unhex(replace({uid}, '-', '')), {padded_sql})"
    )


def _unpack_uid(uid: str) -> Column:
    parts_sql = ", ".join(
        f"hex(substring({uid}, {start}, {size}))" for start, size in _UUID_PARTS
    )
    unpadded_sql = f"string(substring({uid}, {_PADDING + 1}))"
    return expr(
        f"if(length({uid}) = {_UUID_BYTES}, lower(concat_ws('-', {parts_sql})), {unpadded_sql})"
    )
