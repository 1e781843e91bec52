"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    octet_length,
    struct,
    xxhash64,
)

from tillhouse.runtime.scratch import checkpoint

BROADCAST_ROWS = 100_000
BROADCAST_TEXT_BYTES = 32 << 20
"""Maximum row count and total string size for an explicit broadcast."""

FILTER_WORDS = 1 << 21
"""Maximum 64-bit words in a Bloom filter; about 1% false positives at ten million keys."""


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle and no later step relies on the join's partitioning. That rules out the most
    common case: a table that was just aggregated by the join key. Adding a flag derived from the
    key to the join key gives the join its own partitioning, so it can always be split. The flag is
    nearly constant, so its shuffle cost is negligible. A small table is still broadcast.

    Deduplicate ``df`` first. Skew is measured in compressed bytes, and identical rows compress to
    almost nothing.
    """
    _require_same_key_types(df, table, on)
    routing_flag = (xxhash64(*on) == 0).alias("_route")
    # The last key column is the most selective, so sorting by it first is fastest.
    key = [*reversed(on), "_route"]
    joined = df.select(routing_flag, "*").join(
        table.select(routing_flag, "*"), key, how
    )
    return joined.selectExpr(*on, f"* EXCEPT ({', '.join(key)})")


def lookup_join_by_id(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on a key ending in an integer id, without shuffling ``df`` if possible.

    Ids are mostly sequential, so a table of integers and booleans packs into pages of 64 ids at a
    few bytes per id. The pages are broadcast if their count is within the limit. Falls back to
    ``lookup_join`` if the table has other column types, too many pages or duplicate keys.
    """
    _require_same_key_types(df, table, on)
    value_types = {name: dtype for name, dtype in table.dtypes if name not in on}
    if not set(value_types.values()) <= {"boolean", "int", "bigint"}:
        return lookup_join(df, table, on, "left")
    *scope, id_column = on
    page = expr(f"shiftright({id_column}, 6) AS _page")
    offset = f"tinyint({id_column} & 63)"
    entries = collect_list(struct(expr(f"{offset} AS _places"), *value_types)).alias(
        "_entries"
    )
    packed = table.dropna(subset=list(on)).groupBy(*scope, page).agg(entries)
    array_columns = (f"_entries.{name}" for name in ("_places", *value_types))
    pages = checkpoint(packed.select(*scope, "_page", *array_columns))
    has_duplicates = "size(array_distinct(_places)) < size(_places)"
    page_count, duplicate_count = pages.selectExpr(
        "count(*)", f"count_if({has_duplicates})"
    ).first()
    if duplicate_count or page_count > BROADCAST_ROWS:
        return lookup_join(df, table, on, "left")
    position = f"int(array_position(_places, {offset})) - 1"
    value_exprs = (f"get({name}, {position}) AS {name}" for name in value_types)
    joined = df.select(page, "*").join(broadcast(pages), [*scope, "_page"], "left")
    return joined.selectExpr(
        *on, *(name for name in df.columns if name not in on), *value_exprs
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the size limits; otherwise return it unchanged.

    Row counting stops at the limit.
    """
    if not table.select().offset(BROADCAST_ROWS).isEmpty():
        return table
    size_exprs = [
        F.sum(octet_length(name)) for name, dtype in table.dtypes if dtype == "string"
    ]
    text_bytes = (
        sum(size or 0 for size in table.agg(*size_exprs).first()) if size_exprs else 0
    )
    return broadcast(table) if text_bytes <= BROADCAST_TEXT_BYTES else table


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows of a large ``table`` that have no match in ``keys_df``, at scan time.

    Anti and left joins cannot broadcast their left side, so even a small batch would shuffle the
    entire table it is checked against. The batch's keys are therefore added to a Bloom filter,
    capped at ``FILTER_WORDS``. It has no false negatives, but false positives rise as it fills up.
    """
    return (
        _probe_bloom_filter(table, keys_df, on, "inner")
        .where("_may_match")
        .drop("_may_match")
    )


def flag_possible_duplicates(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Add a boolean column that is true for all duplicate keys, with a few false positives.

    Only 64-bit hashes are shuffled, so deduplication and conflict resolution can be limited to the
    flagged rows. Duplicate hashes are added to a Bloom filter as in ``prefilter_by_keys``.
    """
    hashed = df.withColumn("_print", xxhash64(*key))
    duplicate_hashes = hashed.groupBy("_print").count().where("count > 1")
    return flag_possible_matches(hashed, duplicate_hashes, ["_print"], name).drop(
        "_print"
    )


def flag_possible_matches(
    df: DataFrame, table: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column that is true for all keys in ``table``, with a few false positives.

    Only the flagged rows then need a join. Uses a Bloom filter as in ``prefilter_by_keys``.
    """
    flagged = _probe_bloom_filter(df, table, on, "left")
    return flagged.selectExpr(*df.columns, f"_may_match IS TRUE AS {name}")


def _probe_bloom_filter(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    _require_same_key_types(keys_df, table, on)
    key_hash = f"xxhash64({', '.join(on)})"
    word = expr(f"{key_hash} & {FILTER_WORDS - 1} AS _word")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {n}) & 63))" for n in (40, 48, 56)
    )
    bloom_filter = keys_df.groupBy(word).agg(expr(f"bit_or({bit_mask}) AS _set"))
    probed = table.select("*", word).join(broadcast(bloom_filter), "_word", how)
    return probed.selectExpr("*", f"(({bit_mask}) & ~_set) = 0 AS _may_match").drop(
        "_word", "_set"
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    """Raise ``TypeError`` if join key types differ, since equal values would hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for column in on:
        if left_types[column] != right_types[column]:
            raise TypeError(
                f"{column} is both {left_types[column]} and {right_types[column]}"
            )
