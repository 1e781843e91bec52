"""Unions, deduplication and insert-if-absent."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from tillhouse.operators.joins import (
    flag_possible_matches,
    lookup_join,
    prefilter_by_keys,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # A balanced union tree keeps query planning fast when there is one DataFrame per branch.
    left = dfs[: len(dfs) // 2]
    right = dfs[len(dfs) // 2 :]
    return union_all(left).unionByName(union_all(right), allowMissingColumns=True)


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in column ``name``.

    Spark plans a filter on a small row number as a limit that every map task applies before the
    shuffle. A hot key therefore shuffles ``n`` rows per task instead of all its rows to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(name, row_number).where(col(name) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Safe for hot keys; see ``top_n_per_key``."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def filter_new_rows(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, which makes a load idempotent."""
    return lookup_join(
        df, prefilter_by_keys(existing.select(*key), df, key), key, "left_anti"
    )


def bitmap_position(column: str) -> tuple[str, str]:
    """Return SQL for an integer's word index and bit mask in a bitmap of 64-bit words."""
    return f"shiftright(bigint({column}), 6)", f"shiftleft(1L, int({column} & 63))"


def find_missing_ids(
    expected: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``expected`` that are missing from ``existing``.

    The last key column must be an integer id. Ids are packed into 64-bit bitmap words before the
    only shuffle. They are mostly sequential, so this shuffles far less data than an anti join.
    """
    *scope, id_column = key
    word, bit = bitmap_position(id_column)
    return (
        expected.selectExpr(
            *scope, f"{word} AS word", f"{bit} AS wanted", "0L AS present"
        )
        .union(existing.selectExpr(*scope, word, "0L", bit))
        .groupBy(*scope, "word")
        .agg(expr("bit_or(wanted) & ~bit_or(present) AS missing"))
        .where("missing != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .where("getbit(missing, place) = 1")
        .selectExpr(*scope, f"shiftleft(word, 6) + place AS {id_column}")
    )


def drop_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows, shuffling only those whose key may be duplicated.

    The last key column must be an integer id. Ids are counted per 64-bit bitmap word. If the ids
    that occur an even number of times account for all of a word's extra rows, only they are
    duplicated. Otherwise every id in the word is a candidate.
    """
    *scope, id_column = key
    word, bit = bitmap_position(id_column)
    id_type = dict(df.dtypes)[id_column]
    candidate_keys = (
        df.groupBy(*scope, expr(f"{word} AS word"))
        .agg(
            expr(f"bit_or({bit}) AS present"),
            expr(f"bit_or({bit}) & ~bit_xor({bit}) AS even"),
            expr(f"count(*) - bit_count(bit_or({bit})) AS surplus"),
        )
        .where("surplus > 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .where("getbit(if(surplus = bit_count(even), even, present), place) = 1")
        .selectExpr(*scope, f"{id_type}(shiftleft(word, 6) + place) AS {id_column}")
    )
    flagged = flag_possible_matches(df, candidate_keys, key, "_may_repeat")
    needs_dedup = col("_may_repeat") | isnull(id_column)
    return (
        flagged.where(~needs_dedup)
        .union(flagged.where(needs_dedup).distinct())
        .drop("_may_repeat")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct rows that match ``keys_df``.

    The keys should be distinct and are expected to match only a small fraction of ``df``.
    """
    # The join below implies this filter. Applying it to both uses of the keys allows shuffle reuse.
    keys_df = keys_df.where(
        " AND ".join(f"{column} IS NOT NULL" for column in keys_df.columns)
    )
    candidates = prefilter_by_keys(df, keys_df, keys_df.columns).distinct()
    return lookup_join(candidates, keys_df, keys_df.columns, "left_semi")


def filter_insertable_rows(
    df: DataFrame,
    existing: DataFrame,
    unique_keys: Sequence[Sequence[str]],
    order_by: Sequence[Column | str],
    few: bool = False,
) -> DataFrame:
    """Return the rows that have no unique key conflict with an existing or earlier incoming row.

    Keys are applied in order. A row dropped on one key is not restored if the row it conflicted
    with is dropped on a later key, so replaying a loaded batch returns no rows.

    Set ``few`` when ``df`` is small relative to ``existing``, to prefilter ``existing`` before the
    shuffle.
    """
    incoming = df
    for key in unique_keys:
        possible_conflicts = (
            prefilter_by_keys(existing, incoming, key) if few else existing
        )
        # Keys are unique on both sides here, so a plain join can reuse the preceding shuffle.
        df = first_per_key(df, key, order_by).join(
            possible_conflicts, list(key), "left_anti"
        )
    return df
