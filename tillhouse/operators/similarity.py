"""Exact matching of strings within edit distance 1, using blocking instead of pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import min_before, sum_before, with_running_aggregates

# The blocking key is (place, stem): a position and the string with that character deleted. Strings
# one substitution apart share a block at that position. At position 0, a full string ('short') is
# matched with strings one character longer ('long'). Deleting any character in a run of identical
# characters yields the same stem, so only the last one in the run emits a 'long' entry.
_BLOCK_ROLES_SQL = """CASE
    WHEN i = 0 THEN array('short')
    WHEN substr(_text, i, 1) = substr(_text, i + 1, 1) THEN array('replace')
    ELSE array('replace', 'long')
END"""


def find_earlier_near_matches(
    df: DataFrame, scope_cols: Sequence[str], key_col: str, text_col: str
) -> DataFrame:
    """Summarize each row's matches within edit distance 1 that have a lower key in the same scope.

    Rows without such a match are omitted. ``earlier_count`` is the number of matches,
    ``earlier_id`` their lowest key and ``distance`` (0 or 1) the edit distance to that match.
    ``key_col`` must be unique per scope, and ``text_col`` must not contain empty strings.

    Two distinct strings one edit apart match in exactly one block, and blocks produce no false
    positives. Summing running counts per block is therefore exact, even with millions of duplicates.
    """
    df = df.selectExpr(*scope_cols, key_col, f"{text_col} AS _text")
    block_rows = lookup_join(
        df, _find_shared_blocks(df, scope_cols), [*scope_cols, "_text"]
    )

    is_long = col("role") == "long"
    running_stats = with_running_aggregates(
        block_rows.drop("_text"),
        [*scope_cols, "place", "stem"],
        [key_col],
        long_count=sum_before(is_long.cast("int")),
        long_first=min_before(when(is_long, col(key_col))),
        rest_count=sum_before((~is_long).cast("int")),
        rest_first=min_before(when(~is_long, col(key_col))),
    )
    # Identical strings also match in every substitution block, but must be counted only once.
    summary = running_stats.groupBy(*scope_cols, key_col).agg(
        expr("min(if(role = 'short', long_first, rest_first)) AS earlier_id"),
        expr("sum(if(role = 'short', long_count, rest_count)) AS meetings"),
        expr("min(if(role = 'equal', rest_first, NULL)) AS first_equal"),
        expr(
            "sum(if(role = 'equal', rest_count, 0)) * count_if(role = 'replace') AS repeats"
        ),
    )
    return summary.where("earlier_id IS NOT NULL").selectExpr(
        *scope_cols,
        key_col,
        "earlier_id",
        "if(earlier_id <=> first_equal, 0, 1) AS distance",
        "meetings - repeats AS earlier_count",
    )


def _find_shared_blocks(df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Return each distinct string's blocks, excluding singleton blocks. Most strings have none."""
    text_counts = df.groupBy(*scope_cols, "_text").count()
    entries = (
        text_counts.selectExpr(
            *scope_cols, "_text", "explode(sequence(0, length(_text))) AS i"
        )
        .selectExpr("*", f"explode({_BLOCK_ROLES_SQL}) AS role")
        .selectExpr(
            *scope_cols,
            "_text",
            "if(role = 'replace', i, 0) AS place",
            "if(i = 0, _text, overlay(_text, '', i, 1)) AS stem",
            "role",
        )
    )
    block_key = [*scope_cols, "place", "stem"]
    shared_blocks = entries.groupBy(*block_key).count().where("count > 1")
    duplicate_entries = text_counts.where("count > 1").selectExpr(
        *scope_cols, "_text", "-1 AS place", "_text AS stem", "'equal' AS role"
    )
    return lookup_join(entries, shared_blocks, block_key, "left_semi").unionByName(
        duplicate_entries
    )
