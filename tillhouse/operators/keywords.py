"""Keyword matching on text columns."""

from pyspark.sql import DataFrame

from tillhouse.operators.joins import broadcast_if_small, lookup_join

ANCHOR_LENGTH = 3


def match_keywords(df: DataFrame, text_column: str, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``keyword`` is a case-insensitive substring of its text.

    Testing every rule against every row would need a cross join. Instead, rules are indexed by
    keyword prefix and joined to the n-grams of each text, and only those candidates get the full
    substring test. This scales to any number of rules.
    """
    prefix = (
        f"left(_keyword, if(length(_keyword) < {ANCHOR_LENGTH}, 1, {ANCHOR_LENGTH}))"
    )
    indexed_rules = rules.selectExpr(
        "*", "lower(keyword) AS _keyword", f"{prefix} AS _anchor"
    )
    ngrams = f"""flatten(transform(
        sequence(1, length(_text) + 1),
        i -> array(substr(_text, i, 1), substr(_text, i, {ANCHOR_LENGTH}))
    ))"""
    ngrams_df = df.selectExpr("*", f"lower({text_column}) AS _text").selectExpr(
        "*", f"explode(array_distinct({ngrams})) AS _anchor"
    )
    candidates = lookup_join(ngrams_df, broadcast_if_small(indexed_rules), ["_anchor"])
    return candidates.where("contains(_text, _keyword)").select(
        *df.columns, *rules.columns
    )
