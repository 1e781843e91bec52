"""Deterministic random sampling, reproducible across clusters and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, expr, least, lit, pmod

from tillhouse.functions.dice import DeterministicRandom
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.ordered import number_rows, sum_before, with_running_aggregates
from tillhouse.operators.ranges import explode_range
from tillhouse.runtime.scratch import checkpoint

SHORTLIST_FACTOR = 3

TOP_K_ROWS = 100_000
"""Samples up to this size are merged in one task; larger ones are ranked across the cluster."""


def sample_rows(df: DataFrame, size: int, rng: DeterministicRandom) -> DataFrame:
    """Return a uniform sample of exactly ``size`` distinct rows, or all of them if there are fewer.

    The rows with the lowest random scores are selected. An estimated score threshold filters out
    nearly all other rows before the shuffle; if too few pass, all rows are ranked instead.
    """
    scored = df.withColumn("_throw", rng.uniform("sample"))
    population_size = max(scored.agg(approx_count_distinct("_throw")).first()[0], 1)
    threshold = SHORTLIST_FACTOR * size / population_size
    candidates = checkpoint(scored.where(col("_throw") < threshold).distinct())
    if candidates.count() < size:
        candidates = scored.distinct()

    order_by = ["_throw", *rng.key]
    if size <= TOP_K_ROWS:
        return candidates.orderBy(*order_by).limit(size).select(*df.columns)
    ranked = number_rows(candidates, order_by, "_place").rows
    return ranked.where(col("_place") <= size).select(*df.columns)


class WeightedSampler:
    """Sample items with replacement within groups, with probability proportional to ``weight``.

    Each item covers an interval of its group's cumulative weight. That range is split into buckets
    as wide as the mean weight, so a draw is an equi-join that matches about two items, regardless
    of group size. ``item_key`` must be unique within a group, and weights positive integers.
    """

    def __init__(
        self,
        items: DataFrame,
        group_by: Sequence[str],
        item_key: Sequence[str],
        weight: Column | int = 1,
    ) -> None:
        self._group_by = list(group_by)
        weighted = items.withColumn("_weight", lit(weight).cast("long"))
        intervals = with_running_aggregates(
            weighted, group_by, item_key, _from=sum_before("_weight")
        )
        group_stats = intervals.groupBy(*group_by).agg(
            expr("count(*) AS _items"),
            expr("sum(_weight) AS _tickets"),
            expr("sum(_weight) div count(*) AS _width"),
        )
        self._groups = broadcast_if_small(checkpoint(group_stats))
        bucket_count = expr("(_from + _weight - 1) div _width - _from div _width + 1")
        exploded = explode_range(
            lookup_join(intervals, self._groups, group_by), bucket_count, "_n"
        )
        self._buckets = exploded.selectExpr(
            *items.columns, "_from", "_weight", "_from div _width + _n - 1 AS _bucket"
        )

    def draw(self, df: DataFrame, bits: Column) -> DataFrame:
        """Add the columns of one item sampled from each row's group, or nulls if it is empty."""
        return self._pick(lookup_join(df, self._groups, self._group_by, "left"), bits)

    def draw_several(
        self, df: DataFrame, count: Column, name: str, bits: Column
    ) -> DataFrame:
        """Sample ``count`` items per row, capped at the number of items in the row's group.

        The draws are numbered from 1 in column ``name``, on which ``bits`` must depend.
        """
        joined = lookup_join(df, self._groups, self._group_by)
        return self._pick(explode_range(joined, least(count, "_items"), name), bits)

    def _pick(self, df: DataFrame, bits: Column) -> DataFrame:
        draws = df.withColumn("_ticket", pmod(bits, "_tickets"))
        draws = draws.selectExpr("*", "_ticket div _width AS _bucket")
        return (
            lookup_join(draws, self._buckets, [*self._group_by, "_bucket"], "left")
            .where("_ticket IS NULL OR _ticket - _from BETWEEN 0 AND _weight - 1")
            .drop(
                "_items", "_tickets", "_width", "_ticket", "_bucket", "_from", "_weight"
            )
        )
