"""Data-skipping filters that let a small batch avoid scanning most of a large, sorted table.

Parquet stores min/max statistics for every page. A few range predicates covering a batch's values
can be pushed down to the scan, which then reads only the overlapping pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright, unix_micros

from tillhouse.functions.dates import to_micros

MAX_STRETCHES = 50_000
"""Maximum number of value buckets to collect. Pruning is disabled for a batch that has more."""

MAX_RANGES = 200

KEY_BITS = 10
"""Keys are grouped into buckets of 1,024, timestamps into buckets of about 72 minutes."""

TIME_BITS = 32

_FULL_RANGE = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class RangeSet:
    """Sorted, inclusive ranges of integers or of timestamps in microseconds."""

    ranges: tuple[tuple[int, int], ...]
    of_times: bool = False

    @classmethod
    def of_numbers(cls, df: DataFrame, column: str, bits: int = KEY_BITS) -> RangeSet:
        """Build ranges that cover the column's values, using buckets of width ``2 ** bits``."""
        bucket = shiftright(col(column).cast("long"), bits).alias("stretch")
        buckets = (
            df.select(bucket)
            .dropna()
            .distinct()
            .orderBy("stretch")
            .take(MAX_STRETCHES + 1)
        )
        if len(buckets) > MAX_STRETCHES:
            return cls((_FULL_RANGE,))
        return cls(
            _merge_ranges(
                [(index << bits, ((index + 1) << bits) - 1) for (index,) in buckets]
            )
        )

    @classmethod
    def of_instants(cls, df: DataFrame, column: str) -> RangeSet:
        micros_df = df.select(unix_micros(column).alias(column))
        return cls(cls.of_numbers(micros_df, column, TIME_BITS).ranges, of_times=True)

    def widened(self, margin: timedelta) -> RangeSet:
        min_value, max_value = _FULL_RANGE
        micros = to_micros(margin)
        ranges = [
            (max(low - micros, min_value), min(high + micros, max_value))
            for low, high in self.ranges
        ]
        return RangeSet(_merge_ranges(ranges), self.of_times)

    def meets(self, first: int, last: int) -> bool:
        return any(last >= low and first <= high for low, high in self.ranges)

    def touches(self, first: str, last: str | None = None) -> str:
        """Return a SQL predicate: column ``first``, or ``[first, last]``, overlaps any range."""
        to_literal = "timestamp_micros({})".format if self.of_times else "{}L".format
        predicates = (
            f"{last or first} >= {to_literal(low)} AND {first} <= {to_literal(high)}"
            for low, high in self.ranges
        )
        return (
            "true"
            if self.ranges == (_FULL_RANGE,)
            else " OR ".join(predicates) or "false"
        )


def prune_by_key_ranges(
    table: DataFrame, keys_df: DataFrame, column: str, bits: int = KEY_BITS
) -> DataFrame:
    """Filter ``table`` to the ranges of the integer ``column`` that cover ``keys_df``."""
    return table.where(RangeSet.of_numbers(keys_df, column, bits).touches(column))


def _merge_ranges(ranges: list[tuple[int, int]]) -> tuple[tuple[int, int], ...]:
    """Merge sorted ranges into at most ``MAX_RANGES``, preserving only the widest gaps."""
    gaps = {
        index: ranges[index][0] - ranges[index - 1][1]
        for index in range(1, len(ranges))
    }
    widest_gaps = sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1]
    split_points = sorted(index for index in widest_gaps if gaps[index] > 1)
    segments = zip([0, *split_points], [*split_points, len(ranges)])
    return tuple(
        (ranges[start][0], ranges[end - 1][1]) for start, end in segments if end
    )
