"""Row numbers and running aggregates over groups of any size.

A plain window function sends a whole group to one task. These operators instead range-partition
the rows evenly, compute within each partition, and combine the results using per-partition
summaries. Range boundaries come from a sample, so the partitions are checkpointed to stop Spark
from resampling them mid-job after an executor is lost.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import union_all
from tillhouse.runtime.scratch import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int

    def numbers(self, after: int) -> range:
        """Return the assigned row numbers, given the ``after`` offset used to number the rows."""
        return range(after + 1, after + self.size + 1)


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers from ``after + 1`` in the given order, with one shuffle.

    The result stays range-partitioned and sorted in that order, ready to be written.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    partition_sizes = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(partition_sizes, initial=after + 1)
    )
    row_number = expr(f"array({offsets})[_slice] + ({name} & {_ROW_INDEX_MASK})")
    return NumberedRows(
        partitioned.withColumn(name, row_number).drop("_slice"),
        sum(row_counts.values()),
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows, or the following rows if ``ahead`` is set.

    The current row is excluded. ``merge`` combines two partial aggregates; either may be null.
    """

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    ahead: bool = False

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        sort_order = [
            desc(column) if self.ahead else asc(column) for column in order_by
        ]
        window = Window.partitionBy(*partition_by).orderBy(*sort_order)
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right), value
    )


def count_before() -> RunningAggregate:
    return sum_before(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value)


def min_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.min, least, value)


def min_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.min, least, value, ahead=True)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group.

    The ``group_by`` columns must be non-null, and ``order_by`` should be unique within a group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_key = ["_slice", *group_by]
    local_aggregates = {
        name: agg.aggregate(agg.value).over(agg.frame(partition_key, order_by))
        for name, agg in aggregates.items()
    }
    merged_aggregates = {
        name: agg.merge(col(name), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        partitioned.withColumns(local_aggregates)
        .join(
            broadcast(_compute_partition_carry(partitioned, group_by, aggregates)),
            partition_key,
            "left",
        )
        .withColumns(merged_aggregates)
        .select(*df.columns, *aggregates)
    )


def _compute_partition_carry(
    partitioned: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute the partial aggregates that each partition of a group carries over from the others.

    Only the first and last group of a partition can cross its boundaries, so the result has at
    most two rows per partition, regardless of the data.
    """
    summaries = partitioned.groupBy("_slice", *group_by).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_columns = [
        agg.aggregate(name)
        .over(agg.frame(group_by, ["_slice"]))
        .alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    partition_count = count("*").over(Window.partitionBy(*group_by)).alias("_slices")
    spanning_groups = summaries.select(
        "_slice", *group_by, *carry_columns, partition_count
    ).where("_slices > 1")
    return spanning_groups.drop("_slices")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    at: str,
    row_key: Sequence[str],
    version_order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the latest version effective at each row's time ``at``, as the struct column ``name``.

    The first column of ``version_order`` is the effective-from time; the rest are tiebreakers.
    Rows and versions are unioned into one sorted timeline rather than joined, so a key may have
    many of both. ``row_key`` spreads rows with the same key and time across tasks.
    """
    value_columns = [
        column for column in versions.columns if column not in (*on, *version_order)
    ]
    version_events = versions.select(
        *on,
        col(version_order[0]).alias(at),
        lit(False).alias("_is_row"),
        struct(*version_order, *value_columns).alias("_version"),
        xxhash64(*version_order).alias("_tie"),
    )
    row_events = df.withColumns({"_is_row": lit(True), "_tie": xxhash64(*row_key)})
    timeline = with_running_aggregates(
        union_all([row_events, version_events]),
        on,
        [at, "_is_row", "_tie"],
        **{name: max_before("_version")},
    )
    return timeline.where("_is_row").select(*df.columns, name)


def describe_groups(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's ``count``, ``sum`` and exact ``median`` without holding it in memory."""
    value_counts = df.groupBy(*group_by, value_column).agg(count("*").alias("_times"))
    ranked = with_running_aggregates(
        value_counts, group_by, [value_column], _below=sum_before("_times")
    )
    group_sizes = ranked.groupBy(*group_by).agg(F.sum("_times").alias("count"))

    def value_at(index: str) -> Column:
        return F.max(when(col("_below") <= expr(index), col(value_column)))

    return (
        lookup_join(ranked, group_sizes, group_by)
        .groupBy(*group_by, "count")
        .agg(
            F.sum(col(value_column) * col("_times")).alias("sum"),
            ((value_at("(count - 1) div 2") + value_at("count div 2")) / 2).alias(
                "median"
            ),
        )
    )
