"""Compare the ordered operators with plain Python, using groups that span several partitions."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import sorted_rows, create_df
from tests.deliveries import at
from tillhouse.operators import ordered
from tillhouse.operators.ranges import CHUNK_SIZE, explode_range
from tillhouse.operators.sessions import aggregate_to_spans, with_session_start


@pytest.fixture
def skewed():
    """Return ``(group, position, value)`` rows skewed toward one group, with some null values."""
    rng = random.Random(1)
    values = [None, *range(-5, 40)]
    return [
        (rng.choice([5, 5, 5, rng.randrange(12)]), n, rng.choice(values))
        for n in range(400)
    ]


def test_row_numbers_follow_sort_order_and_start_after_offset(spread_spark, skewed):
    df = create_df(spread_spark, "g int, n int, v int", skewed).repartition(5)
    numbered, row_count = ordered.number_rows(df, ["g", "n"], "key", after=2**40)
    assert row_count == len(skewed)
    assert numbered.select(spark_partition_id()).distinct().count() > 1
    expected = sorted(row[:2] for row in skewed)
    assert sorted_rows(numbered, "key", "g", "n") == [
        (key, *row) for key, row in enumerate(expected, start=2**40 + 1)
    ]


def test_row_numbers_are_stable_after_shuffle_file_loss(spread_spark):
    # Recomputing this DataFrame would produce different values and so a different sort order.
    random_df = spread_spark.range(300).selectExpr(
        "id", "reflect('java.lang.Math', 'random') r"
    )
    numbered = ordered.number_rows(random_df, ["r"], "key").rows
    before = sorted_rows(numbered)
    spark_env = spread_spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted_rows(numbered) == before
    assert sorted(row[-1] for row in before) == list(range(1, 301))


def test_number_rows_handles_empty_input(spread_spark):
    numbered, row_count = ordered.number_rows(
        spread_spark.range(5).where("id < 0"), ["id"], "key"
    )
    assert (row_count, numbered.collect(), numbered.columns) == (0, [], ["id", "key"])


def test_running_aggregates_span_partitions(spread_spark, skewed):
    result = ordered.with_running_aggregates(
        create_df(spread_spark, "g int, n int, v int", skewed),
        ["g"],
        ["n"],
        count=ordered.count_before(),
        total=ordered.sum_before("v"),
        highest=ordered.max_before("v"),
        lowest=ordered.min_before("v"),
        following=ordered.min_after("n"),
    )
    expected = []
    for group, position, value in skewed:
        preceding = [v for g, n, v in skewed if g == group and n < position]
        non_null = [v for v in preceding if v is not None]
        following = min(
            (n for g, n, _ in skewed if g == group and n > position), default=None
        )
        extremes = max(non_null, default=None), min(non_null, default=None)
        expected.append(
            (
                group,
                position,
                value,
                len(preceding),
                sum(non_null),
                *extremes,
                following,
            )
        )
    assert sorted_rows(result) == sorted(expected)


def test_as_of_join_matches_latest_version_at_or_before_each_row(spread_spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 2, 3]), rng.choice([4, 4, rng.randrange(9)]), n)
        for n in range(200)
    ]
    versions = [
        (rng.choice([1, 2, 9]), rng.randrange(2, 8), n, f"v{n}") for n in range(30)
    ]
    result = ordered.as_of_join(
        create_df(spread_spark, "k int, t int, id int", rows),
        create_df(
            spread_spark, "k int, since int, serial int, name string", versions * 2
        ),
        on=["k"],
        at="t",
        row_key=["id"],
        version_order=["since", "serial"],
        name="version",
    )
    assert sorted_rows(result, "id", "version.name") == [
        (n, max((v for v in versions if v[0] == k and v[1] <= t), default=[None])[-1])
        for k, t, n in rows
    ]


def test_medians_are_exact(spread_spark, skewed):
    non_null = [(group, value) for group, _, value in skewed if value is not None]
    result = ordered.describe_groups(
        create_df(spread_spark, "g int, v int", non_null), ["g"], "v"
    )
    groups = {group: [v for g, v in non_null if g == group] for group, _ in non_null}
    assert sorted_rows(result) == sorted(
        (group, len(values), sum(values), statistics.median(values))
        for group, values in groups.items()
    )


@pytest.mark.parametrize("spread", [False, True])
def test_explode_range_generates_rows_across_chunks(spread_spark, spread):
    counts = create_df(
        spread_spark,
        "n int",
        [(None,), (0,), (1,), (CHUNK_SIZE,), (2 * CHUNK_SIZE + 1,)],
    )
    result = explode_range(counts, "n", "i", spread)
    assert sorted_rows(result) == [
        (n, i + 1) for n in (1, CHUNK_SIZE, 2 * CHUNK_SIZE + 1) for i in range(n)
    ]


def test_inactivity_equal_to_gap_does_not_split_session(spark):
    gap = timedelta(minutes=30)
    times = [
        at(f"2024-01-01 {time}")
        for time in ("09:59", "10:29", "10:30", "11:00:00.000001")
    ]
    events = create_df(spark, "k int, t timestamp", [(1, time) for time in times])
    spans = with_session_start(aggregate_to_spans(events, ["k"], "t", gap), ["k"], gap)
    sessions = spans.groupBy("session_start").sum("events")
    assert sorted_rows(sessions) == [(times[0], 3), (times[3], 1)]
