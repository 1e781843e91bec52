"""Weekly time series per branch. Window partitions stay small because they hold one row per week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    date_from_unix_date,
    explode,
    expr,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
    zeroifnull,
)

from tillhouse.functions.dates import to_utc_date, week_key, week_start
from tillhouse.functions.money import cast_revenue, sum_revenue
from tillhouse.runtime.scratch import checkpoint

MOVING_WINDOW_WEEKS = 5
HISTORY_WEEKS = 12
OUTLIER_DEVIATIONS = 5


def weekly_trend(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Return gap-filled weekly revenue per registered branch, with prior-period and running totals."""
    weekly = checkpoint(
        facts.groupBy("branch_key", _sale_week_start()).agg(
            sum_revenue().alias("revenue")
        )
    )
    first_week, last_week = weekly.agg(F.min("monday"), F.max("monday")).first()
    week_spine = registry.select(
        "branch_key", _explode_week_starts(lit(first_week), lit(last_week))
    )
    series = week_spine.join(weekly, ["branch_key", "monday"], "left").select(
        "branch_key",
        week_key("monday").alias("week_key"),
        cast_revenue("revenue").alias("revenue"),
    )
    branch_window = Window.partitionBy("branch_key").orderBy("week_key")
    ytd_window = Window.partitionBy("branch_key", expr("week_key div 100")).orderBy(
        "week_key"
    )
    moving_window = branch_window.rowsBetween(1 - MOVING_WINDOW_WEEKS, 0)
    return series.withColumns(
        {
            "previous_revenue": lag("revenue").over(branch_window),
            "five_week_revenue": cast_revenue(F.sum("revenue").over(moving_window)),
            "year_to_date_revenue": cast_revenue(F.sum("revenue").over(ytd_window)),
            "last_year_revenue": F.max("revenue").over(
                branch_window.rangeBetween(-100, -100)
            ),
        }
    )


def weekly_outliers(facts: DataFrame) -> DataFrame:
    """Flag weeks whose sale count is an outlier relative to the trailing median.

    Distance is measured in median absolute deviations (MAD), so one outlier does not mask the next.
    Weeks without sales are filled with 0 to expose closures and missing data.
    """
    counts = facts.groupBy("branch_key", _sale_week_start()).agg(
        count_distinct("sale_uid").alias("sales")
    )
    counts = checkpoint(counts)
    week_ranges = counts.groupBy("branch_key").agg(
        F.min("monday").alias("a"), F.max("monday").alias("b")
    )
    week_spine = week_ranges.select(
        "branch_key", _explode_week_starts(col("a"), col("b"))
    )
    trailing_window = (
        Window.partitionBy("branch_key")
        .orderBy("week_key")
        .rowsBetween(-HISTORY_WEEKS, -1)
    )
    return (
        week_spine.join(counts, ["branch_key", "monday"], "left")
        .select(
            "branch_key",
            week_key("monday").alias("week_key"),
            zeroifnull("sales").alias("sales_count"),
        )
        .withColumn("history", collect_list("sales_count").over(trailing_window))
        .where(size("history") == HISTORY_WEEKS)
        .withColumn("usual_count", _median(col("history")))
        .withColumn(
            "deviation", _median(expr("transform(history, n -> abs(n - usual_count))"))
        )
        .withColumn(
            "is_outlier",
            expr("abs(sales_count - usual_count) / greatest(deviation, 1)")
            > OUTLIER_DEVIATIONS,
        )
        .drop("history")
    )


def _sale_week_start() -> Column:
    return week_start(to_utc_date("sale_date")).alias("monday")


def _explode_week_starts(first_week: Column, last_week: Column) -> Column:
    """Generate one row per Monday from ``first_week`` to ``last_week``, inclusive."""
    epoch_days = sequence(
        unix_date(first_week.cast("date")), unix_date(last_week.cast("date")), lit(7)
    )
    return explode(transform(epoch_days, date_from_unix_date)).alias("monday")


def _median(history: Column) -> Column:
    sorted_values = sort_array(history)
    return (
        sorted_values[(HISTORY_WEEKS - 1) // 2] + sorted_values[HISTORY_WEEKS // 2]
    ) / 2
