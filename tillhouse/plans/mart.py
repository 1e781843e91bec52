"""The weekly sales mart: sales aggregated by ISO week, branch and product.

Reports query the mart instead of the fact table. It is partitioned by week, and a refresh
overwrites whole weeks for all branches from the facts, so it is idempotent and safe to retry after
a crash. Table constraints are validated before any rows are published.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    lit,
    when,
)

from tillhouse.functions.dates import (
    instant,
    to_utc_date,
    week_attributes,
    week_key,
    week_start,
)
from tillhouse.functions.money import sum_revenue
from tillhouse.model.period import Period
from tillhouse.model.star import DIM_WEEK, FACT_SALES, FACT_WEEKLY_SALES, WEEKLY_GRAIN
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.integrity import require_sound
from tillhouse.operators.joins import (
    flag_possible_duplicates,
    lookup_join,
    prefilter_by_keys,
)
from tillhouse.operators.ordered import number_rows
from tillhouse.plans.warehouse import Warehouse, filter_facts_by_periods
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.sources.stored import AppendOnlyTable, MonotonicCounter, PartitionedTable

SMALL_REFRESH_ROWS = 1_000_000
"""Up to this row count, per-file overhead dominates the write, so rows are repartitioned by week."""


class Mart:
    """The week dimension and the weekly sales table, stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.weeks = AppendOnlyTable(spark, root, DIM_WEEK)
        self.sales = PartitionedTable(
            spark, f"{root}/{FACT_WEEKLY_SALES.name}", FACT_WEEKLY_SALES, "week_key"
        )
        self._highest_key = MonotonicCounter(spark, f"{root}/_highest_key")
        self._caught_up_to = MonotonicCounter(spark, f"{root}/_caught_up_to")

    def extend_calendar(self, period: Period, now: datetime) -> int:
        """Insert the period's missing weeks into the week dimension and return their count."""
        missing_weeks = build_iso_weeks(self.spark, period).join(
            self.weeks.read(), "week_key", "left_anti"
        )
        audit = partial(require_sound, table=DIM_WEEK)
        return self.weeks.append(
            conform_to_schema(missing_weeks, DIM_WEEK, now), audit=audit
        )

    def refresh(
        self, facts: DataFrame, now: datetime, period: Period | None = None
    ) -> int:
        """Rebuild the weeks that overlap the period, or by default every week that has facts."""
        return self.rebuild_weeks(
            facts, period.mondays() if period else collect_week_starts(facts), now
        )

    def catch_up(self, warehouse: Warehouse, now: datetime) -> int:
        """Refresh only the weeks with facts loaded since the last call, however late they arrived."""
        last_run = warehouse.tables[FACT_SALES].last_run()
        facts = warehouse.facts()
        new_facts = facts.where(col("load_run") > self._caught_up_to.value())
        rows_written = self.rebuild_weeks(
            facts, collect_week_starts(new_facts), now, new_facts
        )
        self._caught_up_to.advance_to(last_run)
        return rows_written

    def rebuild_weeks(
        self,
        facts: DataFrame,
        week_starts: Sequence[date],
        now: datetime,
        new_facts: DataFrame | None = None,
    ) -> int:
        """Overwrite the weeks starting on ``week_starts`` (Mondays) and return the written row count.

        If the weeks already exist and their only change is ``new_facts``, only the affected rows
        are re-aggregated. Existing rows keep their surrogate keys. Keys for new rows are reserved
        before the write, so no key is ever assigned twice.
        """
        if not week_starts:
            return 0
        week_keys = [_to_week_key(monday) for monday in week_starts]
        existing = self.sales.read(week_keys)
        facts = with_week_key(filter_by_weeks(facts, week_starts))
        unchanged = existing.limit(0)
        if new_facts is not None and self.sales.has(week_keys):
            affected_keys = with_week_key(new_facts).select(*WEEKLY_GRAIN).distinct()
            facts = prefilter_by_keys(facts, affected_keys, WEEKLY_GRAIN)
            facts = lookup_join(facts, affected_keys, WEEKLY_GRAIN, "left_semi")
            unchanged = existing.join(affected_keys, list(WEEKLY_GRAIN), "left_anti")
        totals = (
            aggregate_weekly_sales(facts)
            .withColumn("last_update", instant(now))
            .join(
                existing.select(*WEEKLY_GRAIN, "weekly_sale_key"),
                list(WEEKLY_GRAIN),
                "left",
            )
            .unionByName(unchanged)
        )
        max_key = self._highest_key.value()
        (df, row_count), _ = run_concurrently(
            self.spark,
            lambda: number_rows(totals, WEEKLY_GRAIN, "_new_key", max_key),
            lambda: self.extend_calendar(
                Period(min(week_starts), max(week_starts)), now
            ),
        )
        self._highest_key.reserve(row_count, after=max_key)

        df = df.withColumn("weekly_sale_key", coalesce("weekly_sale_key", "_new_key"))
        df = conform_to_schema(df, FACT_WEEKLY_SALES, now)
        require_sound(df, FACT_WEEKLY_SALES)
        if row_count <= SMALL_REFRESH_ROWS:
            df = df.repartition(self.spark.sparkContext.defaultParallelism, "week_key")
        self.sales.replace(df)
        return row_count


def with_week_key(facts: DataFrame) -> DataFrame:
    return facts.withColumn("week_key", week_key(to_utc_date("sale_date")))


def build_iso_weeks(spark: SparkSession, period: Period) -> DataFrame:
    """Build a week dimension row for every ISO week that overlaps the period."""
    week_starts = period.mondays()
    monday = date_add(lit(week_starts[0]), expr("int(id * 7)"))
    weeks = spark.range(0, len(week_starts), numPartitions=1)
    return weeks.withColumns(week_attributes(monday)).drop("id")


def aggregate_weekly_sales(facts: DataFrame) -> DataFrame:
    """Aggregate quantity, revenue and sales count by week, branch and product.

    A product scanned twice in a sale counts as one sale. Category is not part of the grain: a
    product can have several, which would double-count its revenue.

    Only possible rescans are pre-aggregated per sale. Other lines go directly to the final aggregation.
    """
    sale_grain = (*WEEKLY_GRAIN, "sale_key")
    measures = ("quantity", "line_total")
    lines = flag_possible_duplicates(
        with_week_key(facts), ["sale_key", "product_key"], "is_rescan"
    )
    rescan_totals = (
        lines.where("is_rescan").groupBy(*sale_grain).agg(*map(F.sum, measures))
    )
    sale_totals = (
        lines.where("NOT is_rescan").select(*sale_grain, *measures).union(rescan_totals)
    )
    grouped = sale_totals.groupBy(*WEEKLY_GRAIN)
    return grouped.agg(
        F.sum("quantity").alias("total_quantity"),
        sum_revenue().alias("total_revenue"),
        count("sale_key").alias("sales_count"),
    )


def filter_by_weeks(facts: DataFrame, week_starts: Sequence[date]) -> DataFrame:
    return filter_facts_by_periods(facts, *_weeks_to_periods(week_starts))


def collect_week_starts(facts: DataFrame) -> list[date]:
    """Return the Monday of each week with facts. One row per week is small enough to collect."""
    week_starts = facts.select(week_start(to_utc_date("sale_date"))).distinct()
    return sorted(monday for (monday,) in week_starts.collect())


def restate_closed_weeks(
    mart: Mart, facts: DataFrame, is_new: Column, cutoff_date: date, now: datetime
) -> DataFrame:
    """Rebuild the weeks that had ended by ``cutoff_date`` and have late-arriving facts.

    Returns the previously published and the restated totals for each affected week and branch.
    """
    affected_weeks = collect_week_starts(facts.where(is_new))
    closed_weeks = [
        monday
        for monday in affected_weeks
        if monday + timedelta(weeks=1) <= cutoff_date
    ]
    mart.rebuild_weeks(facts, closed_weeks, now)
    sales = (
        filter_by_weeks(facts, closed_weeks)
        .groupBy(
            week_key(to_utc_date("sale_date")).alias("week_key"),
            "branch_key",
            "sale_key",
        )
        .agg(
            count_if(is_new).alias("new_facts"),
            F.sum(when(~is_new, col("line_total"))).alias("old_total"),
            F.sum("line_total").alias("total"),
        )
    )
    return (
        sales.groupBy("week_key", "branch_key")
        .agg(
            F.sum("new_facts").alias("new_facts"),
            sum_revenue("old_total").alias("revenue_before"),
            sum_revenue("total").alias("revenue_after"),
            count("old_total").alias("sales_before"),
            count("*").alias("sales_after"),
        )
        .where("new_facts > 0")
    )


def _to_week_key(monday: date) -> int:
    year, week, _ = monday.isocalendar()
    return year * 100 + week


def _weeks_to_periods(week_starts: Sequence[date]) -> list[Period]:
    """Convert weeks to periods, merging consecutive weeks."""
    periods: list[Period] = []
    for monday in sorted(week_starts):
        is_consecutive = periods and periods[-1].end + timedelta(days=1) == monday
        start = periods.pop().start if is_consecutive else monday
        periods.append(Period(start, monday + timedelta(days=6)))
    return periods
