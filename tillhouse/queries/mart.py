"""Build and refresh the weekly data mart."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.dates import instant, to_utc_date
from tillhouse.model.branch import SALE
from tillhouse.model.period import Period
from tillhouse.model.star import DIM_PRODUCT, FACT_SALES
from tillhouse.plans.mart import Mart, restate_closed_weeks
from tillhouse.queries.common import NOW, utc_midnight, build_scratch_warehouse
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.branches import read_branches

CALENDAR_PERIOD = Period(date(2023, 1, 1), date(2025, 12, 31))
PREVIOUS_BUILD_TIME = utc_midnight(2025, 1, 6)
REFRESH_PERIOD = Period(date(2024, 12, 18), date(2025, 1, 15))

MART_GRAIN = ("week_key", "branch_key", "product_uid")
MART_MEASURES = ("total_quantity", "total_revenue", "sales_count")


def build_dim_week(
    spark: SparkSession, data_dir: str, period: Period = CALENDAR_PERIOD
) -> DataFrame:
    """Build a contiguous ISO week dimension for a period, then extend it to cover every sale."""
    mart = _create_empty_mart(spark)
    mart.extend_calendar(period, NOW)
    sale_date = to_utc_date("sale_date")
    min_date, max_date = (
        read_branches(spark, data_dir)[SALE]
        .agg(F.min(sale_date), F.max(sale_date))
        .first()
    )
    if min_date:
        mart.extend_calendar(
            Period(min(min_date, period.start), max(max_date, period.end)), NOW
        )
    return mart.weeks.read().drop("load_date")


def build_weekly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart from the warehouse, aggregating sales by week, branch and product."""
    warehouse = build_scratch_warehouse(spark, data_dir, FACT_SALES)
    mart = _create_empty_mart(spark)
    mart.refresh(warehouse.facts(), NOW)
    weekly_sales = warehouse.with_attributes(
        mart.sales.read(), DIM_PRODUCT, "product_uid"
    )
    return weekly_sales.select(
        *MART_GRAIN, "weekly_sale_key", "product_key", *MART_MEASURES, "last_update"
    )


def refresh_weekly_mart(
    spark: SparkSession,
    data_dir: str,
    period: Period = REFRESH_PERIOD,
    earlier_build: datetime = PREVIOUS_BUILD_TIME,
) -> DataFrame:
    """Refresh a period's weeks in a previously built mart, leaving all other weeks unchanged."""
    warehouse = build_scratch_warehouse(spark, data_dir, FACT_SALES)
    mart = _create_empty_mart(spark)
    facts = warehouse.facts()
    mart.refresh(facts.where(~_modified_since(earlier_build)), earlier_build)
    mart.refresh(facts, NOW, period)
    weekly_sales = warehouse.with_attributes(
        mart.sales.read(), DIM_PRODUCT, "product_uid"
    )
    return weekly_sales.select(*MART_GRAIN, *MART_MEASURES, "last_update")


def refresh_late_weeks(
    spark: SparkSession, data_dir: str, earlier_build: datetime = PREVIOUS_BUILD_TIME
) -> DataFrame:
    """Rebuild the published weeks affected by late-arriving facts, and report the restatement."""
    facts = build_scratch_warehouse(spark, data_dir, FACT_SALES).facts()
    mart = _create_empty_mart(spark)
    is_new = _modified_since(earlier_build)
    published = facts.where(~is_new & (col("sale_date") < instant(earlier_build)))
    mart.refresh(published, earlier_build)
    return restate_closed_weeks(mart, facts, is_new, earlier_build.date(), NOW)


def _create_empty_mart(spark: SparkSession) -> Mart:
    return Mart(spark, create_scratch_folder(spark, "mart"))


def _modified_since(timestamp: datetime) -> Column:
    return col("source_modified_date") >= instant(timestamp)
