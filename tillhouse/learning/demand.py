"""Forecast weekly demand per branch and product.

Most products sell too rarely to estimate their own seasonality. The forecast is therefore the
product's weekly average multiplied by branch-level seasonality and growth factors. For low-volume
branches, these factors are shrunk towards the chain-wide values.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, expr, floor, lit

from tillhouse.functions.dates import to_utc_date, week_key
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.runtime.scratch import checkpoint

WEEKS_PER_YEAR = 52
GROWTH_WEEKS = 26

MIN_WEEKS_ON_SALE = 13
"""Minimum number of weeks over which a new product's sales are averaged."""

CHAIN_PRIOR_WEIGHT = 50
"""Weight of the chain-wide prior, as an equivalent number of branch sale lines."""


def forecast_demand(facts: DataFrame, first_monday: date, weeks: int) -> DataFrame:
    """Return a ``forecast`` for each week starting at ``first_monday``, using only earlier facts.

    For evaluation, ``baseline`` is the simple average of the previous 52 weeks and ``actual`` is
    the quantity observed in the later facts.
    """
    if first_monday.weekday() != 0 or not 0 < weeks <= WEEKS_PER_YEAR:
        raise ValueError(
            f"a forecast starts on a Monday and covers 1 to {WEEKS_PER_YEAR} weeks"
        )
    week_offset = floor(
        datediff(to_utc_date("sale_date"), lit(first_monday)) / 7
    ).alias("week")
    weekly_sales = facts.groupBy("branch_key", "product_uid", week_offset).agg(
        F.sum("quantity").alias("quantity"), count("*").alias("lines")
    )
    weekly_sales = checkpoint(weekly_sales)

    actuals_sql = ", ".join(
        _sum_over_weeks_sql("quantity", week, week) for week in range(weeks)
    )
    product_stats = weekly_sales.groupBy("branch_key", "product_uid").agg(
        expr("-min(week) AS age"),
        expr(f"{_sum_over_weeks_sql('quantity', -WEEKS_PER_YEAR, -1)} AS last_year"),
        expr(f"array({actuals_sql}) AS actuals"),
    )
    branch_factors = broadcast_if_small(
        _compute_branch_factors(weekly_sales.where("week < 0"), weeks)
    )
    level_sql = (
        f"last_year / least(greatest(age, {MIN_WEEKS_ON_SALE}), {WEEKS_PER_YEAR})"
    )
    return (
        lookup_join(product_stats.where("age > 0"), branch_factors, ["branch_key"])
        .selectExpr("*", "posexplode(actuals) AS (ahead, actual)")
        .select(
            "branch_key",
            "product_uid",
            week_key(date_add(lit(first_monday), col("ahead") * 7)).alias("week_key"),
            expr(f"{level_sql} * growth * seasons[ahead] AS forecast"),
            expr(f"last_year / {WEEKS_PER_YEAR} AS baseline"),
            "actual",
        )
    )


def _compute_branch_factors(history: DataFrame, weeks: int) -> DataFrame:
    """Compute each branch's year-over-year ``growth`` and weekly seasonal indices (``seasons``).

    A seasonal index is the same week last year divided by that year's weekly average. Sale lines
    are counted instead of units so that a bulk order is not mistaken for seasonality. Each ratio
    includes only branches that were open for the whole comparison period.
    """
    year_avg_sql = (
        f"{_sum_over_weeks_sql('lines', -WEEKS_PER_YEAR, -1)} / {WEEKS_PER_YEAR}"
    )
    ratios = {
        f"season{week}": (
            _sum_over_weeks_sql("lines", week - WEEKS_PER_YEAR, week - WEEKS_PER_YEAR),
            year_avg_sql,
            WEEKS_PER_YEAR,
        )
        for week in range(weeks)
    }
    ratios["growth"] = (
        _sum_over_weeks_sql("lines", -GROWTH_WEEKS, -1),
        _sum_over_weeks_sql(
            "lines", -WEEKS_PER_YEAR - GROWTH_WEEKS, -WEEKS_PER_YEAR - 1
        ),
        WEEKS_PER_YEAR + GROWTH_WEEKS,
    )
    ratio_terms = {
        f"{name}_{suffix}": f"if(min(week) <= -{required_weeks}, {term_sql}, 0)"
        for name, (numerator, denominator, required_weeks) in ratios.items()
        for suffix, term_sql in (("over", numerator), ("under", denominator))
    }
    agg_exprs = (expr(sql).alias(name) for name, sql in ratio_terms.items())
    branch_totals = history.groupBy("branch_key").agg(*agg_exprs)
    branch_totals = checkpoint(branch_totals)
    chain_totals = branch_totals.agg(
        *(F.sum(name).alias(name) for name in ratio_terms)
    ).first()

    def smoothed_ratio_sql(name: str) -> str:
        numerator = f"{name}_over"
        denominator = f"{name}_under"
        chain_ratio = (
            chain_totals[numerator] / chain_totals[denominator]
            if chain_totals[denominator]
            else 1.0
        )
        return f"({numerator} + {CHAIN_PRIOR_WEIGHT * chain_ratio}D) / ({denominator} + {CHAIN_PRIOR_WEIGHT})"

    seasons_sql = ", ".join(
        smoothed_ratio_sql(f"season{week}") for week in range(weeks)
    )
    return branch_totals.selectExpr(
        "branch_key",
        f"{smoothed_ratio_sql('growth')} AS growth",
        f"array({seasons_sql}) AS seasons",
    )


def _sum_over_weeks_sql(measure: str, first_week: int, last_week: int) -> str:
    return f"sum(if(week BETWEEN {first_week} AND {last_week}, {measure}, 0))"
