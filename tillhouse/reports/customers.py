"""Customer reports: RFM scoring, cohort retention and near-duplicate detection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, first, lit

from tillhouse.functions.dates import month_start, to_utc_date
from tillhouse.functions.money import sum_revenue
from tillhouse.model.branch import ROW_KEY
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import sum_before, with_running_aggregates
from tillhouse.operators.similarity import find_earlier_near_matches
from tillhouse.runtime.scratch import checkpoint

RFM_LEVELS = 5

# Ranking expression for each score, signed so that higher is better.
_RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def customer_activity(facts: DataFrame, today: date) -> DataFrame:
    """Return each customer's days since the last sale, sale count and revenue."""
    return facts.groupBy("customer_uid").agg(
        datediff(lit(today), to_utc_date(F.max("sale_date"))).alias("recency_days"),
        count_distinct("sale_uid").alias("frequency"),
        sum_revenue().alias("monetary"),
    )


def customer_rfm(facts: DataFrame, today: date) -> DataFrame:
    """Score customers from 1 to 5 by percentile rank of recency, frequency and monetary value.

    Only distinct values are ranked, so tied customers get the same score.
    """
    activity = checkpoint(customer_activity(facts, today))
    customer_count = max(activity.count(), 1)
    metrics = {
        score: f"CAST({expr} AS decimal(22,2))"
        for score, expr in _RFM_SCORE_EXPRS.items()
    }
    stack_args = ", ".join(f"'{score}', {expr}" for score, expr in metrics.items())
    unpivoted = activity.selectExpr(
        f"stack({len(metrics)}, {stack_args}) AS (score, merit)"
    )
    ranked = with_running_aggregates(
        unpivoted.groupBy("score", "merit").count(),
        ["score"],
        ["merit"],
        worse=sum_before("count"),
    )
    level_expr = f"int(1 + {RFM_LEVELS} * worse div {customer_count}) AS level"
    levels = checkpoint(ranked.selectExpr("score", "merit", level_expr))
    scored = activity
    for score, expr in metrics.items():
        score_levels = levels.where(col("score") == score).selectExpr(
            "merit", f"level AS {score}"
        )
        scored = lookup_join(
            scored.withColumn("merit", F.expr(expr)), score_levels, ["merit"]
        )
    return scored.drop("merit")


def customer_cohorts(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Both windows run over monthly aggregates, so even a hot key such as a walk-in customer
    contributes only a few rows.
    """
    month = month_start(to_utc_date("sale_date")).alias("month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        facts.groupBy("customer_uid", month)
        .agg(F.sum("line_total").alias("line_total"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_uid"))
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_customers"), sum_revenue().alias("revenue"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def near_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find customers whose name is within one edit of an earlier customer's in the same branch.

    Matching ignores case and extra spaces.
    """
    name_expr = "regexp_replace(trim(lower(customer_name)), ' +', ' ') AS name"
    normalized = (
        customers.selectExpr(*ROW_KEY, name_expr).where("name != ''").distinct()
    )
    return find_earlier_near_matches(
        checkpoint(normalized), ["branch_key"], "id", "name"
    )
