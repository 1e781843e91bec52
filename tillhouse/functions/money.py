"""Monetary column expressions. Amounts are always decimals, so sums are exact in any order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tillhouse.model.branch import LINE_TOTAL
from tillhouse.model.star import REVENUE_TYPE


def line_total() -> Column:
    """Return quantity times unit price. Always recomputed, never copied from a source."""
    return expr(LINE_TOTAL.computed).cast(LINE_TOTAL.type)


def cast_revenue(amount: Column | str) -> Column:
    """Cast the amount to ``REVENUE_TYPE``, treating null as 0."""
    return coalesce(amount, lit(0)).cast(REVENUE_TYPE)


def sum_revenue(amount: Column | str = "line_total") -> Column:
    """Return an aggregate expression that sums the amounts as ``REVENUE_TYPE``."""
    return cast_revenue(F.sum(amount))
