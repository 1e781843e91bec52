"""Registry of the reports and models that can run on a stored warehouse, keyed by name."""

import inspect
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.learning.recommendations import recommend
from tillhouse.learning.segments import segment_customers
from tillhouse.model.period import Period
from tillhouse.model.star import DIM_BRANCH, DIM_PRODUCT
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports import baskets, customers, sales, sketches, trends

WAREHOUSE_REPORTS = {
    report.__name__: report
    for report in (
        sales.weekly_branch_sales,
        sales.category_revenue,
        sales.calendar_rollup,
        sales.top_products_per_week,
        sales.product_abc,
        trends.weekly_trend,
        trends.weekly_outliers,
        customers.customer_rfm,
        customers.customer_cohorts,
        baskets.basket_profile,
        baskets.basket_pairs,
        baskets.frequent_product_sets,
        baskets.copurchase_rank,
        sketches.sale_value_quantiles,
        sketches.best_sellers,
        segment_customers,
        recommend,
    )
}


def run_report(
    name: str, warehouse: Warehouse, today: date, period: Period | None = None
) -> DataFrame:
    """Run a report on a period's facts, injecting its inputs by parameter name."""
    providers = {
        "facts": lambda: warehouse.with_uids(warehouse.facts(period)),
        "registry": lambda: warehouse.read(DIM_BRANCH),
        "products": lambda: warehouse.read(DIM_PRODUCT),
        "bridge": warehouse.bridge,
        "today": lambda: today,
    }
    report = WAREHOUSE_REPORTS[name]
    params = inspect.signature(report).parameters
    return report(
        **{
            param: provider()
            for param, provider in providers.items()
            if param in params
        }
    )
