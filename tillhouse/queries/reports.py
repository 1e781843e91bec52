"""Reports computed directly from a delivery."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.branch import CUSTOMER, PRODUCT
from tillhouse.model.feeds import PRODUCT_FEED
from tillhouse.plans.dimensions import build_bridge_from_branches, select_source_rows
from tillhouse.plans.facts import build_facts_from_branches
from tillhouse.queries.common import NOW, compute_facts
from tillhouse.reports import (
    baskets,
    customers,
    prices,
    quality,
    sales,
    sketches,
    trends,
)
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.branches import (
    read_branches,
    read_registered_branches,
    read_registry,
)
from tillhouse.sources.files import read_table


def weekly_branch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity, revenue and sales count by branch and ISO week."""
    return sales.weekly_branch_sales(compute_facts(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, both in full and without double counting."""
    branches = read_registered_branches(spark, data_dir)
    return sales.category_revenue(
        build_facts_from_branches(branches), build_bridge_from_branches(branches)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales over the branch and calendar hierarchies, with exact distinct counts."""
    return sales.calendar_rollup(
        compute_facts(spark, data_dir), read_registry(spark, data_dir)
    )


def top_products_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each branch and week."""
    branches = read_registered_branches(spark, data_dir)
    products = select_source_rows(branches, PRODUCT)
    return sales.top_products_per_week(build_facts_from_branches(branches), products)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each branch's products as A, B or C by cumulative share of revenue."""
    return sales.product_abc(compute_facts(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly branch revenue with rolling, year-to-date and prior-year metrics."""
    return trends.weekly_trend(
        compute_facts(spark, data_dir), read_registry(spark, data_dir)
    )


def weekly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weeks in which a branch's sales count is unusually high or low."""
    return trends.weekly_outliers(compute_facts(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.customer_rfm(compute_facts(spark, data_dir), NOW.date())


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts by month of first purchase."""
    return customers.customer_cohorts(compute_facts(spark, data_dir))


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers whose names are within an edit distance of one."""
    return customers.near_duplicate_customers(read_branches(spark, data_dir)[CUSTOMER])


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each branch's baskets by weekday and size."""
    return baskets.basket_profile(compute_facts(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.basket_pairs(compute_facts(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return baskets.frequent_product_sets(compute_facts(spark, data_dir))


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return baskets.copurchase_rank(compute_facts(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous name and price history for each branch and SKU."""
    return prices.price_history(read_table(spark, data_dir, PRODUCT_FEED))


def lines_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's discount against the list price in effect at the time of sale."""
    feed = read_table(spark, data_dir, PRODUCT_FEED)
    return prices.lines_at_list_price(read_branches(spark, data_dir), feed)


def sku_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of list prices across branches for each SKU."""
    return prices.sku_price_spread(read_registered_branches(spark, data_dir)[PRODUCT])


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per branch and category."""
    return prices.price_elasticity(read_branches(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delay of sale lines by branch and month."""
    return quality.late_arrival_profile(read_branches(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products across branches into connected components linked by shared uids and SKUs."""
    return quality.product_identity_groups(read_branches(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers for any period from sketches stored per week and branch."""
    buyer_sketches = sketches.BuyerSketches(spark, create_scratch_folder(spark, "mart"))
    buyer_sketches.add(compute_facts(spark, data_dir))
    return buyer_sketches.distinct_buyers(read_registry(spark, data_dir))


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per branch and year."""
    return sketches.sale_value_quantiles(compute_facts(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in the sale lines (heavy hitters) using bounded memory."""
    return sketches.best_sellers(compute_facts(spark, data_dir))
