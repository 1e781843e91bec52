"""Sales reports by branch, product, category and calendar period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    date_add,
    desc,
    expr,
    sort_array,
    struct,
)

from tillhouse.functions.dates import month_start, to_utc_date, week_key, week_start
from tillhouse.functions.money import cast_revenue, sum_revenue
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.ordered import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from tillhouse.operators.sets import top_n_per_key, union_all
from tillhouse.runtime.scratch import checkpoint

NO_CATEGORY = "none"
TOP_PRODUCTS = 10

# A product gets the first class whose threshold exceeds the revenue % of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# Expands a (branch, region, month) cell into every rollup group it contributes to.
_CELL_ROLLUPS_EXPR = """flatten(transform(
    array(('chain' AS level, 'all' AS name), ('region' AS level, cell.region AS name),
          ('branch' AS level, cell.branch AS name)),
    place -> transform(
        array('all', date_format(cell.month, 'yyyy'), date_format(cell.month, 'yyyy-QQQ'),
              date_format(cell.month, 'yyyy-MM')),
        period -> (place.level AS place_level, place.name AS place, period AS period))))"""


def weekly_branch_sales(facts: DataFrame) -> DataFrame:
    """Aggregate quantity, revenue and sale count per branch and ISO week.

    Reads the facts because the mart's per-product sale counts are non-additive.
    """
    week_start_date = week_start(to_utc_date("sale_date")).alias("week_start_date")
    totals = facts.groupBy(
        week_start_date, "branch_key", col("source_system").alias("branch_name")
    ).agg(
        F.sum("quantity").alias("total_quantity"),
        sum_revenue().alias("total_revenue"),
        count_distinct("sale_uid").alias("sales_count"),
    )
    return totals.select(
        week_key("week_start_date").alias("week_key"),
        "branch_key",
        "week_start_date",
        date_add("week_start_date", 6).alias("week_end_date"),
        *totals.columns[2:],
    )


def category_revenue(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Aggregate monthly revenue per category; ``bridge`` must hold distinct uid pairs.

    ``full_revenue`` counts a fact in each of its product's categories. ``shared_revenue`` allocates
    it evenly across them, so that it sums to the chain's total revenue.
    """
    category_counts = bridge.groupBy("product_uid").agg(
        F.count("*").alias("categories")
    )
    allocations = lookup_join(
        bridge.select("product_uid", "category_uid"), category_counts, ["product_uid"]
    )
    return (
        lookup_join(facts, allocations, ["product_uid"], "left")
        .fillna({"category_uid": NO_CATEGORY, "categories": 1})
        .groupBy(
            "category_uid", month_start(to_utc_date("sale_date")).alias("sale_month")
        )
        .agg(
            sum_revenue().alias("full_revenue"),
            expr("sum(double(line_total) / categories) AS shared_revenue"),
            count_distinct("sale_uid").alias("sales_count"),
        )
    )


def calendar_rollup(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up totals and exact distinct counts by chain/region/branch and all/year/quarter/month.

    Grouping sets would shuffle every sale and customer twelve times. Instead, each is reduced to
    the set of (branch, month) cells it occurs in, and identical sets are pre-aggregated before
    being exploded into rollup groups. Nearly all sales share a small number of cell sets.
    """
    locations = registry.selectExpr(
        "branch_key", "database_name AS branch", "coalesce(region, 'unknown') AS region"
    )
    month = month_start(to_utc_date("sale_date")).alias("month")
    sales = facts.groupBy("branch_key", month, "sale_uid", "customer_uid").agg(
        F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total")
    )
    sales = lookup_join(
        checkpoint(sales), broadcast_if_small(locations), ["branch_key"]
    )
    sales = sales.withColumn("cell", struct("branch", "region", "month"))

    def count_by_cell_set(uid_col: str, count_col: str) -> DataFrame:
        cell_sets = sales.groupBy(uid_col).agg(
            sort_array(collect_set("cell")).alias("cells")
        )
        return cell_sets.groupBy("cells").agg(F.count("*").alias(count_col))

    cell_totals = sales.groupBy(array("cell").alias("cells")).agg(
        F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total")
    )
    rollups_expr = (
        f"array_distinct(flatten(transform(cells, cell -> {_CELL_ROLLUPS_EXPR})))"
    )
    return (
        union_all(
            [
                cell_totals,
                count_by_cell_set("sale_uid", "sales"),
                count_by_cell_set("customer_uid", "buyers"),
            ]
        )
        .selectExpr("*", f"inline({rollups_expr})")
        .groupBy("place_level", "place", "period")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            sum_revenue().alias("total_revenue"),
            F.sum("sales").alias("sales_count"),
            F.sum("buyers").alias("customer_count"),
        )
    )


def top_products_per_week(
    facts: DataFrame, products: DataFrame, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue per branch and week; ``products`` must be unique by uid."""
    group_cols = ["week_key", "branch_key"]
    sales = facts.withColumn("week_key", week_key(to_utc_date("sale_date")))
    sales = checkpoint(
        sales.groupBy(*group_cols, "product_uid").agg(sum_revenue().alias("revenue"))
    )
    totals = sales.groupBy(*group_cols).agg(F.sum("revenue").alias("total"))
    top_products = top_n_per_key(
        sales, group_cols, [desc("revenue"), "product_uid"], count, "position"
    )
    product_names = products.select("product_uid", "product_name")
    return lookup_join(
        top_products.join(totals, group_cols), product_names, ["product_uid"]
    ).selectExpr(
        *group_cols,
        "position",
        "product_uid",
        "product_name",
        "revenue",
        "try_divide(double(revenue), double(total)) AS revenue_share",
    )


def product_abc(facts: DataFrame) -> DataFrame:
    """Assign ABC classes per branch by the cumulative revenue share of higher-ranked products."""
    product_revenue = facts.groupBy("branch_key", "product_uid").agg(
        sum_revenue().alias("revenue")
    )
    ranked = with_running_aggregates(
        product_revenue.selectExpr("*", "-revenue AS descending"),
        ["branch_key"],
        ["descending", "product_uid"],
        better=count_before(),
        before=sum_before("revenue"),
    )
    totals = checkpoint(
        ranked.groupBy("branch_key").agg(F.sum("revenue").alias("total"))
    )
    when_clauses = " ".join(
        f"WHEN before * 100 < total * {threshold} THEN '{name}'"
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return lookup_join(ranked, broadcast_if_small(totals), ["branch_key"]).select(
        "branch_key",
        "product_uid",
        expr("better + 1 AS position"),
        "revenue",
        cast_revenue(expr("before + revenue")).alias("cumulative_revenue"),
        expr(f"CASE {when_clauses} ELSE 'C' END AS abc_class"),
    )
