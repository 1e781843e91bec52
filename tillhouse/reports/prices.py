"""Price reports: list price history, discounts, spread across branches and elasticity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    ln,
    sort_array,
    struct,
)

from tillhouse.functions.dates import instant, format_utc_timestamp
from tillhouse.model.branch import (
    CATEGORY_JOIN_KEY,
    PRODUCT_JOIN_KEY,
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
    ROW_KEY,
    SALE,
    SALE_ITEM,
)
from tillhouse.model.star import END_OF_TIME
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    as_of_join,
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from tillhouse.operators.sets import first_per_key
from tillhouse.plans.facts import LineParents, join_line_parents
from tillhouse.plans.notices import SKU_KEY, CHANGE_ORDER, get_valid_changes
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.branches import BranchTables

MIN_LINES_FOR_FIT = 10
MIN_PRICE_SPAN = 0.001
EPSILON = 1e-9


def price_history(feed: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history per branch and SKU, tracking name and price changes.

    ``valid_to`` is a string because ``END_OF_TIME`` is out of range for pandas timestamps.
    """
    events = first_per_key(
        get_valid_changes(feed), [*SKU_KEY, "changed_at"], [desc("change_id")]
    )
    state = struct("changed_at", "product_name", "price")
    with_previous = with_running_aggregates(
        events, SKU_KEY, ["changed_at"], last=max_before(state)
    )
    changes = with_previous.where(
        "NOT (last.product_name <=> product_name AND last.price <=> price)"
    )
    versions = with_running_aggregates(
        changes.drop("last"),
        SKU_KEY,
        ["changed_at"],
        earlier=count_before(),
        replaced_at=min_after("changed_at"),
    )
    return versions.select(
        *SKU_KEY,
        expr("int(earlier + 1) AS version_no"),
        "product_name",
        "price",
        col("changed_at").alias("valid_from"),
        format_utc_timestamp(coalesce("replaced_at", instant(END_OF_TIME))).alias(
            "valid_to"
        ),
        isnull("replaced_at").alias("is_current"),
    )


def lines_at_list_price(branches: BranchTables, feed: DataFrame) -> DataFrame:
    """Return each sale line with its list price as of the sale time and the discount given.

    Lines sold before a SKU's first change event fall back to the catalogue price.
    """
    parents = LineParents(
        branches.as_parent(SALE, "sale_date"),
        branches.as_parent(PRODUCT, "sku", "price"),
    )
    lines = branches[SALE_ITEM].drop("sale_item_uid", "modified_date").distinct()
    lines = join_line_parents(lines, parents)
    lines = lines.select(
        *ROW_KEY, "sku", "sale_date", "price", "quantity", "unit_price"
    )
    changes = get_valid_changes(feed).drop("product_name").distinct()
    priced = as_of_join(
        lines, changes, SKU_KEY, "sale_date", ["id"], CHANGE_ORDER, "notice"
    )
    return priced.selectExpr(
        *ROW_KEY,
        "notice.change_id",
        "coalesce(notice.price, price) AS list_price",
        "CAST(quantity * (list_price - unit_price) AS decimal(24,2)) AS discount",
    )


def sku_price_spread(products: DataFrame) -> DataFrame:
    """Return the minimum, median and maximum current price of each SKU in multiple branches.

    Each collected array holds one price per branch, so its size is bounded by the branch count.
    """
    latest = first_per_key(products, SKU_KEY, [desc("modified_date"), desc("id")])
    sorted_prices = sort_array(collect_list(struct("price", "branch_key"))).alias(
        "offers"
    )
    median_expr = "(offers[(branch_count - 1) div 2].price + offers[branch_count div 2].price) / 2"
    return (
        latest.groupBy("sku")
        .agg(count("*").alias("branch_count"), sorted_prices)
        .where("branch_count > 1")
        .selectExpr(
            "sku",
            "branch_count",
            "offers[0].price AS min_price",
            f"CAST({median_expr} AS decimal(13,3)) AS median_price",
            "offers[branch_count - 1].price AS max_price",
            "offers[0].branch_key AS cheapest_branch_key",
        )
    )


def price_elasticity(branches: BranchTables) -> DataFrame:
    """Fit an OLS regression of log quantity on log relative price per branch and category.

    The slope is the elasticity. Coefficients are null when prices barely vary. A category's
    variance and covariance are the sums of their within-product and between-product components.
    """
    bridge = (
        branches[PRODUCT_CATEGORY].select(*PRODUCT_JOIN_KEY, "category_id").distinct()
    )
    bridge = lookup_join(bridge, branches.as_parent(CATEGORY), CATEGORY_JOIN_KEY)
    moments = checkpoint(
        lookup_join(bridge, _compute_product_moments(branches), PRODUCT_JOIN_KEY)
    )
    category_stats = moments.groupBy(*CATEGORY_JOIN_KEY).agg(
        expr("sum(n) AS line_count"),
        expr("sum(n * x) / sum(n) AS mean_x"),
        expr("sum(n * y) / sum(n) AS mean_y"),
    )
    slope_expr = """try_divide(
        sum(n * (covariance + (x - mean_x) * (y - mean_y))),
        sum(n * (variance + (x - mean_x) * (x - mean_x))))"""
    fits = (
        lookup_join(
            moments,
            category_stats.where(col("line_count") >= MIN_LINES_FOR_FIT),
            CATEGORY_JOIN_KEY,
        )
        .groupBy(*category_stats.columns)
        .agg(
            expr(
                f"if(max(max_x) - min(min_x) < {MIN_PRICE_SPAN}, NULL, {slope_expr}) AS slope"
            )
        )
    )
    coefficients = {"elasticity": "slope", "intercept": "mean_y - slope * mean_x"}
    coef_exprs = (
        f"if(abs({c}) < {EPSILON}, 0, {c}) AS {name}"
        for name, c in coefficients.items()
    )
    return fits.selectExpr(*CATEGORY_JOIN_KEY, "line_count", *coef_exprs)


def _compute_product_moments(branches: BranchTables) -> DataFrame:
    """Compute per-product count and moments of x = ln(unit price / list price), y = ln(quantity).

    The list price only shifts x by a constant, so it is joined after the lines are aggregated.
    """
    lines = branches[SALE_ITEM].where("quantity > 0 AND unit_price > 0")
    lines = lines.select(*ROW_KEY, "product_id", "quantity", "unit_price").distinct()
    moments = lines.groupBy(*PRODUCT_JOIN_KEY).agg(
        expr("count(*) AS n"),
        expr("avg(ln(unit_price)) AS x"),
        expr("min(ln(unit_price)) AS min_x"),
        expr("max(ln(unit_price)) AS max_x"),
        expr("avg(ln(quantity)) AS y"),
        expr("var_pop(ln(unit_price)) AS variance"),
        expr("covar_pop(ln(unit_price), ln(quantity)) AS covariance"),
    )
    priced = moments.join(
        branches.as_parent(PRODUCT, "price").where("price > 0"), list(PRODUCT_JOIN_KEY)
    )
    return priced.withColumns(
        {name: col(name) - ln("price") for name in ("x", "min_x", "max_x")}
    )
