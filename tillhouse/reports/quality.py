"""Data quality reports on invalid, conflicting, late-arriving and stale branch data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    struct,
    timestamp_micros,
    unix_seconds,
    when,
)

from tillhouse.functions.dates import (
    to_micros,
    micros_between,
    month_start,
    to_utc_date,
    week_start,
)
from tillhouse.functions.identifiers import barcode_check_digit, has_barcode_shape
from tillhouse.model.branch import (
    SALE_JOIN_KEY,
    CATEGORY,
    CUSTOMER,
    PRODUCT,
    ROW_KEY,
    SALE,
    SALE_ITEM,
    uid_column,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import filter_by_keys, union_all
from tillhouse.plans.dimensions import select_source_rows
from tillhouse.plans.notices import SKU_KEY
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.branches import BranchTables

# Attributes that should match across all source rows with the same uid.
_COMPARISON_EXPRS = {
    CUSTOMER: "array(customer_name)",
    PRODUCT: "array(sku, product_name)",
    CATEGORY: "array(category_name)",
    SALE: "array(string(unix_micros(sale_date)))",
}

_HOUR, _DAY, _WEEK = (to_micros(timedelta(hours=hours)) for hours in (1, 24, 168))

_DELAY_BUCKETS = {
    "early": "delay < 0",
    "within_hour": f"delay >= 0 AND delay <= {_HOUR}",
    "within_day": f"delay > {_HOUR} AND delay <= {_DAY}",
    "within_week": f"delay > {_DAY} AND delay <= {_WEEK}",
    "later": f"delay > {_WEEK}",
}


def invalid_barcodes(branches: BranchTables) -> DataFrame:
    """Find SKUs that are not valid EAN-13 codes, with the expected check digit for 13-digit ones."""
    expected_digit = when(has_barcode_shape("sku"), barcode_check_digit("sku"))
    return (
        branches.as_parent(PRODUCT, "sku")
        .withColumn("expected_digit", expected_digit)
        .where("NOT (string(expected_digit) <=> right(sku, 1))")
        .selectExpr(
            "branch_key",
            "product_id",
            "sku",
            "if(expected_digit IS NULL, 'not_13_digits', 'wrong_check_digit') AS problem",
            "expected_digit",
        )
    )


def shared_uids(registered_branches: BranchTables) -> DataFrame:
    """Find uids in multiple branches, with the row deduplication keeps and the variant count."""
    source_rows = union_all(
        registered_branches[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"{uid_column(table)} AS uid",
            *ROW_KEY,
            f"{value_expr} AS value",
        )
        for table, value_expr in _COMPARISON_EXPRS.items()
    )
    key_cols = ["table_name", "uid"]
    flagged = source_rows.groupBy(*key_cols).agg(
        expr("min(branch_key) < max(branch_key) AS is_shared")
    )
    shared_keys = checkpoint(flagged.where("is_shared").select(*key_cols))
    return (
        filter_by_keys(source_rows, shared_keys)
        .groupBy(*key_cols)
        .agg(
            count_distinct("branch_key").alias("branch_count"),
            F.min("branch_key").alias("winner_branch_key"),
            min_by("id", struct(*ROW_KEY)).alias("winner_id"),
            count_distinct("value").alias("variants"),
        )
    )


def late_arrival_profile(branches: BranchTables) -> DataFrame:
    """Profile the delay between a sale and the entry of its lines, per branch and sale month.

    Use it to size the lookback window for mart refreshes.
    """
    lines = branches[SALE_ITEM].select(*ROW_KEY, "sale_id", "modified_date").distinct()
    dated_lines = lookup_join(
        lines, branches.as_parent(SALE, "sale_date"), SALE_JOIN_KEY
    )
    bucket_counts = [
        count_if(expr(cond)).alias(name) for name, cond in _DELAY_BUCKETS.items()
    ]
    missed_week = week_start(to_utc_date("modified_date")) > to_utc_date("sale_date")
    return (
        dated_lines.withColumn("delay", micros_between("sale_date", "modified_date"))
        .groupBy(
            "branch_key", month_start(to_utc_date("sale_date")).alias("sale_month")
        )
        .agg(
            count("*").alias("line_count"),
            *bucket_counts,
            count_if(missed_week).alias("missed_week"),
            unix_seconds(timestamp_micros(F.max("delay"))).alias("max_delay_seconds"),
        )
    )


def stale_product_names(
    dim_product: DataFrame, registered_branches: BranchTables, changes: DataFrame
) -> DataFrame:
    """Find product dimension rows whose name differs from the current name in the source branch.

    The warehouse keeps the first version of each uid, so it never picks up renames.
    ``changed_at`` comes from the SKU's row in ``changes`` and is null if there is none.
    """
    source_rows = select_source_rows(registered_branches, PRODUCT).selectExpr(
        "product_uid", *SKU_KEY, "product_name AS source_name"
    )
    dated_rows = lookup_join(
        source_rows, changes.select(*SKU_KEY, "changed_at"), SKU_KEY, "left"
    ).drop("sku")
    return (
        dim_product.selectExpr("product_uid", "sku", "product_name AS stored_name")
        .join(dated_rows, "product_uid")
        .where("stored_name != source_name")
        .select("product_uid", *SKU_KEY, "stored_name", "source_name", "changed_at")
    )


def product_identity_groups(branches: BranchTables) -> DataFrame:
    """Resolve product identities by grouping rows transitively linked by a shared uid or SKU.

    To avoid a pairwise self-join, each uid and each SKU is represented by its minimum row key.
    Each row then adds one edge between its two representatives for connected components.
    """
    products = (
        branches[PRODUCT]
        .selectExpr("(branch_key, id) AS row", "product_uid", "sku")
        .distinct()
    )
    min_by_uid = products.groupBy("product_uid").agg(F.min("row").alias("a"))
    min_by_sku = products.groupBy("sku").agg(F.min("row").alias("b"))
    edges = checkpoint(
        lookup_join(
            lookup_join(products, min_by_uid, ["product_uid"]), min_by_sku, ["sku"]
        )
    )
    roots = connected_components(edges).toDF("b", "root")
    grouped = lookup_join(edges, roots, ["b"], "left").selectExpr(
        "row", "coalesce(root, b) AS root"
    )
    return lookup_join(grouped, grouped.groupBy("root").count(), ["root"]).selectExpr(
        "row.branch_key",
        "row.id AS product_id",
        "root.branch_key AS group_branch_key",
        "root.id AS group_product_id",
        "count AS group_size",
    )
