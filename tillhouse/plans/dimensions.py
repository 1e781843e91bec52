"""Build source rows for the warehouse dimensions from branch tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import day_attributes, to_utc_date
from tillhouse.functions.identifiers import sale_number
from tillhouse.model.branch import (
    CATEGORY_JOIN_KEY,
    PRODUCT_JOIN_KEY,
    CATEGORY,
    CUSTOMER,
    PRODUCT,
    PRODUCT_CATEGORY,
    ROW_KEY,
    SALE,
    uid_column,
)
from tillhouse.model.star import DIM_CATEGORY, DIM_CUSTOMER, DIM_PRODUCT, DIM_SALE
from tillhouse.model.table import Table
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import drop_duplicate_rows, first_per_key
from tillhouse.sources.branches import BranchTables

DIMENSION_SOURCES = {
    DIM_CUSTOMER: CUSTOMER,
    DIM_CATEGORY: CATEGORY,
    DIM_PRODUCT: PRODUCT,
    DIM_SALE: SALE,
}
"""Source table of each dimension with one row per uid. Rows are never matched on name or SKU."""


def get_candidate_rows(
    registered_branches: BranchTables, dimension: Table
) -> DataFrame:
    """Return all candidate source rows for the dimension, with derived columns added."""
    derived_cols = {"source_branch_key": col("branch_key")}
    if dimension is DIM_SALE:
        derived_cols["sale_number"] = sale_number("id")
    return registered_branches[DIMENSION_SOURCES[dimension]].withColumns(derived_cols)


def select_source_rows(registered_branches: BranchTables, table: Table) -> DataFrame:
    """Deduplicate by uid, keeping the branch row that a full load takes its values from."""
    return first_per_key(registered_branches[table], [uid_column(table)], ROW_KEY)


def build_date_rows(sales: DataFrame) -> DataFrame:
    """Build a date dimension row for each day with at least one sale."""
    days = sales.select(to_utc_date("sale_date").alias("full_date")).distinct()
    return days.withColumns(day_attributes("full_date"))


def resolve_product_category_pairs(
    links: DataFrame, branches: BranchTables
) -> DataFrame:
    """Deduplicate links and add their product and category uids, null if the parent is missing."""
    products = branches.as_parent(PRODUCT, "product_uid")
    categories = branches.as_parent(CATEGORY, "category_uid")
    with_product = lookup_join(
        drop_duplicate_rows(links, ROW_KEY), products, PRODUCT_JOIN_KEY, "left"
    )
    return lookup_join(with_product, categories, CATEGORY_JOIN_KEY, "left")


def build_bridge_from_branches(registered_branches: BranchTables) -> DataFrame:
    """Build a full load's bridge table directly from the branches, as distinct uid pairs."""
    uid_cols = ["product_uid", "category_uid"]
    pairs = resolve_product_category_pairs(
        registered_branches[PRODUCT_CATEGORY], registered_branches
    ).dropna(subset=uid_cols)
    return (
        first_per_key(pairs, [uid_column(PRODUCT_CATEGORY)], ROW_KEY)
        .select(*uid_cols)
        .distinct()
    )
