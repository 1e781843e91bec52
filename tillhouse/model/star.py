"""Table definitions for the warehouse star schema and the weekly data mart."""

from dataclasses import replace
from datetime import datetime, timezone

from tillhouse.model.branch import (
    LINE_CHECKS,
    LINE_TOTAL,
    PRICE_TYPE,
    PRODUCT_CATEGORY,
    SALE_ITEM,
)
from tillhouse.model.feeds import BRANCH_REGISTRY
from tillhouse.model.table import RUN_TIME, Field, ForeignKey, UniqueKey, Table

REVENUE_TYPE = "decimal(18,2)"
END_OF_TIME = datetime(9999, 12, 31, tzinfo=timezone.utc)

_LOAD_DATE = Field("load_date", "timestamp", default=RUN_TIME)

# Branch names are not unique, so rows also record the key of their source branch.
_SOURCE_FIELDS = (
    Field("source_system", "string"),
    Field("source_branch_key", "bigint"),
)

# The warehouse is insert-only, so the first version of a uid always remains current.
_VALIDITY_FIELDS = (
    _LOAD_DATE,
    Field("valid_from", "timestamp", default=RUN_TIME),
    Field("valid_to", "timestamp", required=False, default=END_OF_TIME),
    Field("is_current", "boolean", required=False, default=True),
)


def _dimension_table(entity: str, *fields: Field) -> Table:
    key, uid = f"{entity}_key", f"{entity}_uid"
    columns = (Field(key, "bigint"), Field(uid, "string"), *fields)
    return Table(f"dim_{entity}", columns, primary_key=key, unique=(UniqueKey.of(uid),))


DIM_BRANCH = replace(
    BRANCH_REGISTRY, name="dim_branch", fields=(*BRANCH_REGISTRY.fields, _LOAD_DATE)
)

DIM_CUSTOMER = _dimension_table(
    "customer",
    Field("customer_name", "string", max_length=100),
    *_SOURCE_FIELDS,
    *_VALIDITY_FIELDS,
)

DIM_CATEGORY = _dimension_table(
    "category",
    Field("category_name", "string", max_length=100),
    *_SOURCE_FIELDS,
    *_VALIDITY_FIELDS,
)

DIM_PRODUCT = _dimension_table(
    "product",
    Field("product_name", "string", max_length=100),
    Field("sku", "string"),
    *_SOURCE_FIELDS,
    *_VALIDITY_FIELDS,
)

DIM_SALE = _dimension_table(
    "sale", Field("sale_number", "string", required=False), *_SOURCE_FIELDS
)

DIM_PRODUCT_CATEGORY = Table(
    "dim_product_category",
    (
        Field("product_category_key", "bigint"),
        Field("product_key", "bigint"),
        Field("category_key", "bigint"),
        Field("source_uid", "string"),
        _LOAD_DATE,
    ),
    primary_key="product_category_key",
    unique=(
        UniqueKey.of("source_uid"),
        UniqueKey("pair", ("product_key", "category_key")),
    ),
    foreign_keys=(
        ForeignKey("product_key", DIM_PRODUCT),
        ForeignKey("category_key", DIM_CATEGORY),
    ),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("month_name", "string"),
        Field("day", "int"),
        Field("weekday", "int"),
        Field("weekday_name", "string"),
        Field("is_weekend", "boolean"),
        _LOAD_DATE,
    ),
    primary_key="date_key",
    unique=(UniqueKey.of("full_date"),),
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("sale_item_key", "bigint"),
        Field("customer_key", "bigint"),
        Field("product_key", "bigint"),
        Field("branch_key", "bigint"),
        Field("sale_key", "bigint"),
        Field("sale_date_key", "int"),
        Field("sale_uid", "string"),
        Field("sale_item_uid", "string"),
        Field("quantity", "int"),
        Field("unit_price", PRICE_TYPE),
        LINE_TOTAL,
        Field("sale_date", "timestamp"),
        Field("source_system", "string"),
        Field("source_id", "bigint"),
        Field("source_modified_date", "timestamp"),
        _LOAD_DATE,
        Field("sale_quarter", "int"),
    ),
    primary_key="sale_item_key",
    unique=(UniqueKey.of("sale_item_uid"),),
    checks=LINE_CHECKS,
    foreign_keys=(
        ForeignKey("customer_key", DIM_CUSTOMER),
        ForeignKey("product_key", DIM_PRODUCT),
        ForeignKey("branch_key", DIM_BRANCH),
        ForeignKey("sale_key", DIM_SALE),
        ForeignKey("sale_date_key", DIM_DATE),
    ),
    partition_by=("sale_quarter",),
)

STAR_TABLES = (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_CATEGORY,
    DIM_PRODUCT,
    DIM_SALE,
    DIM_DATE,
    DIM_PRODUCT_CATEGORY,
    FACT_SALES,
)
"""Star schema tables in dependency order: parent tables before child tables."""

# Rejected rows are recorded once per reason, by the first run that encounters them.
SKIPPED_LINE = Table(
    "skipped_line",
    (*SALE_ITEM.fields, Field("reason", "string")),
    primary_key="id",
    scope=("branch_key",),
)

SKIPPED_LINK = Table(
    "skipped_link", PRODUCT_CATEGORY.fields, primary_key="id", scope=("branch_key",)
)

WAREHOUSE_TABLES = (*STAR_TABLES, SKIPPED_LINK, SKIPPED_LINE)

DIM_WEEK = Table(
    "dim_week",
    (
        Field("week_key", "int"),
        Field("week_start_date", "date"),
        Field("week_end_date", "date"),
        Field("year", "int"),
        Field("iso_week", "int"),
        _LOAD_DATE,
    ),
    primary_key="week_key",
    unique=(UniqueKey.of("week_start_date"),),
)

WEEKLY_GRAIN = ("week_key", "branch_key", "product_key")

FACT_WEEKLY_SALES = Table(
    "fact_weekly_sales",
    (
        Field("weekly_sale_key", "bigint"),
        Field("branch_key", "bigint"),
        Field("product_key", "bigint"),
        Field("total_quantity", "bigint", default=0),
        Field("total_revenue", REVENUE_TYPE, default=0),
        Field("sales_count", "bigint", default=0),
        Field("last_update", "timestamp", default=RUN_TIME),
        Field("week_key", "int"),
    ),
    primary_key="weekly_sale_key",
    unique=(UniqueKey("grain", WEEKLY_GRAIN),),
    partition_by=("week_key",),
)
