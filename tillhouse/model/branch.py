"""Schemas for the six tables in a branch database.

An ``id`` is unique only within its branch; a uid identifies a row across all branches.
"""

from tillhouse.model.table import RUN_TIME, Check, Field, ForeignKey, UniqueKey, Table

PRICE_TYPE = "decimal(12,2)"
MAX_NAME_LENGTH = 50

ROW_KEY = ("branch_key", "id")
"""Composite key of a branch row. Deduplication by uid keeps the row with the lowest key."""

# Join keys from child tables to their parent tables.
CUSTOMER_JOIN_KEY = ("branch_key", "customer_id")
PRODUCT_JOIN_KEY = ("branch_key", "product_id")
CATEGORY_JOIN_KEY = ("branch_key", "category_id")
SALE_JOIN_KEY = ("branch_key", "sale_id")

LINE_TOTAL = Field("line_total", "decimal(14,2)", computed="quantity * unit_price")
LINE_CHECKS = (
    Check("quantity_positive", "quantity", "quantity > 0"),
    Check("unit_price_not_negative", "unit_price", "unit_price >= 0"),
)


def _branch_table(name: str, *fields: Field, **constraints) -> Table:
    columns = (
        Field("id", "bigint"),
        Field("branch_key", "bigint"),
        *fields,
        Field("modified_date", "timestamp", default=RUN_TIME),
    )
    return Table(name, columns, primary_key="id", scope=("branch_key",), **constraints)


CUSTOMER = _branch_table(
    "customer",
    Field("customer_name", "string", max_length=MAX_NAME_LENGTH),
    Field("customer_uid", "string"),
    unique=(UniqueKey.of("customer_uid"),),
)

PRODUCT = _branch_table(
    "product",
    Field("sku", "string"),
    Field("product_name", "string", max_length=MAX_NAME_LENGTH),
    Field("price", PRICE_TYPE),
    Field("product_uid", "string"),
    unique=(UniqueKey.of("product_uid"), UniqueKey.of("sku")),
    checks=(Check("price_not_negative", "price", "price >= 0"),),
)

CATEGORY = _branch_table(
    "category",
    Field("category_name", "string", max_length=MAX_NAME_LENGTH),
    Field("category_uid", "string"),
    unique=(UniqueKey.of("category_uid"), UniqueKey.of("category_name")),
)

PRODUCT_CATEGORY = _branch_table(
    "product_category",
    Field("product_id", "bigint"),
    Field("category_id", "bigint"),
    Field("uid_product_category", "string"),
    unique=(
        UniqueKey.of("uid_product_category"),
        UniqueKey("pair", ("product_id", "category_id")),
    ),
    foreign_keys=(
        ForeignKey("product_id", PRODUCT, on_delete="cascade"),
        ForeignKey("category_id", CATEGORY),
    ),
)

SALE = _branch_table(
    "sale",
    Field("customer_id", "bigint"),
    Field("sale_date", "timestamp", default=RUN_TIME),
    Field("in_total", PRICE_TYPE, default=0),
    Field("sale_uid", "string"),
    unique=(UniqueKey.of("sale_uid"),),
    foreign_keys=(ForeignKey("customer_id", CUSTOMER),),
)

SALE_ITEM = _branch_table(
    "sale_item",
    Field("sale_id", "bigint"),
    Field("product_id", "bigint"),
    Field("quantity", "int"),
    Field("unit_price", PRICE_TYPE),
    LINE_TOTAL,
    Field("sale_item_uid", "string"),
    unique=(UniqueKey.of("sale_item_uid"),),
    checks=LINE_CHECKS,
    foreign_keys=(
        ForeignKey("sale_id", SALE, on_delete="cascade"),
        ForeignKey("product_id", PRODUCT),
    ),
)

BRANCH_TABLES = (CUSTOMER, PRODUCT, CATEGORY, PRODUCT_CATEGORY, SALE, SALE_ITEM)
"""Branch tables in dependency order: parent tables before child tables."""


def uid_column(table: Table) -> str:
    """Return the name of the uid column, which every table declares as its first unique key."""
    return table.unique[0].columns[0]
