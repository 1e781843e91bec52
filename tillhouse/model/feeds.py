"""Schemas for head-office reference data and unvalidated change feeds for the branches."""

from tillhouse.model.table import Field, UniqueKey, Table

BRANCH_REGISTRY = Table(
    "branch_registry",
    (
        Field("branch_key", "bigint"),
        Field("branch_name", "string"),
        Field("database_name", "string"),
        Field("city", "string", required=False),
        Field("region", "string", required=False),
    ),
    primary_key="branch_key",
    unique=(UniqueKey.of("database_name"),),
)

CATEGORY_KEYWORD = Table(
    "category_keyword",
    (
        Field("rule_id", "bigint"),
        Field("priority", "int"),
        Field("keyword", "string"),
        Field("category_name", "string"),
        Field("is_popular", "boolean"),
    ),
    primary_key="rule_id",
)

PRODUCT_FEED = Table(
    "product_feed",
    (
        Field("change_id", "bigint"),
        Field("branch_key", "bigint"),
        Field("sku", "string", required=False),
        Field("product_name", "string", required=False),
        Field("price", "string", required=False),
        Field("changed_at", "timestamp"),
        Field("remark", "string", required=False),
    ),
    primary_key="change_id",
)

TILL_RECEIPT = Table(
    "till_receipt",
    (
        Field("receipt_id", "bigint"),
        Field("branch_key", "bigint"),
        Field("customer_id", "bigint", required=False),
        Field("sale_date", "timestamp", required=False),
        Field("received_at", "timestamp"),
        Field("remark", "string", required=False),
    ),
    primary_key="receipt_id",
)

TILL_LINE = Table(
    "till_line",
    (
        Field("receipt_id", "bigint"),
        Field("line_no", "int"),
        Field("product_id", "bigint", required=False),
        Field("quantity", "bigint", required=False),
        Field("unit_price", "decimal(20,4)", required=False),
    ),
    primary_key="line_no",
    scope=("receipt_id",),
)

DELETE_REQUEST = Table(
    "delete_request",
    (
        Field("request_id", "bigint"),
        Field("branch_key", "bigint"),
        Field("sale_id", "bigint", required=False),
        Field("product_id", "bigint", required=False),
        Field("customer_id", "bigint", required=False),
        Field("category_id", "bigint", required=False),
        Field("requested_at", "timestamp"),
    ),
    primary_key="request_id",
)
