"""The product change feed: each event sets a branch SKU's name and price from a given time onward."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from tillhouse.model.branch import MAX_NAME_LENGTH, PRODUCT
from tillhouse.operators.conform import coerce_sql, conform_to_schema, is_numeric_string
from tillhouse.operators.sets import first_per_key

SKU_KEY = ("branch_key", "sku")

CHANGE_ORDER = ("changed_at", "change_id")
"""Changes are applied in this order, regardless of arrival order."""

_PRICE_SQL = coerce_sql(PRODUCT.field("price"), "string")


def change_rejection_reason() -> Column:
    """Return the first validation error for a raw change, or null if it is valid."""
    return expr(f"""CASE
            WHEN sku IS NULL OR product_name IS NULL OR price IS NULL THEN 'missing_value'
            WHEN char_length(product_name) > {MAX_NAME_LENGTH} THEN 'name_too_long'
            WHEN NOT {is_numeric_string("price")} THEN 'unreadable_price'
            WHEN {_PRICE_SQL} IS NULL THEN 'price_overflow'
            WHEN {_PRICE_SQL} < 0 THEN 'negative_price'
        END""")


def conform_changes(feed: DataFrame, now: datetime) -> DataFrame:
    """Deduplicate changes, add ``problem`` and apply the product schema's types and defaults."""
    validated = (
        feed.drop("remark").distinct().withColumn("problem", change_rejection_reason())
    )
    return conform_to_schema(
        validated, PRODUCT, now, keep=[*CHANGE_ORDER, "problem"]
    ).drop("id", "product_uid")


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the valid changes with the price cast to decimal. Duplicates are not removed."""
    valid = feed.where(change_rejection_reason().isNull())
    return valid.selectExpr(
        *SKU_KEY, *CHANGE_ORDER, "product_name", f"{_PRICE_SQL} AS price"
    )


def get_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid changes with their raw values and a ``problem`` column."""
    return (
        feed.withColumn("problem", change_rejection_reason())
        .where("problem IS NOT NULL")
        .distinct()
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest valid change for each branch and SKU."""
    return first_per_key(
        get_valid_changes(feed), SKU_KEY, [desc(column) for column in CHANGE_ORDER]
    )
