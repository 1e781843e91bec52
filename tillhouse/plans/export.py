"""Denormalized fact exports for users and tools that do not work with the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.period import Period
from tillhouse.model.star import DIM_CUSTOMER, DIM_PRODUCT, DIM_SALE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.files import write_tables

EXPORT_TABLE = "period_facts"


def export_facts(
    warehouse: Warehouse,
    target_dir: str,
    period: Period,
    branch_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Write a period's facts, with keys resolved to names, to an empty directory and return them."""
    facts = pack_uids(warehouse.facts(period, branch_keys))
    enriched = warehouse.with_attributes(facts, DIM_SALE, "sale_number", few=True)
    enriched = warehouse.with_attributes(enriched, DIM_CUSTOMER, "customer_name")
    enriched = warehouse.with_attributes(enriched, DIM_PRODUCT, "product_name", "sku")
    export_df = unpack_uids(enriched).selectExpr(
        "sale_item_uid",
        "sale_date",
        "source_system AS branch_name",
        "sale_number",
        "customer_name",
        "product_name",
        "sku",
        "quantity",
        "line_total",
    )
    return write_tables(warehouse.spark, target_dir, {EXPORT_TABLE: export_df})[
        EXPORT_TABLE
    ]
