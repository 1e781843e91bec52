"""Keep the branches' catalogues up to date from the product feed."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.identifiers import stable_uid
from tillhouse.model.branch import PRODUCT
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.updates import update_from
from tillhouse.plans.inserts import insert_returning, with_local_ids
from tillhouse.plans.notices import (
    SKU_KEY,
    conform_changes,
    get_invalid_changes,
    get_latest_changes,
)
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.branches import get_extract_name
from tillhouse.sources.files import write_tables
from tillhouse.sources.stored import AppendOnlyTable

FEED_NAMESPACE = "feed/product"
INVALID_CHANGES = "invalid_notice"


class InsertResult(NamedTuple):
    """The number of products a bulk insert stored, and the ``outcome`` of every change record."""

    inserted: int
    outcomes: DataFrame


def insert_products(
    catalogue: AppendOnlyTable, feed: DataFrame, now: datetime
) -> InsertResult:
    """Insert products from the feed in arrival order, skipping SKUs the branch already has.

    Each outcome is ``invalid``, ``exists`` (already stored), ``repeat`` (duplicate of an earlier
    record in this feed) or ``inserted``. Only inserted rows have a ``price`` and a ``product_id``.
    """
    changes = checkpoint(conform_changes(feed, now))
    existing_skus = catalogue.read().selectExpr(*SKU_KEY, "true AS _stocked").distinct()
    valid_changes = changes.where("problem IS NULL")
    first_change_ids = valid_changes.groupBy(*SKU_KEY).agg(
        F.min("change_id").alias("_first")
    )
    outcome_sql = """CASE
        WHEN problem IS NOT NULL THEN 'invalid'
        WHEN _stocked THEN 'exists'
        WHEN change_id > _first THEN 'repeat'
        ELSE 'inserted'
    END AS outcome"""
    sku_status = first_change_ids.join(existing_skus, list(SKU_KEY), "left")
    classified = checkpoint(
        lookup_join(changes, sku_status, SKU_KEY, "left").selectExpr(
            *changes.columns, outcome_sql
        )
    )

    to_insert = _with_product_uid(classified.where("outcome = 'inserted'"))
    inserted = insert_returning(catalogue, to_insert, ["change_id"], now)
    results = inserted.selectExpr(
        *SKU_KEY, "'inserted' AS outcome", "price", "id AS product_id"
    )
    outcomes = lookup_join(
        classified.drop("price"), results, [*SKU_KEY, "outcome"], "left"
    )
    return InsertResult(
        inserted.count(),
        outcomes.select("change_id", *SKU_KEY, "outcome", "price", "product_id"),
    )


def apply_product_changes(
    products: DataFrame, changes: DataFrame, now: datetime
) -> DataFrame:
    """Deduplicate products and update the name and price of those whose SKU has a change record."""
    updates = changes.select(*SKU_KEY, "product_name", "price")
    return update_from(products.distinct(), updates, SKU_KEY, now)


def merge_feed(
    products: DataFrame, feed: DataFrame, target_dir: str, now: datetime
) -> DataFrame:
    """Upsert the latest change per SKU, write the catalogue to an empty directory and return it.

    The ``action`` column says whether a product was ``updated``, ``inserted`` or ``kept``. Invalid
    change records are written alongside the catalogue.
    """
    latest_changes = checkpoint(get_latest_changes(feed))
    existing = apply_product_changes(products, latest_changes, now).selectExpr(
        *PRODUCT.columns, "if(updated, 'updated', 'kept') AS action"
    )
    unmatched = lookup_join(
        latest_changes, products.select(*SKU_KEY).distinct(), SKU_KEY, "left_anti"
    )
    inserts = conform_to_schema(
        with_local_ids(_with_product_uid(unmatched), products, ["change_id"]),
        PRODUCT,
        now,
    )
    merged = existing.unionByName(inserts.withColumn("action", lit("inserted")))
    tables = {
        get_extract_name(PRODUCT): merged,
        INVALID_CHANGES: get_invalid_changes(feed),
    }
    return write_tables(products.sparkSession, target_dir, tables)[
        get_extract_name(PRODUCT)
    ]


def _with_product_uid(changes: DataFrame) -> DataFrame:
    return changes.withColumn(
        "product_uid", stable_uid(FEED_NAMESPACE, "change_id", *SKU_KEY)
    )
