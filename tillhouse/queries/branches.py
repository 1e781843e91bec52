"""Branch table maintenance: receipt posting, product changes, sale totals and deletes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.branch import BRANCH_TABLES, LINE_TOTAL, PRODUCT, ROW_KEY
from tillhouse.model.feeds import DELETE_REQUEST, PRODUCT_FEED, TILL_LINE, TILL_RECEIPT
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.sets import union_all
from tillhouse.plans.catalogue import insert_products, merge_feed
from tillhouse.plans.deletes import (
    apply_deletes,
    find_blocked_targets,
    find_existing_targets,
)
from tillhouse.plans.draws import deduplicate_basket_lines
from tillhouse.plans.notices import SKU_KEY, conform_changes
from tillhouse.plans.posting import TILL_NAMESPACE, Postings, with_till_uids
from tillhouse.plans.repair import repair_branches
from tillhouse.plans.sync import sync_branches
from tillhouse.plans.totals import recompute_totals
from tillhouse.queries.common import NOW
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.branches import read_branches
from tillhouse.sources.files import read_table
from tillhouse.sources.stored import AppendOnlyTable

log = logging.getLogger(__name__)


def post_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the valid till receipts as new sales, and return the stored values for each line."""
    lines = read_table(spark, data_dir, TILL_LINE)
    receipts = read_table(spark, data_dir, TILL_RECEIPT)
    postings = Postings(spark, create_scratch_folder(spark, "postings"))
    postings.post(receipts, lines, read_branches(spark, data_dir), NOW)
    return postings.trace(lines).select(
        "receipt_id",
        "line_no",
        "branch_key",
        "sale_id",
        "sale_item_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        "in_total",
    )


def assign_row_uids(
    spark: SparkSession, data_dir: str, namespace: str = TILL_NAMESPACE
) -> DataFrame:
    """Assign till receipts and their lines deterministic uids that are stable across retries."""
    keys = read_table(spark, data_dir, TILL_LINE).select(*TILL_LINE.row_key).distinct()
    return with_till_uids(keys, namespace)


def dedupe_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first scan of each product on a receipt."""
    return deduplicate_basket_lines(
        read_table(spark, data_dir, TILL_LINE), ["receipt_id"], "line_no"
    )


def update_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each sale's total from its lines."""
    sales = recompute_totals(
        read_branches(spark, data_dir), create_scratch_folder(spark, "sales"), NOW
    )
    return sales.select(
        *ROW_KEY, "customer_id", "sale_date", "in_total", "sale_uid", "modified_date"
    )


def conform_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw product changes to the product schema, setting ``problem`` on invalid records."""
    changes = conform_changes(read_table(spark, data_dir, PRODUCT_FEED), NOW)
    return changes.select(
        "change_id", *SKU_KEY, "product_name", "price", "modified_date", "problem"
    )


def insert_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-insert the feed's products into a copy of the catalogues, skipping key conflicts."""
    catalogue = AppendOnlyTable(
        spark, create_scratch_folder(spark, "catalogue"), PRODUCT
    )
    catalogue.append(read_branches(spark, data_dir)[PRODUCT].distinct())
    inserted_count, outcomes = insert_products(
        catalogue, read_table(spark, data_dir, PRODUCT_FEED), NOW
    )
    log.info("%d products inserted", inserted_count)
    return outcomes


def merge_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest names and prices into the catalogues."""
    products = read_branches(spark, data_dir)[PRODUCT]
    feed = read_table(spark, data_dir, PRODUCT_FEED)
    return merge_feed(
        products, feed, create_scratch_folder(spark, "catalogue"), NOW
    ).selectExpr(
        *SKU_KEY,
        "if(action = 'inserted', NULL, id) AS old_id",
        "id",
        "product_uid",
        "product_name",
        "price",
        "modified_date",
        "action",
    )


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delete requests that are blocked by foreign key references."""
    branches = read_branches(spark, data_dir)
    targets = find_existing_targets(
        read_table(spark, data_dir, DELETE_REQUEST), branches
    )
    return find_blocked_targets(targets, branches).select(
        "request_id", "branch_key", "table_name", "row_id", "referring_rows"
    )


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the unblocked delete requests, and list every deleted row."""
    requests = read_table(spark, data_dir, DELETE_REQUEST)
    target_dir = create_scratch_folder(spark, "branches")
    return apply_deletes(requests, read_branches(spark, data_dir), target_dir)


def repair_branch_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates, remap foreign keys and quarantine invalid rows; return the repair log."""
    return repair_branches(
        read_branches(spark, data_dir), create_scratch_folder(spark, "repaired"), NOW
    )


def sync_branch_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update every shared uid to its latest version, and return each target row as stored."""
    target_dir = create_scratch_folder(spark, "synced")
    join_key = ["table_name", *ROW_KEY]
    outcomes = sync_branches(read_branches(spark, data_dir), target_dir, NOW)
    synced = read_branches(spark, target_dir)
    synced_rows = union_all(
        synced[table].selectExpr("*", f"'{table.name}' AS table_name")
        for table in BRANCH_TABLES
    )
    return outcomes.join(
        prefilter_by_keys(synced_rows, outcomes, join_key), join_key
    ).selectExpr(
        *outcomes.columns,
        "coalesce(customer_name, product_name, category_name) AS name",
        f"CAST(coalesce(price, in_total, {LINE_TOTAL.computed}) AS {LINE_TOTAL.type}) AS amount",
        "modified_date",
    )
