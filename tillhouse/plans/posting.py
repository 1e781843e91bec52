"""Post till receipts as new sales and sale items.

A receipt is accepted or rejected as a whole. Row uids are derived from the receipt id, so posting
is idempotent: a resent or reposted receipt inserts nothing, even if it now has additional lines.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, when

from tillhouse.functions.identifiers import stable_uid
from tillhouse.model.branch import (
    CUSTOMER_JOIN_KEY,
    PRODUCT_JOIN_KEY,
    SALE_JOIN_KEY,
    CUSTOMER,
    PRICE_TYPE,
    PRODUCT,
    ROW_KEY,
    SALE,
    SALE_ITEM,
)
from tillhouse.model.feeds import TILL_LINE, TILL_RECEIPT
from tillhouse.model.table import Field, Table
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import filter_new_rows
from tillhouse.plans.inserts import insert_returning
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.branches import BranchTables
from tillhouse.sources.stored import AppendOnlyTable

TILL_NAMESPACE = "till"

REJECTED_RECEIPT = Table(
    "rejected_receipt",
    (*TILL_RECEIPT.fields, Field("reason", "string")),
    primary_key="receipt_id",
)

REJECTED_LINE = Table(
    "stray_line",
    (*TILL_LINE.fields, Field("reason", "string")),
    primary_key="line_no",
    scope=("receipt_id",),
)

# The first matching reason is recorded. A null value fails the check that uses it.
_REJECTION_REASON_SQL = f"""CASE
    WHEN sale_date IS NULL THEN 'missing_sale_date'
    WHEN _customer IS NULL THEN 'unknown_customer'
    WHEN _products_known IS NULL THEN 'no_lines'
    WHEN NOT _products_known THEN 'unknown_product'
    WHEN NOT _quantities_valid THEN 'bad_quantity'
    WHEN NOT _prices_valid THEN 'bad_price'
    WHEN NOT _prices_fit OR try_cast(in_total AS {PRICE_TYPE}) IS NULL THEN 'total_too_large'
END"""


class Postings:
    """Tables holding the posted sales and sale items, and the rejected receipts and lines."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.sales = AppendOnlyTable(spark, root, SALE)
        self.sale_items = AppendOnlyTable(spark, root, SALE_ITEM)
        self.rejected_receipts = AppendOnlyTable(spark, root, REJECTED_RECEIPT)
        self.stray_lines = AppendOnlyTable(spark, root, REJECTED_LINE)

    def post(
        self,
        receipts: DataFrame,
        lines: DataFrame,
        branches: BranchTables,
        now: datetime,
    ) -> None:
        """Validate the receipts, insert the accepted ones and quarantine the rest."""
        lines = checkpoint(self._judged_lines(_enrich_lines(receipts, lines, branches)))
        eligible_lines = lines.where("reason IS NULL").withColumn(
            "unit_price", F.round("unit_price", 2)
        )
        validated = checkpoint(_validate_receipts(receipts, eligible_lines, branches))
        run_concurrently(
            self.spark,
            lambda: self._insert(
                validated.where("reason IS NULL"), eligible_lines, branches, now
            ),
            lambda: _set_aside(
                self.rejected_receipts, validated.where("reason IS NOT NULL")
            ),
            lambda: _set_aside(self.stray_lines, lines.where("reason IS NOT NULL")),
        )

    def trace(self, lines: DataFrame) -> DataFrame:
        """Return the sale item for each posted till line, with its sale's customer and total."""
        line_keys = with_till_uids(lines.select(*TILL_LINE.row_key).distinct()).drop(
            "sale_uid"
        )
        items = self.sale_items.read().withColumnRenamed("id", "sale_item_id")
        sales = self.sales.read().withColumnRenamed("id", "sale_id")
        sales = sales.select(*SALE_JOIN_KEY, "customer_id", "in_total")
        return lookup_join(line_keys.join(items, "sale_item_uid"), sales, SALE_JOIN_KEY)

    def _judged_lines(self, lines: DataFrame) -> DataFrame:
        """Add uids, and a rejection ``reason`` for lines that cannot be attached to their receipt."""
        lines = with_till_uids(lines)
        is_late = lit(False)
        if not self.sale_items.is_empty():
            items = self.sale_items.read()
            sales_with_items = items.selectExpr(
                "branch_key", "sale_id AS id"
            ).distinct()
            posted_sales = self.sales.read().join(sales_with_items, list(ROW_KEY))
            posted_sales = posted_sales.selectExpr("sale_uid", "true AS _posted")
            existing_items = items.selectExpr("sale_item_uid", "true AS _stored")
            lines = lookup_join(lines, posted_sales, ["sale_uid"], "left")
            lines = lines.join(existing_items, "sale_item_uid", "left")
            is_late = expr("_posted AND _stored IS NULL")
        reason = when(isnull("branch_key"), "missing_receipt").when(
            is_late, "already_posted"
        )
        return lines.withColumn("reason", reason)

    def _insert(
        self,
        accepted_receipts: DataFrame,
        lines: DataFrame,
        branches: BranchTables,
        now: datetime,
    ) -> None:
        # Lines can arrive before their header, so the sale ids they reference are also reserved.
        referenced_ids = branches[SALE_ITEM].selectExpr("branch_key", "sale_id AS id")
        headers = with_till_uids(
            accepted_receipts.select(
                "receipt_id", "branch_key", "customer_id", "sale_date", "in_total"
            )
        )
        insert_returning(
            self.sales, headers, ["receipt_id"], now, [branches[SALE], referenced_ids]
        )

        # Look up ids in all stored headers, to recover from a run that failed before writing its lines.
        sale_ids = self.sales.read().selectExpr("sale_uid", "id AS sale_id")
        posted_receipts = headers.join(sale_ids, "sale_uid").select(
            "receipt_id", "sale_id"
        )
        items = lookup_join(lines, posted_receipts, ["receipt_id"])
        insert_returning(
            self.sale_items, items, TILL_LINE.row_key, now, [branches[SALE_ITEM]]
        )


def with_till_uids(df: DataFrame, namespace: str = TILL_NAMESPACE) -> DataFrame:
    """Add ``sale_uid``, and also ``sale_item_uid`` if the input has a ``line_no`` column."""
    uids = {"sale_uid": stable_uid(f"{namespace}/sale", "receipt_id")}
    if "line_no" in df.columns:
        uids["sale_item_uid"] = stable_uid(
            f"{namespace}/sale_item", "receipt_id", "line_no"
        )
    return df.withColumns(uids)


def _enrich_lines(
    receipts: DataFrame, lines: DataFrame, branches: BranchTables
) -> DataFrame:
    """Deduplicate lines and add their receipt's branch and a ``_product`` existence flag."""
    receipt_branches = receipts.select("receipt_id", "branch_key").distinct()
    branch_lines = lookup_join(
        lines.distinct(), receipt_branches, ["receipt_id"], "left"
    )
    return lookup_join(
        branch_lines,
        branches.as_parent(PRODUCT, "true AS _product"),
        PRODUCT_JOIN_KEY,
        "left",
    )


def _validate_receipts(
    receipts: DataFrame, lines: DataFrame, branches: BranchTables
) -> DataFrame:
    """Deduplicate receipts and add ``in_total`` and a rejection ``reason`` (null if valid)."""
    quantity_sql = "try_cast(quantity AS int)"
    price_sql = f"try_cast(unit_price AS {PRICE_TYPE})"
    summaries = lines.groupBy("receipt_id").agg(
        expr("every(_product IS NOT NULL) AS _products_known"),
        expr(f"every(({quantity_sql} > 0) IS TRUE) AS _quantities_valid"),
        expr("every((unit_price >= 0) IS TRUE) AS _prices_valid"),
        expr(f"every({price_sql} IS NOT NULL) AS _prices_fit"),
        expr(f"sum({quantity_sql} * {price_sql}) AS in_total"),
    )
    customers = branches.as_parent(CUSTOMER, "true AS _customer")
    return (
        lookup_join(receipts.distinct(), customers, CUSTOMER_JOIN_KEY, "left")
        .join(summaries, "receipt_id", "left")
        .selectExpr(*receipts.columns, "in_total", f"{_REJECTION_REASON_SQL} AS reason")
    )


def _set_aside(target: AppendOnlyTable, df: DataFrame) -> None:
    if not target.is_empty():
        df = filter_new_rows(df, target.read(), [*target.table.row_key, "reason"])
    target.append(df)
