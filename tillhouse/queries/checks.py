"""Integrity checks and audits. They return no rows for a clean delivery."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.branch import BRANCH_TABLES, PRODUCT, SALE, SALE_ITEM
from tillhouse.model.feeds import PRODUCT_FEED, TILL_LINE, TILL_RECEIPT
from tillhouse.model.table import Table
from tillhouse.operators import integrity
from tillhouse.operators.sets import union_all
from tillhouse.plans.totals import find_total_mismatches
from tillhouse.reports import quality
from tillhouse.sources.branches import (
    get_extract_name,
    read_branches,
    read_registered_branches,
)
from tillhouse.sources.files import read_table

FEED_TARGET_TABLES = {PRODUCT_FEED: PRODUCT, TILL_RECEIPT: SALE, TILL_LINE: SALE_ITEM}
"""The branch table whose constraints each feed must satisfy."""


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null feed values in columns that the branch tables require."""
    violations = _check_feeds(
        spark, data_dir, integrity.missing_values, list(FEED_TARGET_TABLES)
    )
    return violations.select("table_name", "row_key", "column_name")


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed values that are too long or too large for the branch tables' column types."""
    violations = _check_feeds(
        spark, data_dir, integrity.out_of_bounds, [PRODUCT_FEED, TILL_LINE]
    )
    return violations.select("table_name", "row_key", "rule")


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-positive quantities, and prices that are negative after rounding to cents."""
    branches = read_branches(spark, data_dir)
    till_lines = read_table(spark, data_dir, TILL_LINE)
    till_lines = till_lines.withColumn("unit_price", F.round("unit_price", 2))
    violations = {
        get_extract_name(table): integrity.find_check_violations(
            branches[table], table, table.row_key
        )
        for table in (PRODUCT, SALE_ITEM)
    }
    violations[TILL_LINE.name] = integrity.find_check_violations(
        till_lines, SALE_ITEM, TILL_LINE.row_key
    )
    return _union_with_table_name(violations).selectExpr(
        "table_name", "row_key", "rule", "CAST(value AS decimal(22,2)) AS bad_value"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List primary and unique key values that occur more than once within a branch."""
    branches = read_branches(spark, data_dir)
    return _union_with_table_name(
        {
            table.name: integrity.find_duplicate_keys(branches[table], table)
            for table in BRANCH_TABLES
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned rows, whose foreign key has no matching parent in the same branch."""
    branches = read_branches(spark, data_dir)
    return _union_with_table_name(
        {
            table.name: integrity.find_orphans(branches[table], table, branches.read)
            for table in BRANCH_TABLES
            if table.foreign_keys
        }
    )


def check_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products whose SKU is not a valid 13-digit barcode."""
    return quality.invalid_barcodes(read_branches(spark, data_dir))


def audit_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose header total does not match the sum of their lines."""
    return find_total_mismatches(read_branches(spark, data_dir))


def shared_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uids found in multiple branches, which takes precedence, and whether values conflict."""
    return quality.shared_uids(read_registered_branches(spark, data_dir))


def _check_feeds(
    spark: SparkSession,
    data_dir: str,
    check: Callable[..., DataFrame],
    feeds: Sequence[Table],
) -> DataFrame:
    return _union_with_table_name(
        {
            feed.name: check(
                read_table(spark, data_dir, feed),
                FEED_TARGET_TABLES[feed],
                feed.row_key,
            )
            for feed in feeds
        }
    )


def _union_with_table_name(violations_by_table: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in violations_by_table.items()
    )
