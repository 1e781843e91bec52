"""Test the output and idempotency of jobs that modify branch tables."""

from decimal import Decimal
from unittest.mock import Mock

import pytest

from tests.comparison import read_parquet_bytes, sorted_rows, create_df
from tests.deliveries import EAST, WEST, at
from tillhouse.model.branch import CUSTOMER, PRODUCT, PRODUCT_CATEGORY, SALE, SALE_ITEM
from tillhouse.model.feeds import DELETE_REQUEST, PRODUCT_FEED, TILL_LINE, TILL_RECEIPT
from tillhouse.model.star import DIM_PRODUCT
from tillhouse.operators.integrity import ConstraintError
from tillhouse.plans.catalogue import (
    INVALID_CHANGES,
    apply_product_changes,
    insert_products,
    merge_feed,
)
from tillhouse.plans.deletes import REJECTED_REQUESTS, apply_deletes
from tillhouse.plans.notices import get_latest_changes
from tillhouse.plans.posting import Postings
from tillhouse.plans.totals import recompute_totals
from tillhouse.queries.common import NOW
from tillhouse.reports.quality import stale_product_names
from tillhouse.sources.branches import read_branches
from tillhouse.sources.files import read_table, table_path
from tillhouse.sources.stored import AppendOnlyTable

EARLIER = at("2025-12-01")

FEED = [
    (1, WEST, "A", "Whole milk", "81.005", NOW, None),
    (2, WEST, "A", "Arrived later but is older", "1", EARLIER, None),
    (3, WEST, "N", "Nuts", "one", EARLIER, None),
    (4, WEST, "N", "Nuts", " 5 ", EARLIER, None),
    (5, WEST, "N", "Nuts", "6", EARLIER, None),
] * 2


def test_receipt_posting_is_atomic_and_idempotent_after_crash(
    spark, deliver, tmp_path, monkeypatch
):
    receipts = [
        (receipt_id, WEST, 1, EARLIER, EARLIER, None) for receipt_id in range(1, 7)
    ]
    source_dir = deliver(
        till_receipt=[
            *receipts * 2,
            (7, WEST, 1, None, EARLIER, None),
            (8, 9, 1, EARLIER, EARLIER, None),
        ],
        till_line=[
            *[(1, 1, 1, 2, "1.005"), (1, 2, 1, 1, "-0.004")] * 2,
            (2, 1, 1, 1, "1"),
            (2, 2, 99, 1, "1"),
            (3, 1, 1, 2**31, "1"),
            (4, 1, 1, 1, None),
            (5, 1, 1, 2, "9999999999.99"),
            (99, 1, 1, 1, "1"),
        ],
    )
    postings = Postings(spark, str(tmp_path))
    inputs = [
        read_table(spark, source_dir, table) for table in (TILL_RECEIPT, TILL_LINE)
    ]
    inputs.append(read_branches(spark, source_dir))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            postings.sale_items, "publish", Mock(side_effect=OSError("disk gone"))
        )
        postings.post(*inputs, NOW)
    postings.post(*inputs, NOW)

    assert sorted_rows(postings.sales.read(), "id", "in_total", "modified_date") == [
        (6, Decimal("2.02"), NOW)
    ]
    assert sorted_rows(postings.sale_items.read(), "id", "sale_id", "unit_price") == [
        (6, 6, Decimal("1.01")),
        (7, 6, 0),
    ]
    assert sorted_rows(postings.rejected_receipts.read(), "receipt_id", "reason") == [
        (2, "unknown_product"),
        (3, "bad_quantity"),
        (4, "bad_price"),
        (5, "total_too_large"),
        (6, "no_lines"),
        (7, "missing_sale_date"),
        (8, "unknown_customer"),
    ]
    assert sorted_rows(postings.stray_lines.read(), "receipt_id", "unit_price") == [
        (99, 1)
    ]

    files_before = read_parquet_bytes(tmp_path)
    postings.post(*inputs, NOW)
    assert read_parquet_bytes(tmp_path) == files_before

    inputs[1] = inputs[1].union(create_df(spark, TILL_LINE.ddl, [(1, 3, 1, 1, "50")]))
    postings.post(*inputs, NOW)
    assert postings.sale_items.read().count() == 2
    assert sorted_rows(postings.stray_lines.read_run(2), "line_no", "reason") == [
        (3, "already_posted")
    ]


def test_bulk_insert_is_idempotent(spark, deliver, tmp_path):
    source_dir = deliver(product_feed=FEED)
    feed_df = read_table(spark, source_dir, PRODUCT_FEED)
    catalogue = AppendOnlyTable(spark, str(tmp_path), PRODUCT)
    catalogue.append(read_branches(spark, source_dir)[PRODUCT])

    inserted_count, outcomes_df = insert_products(catalogue, feed_df, NOW)
    assert inserted_count == 1
    assert sorted_rows(outcomes_df, "change_id", "outcome", "product_id")[1:] == [
        (2, "exists", None),
        (3, "invalid", None),
        (4, "inserted", 4),
        (5, "repeat", None),
    ]
    assert sorted_rows(catalogue.read_run(2), "sku", "price", "modified_date") == [
        ("N", 5, NOW)
    ]

    files_before = read_parquet_bytes(tmp_path)
    assert insert_products(catalogue, feed_df, NOW).inserted == 0
    assert read_parquet_bytes(tmp_path) == files_before


def test_merge_feed_is_idempotent(spark, deliver, tmp_path):
    source_dir = deliver(product_feed=FEED)
    feed_df = read_table(spark, source_dir, PRODUCT_FEED)
    first_df = merge_feed(
        read_branches(spark, source_dir)[PRODUCT], feed_df, f"{tmp_path}/once", NOW
    )
    assert sorted_rows(
        first_df.where("action != 'kept'"), "id", "product_name", "price", "action"
    ) == [
        (1, "Whole milk", Decimal("81.01"), "updated"),
        (4, "Nuts", 6, "inserted"),
    ]
    invalid_df = spark.read.parquet(table_path(f"{tmp_path}/once", INVALID_CHANGES))
    assert sorted_rows(invalid_df, "price", "problem") == [("one", "unreadable_price")]

    merged_df = read_branches(spark, f"{tmp_path}/once")[PRODUCT]
    second_df = merge_feed(merged_df, feed_df, f"{tmp_path}/twice", NOW)
    assert sorted_rows(second_df, *PRODUCT.columns) == sorted_rows(
        first_df, *PRODUCT.columns
    )


def test_renamed_product_is_reported_as_stale_in_warehouse(
    spark, deliver, loaded_shops
):
    source_dir = deliver(product_feed=FEED)
    changes_df = get_latest_changes(read_table(spark, source_dir, PRODUCT_FEED))
    branches = read_branches(spark, source_dir)
    updated_branches = branches.replace(
        product=apply_product_changes(branches[PRODUCT], changes_df, NOW)
    )
    stale_df = stale_product_names(
        loaded_shops.read(DIM_PRODUCT), updated_branches, changes_df
    )
    assert sorted_rows(stale_df) == [
        ("west milk", WEST, "A", "Milk", "Whole milk", NOW)
    ]


def test_recompute_totals_updates_only_sales_with_line_items(
    spark, shops_dir, tmp_path
):
    sales_df = recompute_totals(read_branches(spark, shops_dir), str(tmp_path), NOW)
    assert sorted_rows(sales_df, "sale_uid", "in_total", "modified_date")[2:] == [
        ("w2", Decimal("285.50"), NOW),
        ("w3", 19000, NOW),
        ("w4", 7, at("2024-02-29 12:00")),
        ("w5", 0, NOW),
    ]


def test_total_overflow_raises_and_writes_nothing(spark, deliver, tmp_path):
    source_dir = deliver(
        branch_sale_item=[(6, WEST, 3, 2, 2, "9999999999.99", "dear", NOW)]
    )
    with pytest.raises(ConstraintError, match="1:3 in_total_range"):
        recompute_totals(read_branches(spark, source_dir), str(tmp_path), NOW)
    assert not read_parquet_bytes(tmp_path)


def test_deletes_cascade_and_restricted_row_rejects_entire_request(
    spark, deliver, tmp_path
):
    source_dir = deliver(
        delete_request=[
            (1, WEST, 2, 3, None, None, NOW),
            (2, WEST, 3, None, None, None, NOW),
            (2, WEST, None, None, 1, None, NOW),
            (3, EAST, 99, None, 1, None, NOW),
        ]
    )
    requests_df = read_table(spark, source_dir, DELETE_REQUEST)
    apply_deletes(requests_df, read_branches(spark, source_dir), str(tmp_path))

    remaining = read_branches(spark, str(tmp_path))
    assert sorted_rows(remaining[CUSTOMER], "customer_name") == [
        ("Ada",),
        ("Bo",),
        ("Bo East",),
    ]
    assert sorted_rows(remaining[SALE], "sale_uid") == [
        ("e1",),
        ("w1",),
        ("w3",),
        ("w4",),
        ("w5",),
    ]
    assert sorted_rows(remaining[SALE_ITEM], "sale_item_uid") == [
        ("e1a",),
        ("w1a",),
        ("w3a",),
        ("w5a",),
    ]
    assert (remaining[PRODUCT].count(), remaining[PRODUCT_CATEGORY].count()) == (3, 4)
    rejected_df = spark.read.parquet(table_path(str(tmp_path), REJECTED_REQUESTS))
    assert sorted_rows(rejected_df, "request_id", "table_name", "referring_rows") == [
        (2, "customer", 2)
    ]
