"""Streaming results must be the same regardless of batch boundaries, restarts and replays."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import (
    assert_matches,
    read_parquet_bytes,
    sorted_rows,
    run_sql,
    create_df,
)
from tests.deliveries import WEST, at
from tillhouse.model.branch import SALE, SALE_ITEM
from tillhouse.model.feeds import PRODUCT_FEED, TILL_RECEIPT
from tillhouse.model.star import SKIPPED_LINE
from tillhouse.model.table import Field, Table
from tillhouse.plans.mart import Mart
from tillhouse.queries.common import NOW
from tillhouse.queries.sql import get_query_sql
from tillhouse.sources.branches import read_branches, read_registry
from tillhouse.sources.files import read_table
from tillhouse.streaming import sinks
from tillhouse.streaming.facts import FactStream
from tillhouse.streaming.inbox import await_all, deliver_in_order, read_inbox, replay
from tillhouse.streaming.matching import LineMatcher
from tillhouse.streaming.prices import PriceList
from tillhouse.streaming.receipts import ReceiptIntake
from tillhouse.streaming.visits import VisitSessionizer


def write_to_stream(spark, inbox, table, rows):
    """Append rows to the inbox and return a streaming DataFrame for the table."""
    batch_df = create_df(spark, table.as_delivered().ddl, rows)
    batch_df.coalesce(1).write.mode("append").parquet(f"{inbox}/{table.name}")
    return read_inbox(spark, str(inbox), table)


def test_upsert_table_handles_deletes_replays_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    schema = Table("stock", (Field("k", "int"), Field("v", "string")), primary_key="k")
    table, expected = sinks.UpsertTable(spark, str(tmp_path), schema), {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: "c", 3: "d"}, []),
        ({4: "e"}, [1]),
        ({}, []),
        ({}, [2]),
    ]
    batches += [({}, [3, 4]), ({1: "f"}, [])]
    for batch_id, (changes, deleted_keys) in enumerate(batches):
        deletes_df = create_df(spark, "k int", zip(deleted_keys))
        table.upsert(
            create_df(spark, schema.ddl, changes.items()), batch_id, deletes_df
        )
        expected = {
            k: v for k, v in (expected | changes).items() if k not in deleted_keys
        }
        assert dict(sorted_rows(table.read())) == expected

    table.upsert(create_df(spark, schema.ddl, [(1, "replayed")]), len(batches) - 1)
    assert dict(sorted_rows(table.read())) == expected


def test_replay_recovers_from_crash_after_write(spread_spark, awkward_dir, tmp_path):
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "job")
    feed = {PRODUCT_FEED: read_table(spread_spark, awkward_dir, PRODUCT_FEED)}
    healthy_job = PriceList(spread_spark, root)
    failing_job = PriceList(spread_spark, root)

    def upsert_and_crash(batch_df, batch_id):
        healthy_job.prices.upsert(batch_df, batch_id)
        raise OSError("lost before the progress was saved")

    failing_job.prices.upsert = upsert_and_crash
    for _ in deliver_in_order(feed, "changed_at", inbox, deliveries=2):
        with pytest.raises(StreamingQueryException, match="lost before"):
            await_all(failing_job.start(read_inbox(spread_spark, inbox, PRODUCT_FEED)))
        await_all(healthy_job.start(read_inbox(spread_spark, inbox, PRODUCT_FEED)))
    assert_matches(
        healthy_job.prices.read(),
        run_sql(awkward_dir, get_query_sql("stream_current_prices")),
    )


def test_crash_between_fact_and_mart_writes_does_not_lose_or_duplicate_rows(
    spark, warehouse, shops_dir, tmp_path, monkeypatch
):
    mart = Mart(spark, str(tmp_path / "mart"))
    registry = read_registry(spark, shops_dir)
    branches = read_branches(spark, shops_dir)
    job = FactStream(warehouse, registry, lambda: branches, lambda: NOW, mart)
    lines = [
        (9, WEST, 2, 1, 10, "1", "new", at("2025-01-01")),
        (8, WEST, 2, 1, 99, "1", "new", at("2025-01-02")),
        (7, WEST, 2, 1, 99, "1", "w1a", at("2025-01-02")),
    ]
    stream_df = write_to_stream(spark, tmp_path / "inbox", SALE_ITEM, lines * 2)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk gone"
    ):
        patch.setattr(mart.sales, "replace", Mock(side_effect=OSError("disk gone")))
        await_all(job.start(stream_df))
    fact_bytes = read_parquet_bytes(Path(warehouse.root, "fact_sales"))
    await_all(job.start(stream_df))

    assert read_parquet_bytes(Path(warehouse.root, "fact_sales")) == fact_bytes
    week_df = mart.sales.read([202301]).where(f"branch_key = {WEST}")
    assert sorted_rows(week_df, "total_quantity", "sales_count") == [(15, 2)]


def test_skipped_line_is_loaded_once_its_header_arrives(
    spark, warehouse, shops_dir, deliver
):
    source, now = shops_dir, NOW
    registry = read_registry(spark, source)
    job = FactStream(
        warehouse, registry, lambda: read_branches(spark, source), lambda: now
    )

    def store_line(*line):
        job.store(create_df(spark, SALE_ITEM.as_delivered().ddl, [line]))

    store_line(6, WEST, 6, 1, 1, "1", "before its header", NOW)
    assert sorted_rows(warehouse.read(SKIPPED_LINE), "id", "reason") == [
        (6, "missing_sale")
    ]
    source, now = deliver(
        branch_sale=[(6, WEST, 1, NOW, "0", "w6", NOW)]
    ), NOW + timedelta(hours=1)
    store_line(7, WEST, 6, 1, 1, "1", "after its header", NOW)
    assert sorted_rows(warehouse.facts().where("sale_uid = 'w6'"), "source_id") == [
        (6,),
        (7,),
    ]


def test_late_sale_merges_visits_and_duplicate_sale_counts_once(spark, tmp_path):
    job = VisitSessionizer(spark, str(tmp_path))

    def create_batch(*sales):
        rows = [
            (n, WEST, 1, at(f"2023-01-01 {time}"), "0", f"s{n}", NOW)
            for n, time in sales
        ]
        return create_df(spark, SALE.ddl, rows)

    job.store(create_batch((1, "10:00"), (2, "11:00"), (3, "15:00")), 0)
    assert job.visits.read().count() == 3
    for _ in range(2):
        job.store(create_batch((4, "10:30"), (2, "11:00")), 1)
    assert sorted_rows(
        job.visits.read(), "visit_start", "visit_end", "sales_count"
    ) == [
        (at("2023-01-01 10:00"), at("2023-01-01 11:00"), 3),
        (at("2023-01-01 15:00"), at("2023-01-01 15:00"), 1),
    ]


def test_counts_receipts_within_one_day_of_arrival_and_quarantines_others(
    spread_spark, tmp_path
):
    receipts = [
        (1, WEST, 1, at("2025-03-11 12:00:00"), at("2025-03-10 12:00:00"), None),
        (2, WEST, 1, at("2025-03-11 12:00:01"), at("2025-03-10 12:00:00"), None),
        (3, WEST, 1, None, at("2025-03-10 12:00:00"), None),
        (4, WEST, None, at("2025-03-09 12:00:01"), at("2025-03-10 12:00:01"), None),
        (5, WEST, 1, at("2025-03-09 12:00:00"), at("2025-03-10 12:00:01"), None),
    ]
    job = ReceiptIntake(spread_spark, str(tmp_path / "job"))
    tables = {TILL_RECEIPT: create_df(spread_spark, TILL_RECEIPT.ddl, receipts * 2)}
    replay(tables, "received_at", str(tmp_path / "inbox"), job.start, deliveries=2)
    assert sorted_rows(job.counts.read()) == [
        (WEST, at("2025-03-09 12:00"), 1, 1, 1),
        (WEST, at("2025-03-11 12:00"), 1, 0, 0),
    ]
    assert sorted_rows(job.set_aside.read(), "receipt_id", "reason") == [
        (2, "dated_ahead"),
        (3, "missing_sale_date"),
        (5, "overdue"),
    ]


def test_counts_receipts_regardless_of_date_and_arrival_order(spark, tmp_path):
    job = ReceiptIntake(spark, str(tmp_path))
    recent_receipt = (1, WEST, 1, NOW, NOW, None)
    epoch_receipts = [
        (2, WEST, 1, at("1970-01-01 00:00"), at("1970-01-01 00:05"), None),
        (3, WEST, 1, at("1969-12-31 23:30"), at("1969-12-31 23:35"), None),
        (4, WEST, 1, None, at("1969-12-31 23:35"), None),
    ]
    batches = [
        [recent_receipt],
        [*epoch_receipts, recent_receipt],
        [(5, *recent_receipt[1:]), *epoch_receipts],
    ]
    for batch_id in (0, 1, 2, 2):
        job.store(create_df(spark, TILL_RECEIPT.ddl, batches[batch_id]), batch_id)
    assert sorted_rows(job.counts.read(), "hour_start", "receipts") == [
        (at("1969-12-31 23:00"), 1),
        (at("1970-01-01 00:00"), 1),
        (NOW, 2),
    ]
    assert sorted_rows(job.set_aside.read(), "receipt_id") == [(4,)]


def match(job, lines, sales):
    """Write ``(id, sale_id, time)`` lines and ``(id, time)`` headers, then run the job on them."""
    lines = [
        (n, WEST, sale_id, 1, 1, "1", f"l{n}", at(time)) for n, sale_id, time in lines
    ]
    sales = [(n, WEST, 1, NOW, "0", f"s{n}", at(time)) for n, time in sales]
    batches = (SALE_ITEM, lines), (SALE, sales)
    await_all(
        job.start(
            *(
                write_to_stream(job.spark, f"{job.root}/inbox", *batch)
                for batch in batches
            )
        )
    )


def test_buffered_rows_match_across_restarts_and_are_then_evicted(
    spread_spark, tmp_path
):
    job = LineMatcher(spread_spark, str(tmp_path), disorder=timedelta(hours=1))
    # Daylight saving time starts between these two days in the session time zone.
    match(
        job,
        [(1, 1, "2024-03-09 12:00"), (2, 1, "2024-03-09 11:59:59")],
        [(7, "2024-03-09")],
    )
    match(job, [(3, 8, "2024-06-01")], [(1, "2024-03-10 12:00")] * 2)
    match(job, [], [(9, "2024-06-01")])
    assert [sorted_rows(job.waiting(table), "id") for table in (SALE_ITEM, SALE)] == [
        [(3,)],
        [(9,)],
    ]

    match(job, [(4, 7, "2024-03-09")], [])
    assert sorted_rows(job.read(), "id", "sale_uid", "line_came_first") == [
        (1, "s1", True)
    ]
    late_rows = sorted_rows(job.late_rows.read(), "table_name", "id", "reason")
    assert late_rows == [("sale_item", 4, "too_late")]


def test_matches_lines_with_any_date_and_weeks_out_of_order(spark, tmp_path):
    job = LineMatcher(spark, str(tmp_path))
    event_times = dict(
        enumerate(["1969-12-31 23:30", "1970-01-01", "2024-05-01", "2999-01-01"], 1)
    )
    match(job, [(n, n, event_times[n]) for n in (1, 2, 4)], event_times.items())
    match(job, [(5, 5, "2024-05-22")], [(5, "2024-05-22")])
    match(job, [(3, 3, "2024-05-01 02:00"), (5, 5, "2024-05-22")], [])
    assert (
        sorted_rows(job.read(), "id") == [(n,) for n in range(1, 6)]
        and job.late_rows.is_empty()
    )
