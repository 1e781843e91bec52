"""Check that jobs do not shuffle or write more data than necessary."""

import uuid
from datetime import date

import pytest
from pyspark.sql.functions import broadcast, expr, lit

from tests.comparison import get_executed_plan, sorted_rows, create_df
from tests.traffic import fake_uid_sql, measure_shuffle_bytes, collect_stage_metrics
from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.learning.recommendations import recommend
from tillhouse.model.branch import ROW_KEY, SALE_ITEM
from tillhouse.model.feeds import DELETE_REQUEST
from tillhouse.model.period import Period
from tillhouse.model.star import DIM_SALE, FACT_SALES
from tillhouse.model.table import Field, UniqueKey, Table
from tillhouse.operators import joins
from tillhouse.operators.integrity import ConstraintError, require_sound
from tillhouse.operators.joins import lookup_join, lookup_join_by_id
from tillhouse.operators.sets import drop_duplicate_rows
from tillhouse.plans import repair
from tillhouse.plans.compaction import compact_warehouse
from tillhouse.plans.deletes import apply_deletes
from tillhouse.plans.dimensions import resolve_product_category_pairs
from tillhouse.plans.drills import audit_fact_keys
from tillhouse.plans.export import export_facts
from tillhouse.plans.load import LoadRun
from tillhouse.plans.mart import Mart, aggregate_weekly_sales
from tillhouse.plans.reconcile import reconcile
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.common import NOW
from tillhouse.queries.warehouse import onboard_branch
from tillhouse.sources import uid_index
from tillhouse.sources.branches import read_branches, read_registered_branches
from tillhouse.sources.files import create_empty_df

NUM_LINES = 20_000
UID_TEXT_BYTES = 36 * NUM_LINES
"""Bytes needed to shuffle the line uids once as strings, excluding all other columns."""


@pytest.fixture(scope="module")
def lines(spark):
    return spark.range(1000, 1000 + NUM_LINES, 1, 2).selectExpr(
        "id",
        "1L AS branch_key",
        "id div 4 AS sale_id",
        "1L AS product_id",
        "1 AS quantity",
        "cast(1 AS decimal(12,2)) AS unit_price",
        f"{fake_uid_sql('id')} AS sale_item_uid",
        "timestamp_seconds(0) AS modified_date",
    )


@pytest.fixture
def busy_warehouse(spread_spark, warehouse, lines):
    """The two-shop warehouse plus one fact per line, read with broadcast joins disabled."""
    keys_df = lines.selectExpr("id AS sale_item_key", "sale_item_uid")
    template_df = warehouse.facts().drop(*keys_df.columns).limit(1)
    warehouse.tables[FACT_SALES].append(keys_df.crossJoin(broadcast(template_df)))
    return Warehouse(spread_spark, warehouse.root)


def test_packed_uids_are_compact_and_round_trip(spark):
    # Synthetic test data: two valid UUIDs, followed by values that are not canonical UUIDs.
    uid = str(uuid.UUID(int=2**127 + 0xABCDEF))
    nil_uid = str(uuid.UUID(int=0))
    values = [
        uid,
        nil_uid,
        uid.upper(),
        f"{uid}\n",
        uid.replace("-", ""),
        "x" * 16,
        "",
        "🎁",
        None,
    ]
    df = create_df(spark, "id int, sale_uid string", list(enumerate(values)))
    packed_df = pack_uids(df)
    assert sorted_rows(packed_df.where("length(sale_uid) = 16"), "id") == [(0,), (1,)]
    assert packed_df.select("sale_uid").distinct().count() == len(values)
    assert sorted_rows(unpack_uids(packed_df)) == list(enumerate(values))


def test_lookup_join_shuffle_size_is_close_to_plain_join(spread_spark):
    df = spread_spark.range(50_000).selectExpr("id AS value", "id % 7 AS scope", "id")
    lookup_df = df.select("scope", "id")
    join_keys = ["scope", "id"]
    baseline_bytes = measure_shuffle_bytes(
        spread_spark, df.join(lookup_df, join_keys).count
    )
    assert (
        measure_shuffle_bytes(spread_spark, lookup_join(df, lookup_df, join_keys).count)
        < 1.25 * baseline_bytes
    )
    assert lookup_join(df, lookup_df, join_keys).columns == ["scope", "id", "value"]
    assert lookup_join(lookup_df, df, join_keys, "left_semi").columns == join_keys


def test_facts_use_zstd_compression(loaded_shops):
    files = loaded_shops.tables[FACT_SALES].live_files()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_detects_new_lines_without_shuffling_them(spark, warehouse, lines):
    def count_pending():
        with LoadRun(warehouse, NOW)._pending(lines) as pending_df:
            assert pending_df.where("NOT uid_taken").count() == NUM_LINES

    assert measure_shuffle_bytes(spark, count_pending) < UID_TEXT_BYTES


def test_foreign_key_audit_does_not_shuffle_facts(spark, busy_warehouse):
    def run_audit():
        totals = sorted_rows(
            audit_fact_keys(busy_warehouse), "sum(fact_count)", "sum(orphan_facts)"
        )
        assert totals == [(NUM_LINES + 6, 0)]

    assert measure_shuffle_bytes(spark, run_audit) < 4 * NUM_LINES


def test_uid_index_is_smaller_than_raw_uid_strings(busy_warehouse, monkeypatch):
    monkeypatch.setattr(uid_index, "UNINDEXED_ROWS", 0)
    busy_warehouse.indexes[FACT_SALES].merge()
    sizes = busy_warehouse.tables[FACT_SALES].folder.file_sizes(
        "_uid_index/*/*.parquet"
    )
    assert 0 < sum(sizes.values()) < UID_TEXT_BYTES


def test_with_uids_shuffles_packed_uids(spark, busy_warehouse):
    facts_df = busy_warehouse.facts().select(
        "sale_item_uid", "customer_key", "product_key"
    )
    assert (
        measure_shuffle_bytes(spark, busy_warehouse.with_uids(facts_df).collect)
        < 2 * UID_TEXT_BYTES
    )


def test_sequential_key_uniqueness_check_does_not_shuffle_every_row(spark):
    table = Table("keys", (Field("id", "bigint"),), "id")
    keys_df = spark.range(-100, NUM_LINES)
    assert (
        measure_shuffle_bytes(spark, lambda: require_sound(keys_df, table)) < NUM_LINES
    )
    for duplicate_id in (-1, 64):
        with pytest.raises(ConstraintError, match=f"id_unique {duplicate_id}"):
            require_sound(
                keys_df.union(spark.range(duplicate_id, duplicate_id + 1)), table
            )


def test_compacted_files_are_smaller_than_raw_uid_strings(busy_warehouse):
    compact_warehouse(busy_warehouse)
    assert sum(busy_warehouse.tables[FACT_SALES].live_files().values()) < UID_TEXT_BYTES


def test_deletes_do_not_shuffle_unaffected_rows(spark, shops_dir, lines, tmp_path):
    branches = read_branches(spark, shops_dir).replace(
        sale_item=lines.union(lines.limit(5))
    )
    requests_df = create_empty_df(spark, DELETE_REQUEST.ddl)
    target = str(tmp_path)
    assert (
        measure_shuffle_bytes(
            spark, lambda: apply_deletes(requests_df, branches, target)
        )
        < UID_TEXT_BYTES
    )
    assert read_branches(spark, target)[SALE_ITEM].count() == NUM_LINES


def test_branch_onboarding_joins_on_packed_uids(spark, shops_dir):
    report_df = onboard_branch(spark, shops_dir, "shop_east").where(
        "table_name = 'dim_sale'"
    )
    assert "unhex(replace(sale_uid" in get_executed_plan(report_df)
    assert ("e1", True) in sorted_rows(report_df, "uid", "is_new")


def test_repair_shuffles_only_merge_candidates(spark, lines):
    duplicate_df = lines.where("id = 1000").withColumn("id", lit(7).cast("long"))

    def find_merges():
        assert sorted_rows(
            repair._find_merges(lines.union(duplicate_df), SALE_ITEM)
        ) == [(1, 1000, 7)]

    assert measure_shuffle_bytes(spark, find_merges) < UID_TEXT_BYTES


def test_recommendations_shuffle_numeric_product_ids(spread_spark):
    """Each of 1,000 customers has bought 20 of 2,000 products."""
    facts_df = spread_spark.range(0, NUM_LINES, 1, 2).selectExpr(
        "1L AS branch_key",
        f"{fake_uid_sql('id div 20')} AS customer_uid",
        f"{fake_uid_sql('id % 2000')} AS product_uid",
    )
    assert (
        measure_shuffle_bytes(spread_spark, lambda: recommend(facts_df).collect())
        < 12 * UID_TEXT_BYTES
    )


def test_export_keeps_uids_packed_across_three_joins(spark, busy_warehouse, tmp_path):
    period = Period(date(2020, 1, 1), date(2026, 1, 1))
    target = str(tmp_path / "export")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: export_facts(busy_warehouse, target, period)
    )
    assert UID_TEXT_BYTES < shuffle_bytes < 3 * UID_TEXT_BYTES


def test_lookup_join_by_sequential_id_does_not_shuffle_left_side(spread_spark):
    df = spread_spark.range(NUM_LINES).selectExpr(
        "id % 500 AS id", f"{fake_uid_sql('id')} AS uid"
    )
    lookup_df = spread_spark.range(500).selectExpr("id", "-id AS key")
    assert (
        measure_shuffle_bytes(
            spread_spark, lambda: lookup_join_by_id(df, lookup_df, ["id"]).collect()
        )
        < NUM_LINES
    )


@pytest.mark.parametrize(
    "repeated, most_pages", [([], 100), ([(1, 63, 9)], 100), ([], 1)]
)
def test_lookup_join_by_id_matches_left_join(spark, monkeypatch, repeated, most_pages):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most_pages)
    ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1, None]
    join_keys = ["scope", "id"]
    lookup_rows = [(1, id, key or None) for key, id in enumerate(ids)] + [
        (None, 0, 8),
        *repeated,
    ]
    lookup_df = create_df(spark, "scope int, id bigint, key bigint", lookup_rows)
    input_rows = [(scope, id) for scope in (1, 2, None) for id in (*ids, 5, 500)]
    df = create_df(spark, "scope int, id bigint", input_rows)
    actual_df = lookup_join_by_id(df, lookup_df, join_keys)
    expected_df = df.join(lookup_df, join_keys, "left")
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


def test_large_batch_uid_lookup_does_not_write_index(
    busy_warehouse, lines, monkeypatch
):
    monkeypatch.setattr(uid_index, "UNINDEXED_ROWS", 0)
    monkeypatch.setattr(uid_index, "MAX_STRETCHES", 100)
    matched_df = busy_warehouse.indexes[FACT_SALES].find(lines)
    assert matched_df.join(lines, "sale_item_uid").count() == NUM_LINES
    assert not busy_warehouse.tables[FACT_SALES].folder.file_sizes(
        "_uid_index/*/*.parquet"
    )


def test_weekly_sales_count_shuffles_only_duplicate_scans(spread_spark):
    scans_df = spread_spark.range(0, NUM_LINES + 10, 1, 2).selectExpr(
        f"xxhash64(id % {NUM_LINES}) AS sale_key",
        "id % 2 AS product_key",
        "1L AS branch_key",
        "timestamp_seconds(0) AS sale_date",
        "1 AS quantity",
        "cast(id AS decimal(14,2)) AS line_total",
    )

    def run_aggregation():
        assert sorted_rows(
            aggregate_weekly_sales(scans_df).drop("week_key", "branch_key")
        ) == [
            (
                key,
                NUM_LINES // 2 + 5,
                sum(range(key, NUM_LINES + 10, 2)),
                NUM_LINES // 2,
            )
            for key in (0, 1)
        ]

    assert measure_shuffle_bytes(spread_spark, run_aggregation) < 14 * NUM_LINES


def test_drop_duplicate_rows_handles_any_number_of_duplicates(spark):
    counts_by_id = {
        -(2**63): 2,
        -1: 3,
        0: 1,
        1: 2,
        63: 2,
        64: 4,
        65: 3,
        66: 1,
        2**63 - 1: 5,
        None: 2,
    }
    input_rows = [
        (scope, id, 0)
        for scope in (1, None)
        for id, n in counts_by_id.items()
        for _ in range(n)
    ]
    df = create_df(
        spark, "scope int, id bigint, value int", [*input_rows, (1, 0, 7), (2, 1, 0)]
    )
    deduplicated_df = drop_duplicate_rows(df, ["scope", "id"])
    assert sorted(map(str, deduplicated_df.collect())) == sorted(
        map(str, df.distinct().collect())
    )


def test_reconcile_does_not_shuffle_source_lines(spark, lines, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    mart = Mart(spark, f"{tmp_path}/mart")
    schema = "branch_key bigint, branch_name string, database_name string"
    LoadRun(warehouse, NOW).register(
        create_df(spark, schema, [(1, "West", "shop_west")])
    )

    def run_reconciliation():
        report_df = reconcile(
            lines.union(lines.where("id % 1000 = 0")), warehouse, mart
        )
        assert sorted_rows(report_df, "source_lines", "source_revenue") == [
            (NUM_LINES, NUM_LINES)
        ]

    assert measure_shuffle_bytes(spark, run_reconciliation) < 2 * NUM_LINES


def test_load_writes_facts_only_once(spark, warehouse, shops_dir, lines):
    quantity = expr("if(id % 1000 = 0, 0, 1)")
    input_df = lines.withColumns({"sale_id": lit(1).cast("long"), "quantity": quantity})
    run = LoadRun(warehouse, NOW)
    branches = read_registered_branches(spark, shops_dir)
    stages = collect_stage_metrics(spark, lambda: run.load_lines(input_df, branches))
    assert (run.added["fact_sales"], run.added["skipped_line"]) == (NUM_LINES - 20, 20)
    key_stats = sorted_rows(
        warehouse.facts(), "min(sale_item_key)", "max(sale_item_key) - count(*)"
    )
    assert key_stats == [(1, 0)]
    assert sum(stage.outputRecords() for stage in stages) < 1.1 * NUM_LINES


def test_composite_key_uniqueness_check_does_not_shuffle_every_row(spark):
    fields = tuple(Field(name, "bigint") for name in ("id", "week", "product"))
    table = Table(
        "cells", fields, "id", unique=(UniqueKey("grain", ("week", "product")),)
    )
    df = spark.range(NUM_LINES).selectExpr(
        "id", "id div 1000 AS week", "id % 1000 AS product"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: require_sound(df, table)) < 2 * NUM_LINES
    )
    duplicate_df = df.where("id = 3063").selectExpr("-id", "week", "product")
    with pytest.raises(ConstraintError, match="grain_unique 3:63"):
        require_sound(df.union(duplicate_df), table)


def test_initial_load_shuffles_only_rows_with_duplicate_uids(spark, lines, tmp_path):
    sales_df = lines.selectExpr(*ROW_KEY, "sale_item_uid AS sale_uid")
    duplicate_df = sales_df.where("id = 1000").selectExpr(
        "branch_key", "7L", "sale_uid"
    )
    run = LoadRun(Warehouse(spark, str(tmp_path)), NOW)

    def select_new_rows():
        selected_ids = sorted_rows(
            run._unseen(DIM_SALE, sales_df.union(duplicate_df), ROW_KEY), "id"
        )
        assert selected_ids == [(id,) for id in (7, *range(1001, 1000 + NUM_LINES))]

    assert measure_shuffle_bytes(spark, select_new_rows) < 16 * NUM_LINES


def test_category_link_deduplication_avoids_full_shuffle(spark, shops_dir, lines):
    links_df = lines.selectExpr(
        *ROW_KEY,
        "product_id",
        "1L AS category_id",
        "sale_item_uid AS uid_product_category",
    )

    def resolve_pairs():
        input_df = links_df.union(links_df.where("id < 1005"))
        assert (
            resolve_product_category_pairs(
                input_df, read_branches(spark, shops_dir)
            ).count()
            == NUM_LINES
        )

    assert measure_shuffle_bytes(spark, resolve_pairs) < 2 * NUM_LINES
