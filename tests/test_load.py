from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from tests.comparison import read_parquet_bytes, sorted_rows
from tests.deliveries import EAST, WEST, at, two_shops, write_delivery
from tillhouse.model import star
from tillhouse.model.branch import SALE_ITEM
from tillhouse.operators.integrity import ConstraintError
from tillhouse.plans.capture import ChangeCapture
from tillhouse.plans.drills import (
    count_changed_facts,
    audit_fact_keys,
    simulate_interrupted_load,
)
from tillhouse.plans.incremental import load_changes
from tillhouse.plans.load import LoadRun, load_warehouse
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.common import NOW
from tillhouse.sources.branches import read_branches, read_registry
from tillhouse.sources.stored import ConcurrentWriteError

LATER = at("2026-02-01")


def test_two_branch_load_produces_expected_rows(loaded_shops):
    assert dict(sorted_rows(loaded_shops.statistics(), "table_name", "row_count")) == {
        "dim_branch": 2,
        "dim_customer": 3,
        "dim_category": 4,
        "dim_product": 4,
        "dim_product_category": 5,
        "dim_sale": 6,
        "dim_date": 5,
        "fact_sales": 6,
    }
    customers = loaded_shops.read(star.DIM_CUSTOMER)
    assert sorted_rows(customers, "customer_key", "customer_name", "source_system") == [
        (1, "Ada", "West"),
        (2, "Bo", "West"),
        (3, "Cy", "East"),
    ]
    east_facts = loaded_shops.facts(branch_keys=[EAST])
    assert sorted_rows(east_facts, "customer_key", "sale_date_key", "line_total") == [
        (2, 20230102, 340)
    ]
    assert loaded_shops.violations().isEmpty()


def test_empty_warehouse_reports_zero_row_counts(spark, tmp_path):
    statistics = Warehouse(spark, str(tmp_path)).statistics()
    assert sorted_rows(statistics, "row_count") == [(0,)] * len(star.STAR_TABLES)


def test_source_updates_and_deletes_do_not_modify_stored_rows(
    spark, warehouse, tmp_path
):
    tables = two_shops()
    tables["branch_customer"][0] = (1, WEST, "Ada Renamed", "ada", LATER)
    tables["branch_sale_item"][0] = (1, WEST, 1, 1, 99, "80.00", "w1a", LATER)
    tables["branch_product_category"][0] = (9, WEST, 1, 1, "linked again", LATER)
    del tables["branch_sale_item"][1]
    before = read_parquet_bytes(warehouse.root)
    run = load_warehouse(
        spark, write_delivery(tmp_path / "edited", tables), warehouse.root, LATER
    )
    assert set(run.added.values()) == {0}
    assert read_parquet_bytes(warehouse.root) == before


def test_load_assigns_next_surrogate_keys_and_records_skip_reasons(
    spark, warehouse, deliver
):
    source = deliver(
        branch_customer=[(0, WEST, "Di", "di", LATER)],
        branch_sale=[(6, WEST, 77, LATER, "0", "w6", LATER)],
        branch_sale_item=[
            (6, WEST, 1, 3, 1, "300", "new", LATER),
            (7, WEST, 1, 3, 0, "300", "none bought", LATER),
            (8, WEST, 1, 3, 1, "-1", "paid out", LATER),
            (9, WEST, 99, 3, 1, "1", "no sale", LATER),
            (10, WEST, 6, 3, 1, "1", "no customer", LATER),
            (11, EAST, 1, 3, 1, "1", "product of another branch", LATER),
            (12, WEST, 1, 3, 1, "1", "e1a", LATER),
        ],
    )
    before = read_parquet_bytes(warehouse.root)
    run = load_warehouse(spark, source, warehouse.root, LATER)
    assert before.items() <= read_parquet_bytes(warehouse.root).items()

    def read_added_rows(table, *columns):
        return sorted_rows(warehouse.tables[table].read_run(run.number), *columns)

    assert read_added_rows(star.DIM_CUSTOMER, "customer_key", "load_date") == [
        (4, LATER)
    ]
    assert read_added_rows(star.FACT_SALES, "sale_item_key", "sale_item_uid") == [
        (7, "new")
    ]
    assert read_added_rows(star.SKIPPED_LINE, "id", "reason") == [
        (7, "bad_quantity"),
        (8, "bad_price"),
        (9, "missing_sale"),
        (10, "missing_customer"),
        (11, "missing_product"),
        (12, "duplicate_uid"),
    ]
    rerun = load_warehouse(spark, source, warehouse.root, LATER, [star.SKIPPED_LINE])
    assert set(rerun.added.values()) == {0}


def test_full_load_skips_unchanged_months_but_loads_backdated_rows(
    spark, warehouse, deliver, monkeypatch
):
    backdated_at = at("2023-01-05")
    rows = {
        "branch_sale_item": [
            (6, WEST, 1, 1, 1, "5", "backdated", backdated_at),
            (7, WEST, 1, 4, 1, "5", "waits", backdated_at),
        ],
        "branch_product_category": [(5, WEST, 4, 1, "link waits", backdated_at)],
    }

    def load_and_get_changed_tables(source):
        run = load_warehouse(spark, source, warehouse.root, LATER)
        return {name for name, count in run.added.items() if count}

    assert load_and_get_changed_tables(deliver(**rows)) == {
        "fact_sales",
        "skipped_line",
        "skipped_link",
    }
    complete_source = deliver(
        **rows, branch_product=[(4, WEST, "D", "Salt", "5", "salt", LATER)]
    )
    assert load_and_get_changed_tables(complete_source) == {
        "dim_product",
        "dim_product_category",
        "fact_sales",
    }
    monkeypatch.setattr(
        LoadRun, "load", Mock(side_effect=AssertionError("nothing has changed"))
    )
    assert not load_and_get_changed_tables(complete_source)


def test_constraint_violation_aborts_load_before_writing_facts(
    spark, warehouse, deliver
):
    source = deliver(
        branch_customer=[(3, WEST, None, "nameless", LATER)],
        branch_sale_item=[(6, WEST, 1, 3, 1, "300", "new", LATER)],
    )
    before = read_parquet_bytes(warehouse.root)
    with pytest.raises(ConstraintError, match="customer_name_required"):
        load_warehouse(spark, source, warehouse.root, LATER)
    assert read_parquet_bytes(warehouse.root) == before


def test_register_deduplicates_branches_by_key_and_database(spark, warehouse, deliver):
    registry_rows = [
        (WEST, "Same key", "shop_other", None, None),
        (3, "Same database", "shop_east", None, None),
        (4, "North", "shop_north", None, None),
    ]
    registry = read_registry(spark, deliver(branch_registry=registry_rows))
    for _ in range(2):
        stored = LoadRun(warehouse, LATER).register(registry)
        assert sorted_rows(stored, "branch_name") == [("East",), ("North",), ("West",)]


def test_only_later_of_two_concurrent_loads_can_write(spark, shops_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    registry = read_registry(spark, shops_dir)
    earlier_run = LoadRun(warehouse, NOW)
    later_run = LoadRun(warehouse, NOW)
    with pytest.raises(ConcurrentWriteError):
        earlier_run.register(registry)
    assert (
        sorted_rows(later_run.register(registry), "load_run")
        == [(later_run.number,)] * 2
    )


def test_interrupted_load_hides_uncommitted_facts_and_can_resume(
    spark, shops_dir, loaded_shops, tmp_path
):
    simulate_interrupted_load(
        spark, shops_dir, str(tmp_path), NOW, stop_at=star.FACT_SALES
    )
    interrupted = Warehouse(spark, str(tmp_path))
    assert read_parquet_bytes(tmp_path / "fact_sales") and interrupted.facts().isEmpty()

    customer_files = read_parquet_bytes(tmp_path / "dim_customer")
    load_warehouse(spark, shops_dir, str(tmp_path), LATER)
    assert read_parquet_bytes(tmp_path / "dim_customer") == customer_files
    assert spark.read.parquet(str(tmp_path / "fact_sales")).count() == 6
    assert count_changed_facts(loaded_shops, interrupted).isEmpty()


def test_integrity_checks_detect_orphan_fact(warehouse, loaded_shops):
    overrides = {"sale_item_key": lit(99).cast("long"), "sale_item_uid": lit("forged")}
    overrides["customer_key"] = overrides["sale_item_key"]
    warehouse.tables[star.FACT_SALES].append(
        warehouse.facts(None, [EAST]).withColumns(overrides)
    )
    assert sorted_rows(audit_fact_keys(warehouse), "branch_key", "orphan_facts") == [
        (1, 0),
        (2, 1),
    ]
    assert sorted_rows(count_changed_facts(loaded_shops, warehouse)) == [(EAST, 1)]
    assert sorted_rows(warehouse.violations()) == [
        ("fact_sales", "customer_key_exists", "99")
    ]


def test_incremental_load_retries_orphan_rows_after_failed_run(
    spark, deliver, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    backdated_at = at("2022-06-01")
    orphan_rows = {
        "branch_sale_item": [(6, WEST, 1, 4, 2, "5", "waits", backdated_at)],
        "branch_product_category": [(5, WEST, 4, 1, "link waits", backdated_at)],
    }
    complete_source = deliver(
        **orphan_rows, branch_product=[(4, WEST, "D", "Salt", "5", "salt", LATER)]
    )

    def load(source):
        registry = read_registry(spark, source)
        branches = read_branches(spark, source)
        return load_changes(warehouse, registry, branches, LATER)

    first_run = load(deliver(**orphan_rows))
    assert (first_run.added["skipped_line"], first_run.added["skipped_link"]) == (1, 1)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            LoadRun, "load", Mock(side_effect=OSError("the cluster went away"))
        )
        load(complete_source)

    input_uids = []
    original_load_lines = LoadRun.load_lines

    def spy_load_lines(run, lines, known):
        input_uids.extend(sorted_rows(lines, "sale_item_uid"))
        original_load_lines(run, lines, known)

    monkeypatch.setattr(LoadRun, "load_lines", spy_load_lines)
    last_run = load(complete_source)
    assert {name: count for name, count in last_run.added.items() if count} == {
        "dim_product": 1,
        "dim_product_category": 1,
        "fact_sales": 1,
    }
    stored = warehouse.tables[star.FACT_SALES].read_run(last_run.number)
    assert sorted_rows(stored, "sale_item_uid", "sale_uid", "line_total") == [
        ("waits", "w1", 10)
    ]

    overlap_uids = [("e1a",), ("w3a",)]
    assert input_uids == [*overlap_uids, ("waits",)]
    assert ChangeCapture(spark, f"{tmp_path}/capture").history()[SALE_ITEM].isEmpty()


def test_future_dated_row_does_not_mask_subsequent_changes(spark, deliver, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    future_row = (6, WEST, 1, 1, 1, "1", "wrong clock", at("2099-01-01"))
    for lines in ([future_row], [future_row, (7, WEST, 1, 1, 1, "1", "ordinary", NOW)]):
        source = deliver(branch_sale_item=lines)
        load_changes(
            warehouse, read_registry(spark, source), read_branches(spark, source), NOW
        )
    added = warehouse.facts().where("source_id > 5")
    assert sorted_rows(added, "sale_item_uid") == [("ordinary",), ("wrong clock",)]
