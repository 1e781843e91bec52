import shutil
from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import read_parquet_bytes, sorted_rows
from tests.deliveries import EAST, WEST, at
from tillhouse.model.branch import SALE_ITEM
from tillhouse.model.period import Period
from tillhouse.model.star import FACT_SALES, WEEKLY_GRAIN
from tillhouse.operators.integrity import ConstraintError
from tillhouse.plans.load import load_warehouse
from tillhouse.plans.mart import Mart
from tillhouse.plans.mart_audit import audit_mart
from tillhouse.plans.reconcile import ReconciliationError, reconcile
from tillhouse.plans.reversals import Reversals
from tillhouse.queries.common import NOW
from tillhouse.sources.branches import read_branches

LATER = at("2026-02-01")
NEW_YEAR = Period(date(2023, 1, 1), date(2023, 1, 1))


@pytest.fixture(scope="module")
def built(spark, loaded_shops, tmp_path_factory):
    mart_dir = tmp_path_factory.mktemp("mart")
    Mart(spark, str(mart_dir)).catch_up(loaded_shops, NOW)
    return mart_dir


@pytest.fixture
def mart(spark, built, tmp_path):
    return Mart(spark, str(shutil.copytree(built, tmp_path / "mart")))


def test_two_branch_mart_has_expected_weekly_totals(mart):
    measures = "total_quantity", "total_revenue", "sales_count"
    assert sorted_rows(mart.sales.read(), "week_key", "branch_key", *measures) == [
        (202252, WEST, 2, 160, 1),
        (202301, WEST, 5, Decimal("285.50"), 2),
        (202301, EAST, 4, 340, 1),
        (202501, WEST, 1, 19000, 1),
    ]
    weeks = sorted_rows(mart.weeks.read(), "min(week_key)", "max(week_key)", "count(*)")
    assert weeks == [(202252, 202501, 106)]


def test_refresh_is_idempotent(mart, loaded_shops):
    before = sorted_rows(mart.sales.read()), sorted_rows(mart.weeks.read())
    assert mart.refresh(loaded_shops.facts(), NOW, NEW_YEAR) == 1
    assert mart.catch_up(loaded_shops, LATER) == 0
    assert (sorted_rows(mart.sales.read()), sorted_rows(mart.weeks.read())) == before


def test_refresh_of_period_without_facts_is_noop(mart, loaded_shops):
    before = read_parquet_bytes(mart.sales.folder.path)
    assert (
        mart.refresh(
            loaded_shops.facts(), NOW, Period(date(2024, 6, 1), date(2024, 7, 1))
        )
        == 0
    )
    assert read_parquet_bytes(mart.sales.folder.path) == before


def test_late_arriving_line_fails_reconciliation_until_its_partition_is_rebuilt(
    spark, mart, warehouse, deliver
):
    source = deliver(branch_sale_item=[(6, WEST, 1, 3, 1, "300", "late", LATER)])
    lines = read_branches(spark, source)[SALE_ITEM]
    load_warehouse(spark, source, warehouse.root, LATER, [FACT_SALES])
    with pytest.raises(ReconciliationError, match="branch 1"):
        reconcile(lines, warehouse, mart)

    files_before = read_parquet_bytes(mart.sales.folder.path)
    keys_before = sorted_rows(mart.sales.read(), "weekly_sale_key", *WEEKLY_GRAIN)
    assert mart.catch_up(warehouse, LATER) == 2
    changed_paths = (
        files_before.keys() ^ read_parquet_bytes(mart.sales.folder.path).keys()
    )
    assert {path.parent.name for path in changed_paths} == {"week_key=202252"}
    *existing_keys, new_key = sorted_rows(
        mart.sales.read(), "weekly_sale_key", *WEEKLY_GRAIN
    )
    assert existing_keys == keys_before and new_key[1:] == (202252, WEST, 3)
    assert sorted_rows(mart.sales.read([202252]), "last_update") == [(NOW,), (LATER,)]
    assert sorted_rows(reconcile(lines, warehouse, mart), "skipped_revenue") == [
        (0,),
        (0,),
    ]


def test_duplicate_row_is_reported_by_audit_and_fails_refresh(
    mart, loaded_shops, tmp_path
):
    assert all(
        df.isEmpty() for df in audit_mart(mart, loaded_shops, f"{tmp_path}/sound")
    )
    (file,) = read_parquet_bytes(f"{mart.sales.folder.path}/week_key=202252")
    shutil.copy(file, file.with_name("copied-by-mistake.parquet"))
    before = read_parquet_bytes(mart.sales.folder.path)

    findings, violations = audit_mart(mart, loaded_shops, f"{tmp_path}/damaged")
    assert sorted_rows(findings) == [
        (202252, WEST, "west milk", "duplicate", 2, 320, 160)
    ]
    assert sorted_rows(violations, "rule") == [("weekly_sale_key_unique",)]
    with pytest.raises(ConstraintError, match="weekly_sale_key_unique"):
        mart.refresh(loaded_shops.facts(), LATER, NEW_YEAR)
    assert read_parquet_bytes(mart.sales.folder.path) == before


def test_deleted_source_line_is_reversed_once_without_modifying_facts(
    spark, warehouse, shops_dir
):
    branches = read_branches(spark, shops_dir)
    before = read_parquet_bytes(warehouse.root)
    lines = branches[SALE_ITEM].where("sale_item_uid NOT IN ('w2a', 'e1a')")
    remaining = branches.replace(sale_item=lines)
    reversals = Reversals(warehouse)
    assert [reversals.reverse_vanished(remaining, LATER) for _ in range(2)] == [2, 0]
    assert before.items() <= read_parquet_bytes(warehouse.root).items()
    columns = "week_key", "branch_key", "net_quantity", "net_revenue", "net_sales"
    assert sorted_rows(reversals.net_sales.read(), *columns) == [
        (202301, WEST, 4, 210, 2),
        (202301, EAST, 0, 0, 0),
    ]
