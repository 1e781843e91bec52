import json

import pytest

from tests.comparison import assert_matches, sorted_rows, run_sql
from tests.deliveries import at
from tillhouse.cli import Commands, main
from tillhouse.plans.mart import Mart
from tillhouse.queries.common import NOW
from tillhouse.queries.index import get_all_queries
from tillhouse.queries.sql import get_query_sql
from tillhouse.reports.index import run_report


@pytest.mark.parametrize("command", [name for name in vars(Commands) if name[0] != "_"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (
        exc_info.value.code == 0 and f"tillhouse {command}" in capsys.readouterr().out
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_all_queries().values())


def test_refresh_accepts_period_and_run_timestamp(
    spark, loaded_shops, tmp_path, capsys
):
    options = ["--period", "2023-01-04", "2023-01-04", "--now", "2030-05-06T07:08"]
    main(["refresh", loaded_shops.root, str(tmp_path), *options], spark)
    assert "2 mart rows written" in capsys.readouterr().out
    mart_rows = sorted_rows(
        Mart(spark, str(tmp_path)).sales.read(), "week_key", "last_update"
    )
    assert mart_rows == [(202301, at("2030-05-06 07:08"))] * 2


def test_query_output_option_writes_parquet(spark, shops_dir, tmp_path):
    main(
        ["query", "check_barcodes", shops_dir, "--output", f"{tmp_path}/result"], spark
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4


def test_audit_fails_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["audit", f"{tmp_path}/typo"], spark)


def test_restore_fails_on_unknown_branch(spark, loaded_shops, tmp_path):
    with pytest.raises(SystemExit, match="shop_nowhere"):
        main(
            ["restore", loaded_shops.root, str(tmp_path), "--branch", "shop_nowhere"],
            spark,
        )


@pytest.mark.parametrize(
    "name",
    ["category_revenue", "calendar_rollup", "top_products_per_week", "customer_rfm"],
)
def test_warehouse_reports_match_sql_on_branch_tables(loaded_shops, shops_dir, name):
    assert_matches(
        run_report(name, loaded_shops, NOW.date()),
        run_sql(shops_dir, get_query_sql(name)),
    )
