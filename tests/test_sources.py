from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import read_parquet_bytes, sorted_rows
from tests.deliveries import EAST, WEST, at, two_shops, write_delivery
from tillhouse.model.branch import CUSTOMER, PRODUCT, PRODUCT_CATEGORY, SALE
from tillhouse.model.table import Field, Table
from tillhouse.plans.landing import land_extracts, read_unregistered
from tillhouse.queries.common import NOW, compute_facts
from tillhouse.runtime import scratch
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.sources.branches import read_registered_branches, read_registry
from tillhouse.sources.files import SchemaError, write_tables
from tillhouse.sources.stored import AppendOnlyTable

NUMBERS_TABLE = Table("numbers", (Field("id", "bigint"),), primary_key="id")


def test_append_is_atomic(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), NUMBERS_TABLE)
    assert (table.append(spark.range(0)), table.append(spark.range(3))) == (0, 3)
    snapshot = table.read()
    files_before = read_parquet_bytes(tmp_path)

    with pytest.raises(ValueError):
        table.append(spark.range(9), audit=Mock(side_effect=ValueError))
    with pytest.raises(FileExistsError):
        table.append(spark.range(9), run=1)
    assert read_parquet_bytes(tmp_path) == files_before

    table.append(spark.range(3, 5))
    assert (table.runs(), table.highest_key(), snapshot.count()) == ([1, 2], 4, 3)


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaError, match="id should be bigint"):
        AppendOnlyTable(spark, str(tmp_path), NUMBERS_TABLE).append(
            spark.sql("SELECT '1' AS id")
        )


def test_write_tables_publishes_nothing_if_any_write_fails(spark, tmp_path):
    failing_df = spark.range(1).selectExpr("int(raise_error('no')) AS n")
    tables = {"good": spark.range(3), "bad": failing_df}
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_tables(spark, str(tmp_path), tables)
    assert not list(tmp_path.iterdir())


def test_landing_is_idempotent_and_output_is_readable_as_source(
    spark, deliver, tmp_path
):
    source = deliver(
        branch_customer=[(3, WEST, "Di", "di", NOW)] * 2 + [(1, 7, "Ed", "ed", NOW)]
    )
    land_extracts(spark, source, str(tmp_path))
    manifest = land_extracts(spark, source, str(tmp_path)).where(
        "table_name = 'customer'"
    )
    assert sorted_rows(manifest, "database_name", "rows_received", "rows_stored") == [
        ("shop_east", 2, 2),
        ("shop_west", 4, 3),
    ]
    unregistered = read_unregistered(spark, str(tmp_path))
    assert (
        sorted_rows(unregistered[CUSTOMER], "customer_name"),
        unregistered[PRODUCT].count(),
    ) == ([("Ed",)], 0)
    assert compute_facts(spark, str(tmp_path)).count() == 6


def test_landing_fully_overwrites_previous_output(spark, shops_dir, tmp_path):
    tables = two_shops()
    target = str(tmp_path / "landed")
    del tables["branch_registry"][1], tables["branch_product_category"]
    land_extracts(spark, shops_dir, target)
    manifest = land_extracts(
        spark, write_delivery(tmp_path / "smaller", tables), target
    )
    assert sorted_rows(
        manifest, "table_name", "rows_received", "rows_stored", "max_id"
    )[2:4] == [
        ("product", 3, 3, 3),
        ("product_category", 0, 0, None),
    ]
    landed = read_registered_branches(spark, target)
    assert sorted_rows(read_registry(spark, target), "branch_key") == [(WEST,)]
    assert landed[SALE].count() == 5 and landed[PRODUCT_CATEGORY].isEmpty()
    assert sorted_rows(read_unregistered(spark, target)[SALE], "branch_key") == [
        (EAST,)
    ]


def test_landing_rejects_missing_and_mistyped_columns(spark, deliver, tmp_path):
    source = deliver()
    pq.write_table(pa.table({"id": ["1"]}), f"{source}/branch_sale.parquet")
    with pytest.raises(
        SchemaError, match="id .* but is string; branch_key .* but is missing"
    ):
        land_extracts(spark, source, str(tmp_path))
    assert not read_parquet_bytes(tmp_path)


def test_scratch_files_are_written_to_configured_dir(spark):
    configured_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert all(
        configured_dir in path
        for path in scratch.materialize_to_parquet(spark.range(1)).inputFiles()
    )
    with scratch.temporary_table(spark.range(1)) as df:
        temp_file = Path(urlparse(df.inputFiles()[0]).path)
        assert temp_file.is_relative_to(configured_dir) and temp_file.exists()
    assert not temp_file.exists()


def test_configured_dir_overrides_existing_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    root = scratch.get_scratch_root(spark)
    assert spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in root
    assert scratch.get_scratch_root(spark) == root


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(conf={})
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(cluster_spark)


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("tillhouse.test", "inherited")
    results = run_concurrently(
        spark, lambda: sc.getLocalProperty("tillhouse.test"), lambda: 2
    )
    assert results == ["inherited", 2]
