"""Test that compaction preserves table contents and that small batches avoid full scans."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.comparison import read_parquet_bytes, sorted_rows, create_df
from tests.deliveries import WEST, two_shops, write_delivery
from tillhouse.model.branch import SALE_ITEM
from tillhouse.model.star import FACT_SALES, STAR_TABLES
from tillhouse.model.table import Field, Table
from tillhouse.operators import pruning
from tillhouse.plans import compaction
from tillhouse.plans.compaction import CompactionError, compact_table, compact_warehouse
from tillhouse.plans.load import load_warehouse
from tillhouse.queries.common import NOW
from tillhouse.sources import uid_index
from tillhouse.sources.branches import read_branches, read_registry
from tillhouse.sources.stored import AppendOnlyTable
from tillhouse.streaming.facts import FactStream

NUMBERS_TABLE = Table(
    "numbers",
    (Field("id", "bigint"), Field("part", "int")),
    primary_key="id",
    partition_by=("part",),
)


@pytest.fixture
def numbers(spark, tmp_path):
    """Return a table after three appends, with three files in one partition and one in the other."""
    table = AppendOnlyTable(spark, str(tmp_path), NUMBERS_TABLE)
    for rows in ([(1, 0), (2, 1)], [(3, 0)], [(4, 0)]):
        table.append(create_df(spark, NUMBERS_TABLE.ddl, rows).coalesce(1))
    return table


def count_records_read(spark):
    """Return the cumulative number of rows read from files, from the executor's metrics."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return executor_sources.head().metricRegistry().counter("recordsRead").getCount()


def test_compaction_is_idempotent_and_merges_later_appends(spark, numbers, tmp_path):
    rows = sorted_rows(numbers.read())
    original_files = read_parquet_bytes(tmp_path)
    assert compact_table(numbers) == (4, 2, 0)
    assert sorted_rows(numbers.read()) == rows and len(numbers.read().inputFiles()) == 2
    assert sorted_rows(numbers.read_run(2)) == [(3, 0)]

    files_after_compaction = read_parquet_bytes(tmp_path)
    assert compact_table(numbers) == (2, 2, 0)
    assert (
        original_files.items()
        <= read_parquet_bytes(tmp_path).items()
        == files_after_compaction.items()
    )

    numbers.append(create_df(spark, NUMBERS_TABLE.ddl, [(5, 1)]))
    assert sorted_rows(numbers.read()) == [*rows, (5, 1, 4)]
    assert compact_table(numbers) == (3, 2, 0) and sorted_rows(numbers.read()) == [
        *rows,
        (5, 1, 4),
    ]


def test_invalid_or_interrupted_compaction_publishes_nothing(numbers, monkeypatch):
    rows = sorted_rows(numbers.read())
    files = numbers.live_files()
    original_differences = compaction._differences
    with monkeypatch.context() as patch, pytest.raises(CompactionError):
        patch.setattr(
            compaction,
            "_differences",
            lambda old, new: original_differences(old, new.limit(2)),
        )
        compact_table(numbers)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            numbers,
            "publish_merged",
            Mock(side_effect=OSError("the cluster went away")),
        )
        compact_table(numbers)
    assert numbers.live_files() == files
    assert compact_table(numbers) == (4, 2, 0) and sorted_rows(numbers.read()) == rows


def test_warehouse_compaction_preserves_rows_and_load_idempotency(
    spark, warehouse, deliver
):
    source_dir = deliver(
        branch_customer=[(3, WEST, "Di", "di", NOW)],
        branch_sale_item=[(6, WEST, 1, 3, 1, "300", "new", NOW)],
    )
    load_warehouse(spark, source_dir, warehouse.root, NOW, [FACT_SALES])
    rows_before = [
        sorted_rows(warehouse.read(table).drop("valid_to")) for table in STAR_TABLES
    ]
    reports = compact_warehouse(warehouse)
    assert reports["dim_customer"] == (2, 1, 0) and reports["fact_sales"] == (3, 2, 0)
    assert [
        sorted_rows(warehouse.read(table).drop("valid_to")) for table in STAR_TABLES
    ] == rows_before
    assert not any(
        load_warehouse(
            spark, source_dir, warehouse.root, NOW, [FACT_SALES]
        ).added.values()
    )


def test_range_pruning_retains_all_batch_keys_under_range_limits(spark, monkeypatch):
    keys = [-(2**63), -1025, -1, 0, 5000, 5001, 10**12, 2**63 - 1]
    batch_df = create_df(spark, "id bigint", zip([*keys, None]))
    table_df = create_df(spark, "id bigint", zip([*keys, 3000, 10**15]))
    assert sorted_rows(pruning.prune_by_key_ranges(table_df, batch_df, "id")) == list(
        zip(keys)
    )
    assert pruning.prune_by_key_ranges(table_df, batch_df.limit(0), "id").isEmpty()
    monkeypatch.setattr(pruning, "MAX_RANGES", 3)
    assert sorted_rows(pruning.prune_by_key_ranges(table_df, batch_df, "id")) == sorted(
        zip([*keys, 3000])
    )
    monkeypatch.setattr(pruning, "MAX_STRETCHES", 3)
    assert sorted_rows(
        pruning.prune_by_key_ranges(table_df, batch_df, "id")
    ) == sorted_rows(table_df)


def test_small_batch_read_cost_is_nearly_independent_of_warehouse_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(uid_index, "UNINDEXED_ROWS", 1000)

    def make_sale_item(item_id, sale_id):
        return item_id, WEST, sale_id, 1, 1, "1", f"line {item_id}", NOW

    def measure_batch_reads(size):
        tables = two_shops()
        tables["branch_sale"] = [
            (n, WEST, 1, NOW, "0", f"sale {n}", NOW) for n in range(size)
        ]
        tables["branch_sale_item"] = [make_sale_item(n, n) for n in range(size)]
        source_dir = write_delivery(Path(tmp_path, f"source of {size}"), tables)
        warehouse = load_warehouse(
            spark, source_dir, f"{tmp_path}/{size}", NOW, [FACT_SALES]
        ).warehouse
        registry_df = read_registry(spark, source_dir)
        job = FactStream(
            warehouse,
            registry_df,
            lambda: read_branches(spark, source_dir),
            lambda: NOW,
        )
        for index in warehouse.indexes.values():
            index.merge()

        batch = [
            make_sale_item(7, 7),
            *(make_sale_item(size + n, size - 1) for n in range(4)),
        ]
        reads_before = count_records_read(spark)
        job.store(create_df(spark, SALE_ITEM.as_delivered().ddl, batch))
        batch_reads = count_records_read(spark) - reads_before
        assert warehouse.facts().count() == size + 4
        return batch_reads

    small_reads = measure_batch_reads(40_000)
    large_reads = measure_batch_reads(200_000)
    assert 0 < large_reads < 1.2 * small_reads
