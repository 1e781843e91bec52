"""Compact the small files produced by repeated incremental or streaming loads.

A table's merged files are staged, validated against the originals and then published, together
with the new list of live files, in one atomic rename. Readers always see every row exactly once,
and the job is safe to rerun after a crash. Like a load, it assumes a single writer. It deletes
nothing, so in-flight queries can finish reading the superseded files.
"""

import math
import posixpath
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.star import WAREHOUSE_TABLES
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.parquet import parquet_writer
from tillhouse.sources.stored import AppendOnlyTable

TARGET_FILE_BYTES = 128 << 20

SMALL_FILE_RATIO = 0.25
"""A file counts as small if it is below this fraction of the target size."""


class CompactionError(RuntimeError):
    """The merged files do not contain the same rows as the originals and were not published."""


class CompactionResult(NamedTuple):
    """A table's live file counts; ``small_files_left`` counts small files beyond one per partition."""

    files_before: int
    files_after: int
    small_files_left: int


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, CompactionResult]:
    """Compact all tables and their uid indexes without changing any rows or keys."""
    results = map_concurrently(
        warehouse.spark,
        lambda table: compact_table(warehouse.tables[table], target_bytes),
        WAREHOUSE_TABLES,
    )
    for index in warehouse.indexes.values():
        index.merge()
    return {table.name: result for table, result in results.items()}


def compact_table(
    stored_table: AppendOnlyTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Merge the small files in each partition that has several, leaving other files untouched."""
    last_run = stored_table.last_run()
    files = files_before = stored_table.live_files()
    # Tiny files are mostly overhead, so the merged output may still be small and need another pass.
    while fragmented_partitions := _find_fragmented_partitions(
        stored_table, files, target_bytes
    ):
        _merge_small_files(
            stored_table, last_run, files, fragmented_partitions, target_bytes
        )
        files = stored_table.live_files()
    small_files_left = sum(len(paths) - 1 for paths in fragmented_partitions.values())
    return CompactionResult(len(files_before), len(files), small_files_left)


def _find_fragmented_partitions(
    stored_table: AppendOnlyTable, files: Mapping[str, int], target_bytes: int
) -> dict[str, list[str]]:
    """Return small files grouped by partition path, for partitions with at least two."""
    small_files = defaultdict(list)
    depth = len(stored_table.table.partition_by)
    for path, size in files.items():
        if size < SMALL_FILE_RATIO * target_bytes:
            small_files["/".join(path.split("/")[-1 - depth : -1])].append(path)
    return {
        partition: paths for partition, paths in small_files.items() if len(paths) > 1
    }


def _merge_small_files(
    stored_table: AppendOnlyTable,
    last_run: int,
    files: Mapping[str, int],
    fragmented_partitions: Mapping[str, list[str]],
    target_bytes: int,
) -> None:
    table = stored_table.table
    replaced_paths = {
        path for paths in fragmented_partitions.values() for path in paths
    }
    with stored_table.folder.staging() as staging:
        merged_dir = staging / "merged"

        def write_partition(partition: str) -> None:
            num_files = math.ceil(
                sum(map(files.get, fragmented_partitions[partition])) / target_bytes
            )
            df = stored_table.read_files(fragmented_partitions[partition]).drop(
                *table.partition_by
            )
            df = pack_uids(df).repartitionByRange(num_files, *table.row_key)
            df = unpack_uids(df.sortWithinPartitions(*table.row_key))
            parquet_writer(df).parquet(posixpath.join(merged_dir.path, partition))

        map_concurrently(stored_table.spark, write_partition, fragmented_partitions)
        new = stored_table.spark.read.schema(stored_table.ddl).parquet(merged_dir.path)
        if not _differences(stored_table.read_files(replaced_paths), new).isEmpty():
            raise CompactionError(
                f"the merged files of {table.name} differ from the old ones"
            )
        stored_table.publish_merged(merged_dir, files.keys() - replaced_paths, last_run)


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two DataFrames."""
    old, new = pack_uids(old), pack_uids(new)
    signed = old.withColumn("_sign", lit(1)).unionByName(
        new.withColumn("_sign", lit(-1))
    )
    return (
        signed.groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_excess"))
        .where("_excess != 0")
    )
