"""Parquet tables persisted across job runs. Each table assumes a single writer at a time."""

import json
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.model.table import Table
from tillhouse.operators.sets import union_all
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.parquet import parquet_writer
from tillhouse.sources.files import create_empty_df, require_column_types

COMPACTED_DIR = "_merged"
MANIFEST_FILE = "_manifest.json"
HIGHEST_KEY_DIR = "_highest_key"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run is writing to the same tables. The aborted run is safe to retry."""


class MonotonicCounter:
    """A persistent, monotonically increasing counter.

    Each value is stored as an empty folder, so updates are atomic and reads need no Spark job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def value(self) -> int:
        return max(map(int, self._folder.names()), default=0)

    def reserve(self, count: int, after: int) -> None:
        """Reserve ``count`` values above ``after``; raise if another run advanced the counter."""
        if self.value() != after:
            raise ConcurrentWriteError(f"{self._folder.path} has moved on from {after}")
        self.advance_to(after + count)

    def advance_to(self, value: int) -> int:
        (self._folder / str(value)).create()
        return value


class _CompactedGeneration(NamedTuple):
    """A compaction manifest: the ``files`` containing the rows of all runs up to ``last_run``."""

    number: int
    last_run: int
    files: list[str]


class AppendOnlyTable:
    """An append-only table with one immutable ``load_run=<n>`` partition per run.

    Appends use write-audit-publish: rows are staged in a hidden folder, audited and published by an
    atomic rename, so any Parquet reader sees all of a run or none of it. Compaction writes to a
    hidden folder, whose files this class then reads instead of the original small files.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table) -> None:
        self.spark = spark
        self.table = table
        self.ddl = f"{table.ddl}, load_run int"
        self.folder = Folder(spark, f"{root}/{table.name}")

    def runs(self) -> list[int]:
        """Return the ids of the runs that wrote rows, in ascending order."""
        return sorted(
            int(name.removeprefix("load_run=")) for name in self.folder.names()
        )

    def last_run(self) -> int:
        return max(self.runs(), default=0)

    def is_empty(self) -> bool:
        return not self.runs()

    def read(self) -> DataFrame:
        """Read a snapshot of the table, including ``load_run``. Later appends are not visible."""
        if self.is_empty():
            return create_empty_df(self.spark, self.ddl)
        generation = self._generation()
        if not generation.files:
            return self.read_files([""])
        uncompacted = (
            f"load_run={run}" for run in self.runs() if run > generation.last_run
        )
        return self.read_files([*generation.files, *uncompacted])

    def read_run(self, *runs: int) -> DataFrame:
        """Read the rows written by the given runs, if any."""
        if runs and min(runs) <= self._generation().last_run:
            return self.read().where(col("load_run").isin(*runs)).drop("load_run")
        partition_dirs = (f"load_run={run}" for run in runs)
        existing_dirs = (
            name for name in partition_dirs if (self.folder / name).exists()
        )
        return self.read_files(existing_dirs).drop("load_run")

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read the given files or folders. Paths are relative to the table folder."""
        paths = set(paths)
        compacted = {path for path in paths if path.startswith(COMPACTED_DIR)}
        dfs = [
            self.spark.read.schema(self.ddl)
            .option("basePath", f"{self.folder.path}/{base_dir}")
            .parquet(*(f"{self.folder.path}/{path}" for path in sorted(path_group)))
            .selectExpr(*self.table.columns, "load_run")
            for base_dir, path_group in (
                ("", paths - compacted),
                (COMPACTED_DIR, compacted),
            )
            if path_group
        ]
        return union_all(dfs) if dfs else create_empty_df(self.spark, self.ddl)

    def live_files(self) -> dict[str, int]:
        """Return the size of each file in the current snapshot, keyed by relative path."""
        generation = self._generation()
        new_dirs = {
            f"load_run={run}" for run in self.runs() if run > generation.last_run
        }
        sizes = self.folder.file_sizes(f"load_run=*/{self._data_files}")
        sizes |= self.folder.file_sizes(
            f"{COMPACTED_DIR}/generation=*/{self._data_files}"
        )
        paths = [
            *generation.files,
            *(path for path in sizes if path.partition("/")[0] in new_dirs),
        ]
        return {path: sizes[path] for path in paths}

    def highest_key(self) -> int:
        """Return the maximum surrogate key, or 0. Avoids a scan if the last run recorded it."""
        if self.is_empty():
            return 0
        last_run_dir = self.folder / f"load_run={self.last_run()}"
        key_counter = MonotonicCounter(
            self.spark, f"{last_run_dir.path}/{HIGHEST_KEY_DIR}"
        )
        return (
            key_counter.value()
            or self.read().agg(F.max(self.table.primary_key)).first()[0]
        )

    def append(
        self,
        df: DataFrame,
        run: int | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        keys: range | None = None,
    ) -> int:
        """Append ``df`` under ``run`` (by default the next run) and return the row count.

        ``audit`` is called with the staged rows and raises to reject them. ``keys`` is the range
        of surrogate keys just assigned to the rows, if any.
        """
        require_column_types(df, self.table, self.folder.path)
        df = df.selectExpr(*self.table.columns)
        if self.table.partition_by:
            df = df.sortWithinPartitions(
                *self.table.partition_by, self.table.primary_key
            )
        with self.folder.staging() as staging:
            staged = staging / "rows"
            parquet_writer(df).partitionBy(*self.table.partition_by).parquet(
                staged.path
            )
            staged_df = self.spark.read.schema(self.table.ddl).parquet(staged.path)
            checks = [partial(audit, staged_df)] if audit else []
            count_rows = partial(len, keys) if keys else staged_df.count
            row_count, *_ = run_concurrently(self.spark, count_rows, *checks)
            if keys:
                MonotonicCounter(
                    self.spark, f"{staged.path}/{HIGHEST_KEY_DIR}"
                ).advance_to(keys[-1])
            if row_count:
                self.publish(staged, self.last_run() + 1 if run is None else run)
        return row_count

    def publish(self, staged: Folder, run: int) -> None:
        staged.move_to(self.folder / f"load_run={run}")

    def publish_merged(
        self, staged: Folder, retained: Iterable[str], last_run: int
    ) -> None:
        """Commit the staged and ``retained`` files as the compaction of runs up to ``last_run``."""
        if self.last_run() != last_run:
            raise ConcurrentWriteError(
                f"{self.folder.path} has grown while it was being compacted"
            )
        next_generation = self._generation().number + 1
        name = f"{COMPACTED_DIR}/generation={next_generation}"
        files = [
            *sorted(retained),
            *(f"{name}/{path}" for path in staged.file_sizes(self._data_files)),
        ]
        staged.write_file(
            MANIFEST_FILE, json.dumps({"last_run": last_run, "files": files}).encode()
        )
        (self.folder / COMPACTED_DIR).create()
        staged.move_to(self.folder / name)

    @property
    def _data_files(self) -> str:
        return (
            "".join(f"{column}=*/" for column in self.table.partition_by) + "*.parquet"
        )

    def _generation(self) -> _CompactedGeneration:
        compacted = self.folder / COMPACTED_DIR
        latest = max(
            (int(name.removeprefix("generation=")) for name in compacted.names()),
            default=0,
        )
        if not latest:
            return _CompactedGeneration(0, -1, [])
        manifest = json.loads(
            compacted.read_file(f"generation={latest}/{MANIFEST_FILE}")
        )
        return _CompactedGeneration(latest, **manifest)


class PartitionedTable:
    """A table updated by dynamic partition overwrite, which leaves other partitions untouched."""

    def __init__(
        self, spark: SparkSession, path: str, table: Table, partition_by: str
    ) -> None:
        self.spark = spark
        self.table = table
        self.folder = Folder(spark, path)
        self._partition_by = partition_by

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        names = set(self.folder.names())
        if partitions is not None:
            names &= {f"{self._partition_by}={value}" for value in partitions}
        if not names:
            return create_empty_df(self.spark, self.table.ddl)
        reader = self.spark.read.schema(self.table.ddl).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(f"{self.folder.path}/{name}" for name in sorted(names)))

    def has(self, partitions: Iterable[int]) -> bool:
        """Return whether all the given partitions exist."""
        return {f"{self._partition_by}={value}" for value in partitions} <= set(
            self.folder.names()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite every partition that has rows in ``df``."""
        require_column_types(df, self.table, self.folder.path)
        df = df.selectExpr(*self.table.columns)
        writer = parquet_writer(df).partitionBy(self._partition_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, "overwrite"
        )
