"""Materialize intermediate results so that they survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.folders import Folder
from tillhouse.runtime.parquet import parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    is removed when the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if current_dir is None or not Folder(spark, configured_dir).holds(
                current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            temp_dir = Folder(spark, f"file:{tempfile.gettempdir()}").temporary(
                "tillhouse"
            )
            sc.setCheckpointDir(temp_dir.path)
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return Folder(spark, get_scratch_root(spark)).temporary(prefix).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and truncating lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back.

    More expensive to write than a checkpoint, but gives readers column pruning and accurate size
    statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` as a scratch table that is deleted on context exit, for long-running jobs."""
    with Folder(
        rows.sparkSession, get_scratch_root(rows.sparkSession)
    ).staging() as folder:
        yield _write_and_read_back(rows, folder.path)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    parquet_writer(rows).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
