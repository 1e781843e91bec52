"""Spark session builders and the default configuration the jobs are tuned for.

Job results do not depend on these settings, the session time zone or ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_CONFIG = {
    # Keep streaming state on disk instead of the JVM heap, and checkpoint only per-batch changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SPARK_CONFIG = {
    **STATE_STORE_CONFIG,
    # Adaptive query execution splits skewed join partitions; see operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Unlike the INT96 default, this type has min/max statistics, so scans can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    # Loads repeat many small query plans across tables and runs, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tillhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master and resources via ``spark-submit`` or ``overrides``."""
    config = {**SPARK_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def build_stateful_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Create an isolated session for a stateful streaming query.

    The number of state partitions cannot be changed once the query has a checkpoint.
    """
    session = spark.newSession()
    parent_config = spark.conf.getAll.items()
    inherited = {
        key: value for key, value in parent_config if spark.conf.isModifiable(key)
    }
    overrides = {**STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": state_partitions}
    for key, value in (inherited | overrides).items():
        session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
