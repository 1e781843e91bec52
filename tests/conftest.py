"""Shared fixtures for Spark sessions, test deliveries and warehouses."""

import shutil

import pytest

from tests.deliveries import edge_case_delivery, two_shops, write_delivery
from tillhouse.plans.load import load_warehouse
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.common import NOW
from tillhouse.runtime.session import build_session

pytest.register_assert_rewrite("tests.comparison")

# Reduce per-job overhead: the tests run thousands of jobs too short to benefit from the defaults.
SMALL_JOB_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, to expose time zone dependencies."""
    session = build_session(
        "tillhouse tests",
        {
            **SMALL_JOB_CONF,
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Create a session that mimics large tables: no partition coalescing or auto broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    return session


@pytest.fixture(scope="session")
def shops_dir(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("two_shops"), two_shops())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_delivery(
        tmp_path_factory.mktemp("awkward"), edge_case_delivery(seed=2)
    )


@pytest.fixture
def deliver(tmp_path_factory):
    """Write the two-branch delivery with extra rows, e.g. ``deliver(branch_sale=[...])``."""

    def write(**extra_rows):
        tables = two_shops()
        for name, rows in extra_rows.items():
            tables[name] = [*tables.get(name, []), *rows]
        return write_delivery(tmp_path_factory.mktemp("delivery"), tables)

    return write


@pytest.fixture(scope="session")
def loaded_shops(spark, shops_dir, tmp_path_factory):
    """Load the two-branch delivery into a warehouse shared by read-only tests."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    return load_warehouse(spark, shops_dir, warehouse_dir, NOW).warehouse


@pytest.fixture
def warehouse(spark, loaded_shops, tmp_path):
    """Copy the two-branch warehouse for tests that write to it."""
    return Warehouse(
        spark, str(shutil.copytree(loaded_shops.root, tmp_path / "warehouse"))
    )
