"""Defaults and inputs shared by the queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.table import Table
from tillhouse.plans.facts import build_facts_from_branches
from tillhouse.plans.load import load_warehouse
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.branches import read_registered_branches


def utc_midnight(year: int, month: int, day: int) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc)


NOW = utc_midnight(2026, 1, 1)
"""The run timestamp written to rows. It is fixed so that results are reproducible."""

SEED = 42

DEFAULT_BRANCH = "shop_quay"
"""The default ``database_name`` for single-branch jobs."""


def compute_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery's facts from the extracts without persisting a warehouse."""
    return build_facts_from_branches(read_registered_branches(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Load the given tables and their dependencies into a scratch warehouse."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    return load_warehouse(spark, data_dir, warehouse_dir, NOW, tables).warehouse
