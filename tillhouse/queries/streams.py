"""Streaming jobs backfilled from the input data, stopping and restarting after each chunk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.branch import SALE, SALE_ITEM
from tillhouse.model.feeds import PRODUCT_FEED, TILL_RECEIPT
from tillhouse.model.star import DIM_PRODUCT
from tillhouse.plans.mart import Mart
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.common import NOW, create_empty_warehouse
from tillhouse.queries.mart import MART_GRAIN, MART_MEASURES
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.runtime.session import build_stateful_session
from tillhouse.sources.branches import read_branches, read_registry
from tillhouse.sources.files import read_table
from tillhouse.streaming.facts import FactStream
from tillhouse.streaming.inbox import replay
from tillhouse.streaming.matching import LineMatcher
from tillhouse.streaming.prices import PriceList
from tillhouse.streaming.receipts import ReceiptIntake
from tillhouse.streaming.visits import VisitSessionizer


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from a stream of sale lines with exactly-once semantics."""
    warehouse = _stream_into_warehouse(spark, data_dir)
    return warehouse.with_uids(warehouse.facts()).select(
        "sale_item_uid",
        "sale_item_key",
        "branch_key",
        "sale_uid",
        "customer_uid",
        "product_uid",
        "sale_date_key",
        "quantity",
        "unit_price",
        "line_total",
    )


def stream_weekly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly mart from a stream of sale lines, including arbitrarily late arrivals."""
    mart = Mart(spark, create_scratch_folder(spark, "mart"))
    warehouse = _stream_into_warehouse(spark, data_dir, mart)
    weekly_sales = warehouse.with_attributes(
        mart.sales.read(), DIM_PRODUCT, "product_uid"
    )
    return weekly_sales.select(*MART_GRAIN, *MART_MEASURES)


def stream_receipt_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed till receipts per branch and hour, quarantining invalid records."""
    job = ReceiptIntake(spark, create_scratch_folder(spark, "intake"))
    sources = {TILL_RECEIPT: read_table(spark, data_dir, TILL_RECEIPT)}
    replay(sources, "received_at", create_scratch_folder(spark, "inbox"), job.start)
    return job.counts.read()


def stream_match_lines_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream of sale lines to a stream of sale headers."""
    job = LineMatcher(spark, create_scratch_folder(spark, "matches"))
    branches = read_branches(spark, data_dir)
    sources = {table: branches[table] for table in (SALE_ITEM, SALE)}
    replay(sources, "modified_date", create_scratch_folder(spark, "inbox"), job.start)
    return job.read()


def stream_current_prices(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Maintain each branch's price list from a stream of out-of-order change events.

    ``state_partitions`` sets the number of state store partitions and defaults to one per core.
    """
    session = build_stateful_session(
        spark, state_partitions or spark.sparkContext.defaultParallelism
    )
    job = PriceList(spark, create_scratch_folder(spark, "prices"))
    sources = {PRODUCT_FEED: read_table(session, data_dir, PRODUCT_FEED)}
    replay(sources, "change_id", create_scratch_folder(spark, "inbox"), job.start)
    return job.prices.read()


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of sales into customer visits using a 30-minute inactivity gap."""
    job = VisitSessionizer(spark, create_scratch_folder(spark, "visits"))
    sources = {SALE: read_branches(spark, data_dir)[SALE]}
    replay(sources, "modified_date", create_scratch_folder(spark, "inbox"), job.start)
    return job.visits.read()


def _stream_into_warehouse(
    spark: SparkSession, data_dir: str, mart: Mart | None = None
) -> Warehouse:
    registry = read_registry(spark, data_dir)
    get_branches = partial(read_branches, spark, data_dir)
    job = FactStream(
        create_empty_warehouse(spark), registry, get_branches, lambda: NOW, mart
    )
    sources = {SALE_ITEM: get_branches()[SALE_ITEM]}
    replay(sources, "modified_date", create_scratch_folder(spark, "inbox"), job.start)
    return job.warehouse
