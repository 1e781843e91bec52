"""Maintain each branch's current price list from out-of-order price change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.branch import PRICE_TYPE
from tillhouse.model.table import Field, Table
from tillhouse.plans.notices import SKU_KEY, CHANGE_ORDER, get_valid_changes
from tillhouse.streaming.sinks import UpsertTable, start

CURRENT_PRICE = Table(
    "current_price",
    (
        Field("branch_key", "bigint"),
        Field("sku", "string"),
        Field("change_id", "bigint"),
        Field("changed_at", "timestamp"),
        Field("product_name", "string"),
        Field("price", PRICE_TYPE),
        Field("lowest_price", PRICE_TYPE),
        Field("highest_price", PRICE_TYPE),
    ),
    primary_key="sku",
    scope=("branch_key",),
)


class PriceList:
    """Track the latest price change and the lowest and highest price for each SKU.

    All three are min/max aggregates, so out-of-order and duplicate events do not affect them.
    The stream therefore needs no watermark, and its state is one row per SKU.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.prices = UpsertTable(spark, root, CURRENT_PRICE)

    def start(
        self, raw_changes_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start a query that upserts the SKUs affected by each micro-batch into ``prices``."""
        current_prices_df = (
            get_valid_changes(raw_changes_df)
            .groupBy(*SKU_KEY)
            .agg(
                F.max(struct(*CHANGE_ORDER, "product_name", "price")).alias("latest"),
                F.min("price").alias("lowest_price"),
                F.max("price").alias("highest_price"),
            )
            .select(*SKU_KEY, "latest.*", "lowest_price", "highest_price")
        )
        writer = current_prices_df.writeStream.outputMode("update").foreachBatch(
            self.prices.upsert
        )
        return [start(writer, f"{self.root}/_progress", every)]
