"""Seeded random sampling over sales, for sample datasets, masked copies and synthetic branches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from tillhouse.functions.dates import is_weekend, to_utc_date
from tillhouse.functions.dice import DeterministicRandom
from tillhouse.model.branch import CUSTOMER_JOIN_KEY, SALE_JOIN_KEY, ROW_KEY
from tillhouse.operators.sampling import WeightedSampler

WEEKEND_DROP_RATE = 0.3


def downsample_weekends(
    sales: DataFrame, seed: int, drop_rate: float = WEEKEND_DROP_RATE
) -> DataFrame:
    """Drop a random fraction of Saturday and Sunday sales and add ``is_weekend``."""
    flagged = sales.withColumn("is_weekend", is_weekend(to_utc_date("sale_date")))
    return flagged.where(
        ~(
            col("is_weekend")
            & DeterministicRandom(seed, ROW_KEY).chance("weekend", drop_rate)
        )
    )


def with_random_customer(
    sales: DataFrame, customers: DataFrame, seed: int
) -> DataFrame:
    """Assign each ``(branch_key, sale_id)`` a random ``customer_id`` from its branch's distinct ids."""
    sampler = WeightedSampler(
        customers.select(*CUSTOMER_JOIN_KEY), ["branch_key"], ["customer_id"]
    )
    return sampler.draw(
        sales, DeterministicRandom(seed, SALE_JOIN_KEY).bits("customer")
    )


def sample_products(
    sales: DataFrame, products: DataFrame, num_samples: Column, seed: int
) -> DataFrame:
    """Sample ``num_samples`` products per sale from its branch, by ``weight`` and with replacement.

    Weights have one decimal place. Samples are numbered in ``draw_no``.
    """
    sampler = WeightedSampler(
        products, ["branch_key"], ["product_id"], weight=col("weight") * 10
    )
    random_bits = DeterministicRandom(seed, [*SALE_JOIN_KEY, "draw_no"]).bits("product")
    return sampler.draw_several(sales, num_samples, "draw_no", random_bits)


def deduplicate_basket_lines(
    lines: DataFrame, basket_key: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the first line of each product in a basket; ``dropped_scans`` counts the later ones."""
    key_cols = [*basket_key, "product_id"]
    value_cols = [column for column in lines.columns if column not in key_cols]
    return (
        lines.where("product_id IS NOT NULL")
        .distinct()
        .groupBy(*key_cols)
        .agg(
            min_by(struct(*value_cols), order_col).alias("_first"),
            count("*").alias("_scans"),
        )
        .selectExpr(*key_cols, "_first.*", "_scans - 1 AS dropped_scans")
    )
