"""ML models, trained on a delivery's earlier data so that later data can serve as a test set."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tillhouse.functions.dates import instant, to_utc_date
from tillhouse.learning import segments
from tillhouse.learning.categories import CategoryModel, label_products
from tillhouse.learning.demand import forecast_demand
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.retention import predict_return
from tillhouse.model.branch import PRODUCT_JOIN_KEY
from tillhouse.queries.common import NOW, SEED, compute_facts, utc_midnight
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.branches import read_branches

CATALOGUE_CUTOFF = utc_midnight(2024, 1, 1)
SALES_CUTOFF = date(2025, 7, 1)
FORECAST_START = date(2025, 11, 24)


def learn_product_category(
    spark: SparkSession, data_dir: str, cutoff: datetime = CATALOGUE_CUTOFF
) -> DataFrame:
    """Predict categories from names for products that are unlabelled or modified since the cutoff."""
    products = checkpoint(label_products(read_branches(spark, data_dir)))
    is_training = isnotnull("label") & (col("modified_date") < instant(cutoff))
    predictions = CategoryModel.fit(products.where(is_training)).predict(
        products.where(~is_training)
    )
    return predictions.select(
        *PRODUCT_JOIN_KEY, "label", "predicted_category", "confidence"
    )


def forecast_weekly_demand(
    spark: SparkSession,
    data_dir: str,
    first_monday: date = FORECAST_START,
    weeks: int = 5,
) -> DataFrame:
    """Forecast weekly quantity per product and branch, starting at ``first_monday``."""
    return forecast_demand(compute_facts(spark, data_dir), first_monday, weeks)


def segment_customers(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        compute_facts(spark, data_dir), NOW.date(), count, seed
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = SALES_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend products that each customer had not bought before the cutoff."""
    return recommend(
        compute_facts(spark, data_dir).where(to_utc_date("sale_date") < lit(cutoff)),
        count,
    )


def predict_customer_return(
    spark: SparkSession, data_dir: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Predict which customers will buy again between the cutoff and ``NOW``."""
    return predict_return(compute_facts(spark, data_dir), cutoff, NOW.date())
