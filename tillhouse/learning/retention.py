"""Predict which customers will buy again."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, expr, lit

from tillhouse.functions.dates import to_utc_date
from tillhouse.runtime.scratch import checkpoint

REG_PARAM = 0.01
CONVERGENCE_TOLERANCE = 1e-3


def predict_return(facts: DataFrame, cutoff: date, until: date) -> DataFrame:
    """Predict each existing customer's ``probability`` of buying in ``[cutoff, until)``.

    A logistic regression is trained on the preceding window of the same length, whose labels are
    known at the cutoff. Later facts are used only to populate ``returned`` for evaluation.
    """
    horizon = (until - cutoff).days
    day_offset = datediff(to_utc_date("sale_date"), lit(cutoff)).alias("day")
    sales = checkpoint(facts.select("customer_uid", "sale_uid", day_offset).distinct())
    training_df = checkpoint(_build_customer_features(sales, -horizon, horizon))
    scoring_df = _build_customer_features(sales, 0, horizon)

    num_examples, num_positives = training_df.agg(
        count("*"), count_if("returned")
    ).first()
    if 0 < num_positives < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=REG_PARAM,
            tol=CONVERGENCE_TOLERANCE,
            predictionCol="probability",
        )
        model = regression.fit(
            training_df.withColumn("label", col("returned").cast("double"))
        )
        predictions = model.transform(scoring_df)
    else:
        # A classifier needs both classes, so fall back to the smoothed base rate.
        predictions = scoring_df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    return predictions.select("customer_uid", "past_sales", "returned", "probability")


def _build_customer_features(
    sales: DataFrame, as_of_day: int, horizon: int
) -> DataFrame:
    """Build features and the ``returned`` label for customers with sales before ``as_of_day``."""
    sales_with_age = sales.selectExpr(
        "customer_uid", "sale_uid", f"{as_of_day} - day AS age"
    )
    per_sale = sales_with_age.groupBy("customer_uid", "sale_uid").agg(
        expr("min(age) FILTER (WHERE age > 0) AS age"),
        expr(f"bool_or(age <= 0 AND age > -{horizon}) AS returned"),
    )
    features_sql = f"""array(
        ln(count(age)), ln(min(age)), ln(max(age)), min(age) / max(age),
        log1p(count_if(age <= {horizon})), log1p(count_if(age <= {2 * horizon}))
    )"""
    customers = per_sale.groupBy("customer_uid").agg(
        count("age").alias("past_sales"),
        bool_or("returned").alias("returned"),
        expr(features_sql).alias("features"),
    )
    return customers.where("past_sales > 0").withColumn(
        "features", array_to_vector("features")
    )
