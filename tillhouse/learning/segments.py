"""Cluster customers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from tillhouse.reports.customers import customer_activity
from tillhouse.runtime.scratch import checkpoint

RFM_FEATURES = ("recency_days", "frequency", "monetary")
MAX_ITERATIONS = 100

CONVERGENCE_TOLERANCE = 0.01
"""K-means has converged when no centroid moves by more than this many standard deviations."""


def segment_customers(
    facts: DataFrame, today: date, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's activity metrics and k-means ``segment``.

    Features are log-transformed and standardised. Otherwise spending would dominate the distance
    and each walk-in customer would form its own segment.
    """
    activity = customer_activity(facts, today)
    activity = activity.withColumn("recency_days", greatest("recency_days", lit(0)))
    # Initial centroids are sampled by row position, so sort to make seeded runs reproducible.
    activity = checkpoint(activity.sortWithinPartitions("customer_uid"))

    # K-means fails if k exceeds the number of distinct feature vectors.
    segments = activity.select(*RFM_FEATURES).distinct().limit(segments).count()
    if segments < 2:
        return activity.withColumn("segment", lit(0))

    log_features = [log1p(feature) for feature in RFM_FEATURES]
    stats = activity.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = activity.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    )
    return (
        kmeans.setPredictionCol("segment")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )
