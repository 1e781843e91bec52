"""Evaluate models on holdout data and check for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import (
    assert_matches,
    data_dir,
    sorted_rows,
    run_sql,
    select,
    create_df,
)
from tillhouse.functions.dates import to_utc_date
from tillhouse.learning.categories import CategoryModel
from tillhouse.learning.demand import forecast_demand
from tillhouse.learning.retention import predict_return
from tillhouse.queries import learning
from tillhouse.queries.common import NOW, compute_facts
from tillhouse.queries.sql import prepend_shared_ctes
from tillhouse.runtime.scratch import checkpoint


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def awkward_facts(spark, awkward_dir):
    return checkpoint(compute_facts(spark, awkward_dir))


def facts_before(facts_df, cutoff):
    return facts_df.where(to_utc_date("sale_date") < lit(cutoff))


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_category_accuracy_on_holdout_products(spark, scale, accuracy):
    predictions = learning.learn_product_category(spark, data_dir(scale)).toPandas()
    labelled = predictions.dropna(subset="label")
    assert (labelled.label == labelled.predicted_category).mean() > accuracy
    assert (
        predictions.predicted_category.notna().all()
        and predictions.confidence.between(0, 1).all()
    )


def test_category_prediction_depends_only_on_tokens(spark):
    examples = [
        ("green tea", "Drinks"),
        ("tea", "Drinks"),
        ("green saw", "Tools"),
        (" ", "Tools"),
    ]
    examples = create_df(
        spark, "product_name string, label string", examples + [("", "Tools")]
    )
    names_df = create_df(
        spark, "product_name string", zip(["", "  TEA   Green ", "green tea", "🎁"])
    )
    columns = "product_name", "predicted_category", "confidence"
    blank, mixed_case, lowercase, unknown = sorted_rows(
        CategoryModel.fit(examples).predict(names_df), *columns
    )
    assert mixed_case[1:] == lowercase[1:] and lowercase[1] == "Drinks"
    assert blank[1:] == unknown[1:] == ("Tools", 0)

    # "saw" occurs once, in Tools. Prior count * likelihood: 3 * 2/5 for Tools, 2 * 1/6 for Drinks.
    saw_df = CategoryModel.fit(examples).predict(
        create_df(spark, "product_name string", [("saw",)])
    )
    assert sorted_rows(saw_df, *columns[1:]) == [("Tools", pytest.approx(18 / 23))]

    untrained_df = CategoryModel.fit(examples.limit(0)).predict(names_df)
    assert sorted_rows(untrained_df, "predicted_category") == [(None,)] * 4


def test_forecast_outperforms_yearly_average_baseline(spark, folder):
    forecasts = learning.forecast_weekly_demand(spark, folder).toPandas()
    squared_errors = (
        forecasts[["forecast", "baseline"]].sub(forecasts.actual, axis=0) ** 2
    ).sum()
    assert squared_errors.forecast < 0.5 * squared_errors.baseline


def test_forecast_has_no_leakage_and_reports_exact_actuals(awkward_facts, awkward_dir):
    start = learning.FORECAST_START
    forecast = forecast_demand(awkward_facts, start, 5).toArrow()
    expected_sql = """SELECT branch_key, product_uid, target AS week_key,
            sum(if(DATE '2025-11-24' - sale_day BETWEEN 1 AND 364, quantity, 0)) / 52 AS baseline,
            sum(if(facts.week_key = target, quantity, 0))::BIGINT AS actual
        FROM facts, (SELECT range::INT AS target FROM range(202548, 202553))
        GROUP BY ALL HAVING min(sale_day) < DATE '2025-11-24'"""
    expected = run_sql(awkward_dir, prepend_shared_ctes(expected_sql))
    assert_matches(forecast.drop_columns("forecast"), expected)

    history_only_df = forecast_demand(
        facts_before(awkward_facts, start), start, 5
    ).drop("actual")
    assert_matches(history_only_df, forecast.drop_columns("actual"))
    values = forecast["forecast"].to_numpy()
    assert np.isfinite(values).all() and (values >= 0).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_are_compact_and_converged(spark, scale):
    customers = learning.segment_customers(spark, data_dir(scale)).toPandas()
    features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.98
    assert (
        distances[features.index, customers.segment].sum()
        < 0.35 * (features.values**2).sum()
    )


def test_fewer_customers_than_segments(spark, shops_dir):
    assert (
        learning.segment_customers(spark, shops_dir)
        .select("segment")
        .distinct()
        .count()
        == 2
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_retention_model_meets_auc_threshold(spark, scale):
    customers = learning.predict_customer_return(spark, data_dir(scale)).toPandas()
    ranks = customers.probability.rank()
    returned = customers.returned
    area_under_curve = (ranks[returned].mean() - (returned.sum() + 1) / 2) / (
        ~returned
    ).sum()
    assert area_under_curve > 0.78 and customers.probability.between(0, 1).all()


def test_retention_model_has_no_leakage_and_reports_exact_labels(
    awkward_facts, awkward_dir
):
    cutoff = learning.SALES_CUTOFF
    predictions = predict_return(awkward_facts, cutoff, NOW.date()).toArrow()
    expected_sql = """SELECT customer_uid,
            count(DISTINCT sale_uid) FILTER (sale_day < DATE '2025-07-01') AS past_sales,
            bool_or(sale_day BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS returned
        FROM facts GROUP BY ALL HAVING past_sales > 0"""
    expected = run_sql(awkward_dir, prepend_shared_ctes(expected_sql))
    assert_matches(predictions.drop_columns("probability"), expected)
    history_only_df = predict_return(
        facts_before(awkward_facts, cutoff), cutoff, NOW.date()
    ).drop("returned")
    assert_matches(history_only_df, predictions.drop_columns("returned"))


def test_retention_model_predicts_base_rate_without_positive_labels(spark, shops_dir):
    predictions_df = learning.predict_customer_return(
        spark, shops_dir, cutoff=date(2025, 10, 1)
    )
    assert sorted_rows(predictions_df, "probability") == [(0.25,), (0.25,)]


def query_purchases(source_dir, comparison_op):
    sql = f"SELECT DISTINCT customer_uid, product_uid FROM facts WHERE sale_day {comparison_op} '2025-07-01'"
    return select(source_dir, sql)


def test_recommendations_outperform_popularity_baseline(spark, folder):
    train = query_purchases(folder, "<")
    holdout = query_purchases(folder, ">=")
    popular_products = train.product_uid.value_counts().index
    holdout_pairs = set(holdout.itertuples(index=False, name=None))
    baseline_hits = sum(
        (customer, product) in holdout_pairs
        for customer, purchased in train.groupby("customer_uid")
        .product_uid.agg(set)
        .items()
        for product in [
            p for p in popular_products[: len(purchased) + 10] if p not in purchased
        ][:10]
    )
    assert (
        len(learning.recommend_products(spark, folder).toPandas().merge(holdout))
        > 2 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark):
    brute_force_sql = f"""
        WITH lines AS (FROM facts WHERE sale_day < DATE '{learning.SALES_CUTOFF}'),
        homes AS (
            SELECT DISTINCT ON (customer_uid) customer_uid, branch_key FROM lines
            GROUP BY ALL ORDER BY count(*) DESC, branch_key
        ),
        pairs AS (
            SELECT *, (customer_uid, product_uid) IN (SELECT (customer_uid, product_uid) FROM lines)
                AS owns
            FROM homes, (SELECT DISTINCT product_uid FROM lines)
        ),
        scored AS (
            SELECT *,
                (sum(owns::INT) OVER home + 10 * avg(owns::INT) OVER (PARTITION BY product_uid))
                / (count(*) OVER home + 10) AS score
            FROM pairs WINDOW home AS (PARTITION BY branch_key, product_uid)
        )
        SELECT customer_uid,
            row_number() OVER (PARTITION BY customer_uid ORDER BY score DESC)::INT AS position,
            score
        FROM scored WHERE NOT owns QUALIFY position <= 10"""
    source_dir = data_dir("sf0.001")
    recommendations_df = learning.recommend_products(spark, source_dir).drop(
        "product_uid"
    )
    assert_matches(
        recommendations_df, run_sql(source_dir, prepend_shared_ctes(brute_force_sql))
    )


def test_recommends_top_k_unless_unpurchased_products_are_exhausted(
    spread_spark, awkward_dir
):
    train = query_purchases(awkward_dir, "<")
    unpurchased_counts = train.product_uid.nunique() - train.customer_uid.value_counts()
    top_k = int(unpurchased_counts.median())
    recommendations = learning.recommend_products(
        spread_spark, awkward_dir, count=top_k
    ).toPandas()
    assert (
        recommendations.merge(train).empty
        and recommendations.product_uid.isin(train.product_uid).all()
    )
    recommendations = recommendations.sort_values("position").groupby("customer_uid")
    assert (
        recommendations.product_uid.nunique().to_dict()
        == unpurchased_counts.clip(upper=top_k).to_dict()
    )
    assert (recommendations.position.max() == recommendations.size()).all()
    assert recommendations.score.is_monotonic_decreasing.all()
