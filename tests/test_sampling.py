"""Check that sampling follows the specified distribution and is independent of file layout."""

from math import sqrt

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparison import (
    assert_matches,
    data_dir,
    sorted_rows,
    run_sql,
    select,
    create_df,
)
from tests.deliveries import edge_case_delivery, write_delivery
from tillhouse.functions.dice import DeterministicRandom
from tillhouse.operators import sampling as operators
from tillhouse.queries import sampling
from tillhouse.queries.common import NOW
from tillhouse.queries.sql import get_query_sql, prepend_shared_ctes
from tillhouse.runtime.concurrency import run_concurrently

PRODUCT_KEY = ["branch_key", "product_id"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def assert_counts_close(counts: pd.Series, expected: pd.Series) -> None:
    """Assert all keys are expected and counts are within about 5 standard deviations of the mean."""
    assert counts.index.isin(expected.index).all()
    abs_errors = (counts.reindex(expected.index, fill_value=0) - expected).abs()
    assert (abs_errors <= 5 * expected**0.5 + 3).all()


@pytest.mark.parametrize(
    "query",
    [
        sampling.sample_sales,
        sampling.thin_weekend_sales,
        sampling.assign_random_customers,
        sampling.draw_weighted_products,
        sampling.classify_products_by_keyword,
        sampling.add_secondary_categories,
    ],
)
def test_result_is_independent_of_row_order_duplicates_and_partitioning(
    spark, spread_spark, tmp_path, query
):
    tables = edge_case_delivery(seed=3)
    baseline_dir = write_delivery(tmp_path / "plain", tables)
    duplicated_tables = {
        name: rows[::-1] * 2
        for name, rows in tables.items()
        if name != "category_keyword"
    }
    reordered_dir = write_delivery(
        tmp_path / "jumbled", {**tables, **duplicated_tables}
    )
    expected, actual = run_concurrently(
        spark,
        lambda: sorted_rows(query(spark, baseline_dir)),
        lambda: sorted_rows(query(spread_spark, reordered_dir)),
    )
    assert expected and expected == actual


def test_sample_matches_branch_distribution_of_sales(spark, folder):
    sales = select(folder, "FROM sales")
    sampled = sampling.sample_sales(spark, folder).toPandas()
    assert (
        len(sampled.merge(sales, on=["branch_key", "id", "sale_uid"]).drop_duplicates())
        == 1000
    )
    assert_counts_close(
        sampled.branch_key.value_counts(), sales.branch_key.value_counts(True) * 1000
    )


def test_large_sample_path_matches_top_k_path(spread_spark, monkeypatch):
    df = spread_spark.range(500)
    rng = DeterministicRandom(1, ["id"])
    top_k_sample = sorted_rows(operators.sample_rows(df, 50, rng))
    monkeypatch.setattr(operators, "TOP_K_ROWS", 10)
    assert sorted_rows(operators.sample_rows(df, 50, rng)) == top_k_sample
    assert operators.sample_rows(df, 999, rng).count() == 500


def test_sample_is_unchanged_when_prefilter_yields_too_few_candidates(
    spark, monkeypatch
):
    df = spark.range(500)
    rng = DeterministicRandom(1, ["id"])
    expected = sorted_rows(operators.sample_rows(df, 50, rng))
    monkeypatch.setattr(operators, "SHORTLIST_FACTOR", 0.1)
    assert sorted_rows(operators.sample_rows(df, 50, rng)) == expected


def test_only_weekend_sales_are_downsampled(spark, folder):
    input_is_weekend = select(
        folder, "SELECT isodow(sale_day) > 5 AS weekend FROM sales"
    ).weekend
    output_is_weekend = sampling.thin_weekend_sales(spark, folder).toPandas().is_weekend
    assert (~output_is_weekend).sum() == (~input_is_weekend).sum()
    assert abs(output_is_weekend.sum() - 0.7 * input_is_weekend.sum()) < 4 * sqrt(
        0.21 * input_is_weekend.sum()
    )


def test_weighted_sampler_handles_skewed_weights_and_empty_groups(spread_spark):
    weights = {0: 1, 1: 900, 2: 1, 3: 2, 4: 90, 5: 6}
    items = create_df(
        spread_spark, "g int, item int, w int", [(1, *w) for w in weights.items()]
    )
    sampler = operators.WeightedSampler(items, ["g"], ["item"], col("w"))
    requests = spread_spark.range(100_001).selectExpr("id", "if(id = 0, 2, 1) AS g")
    sampled = sampler.draw(
        requests, DeterministicRandom(1, ["id"]).bits("item")
    ).toPandas()
    assert len(sampled) == 100_001 and sampled.id[sampled["item"].isna()].tolist() == [
        0
    ]
    assert_counts_close(
        sampled["item"].dropna().astype(int).value_counts(), pd.Series(weights) * 100
    )


def test_customers_are_sampled_uniformly_within_branch(spark, folder):
    expected = select(
        folder,
        """SELECT branch_key, id AS customer_id, n / count(*) OVER (PARTITION BY branch_key) AS n
        FROM customers JOIN (SELECT branch_key, count(*) AS n FROM sales GROUP BY ALL)
        USING (branch_key)""",
    )
    sampled = sampling.assign_random_customers(spark, folder).toPandas()
    key = ["branch_key", "customer_id"]
    assert len(sampled) == round(expected.n.sum())
    assert_counts_close(sampled.value_counts(key), expected.set_index(key).n)


def test_products_are_sampled_by_weight(spark, folder):
    expected = select(
        folder,
        f"""SELECT branch_key, product_id, weight,
            3 * n * weight / sum(weight) OVER (PARTITION BY branch_key) AS n
        FROM ({get_query_sql("product_popularity_weights")})
        JOIN (SELECT branch_key, count(*) AS n FROM sales GROUP BY ALL) USING (branch_key)""",
    )
    sampled = sampling.draw_weighted_products(spark, folder).toPandas()
    assert len(sampled) == round(expected.n.sum())
    assert not sampled.duplicated(["branch_key", "sale_id", "draw_no"]).any()
    for key in (PRODUCT_KEY, ["branch_key", "weight"]):
        assert_counts_close(sampled.value_counts(key), expected.groupby(key).n.sum())


def test_draws_per_sale_are_capped_at_branch_product_count(spark, shops_dir):
    sampled = sampling.draw_weighted_products(spark, shops_dir)
    assert sorted_rows(sampled.groupBy("branch_key").max("draw_no")) == [(1, 3), (2, 1)]


def test_classification_uses_first_matching_rule_with_random_fallback(
    spark, awkward_dir
):
    expected = run_sql(
        awkward_dir,
        prepend_shared_ctes("""SELECT DISTINCT ON (p.branch_key, p.id)
                p.branch_key, p.id AS product_id, rule_id, c.id AS matched_category_id
            FROM products p
            LEFT JOIN (category_keyword JOIN categories c USING (category_name))
                ON c.branch_key = p.branch_key AND contains(lower(product_name), lower(keyword))
            ORDER BY priority, rule_id, c.id"""),
    )
    classified = sampling.classify_products_by_keyword(spark, awkward_dir).toArrow()
    assert_matches(classified.drop_columns("category_id"), expected)

    classified = classified.to_pandas()
    matched = classified.dropna()
    assert 0 < len(matched) < len(classified)
    assert (matched.category_id == matched.matched_category_id).all()
    categories = select(
        awkward_dir, "SELECT branch_key, id AS category_id FROM categories"
    )
    assert len(classified.merge(categories)) == len(classified)


def test_ten_percent_of_categorized_products_are_sampled_for_secondary_category(spark):
    source_dir = data_dir("sf0.1")
    links = select(
        source_dir, "SELECT DISTINCT branch_key, product_id, category_id FROM links"
    )
    category_counts = select(source_dir, "FROM categories").branch_key.value_counts()
    added = sampling.add_secondary_categories(spark, source_dir).toPandas()
    assert added.merge(links).empty and not added.duplicated(PRODUCT_KEY).any()

    link_counts = links.groupby(PRODUCT_KEY).size()
    assert added.set_index(PRODUCT_KEY).index.isin(link_counts.index).all()
    probabilities = 0.1 * (1 - link_counts.div(category_counts, level="branch_key"))
    assert_counts_close(
        added.branch_key.value_counts(), probabilities.groupby("branch_key").sum()
    )


def test_branch_without_categories_or_customers_gets_no_assignments(spark, deliver):
    branch_filter = "branch_key = 7"
    source = deliver(
        branch_product=[(n, 7, str(n), "Tea", "1", f"p{n}", NOW) for n in range(100)],
        branch_product_category=[(n, 7, n, 1, f"l{n}", NOW) for n in range(100)],
        branch_sale=[(1, 7, 1, NOW, "0", "s", NOW)],
    )
    assert (
        sampling.add_secondary_categories(spark, source).where(branch_filter).isEmpty()
    )
    classified = sampling.classify_products_by_keyword(spark, source).where(
        branch_filter
    )
    assert sorted_rows(classified, "category_id") == [(None,)] * 100
    assert sorted_rows(
        sampling.assign_random_customers(spark, source).where(branch_filter)
    ) == [(7, 1, None)]
