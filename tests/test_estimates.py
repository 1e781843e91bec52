"""Compare sketch-based estimates with exact results."""

import pytest

from tests.comparison import data_dir, sorted_rows, select
from tillhouse.queries import reports
from tillhouse.queries.common import compute_facts
from tillhouse.reports.sketches import QUANTILES, BuyerSketches, best_sellers
from tillhouse.sources.branches import read_registry


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def test_approx_distinct_buyers_within_tolerance_at_every_level(spark, folder):
    exact = select(
        folder,
        """SELECT place_level, place, period, count(DISTINCT customer_uid) AS exact
        FROM (
            SELECT *, unnest(['all', strftime(sale_day, '%G'), strftime(sale_day, '%G-W%V')]) period
            FROM (SELECT *, unnest(['chain', 'branch']) AS place_level,
                unnest(['all', database_name]) AS place FROM facts)
        ) GROUP BY ALL""",
    )
    estimates = reports.approx_distinct_buyers(spark, folder).toPandas()
    joined = estimates.merge(exact)
    assert len(joined) == len(exact) == len(estimates)
    assert (
        (joined.buyers - joined.exact).abs() <= (0.05 * joined.exact).clip(lower=2)
    ).all()


def test_overlapping_sketches_do_not_double_count_buyers(spark, shops_dir, tmp_path):
    sketches = BuyerSketches(spark, str(tmp_path))
    facts_df = compute_facts(spark, shops_dir)
    sketches.add(facts_df.where("branch_key = 1"))
    sketches.add(facts_df)
    all_time_df = sketches.distinct_buyers(read_registry(spark, shops_dir)).where(
        "period = 'all'"
    )
    assert sorted_rows(all_time_df, "place", "buyers") == [
        ("all", 2),
        ("shop_east", 1),
        ("shop_west", 2),
    ]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact = select(
        folder,
        """SELECT branch_key, year, list(amount ORDER BY amount) AS amounts
        FROM (SELECT branch_key, year(sale_day) AS year, sale_uid, sum(line_total) AS amount
              FROM facts GROUP BY ALL)
        GROUP BY ALL""",
    )
    joined = reports.approx_sale_value_quantiles(spark, folder).toPandas().merge(exact)
    assert len(joined) == len(exact)
    for _, row in joined.iterrows():
        count = len(row.amounts)
        assert row.sales_count == count
        for name, quantile in QUANTILES.items():
            ranks = [
                rank
                for rank, amount in enumerate(row.amounts, 1)
                if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_approx_best_sellers_within_error_bounds(spark, folder):
    exact = select(folder, "SELECT product_uid FROM facts").product_uid.value_counts()
    estimates = (
        reports.approx_best_sellers(spark, folder).toPandas().set_index("product_uid")
    )
    total = exact.sum()
    assert set(estimates.total_facts) == {total}
    assert set(exact.index[exact >= 0.002 * total]) <= set(estimates.index)
    assert (exact[estimates.index] >= 0.001 * total).all()
    assert (
        (exact[estimates.index] - estimates.estimated_facts).abs() <= 0.001 * total
    ).all()


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = """CASE
        WHEN id % 3 = 0 THEN 'carton'
        WHEN id % 1500 IN (1, 4, 7) THEN 'just enough'
        WHEN id % 1050 = 2 THEN 'too rare'
        ELSE string(id)
    END AS product_uid"""
    facts_df = spark.range(1_500_000).selectExpr(product_expr)
    estimates = dict(
        sorted_rows(best_sellers(facts_df), "product_uid", "estimated_facts")
    )
    assert estimates == pytest.approx(
        {"carton": 500_000, "just enough": 3000}, abs=1500
    )
