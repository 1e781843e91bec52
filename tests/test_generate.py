"""Test that synthetic branch data is consistent and follows the specified distributions."""

import pandas as pd
import pytest

from tests.comparison import data_dir, sorted_rows, run_sql, select
from tillhouse.model.feeds import BRANCH_REGISTRY, CATEGORY_KEYWORD
from tillhouse.plans.generate import NAME_SUFFIXES, GenerationSpec, generate_branches
from tillhouse.queries import sampling
from tillhouse.queries.common import NOW
from tillhouse.queries.sql import get_query_sql
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.sources.branches import read_branches, read_registry
from tillhouse.sources.files import read_table, table_path

SCALE = 2


@pytest.fixture(scope="module")
def real():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def twin(spark, real, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("twin"))
    spec = GenerationSpec.learned_from(read_branches(spark, real), SCALE)
    generate_branches(
        spec, read_table(spark, real, CATEGORY_KEYWORD), output_dir, 7, NOW
    )
    read_registry(spark, real).write.parquet(
        table_path(output_dir, BRANCH_REGISTRY.name)
    )
    return output_dir


@pytest.mark.parametrize(
    "check",
    ["check_unique_keys", "check_foreign_keys", "check_barcodes", "audit_sale_totals"],
)
def test_synthetic_data_passes_quality_checks(twin, check):
    assert run_sql(twin, get_query_sql(check)).num_rows == 0


@pytest.mark.parametrize("table", ["customers", "products"])
def test_branch_row_counts_match_scale_factor(real, twin, table):
    count_sql = (
        f"SELECT branch_key, count(*) AS n FROM {table} GROUP BY ALL ORDER BY ALL"
    )
    assert (
        select(twin, count_sql).n.tolist()
        == (select(real, count_sql).n * SCALE).tolist()
    )


def test_names_are_sampled_evenly_from_pools(twin):
    names = select(twin, "FROM customers").customer_name
    assert names.str.fullmatch(r"\S+ \S+").all()
    assert names.str.contains("[а-я]").mean() == pytest.approx(0.5, abs=0.05)


def test_product_suffix_and_second_category_rates(twin):
    products = select(twin, "FROM products")
    assert products.product_name.str.endswith(NAME_SUFFIXES).mean() == pytest.approx(
        0.3, abs=0.05
    )
    assert len(select(twin, "FROM links")) / len(products) == pytest.approx(
        1.093, abs=0.03
    )


def test_sales_span_one_year_with_lower_weekend_volume(twin):
    dates = select(twin, "FROM sales").sale_date
    assert (dates.min(), dates.max()) == (NOW - pd.Timedelta(days=365), NOW)
    daily_counts = dates.value_counts()
    is_weekend = daily_counts.index.weekday > 4
    assert daily_counts[is_weekend].mean() / daily_counts[
        ~is_weekend
    ].mean() == pytest.approx(0.7, abs=0.06)


def test_basket_size_quantity_and_price_distributions(twin):
    lines = select(
        twin,
        """SELECT l.*, price::DOUBLE AS price, unit_price::DOUBLE AS paid
        FROM lines l JOIN products p ON p.branch_key = l.branch_key AND p.id = product_id""",
    )
    assert not lines.duplicated(["branch_key", "sale_id", "product_id"]).any()
    basket_sizes = lines.value_counts(["branch_key", "sale_id"])
    shares = pd.cut(basket_sizes, [0, 3, 7, 15]).value_counts(
        normalize=True, sort=False
    )
    assert basket_sizes.max() <= 15 and shares.tolist() == pytest.approx(
        [0.70, 0.27, 0.03], abs=0.02
    )

    quantity_by_band = lines.groupby(
        pd.cut(lines.price, [-1, 99.995, 10_000, 1e12]), observed=True
    ).quantity
    assert (quantity_by_band.min().tolist(), quantity_by_band.max().tolist()) == (
        [1, 1, 1],
        [10, 5, 1],
    )
    assert lines.paid.between(
        0.7 * lines.price - 0.006, 1.1 * lines.price + 0.006
    ).all()


def test_staple_quantity_is_capped_at_three(spark, deliver):
    source_dir = deliver(
        branch_product=[(1, 7, "A", "ХЛЕБ ржаной", "20", "bread", NOW)],
        branch_sale=[
            (sale_id, 7, 1, NOW, "0", f"s{sale_id}", NOW) for sale_id in range(1, 100)
        ],
    )
    lines_df = sampling.generate_sale_items(spark, source_dir).where("branch_key = 7")
    assert sorted_rows(lines_df.select("quantity").distinct()) == [(1,), (2,), (3,)]


def test_sale_items_support_custom_staples_and_extreme_prices_and_ids(spark, deliver):
    source_dir = deliver(
        branch_product=[(1, 7, "A", "Gold Bar", "9999999999.99", "gold", NOW)],
        branch_sale=[(2**62 + n, 7, 1, NOW, "0", f"s{n}", NOW) for n in range(100)],
    )
    lines_df = sampling.generate_sale_items(spark, source_dir, staples=["gold"]).where(
        "branch_key = 7"
    )
    rows = sorted_rows(lines_df, "id", "quantity", "unit_price", "line_total")
    ids, quantities, prices, totals = zip(*rows)
    assert ids == tuple(range(1, 101)) and set(quantities) == {1, 2, 3}
    assert len(set(prices)) == 100 and min(prices) > 6.99e9 and all(totals)


def test_name_pools_include_every_name_token(spark, deliver):
    names = ["Solo", "ann  marie lee", "L" * 50, " "]
    source_dir = deliver(
        branch_customer=[(n, 7, names[n % 4], f"c{n}", NOW) for n in range(80)]
    )
    pools_df = GenerationSpec.learned_from(
        read_branches(spark, source_dir)
    ).names.where("branch_key = 7")
    assert sorted_rows(pools_df, "part", "left(word, 5)") == [
        *(("family", word) for word in ("Lee", "Lllll", "Solo")),
        *(("given", word) for word in ("Ann", "Lllll", "Marie", "Solo")),
    ]
    generated = sampling.generate_customers(spark, source_dir).toPandas().customer_name
    assert (
        generated.str.fullmatch("[A-Z][a-z]+ [A-Z][a-z]+").all()
        and generated.str.len().max() == 50
    )


def test_generates_products_for_branch_without_category_links(spark, deliver):
    source_dir = deliver(
        branch_product=[(n, 7, "A", "Saw", "-1", f"p{n}", NOW) for n in range(3)]
    )
    products_df = sampling.generate_products(spark, source_dir).where("branch_key = 7")
    assert (
        sorted_rows(products_df, "left(product_name, 3)", "price") == [("Saw", 0)] * 3
    )


@pytest.mark.parametrize(
    "query",
    [sampling.generate_customers, sampling.generate_products, sampling.generate_sales],
)
def test_seeded_generation_is_independent_of_partitioning(
    spark, spread_spark, awkward_dir, query
):
    default_rows, repartitioned_rows = run_concurrently(
        spark,
        lambda: sorted_rows(query(spark, awkward_dir)),
        lambda: sorted_rows(query(spread_spark, awkward_dir)),
    )
    assert default_rows and default_rows == repartitioned_rows
