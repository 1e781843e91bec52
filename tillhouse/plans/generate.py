"""Generate synthetic branches of any size, for load tests and for sharing without real data.

Vocabularies and sizes are DataFrames and can be derived from real branches. Every value is a
function of the seed and the row's key, so generation runs on the executors and is reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    expr,
    greatest,
    least,
    length,
    lit,
    lower,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import SECONDS_PER_DAY, instant
from tillhouse.functions.dice import DeterministicRandom
from tillhouse.functions.identifiers import barcode, stable_uid
from tillhouse.model.branch import (
    PRODUCT_JOIN_KEY,
    SALE_JOIN_KEY,
    CATEGORY,
    CUSTOMER,
    MAX_NAME_LENGTH,
    PRODUCT,
    PRODUCT_CATEGORY,
    ROW_KEY,
    SALE,
    SALE_ITEM,
    uid_column,
)
from tillhouse.model.table import Table
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.integrity import require_no_violations
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranges import explode_range
from tillhouse.operators.sampling import WeightedSampler
from tillhouse.operators.sets import union_all
from tillhouse.operators.updates import update_from
from tillhouse.plans.classify import (
    DEAR_ABOVE,
    classify_products,
    assign_secondary_categories,
    with_popularity,
)
from tillhouse.plans.controls import branch_violations
from tillhouse.plans.draws import (
    sample_products,
    deduplicate_basket_lines,
    downsample_weekends,
    with_random_customer,
)
from tillhouse.plans.inserts import with_local_ids
from tillhouse.plans.totals import aggregate_sale_totals
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import checkpoint, materialize_to_parquet
from tillhouse.sources.branches import BranchTables, read_branches
from tillhouse.sources.files import write_tables

# Optional product name suffixes, and the fraction of names that get one.
NAME_SUFFIXES = ("Premium", "Eco", "Pro", "Lite", "Max", "Mini")
SUFFIX_SHARE = 0.3

# Distribution of product draws per basket, as (fraction of baskets, min, max).
BASKET_SIZES = ((0.70, 1, 3), (0.27, 4, 7), (0.03, 8, 15))

# Keywords for staples (milk, bread, eggs), and the maximum quantity per line for staples, products
# priced below LOW_PRICE_THRESHOLD, expensive products and all others.
STAPLE_KEYWORDS = ("молоко", "хлеб", "яйца")
LOW_PRICE_THRESHOLD = 100
MOST_OF_STAPLE = 3
MOST_OF_SMALL_CHANGE = 10
MOST_OF_DEAR = 1
MOST_OF_OTHER = 5

# The unit price lies between these multiples of the list price, capped to fit the column type.
LOWEST_PRICE_FACTOR = 0.7
HIGHEST_PRICE_FACTOR = 1.1
MAX_PRICE = 9_999_999_999.99

SALES_HISTORY_DAYS = 365

# Barcodes that start with 2 are reserved for in-store use.
IN_STORE_BARCODE_BASE = 200_000_000_000

SIZED_TABLES = {"customers": CUSTOMER, "products": PRODUCT, "sales": SALE}


class GenerationSpec(NamedTuple):
    """Inputs for synthetic data generation. Every table has a ``branch_key`` and distinct rows.

    ``sizes`` counts the ``customers``, ``products`` and attempted ``sales``. ``names`` has a
    ``word`` with its ``pool`` and ``part`` (given or family). ``categories`` has ``id`` and
    ``category_name``. ``templates`` has a ``stem`` of a product name with its ``min_price`` and
    ``max_price``, and a ``category_id`` that is null for uncategorized products. ``staples`` are
    substrings that identify the names of products bought a few at a time.
    """

    sizes: DataFrame
    names: DataFrame
    categories: DataFrame
    templates: DataFrame
    staples: Sequence[str] = STAPLE_KEYWORDS

    @classmethod
    def learned_from(
        cls,
        branches: BranchTables,
        scale: float = 1.0,
        staples: Sequence[str] = STAPLE_KEYWORDS,
    ) -> GenerationSpec:
        """Derive a spec from existing branches, multiplying their row counts by ``scale``."""
        categories = branches[CATEGORY].groupBy("branch_key", "category_name")
        return cls(
            _derive_sizes(branches, scale),
            _derive_name_pools(branches[CUSTOMER]),
            categories.agg(F.min("id").alias("id")),
            _derive_product_templates(branches),
            staples,
        )


def generate_customers(spec: GenerationSpec, seed: int, now: datetime) -> DataFrame:
    """Generate customers with a given and a family name from one uniformly sampled name pool.

    If the full name exceeds the column length, the longer part is truncated first.
    """
    rng = DeterministicRandom(seed, ROW_KEY)
    names = checkpoint(spec.names)
    pool_key = ["branch_key", "pool"]
    pool_sampler, word_sampler = run_concurrently(
        names.sparkSession,
        lambda: WeightedSampler(
            names.select(*pool_key).distinct(), ["branch_key"], ["pool"]
        ),
        lambda: WeightedSampler(names, [*pool_key, "part"], ["word"]),
    )
    rows = pool_sampler.draw(_generate_ids(spec, "customers"), rng.bits("name pool"))
    for part in ("given", "family"):
        rows = word_sampler.draw(
            rows.withColumn("part", lit(part)), rng.bits(f"{part} name")
        )
        rows = rows.withColumnRenamed("word", part)
    max_chars = MAX_NAME_LENGTH - len(" ")
    given_expr = (
        f"left(given, greatest({max_chars // 2}, {max_chars} - length(family)))"
    )
    name = expr(
        f"coalesce(left({given_expr} || ' ' || family, {MAX_NAME_LENGTH}), 'Customer ' || id)"
    )
    return _finalize_rows(rows.withColumn("customer_name", name), CUSTOMER, seed, now)


def generate_products(spec: GenerationSpec, seed: int, now: datetime) -> DataFrame:
    """Generate products from a random template of a random category, with valid, unique barcodes.

    A branch's uncategorized templates count as one additional category.
    """
    rng = DeterministicRandom(seed, ROW_KEY)
    category_key = ["branch_key", "shelf"]
    category_label = expr("coalesce(string(category_id), 'unfiled')")
    templates = checkpoint(spec.templates.withColumn("shelf", category_label))
    category_sampler, template_sampler = run_concurrently(
        templates.sparkSession,
        lambda: WeightedSampler(
            templates.select(*category_key).distinct(), ["branch_key"], ["shelf"]
        ),
        lambda: WeightedSampler(templates, category_key, ["stem"]),
    )
    rows = category_sampler.draw(
        _generate_ids(spec, "products"), rng.bits("template category")
    )
    rows = template_sampler.draw(rows, rng.bits("template")).where("stem IS NOT NULL")

    suffix = lit(list(NAME_SUFFIXES))[rng.below("suffix", len(NAME_SUFFIXES))]
    suffixed_name = concat_ws(" ", "stem", suffix)
    use_suffix = rng.chance("gets suffix", SUFFIX_SHARE) & (
        length(suffixed_name) <= MAX_NAME_LENGTH
    )
    min_cents = expr("bigint(min_price * 100)")
    max_cents = expr("bigint(max_price * 100)")
    cents = rng.between("price", min_cents, max_cents)
    columns = {
        "sku": barcode(col("id") + IN_STORE_BARCODE_BASE),
        "product_name": when(use_suffix, suffixed_name).otherwise(col("stem")),
        "price": cents.cast("decimal(14,0)") / 100,
    }
    return _finalize_rows(rows.withColumns(columns), PRODUCT, seed, now)


def generate_links(
    catalogue: BranchTables, rules: DataFrame, seed: int, now: datetime
) -> DataFrame:
    """Link products to a primary category by keyword, and some to a random secondary category."""
    primary = classify_products(catalogue, rules, seed).where("category_id IS NOT NULL")
    primary = checkpoint(primary.select(*PRODUCT_JOIN_KEY, "category_id"))
    secondary = assign_secondary_categories(
        catalogue.replace(product_category=primary), seed
    )
    links = primary.selectExpr("*", "2 * product_id - 1 AS id").unionByName(
        secondary.selectExpr("*", "2 * product_id AS id")
    )
    return _finalize_rows(links, PRODUCT_CATEGORY, seed, now)


def generate_sales(
    spec: GenerationSpec, customers: DataFrame, seed: int, now: datetime
) -> DataFrame:
    """Generate sale headers with a random customer and a date in the year up to ``now``.

    Weekend sales are downsampled, and totals are initialized to 0.
    """
    days_back = DeterministicRandom(seed, ROW_KEY).between(
        "sale date", 0, SALES_HISTORY_DAYS
    )
    sale_date = timestamp_seconds(
        unix_seconds(instant(now)) - days_back * SECONDS_PER_DAY
    )
    dated_sales = downsample_weekends(
        _generate_ids(spec, "sales").withColumn("sale_date", sale_date), seed
    )
    customer_ids = customers.selectExpr("branch_key", "id AS customer_id").distinct()
    sales = with_random_customer(
        dated_sales.withColumn("sale_id", col("id")), customer_ids, seed
    )
    return _finalize_rows(sales.where("customer_id IS NOT NULL"), SALE, seed, now)


def generate_sale_items(
    branches: BranchTables,
    rules: DataFrame,
    seed: int,
    now: datetime,
    staples: Sequence[str] = STAPLE_KEYWORDS,
) -> DataFrame:
    """Generate the lines of each sale by sampling its branch's products, weighted by popularity."""
    products = with_popularity(
        branches.as_parent(PRODUCT, "product_name", "price"), rules
    )
    products = products.select(
        *PRODUCT_JOIN_KEY, "weight", "price", _max_quantity(staples)
    )
    basket_size = _random_basket_size(DeterministicRandom(seed, SALE_JOIN_KEY))
    samples = sample_products(branches.as_parent(SALE), products, basket_size, seed)

    rng = DeterministicRandom(seed, [*SALE_JOIN_KEY, "draw_no"])
    price = greatest("price", lit(0)).cast("double")
    min_price = LOWEST_PRICE_FACTOR * price
    max_price = least(HIGHEST_PRICE_FACTOR * price, lit(MAX_PRICE))
    columns = {
        "quantity": rng.between("quantity", 1, col("most_units")),
        "unit_price": min_price + (max_price - min_price) * rng.uniform("price paid"),
    }
    lines = deduplicate_basket_lines(samples, SALE_JOIN_KEY, "draw_no").withColumns(
        columns
    )
    lines = lines.select(*SALE_JOIN_KEY, "draw_no", "product_id", *columns)
    empty_ids = branches[SALE].select(*ROW_KEY).limit(0)
    return _finalize_rows(
        with_local_ids(lines, empty_ids, ["sale_id", "draw_no"]), SALE_ITEM, seed, now
    )


def generate_branches(
    spec: GenerationSpec, rules: DataFrame, target_dir: str, seed: int, now: datetime
) -> BranchTables:
    """Generate six consistent tables and publish them to an empty folder if all branch rules pass."""
    spark = rules.sparkSession
    spec = spec._replace(sizes=checkpoint(spec.sizes))

    def generate_customers_and_sales() -> dict[Table, DataFrame]:
        customers = materialize_to_parquet(generate_customers(spec, seed, now))
        sales = materialize_to_parquet(generate_sales(spec, customers, seed, now))
        return {CUSTOMER: customers, SALE: sales}

    tables, products = run_concurrently(
        spark,
        generate_customers_and_sales,
        lambda: materialize_to_parquet(generate_products(spec, seed, now)),
    )
    tables |= {
        PRODUCT: products,
        CATEGORY: _finalize_rows(spec.categories, CATEGORY, seed, now),
    }
    parents = BranchTables(tables.__getitem__)
    links, lines = run_concurrently(
        spark,
        lambda: generate_links(parents, rules, seed, now),
        lambda: materialize_to_parquet(
            generate_sale_items(parents, rules, seed, now, spec.staples)
        ),
    )
    totals = aggregate_sale_totals(lines).selectExpr(
        "branch_key", "sale_id AS id", "lines_total AS in_total"
    )
    sales = conform_to_schema(update_from(parents[SALE], totals, ROW_KEY, now), SALE)

    def validate_staged_tables(staged_dir: str) -> None:
        require_no_violations(branch_violations(read_branches(spark, staged_dir)))

    generated = parents.replace(sale=sales, sale_item=lines, product_category=links)
    write_tables(spark, target_dir, generated.as_files(), validate_staged_tables)
    return read_branches(spark, target_dir)


def _generate_ids(spec: GenerationSpec, size_column: str) -> DataFrame:
    return explode_range(
        spec.sizes.select("branch_key", size_column), size_column, "id", spread=True
    )


def _finalize_rows(
    rows: DataFrame, table: Table, seed: int, now: datetime
) -> DataFrame:
    uid = stable_uid(f"generated/{seed}/{table.name}", *ROW_KEY)
    return conform_to_schema(rows.withColumn(uid_column(table), uid), table, now)


def _random_basket_size(rng: DeterministicRandom) -> Column:
    random_value = rng.uniform("basket band")
    cumulative_share = 0.0
    sizes = []
    for share, min_size, max_size in BASKET_SIZES:
        sizes.append(
            when(
                random_value >= cumulative_share,
                rng.between("basket size", min_size, max_size),
            )
        )
        cumulative_share += share
    return coalesce(*reversed(sizes))


def _max_quantity(staples: Sequence[str]) -> Column:
    keywords = lit(list(staples)).cast("array<string>")
    is_staple = exists(
        keywords, lambda keyword: lower("product_name").contains(lower(keyword))
    )
    return (
        when(is_staple, MOST_OF_STAPLE)
        .when(col("price") < LOW_PRICE_THRESHOLD, MOST_OF_SMALL_CHANGE)
        .when(col("price") > DEAR_ABOVE, MOST_OF_DEAR)
        .otherwise(MOST_OF_OTHER)
        .alias("most_units")
    )


def _derive_sizes(branches: BranchTables, scale: float) -> DataFrame:
    rows = union_all(
        branches[table].select(*ROW_KEY).distinct().withColumnRenamed("id", size_column)
        for size_column, table in SIZED_TABLES.items()
    )
    counts = (
        ceil(count(size_column) * scale).alias(size_column)
        for size_column in SIZED_TABLES
    )
    return rows.groupBy("branch_key").agg(*counts)


def _derive_name_pools(customers: DataFrame) -> DataFrame:
    """Split customer names into words, pooled by script (Cyrillic or Latin).

    The last word is a family name and those before it are given names. A single word is both.
    """
    words = customers.selectExpr(
        "branch_key",
        r"if(customer_name RLIKE r'\p{IsCyrillic}', 'cyrillic', 'latin') AS pool",
        r"regexp_extract_all(initcap(customer_name), r'\S+', 0) AS words",
    ).selectExpr("*", "posexplode(words) AS (place, word)")
    parts_expr = """CASE
        WHEN size(words) = 1 THEN array('given', 'family')
        WHEN place = size(words) - 1 THEN array('family')
        ELSE array('given')
    END"""
    return words.selectExpr(
        "branch_key", "pool", f"explode({parts_expr}) AS part", "word"
    ).distinct()


def _derive_product_templates(branches: BranchTables) -> DataFrame:
    """Return each branch's product names per category, with their price range across all branches."""
    products = branches.as_parent(PRODUCT, "product_name AS stem")
    valid_price = when(col("price") >= 0, col("price"))
    products_by_name = branches[PRODUCT].groupBy(col("product_name").alias("stem"))
    price_ranges = products_by_name.agg(
        zeroifnull(F.min(valid_price)).alias("min_price"),
        zeroifnull(F.max(valid_price)).alias("max_price"),
    )
    links = (
        branches[PRODUCT_CATEGORY].select(*PRODUCT_JOIN_KEY, "category_id").distinct()
    )
    uncategorized = lookup_join(
        products,
        links.select(*PRODUCT_JOIN_KEY).distinct(),
        PRODUCT_JOIN_KEY,
        "left_anti",
    )
    stems = union_all([lookup_join(links, products, PRODUCT_JOIN_KEY), uncategorized])
    return lookup_join(
        stems.select("branch_key", "category_id", "stem").distinct(),
        price_ranges,
        ["stem"],
    )
