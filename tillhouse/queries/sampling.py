"""Classification, sampling and data generation, deterministic per seed regardless of file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dice import DeterministicRandom
from tillhouse.model.branch import (
    PRODUCT_JOIN_KEY,
    SALE_JOIN_KEY,
    CUSTOMER,
    PRODUCT,
    ROW_KEY,
    SALE,
)
from tillhouse.model.feeds import CATEGORY_KEYWORD
from tillhouse.operators.sampling import sample_rows
from tillhouse.plans import generate
from tillhouse.plans.classify import (
    classify_products,
    assign_secondary_categories,
    with_popularity,
)
from tillhouse.plans.controls import control_totals
from tillhouse.plans.draws import (
    sample_products,
    downsample_weekends,
    with_random_customer,
)
from tillhouse.plans.generate import STAPLE_KEYWORDS, GenerationSpec
from tillhouse.queries.common import NOW, SEED
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.branches import read_branches
from tillhouse.sources.files import read_table


def classify_products_by_keyword(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Categorise each product by the first keyword match in its name, or at random if none."""
    rules = read_table(spark, data_dir, CATEGORY_KEYWORD)
    return classify_products(read_branches(spark, data_dir), rules, seed)


def add_secondary_categories(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign one additional category to a random 10% of the categorised products."""
    return assign_secondary_categories(read_branches(spark, data_dir), seed)


def product_popularity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each product by the popular keywords in its name and by its price band."""
    products = read_branches(spark, data_dir).as_parent(
        PRODUCT, "product_name", "price"
    )
    weighted = with_popularity(products, read_table(spark, data_dir, CATEGORY_KEYWORD))
    return weighted.select(*PRODUCT_JOIN_KEY, "is_popular", "weight")


def sample_sales(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Return a fixed-size uniform random sample of sales."""
    sales = read_branches(spark, data_dir)[SALE]
    sales = sales.select(*ROW_KEY, "customer_id", "sale_date", "sale_uid")
    return sample_rows(sales, size, DeterministicRandom(seed, ROW_KEY))


def thin_weekend_sales(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Downsample weekend sales to 70%, keeping all weekday sales."""
    sales = read_branches(spark, data_dir)[SALE].select(*ROW_KEY, "sale_date")
    return downsample_weekends(sales.distinct(), seed)


def assign_random_customers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each sale a random customer from the same branch, e.g. for data masking."""
    branches = read_branches(spark, data_dir)
    return with_random_customer(
        branches.as_parent(SALE), branches.as_parent(CUSTOMER), seed
    )


def draw_weighted_products(
    spark: SparkSession, data_dir: str, draws: int = 3, seed: int = SEED
) -> DataFrame:
    """Sample products for each sale from its branch's catalogue, weighted by popularity."""
    sales = read_branches(spark, data_dir).as_parent(SALE)
    sampled = sample_products(
        sales, product_popularity_weights(spark, data_dir), lit(draws), seed
    )
    return sampled.selectExpr(
        *SALE_JOIN_KEY, "int(draw_no) AS draw_no", "product_id", "weight"
    )


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate as many customers as each branch has, with names recombined from the real ones."""
    spec = GenerationSpec.learned_from(read_branches(spark, data_dir))
    return generate.generate_customers(spec, seed, NOW)


def generate_products(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate a same-sized catalogue per branch from its names and chain-wide price ranges."""
    spec = GenerationSpec.learned_from(read_branches(spark, data_dir))
    return generate.generate_products(spec, seed, NOW)


def generate_sales(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a year of sale headers for each branch's real customers, with fewer on weekends."""
    branches = read_branches(spark, data_dir)
    return generate.generate_sales(
        GenerationSpec.learned_from(branches), branches[CUSTOMER], seed, NOW
    )


def generate_sale_items(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    staples: Sequence[str] = STAPLE_KEYWORDS,
) -> DataFrame:
    """Generate new line items for each real sale from its branch's catalogue."""
    rules = read_table(spark, data_dir, CATEGORY_KEYWORD)
    return generate.generate_sale_items(
        read_branches(spark, data_dir), rules, seed, NOW, staples
    )


def generate_branches(
    spark: SparkSession, data_dir: str, scale: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Write synthetic branch tables that satisfy all constraints; return their control totals."""
    spec = GenerationSpec.learned_from(read_branches(spark, data_dir), scale)
    rules = read_table(spark, data_dir, CATEGORY_KEYWORD)
    target_dir = create_scratch_folder(spark, "generated")
    return control_totals(
        generate.generate_branches(spec, rules, target_dir, seed, NOW)
    )
