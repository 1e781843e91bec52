"""Entry points for warehouse extract, load and export jobs."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.branch import ROW_KEY, SALE_ITEM, uid_column
from tillhouse.model.period import Period
from tillhouse.model.star import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    DIM_SALE,
    FACT_SALES,
    SKIPPED_LINE,
)
from tillhouse.model.table import Table
from tillhouse.operators.sets import union_all
from tillhouse.plans import load
from tillhouse.plans.capture import ChangeCapture, extract_changes
from tillhouse.plans.dimensions import DIMENSION_SOURCES
from tillhouse.plans.drills import audit_fact_keys, simulate_interrupted_load
from tillhouse.plans.export import export_facts
from tillhouse.plans.facts import (
    build_facts_from_branches,
    find_full_load_skipped_lines,
)
from tillhouse.plans.incremental import load_changes
from tillhouse.plans.keys import KeyMap
from tillhouse.plans.landing import land_extracts
from tillhouse.plans.reconcile import load_all_layers
from tillhouse.queries.common import (
    DEFAULT_BRANCH,
    NOW,
    create_empty_warehouse,
    utc_midnight,
    build_scratch_warehouse,
)
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.branches import read_branches, read_registry

log = logging.getLogger(__name__)

PREVIOUS_LOAD_TIMES = (utc_midnight(2024, 7, 1), utc_midnight(2025, 7, 1))
PREVIOUS_KEY_ASSIGNMENT_TIME = utc_midnight(2025, 1, 1)
PREVIOUS_EXTRACTION_TIME = utc_midnight(2025, 10, 1)
EXPORT_PERIOD = Period(date(2025, 2, 15), date(2025, 8, 14))


def land_branch_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each registered branch's tables to the landing zone and return the manifest."""
    return land_extracts(spark, data_dir, create_scratch_folder(spark, "landing"))


def extract_changed_rows(
    spark: SparkSession,
    data_dir: str,
    last_extraction: datetime = PREVIOUS_EXTRACTION_TIME,
) -> DataFrame:
    """Extract rows changed since the last extraction and report how each watermark advanced."""
    branches = read_branches(spark, data_dir)
    capture = ChangeCapture(spark, create_scratch_folder(spark, "capture"))
    capture.commit(branches.as_of(last_extraction), capture.next_run())
    return extract_changes(capture, branches)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all registered branches twice; report total rows and rows added by the rerun per table."""
    folder = create_scratch_folder(spark, "warehouse")
    load.load_warehouse(spark, data_dir, folder, NOW)
    rerun = load.load_warehouse(spark, data_dir, folder, NOW)
    return rerun.warehouse.statistics().withColumnRenamed(
        "added_by_last_run", "added_by_rerun"
    )


def load_warehouse_incremental(
    spark: SparkSession,
    data_dir: str,
    earlier_loads: Sequence[datetime] = PREVIOUS_LOAD_TIMES,
) -> DataFrame:
    """Load incrementally up to each cutoff, then load the rest; return facts with their load run."""
    warehouse = create_empty_warehouse(spark)
    registry = read_registry(spark, data_dir)
    branches = read_branches(spark, data_dir)
    for cutoff in earlier_loads:
        load_changes(warehouse, registry, branches.as_of(cutoff), cutoff)
    load_changes(warehouse, registry, branches, NOW)
    return warehouse.with_uids(warehouse.facts()).select(
        "sale_item_uid",
        "load_run",
        "branch_key",
        "sale_uid",
        "customer_uid",
        "product_uid",
        "line_total",
    )


def load_warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load at the dimension and fact stages, complete it, and audit the fact keys."""
    folder = create_scratch_folder(spark, "warehouse")
    simulate_interrupted_load(spark, data_dir, folder, NOW, stop_at=DIM_PRODUCT)
    simulate_interrupted_load(spark, data_dir, folder, NOW, stop_at=FACT_SALES)
    return audit_fact_keys(load.load_warehouse(spark, data_dir, folder, NOW).warehouse)


def load_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers and reconcile each branch's revenue across source, warehouse and mart."""
    folder = create_scratch_folder(spark, "layers")
    registry = read_registry(spark, data_dir)
    branches = read_branches(spark, data_dir)
    return load_all_layers(
        registry, branches, f"{folder}/warehouse", f"{folder}/mart", NOW
    )


def onboard_branch(
    spark: SparkSession, data_dir: str, database_name: str = DEFAULT_BRANCH
) -> DataFrame:
    """Add a branch to a warehouse loaded with all other branches; flag which of its uids are new."""
    warehouse = create_empty_warehouse(spark)
    registry = read_registry(spark, data_dir)
    branches = read_branches(spark, data_dir)
    is_new_branch = col("database_name") == database_name
    load.onboard_branches(warehouse, registry.where(~is_new_branch), branches, NOW)
    run = load.onboard_branches(warehouse, registry.where(is_new_branch), branches, NOW)

    new_branch = branches.registered_in(registry.where(is_new_branch))
    source_rows = {
        table: new_branch[source] for table, source in DIMENSION_SOURCES.items()
    }
    source_rows[FACT_SALES] = build_facts_from_branches(new_branch)

    def get_uid_status(table: Table) -> DataFrame:
        uid_col = uid_column(table)
        source_uids = pack_uids(source_rows[table].select(uid_col)).distinct()
        return unpack_uids(
            pack_uids(warehouse.read(table)).join(source_uids, uid_col)
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{uid_col} AS uid",
            f"load_run = {run.number} AS is_new",
            "source_system",
        )

    return union_all(map(get_uid_status, source_rows))


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the branches' customers into one dimension by uid."""
    return _load_dimension(spark, data_dir, DIM_CUSTOMER)


def load_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the branches' categories into one dimension by uid, without deduplicating by name."""
    return _load_dimension(spark, data_dir, DIM_CATEGORY)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the branches' catalogues into one dimension by uid, without prices."""
    return _load_dimension(spark, data_dir, DIM_PRODUCT)


def load_dim_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per sale uid, with its sale number and source."""
    return _load_dimension(spark, data_dir, DIM_SALE)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates on which any branch made a sale."""
    return (
        build_scratch_warehouse(spark, data_dir, DIM_DATE)
        .read(DIM_DATE)
        .drop("load_run")
    )


def load_dim_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product-category bridge table, replacing branch-local ids with surrogate keys."""
    bridge = build_scratch_warehouse(spark, data_dir, DIM_PRODUCT_CATEGORY).bridge()
    return bridge.select(
        "product_uid",
        "category_uid",
        "source_uid",
        "product_category_key",
        "product_key",
        "category_key",
        "load_date",
    )


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fact per sale line, after loading the dimensions it references."""
    folder = create_scratch_folder(spark, "warehouse")
    run = load.load_warehouse(spark, data_dir, folder, NOW, [FACT_SALES, SKIPPED_LINE])
    log.info("%(fact_sales)d facts stored, %(skipped_line)d lines skipped", run.added)
    return run.warehouse.with_uids(run.warehouse.facts()).select(
        "sale_item_uid",
        "sale_item_key",
        "customer_key",
        "product_key",
        "sale_key",
        "branch_key",
        "sale_date_key",
        "sale_uid",
        "customer_uid",
        "product_uid",
        "quantity",
        "unit_price",
        "line_total",
        "sale_date",
        "source_system",
        "load_date",
    )


def skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale line that a full load skips, with the reason."""
    skipped = find_full_load_skipped_lines(
        read_branches(spark, data_dir), read_registry(spark, data_dir)
    )
    return skipped.select(*ROW_KEY, "sale_item_uid", "reason", "line_total")


def assign_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    earlier_load: datetime = PREVIOUS_KEY_ASSIGNMENT_TIME,
) -> DataFrame:
    """Assign surrogate keys from 1 to line uids in two loads; the second resumes the sequence."""
    branches = read_branches(spark, data_dir)
    key_map = KeyMap(spark, create_scratch_folder(spark, "keys"), "sale_item")
    key_map.assign(branches.as_of(earlier_load)[SALE_ITEM], ROW_KEY, run=1)
    key_map.assign(branches[SALE_ITEM], ROW_KEY, run=2)
    return key_map.read()


def export_period_facts(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPORT_PERIOD,
    database_name: str | None = None,
) -> DataFrame:
    """Export a period's facts, denormalized with dimension names, for one branch or all."""
    warehouse = build_scratch_warehouse(spark, data_dir, FACT_SALES)
    branch_keys = warehouse.branch_keys(database_name) if database_name else None
    return export_facts(
        warehouse, create_scratch_folder(spark, "export"), period, branch_keys
    )


def _load_dimension(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    dimension = build_scratch_warehouse(spark, data_dir, table).read(table)
    if "valid_to" in table.columns:
        # Cast to string because the END_OF_TIME sentinel is out of range for pandas timestamps.
        dimension = dimension.withColumn(
            "valid_to", to_utc_date("valid_to").cast("string")
        )
    uid_col = uid_column(table)
    other_cols = [
        column
        for column in table.columns
        if column not in (uid_col, "source_branch_key")
    ]
    return dimension.select(uid_col, *other_cols)
