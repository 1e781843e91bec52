"""Incrementally load the rows that changed since the last run.

Only changed rows are extracted from the branches. Previously extracted parents are looked up in
the change history. Lines and links with a late-arriving parent are kept in the warehouse and
retried when it arrives.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillhouse.functions.dates import instant
from tillhouse.model.branch import CATEGORY, PRODUCT_CATEGORY, ROW_KEY, SALE_ITEM
from tillhouse.model.star import SKIPPED_LINE, SKIPPED_LINK
from tillhouse.model.table import Table
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import first_per_key, union_all
from tillhouse.plans.capture import DEFAULT_OVERLAP, ChangeCapture
from tillhouse.plans.facts import parents_of, get_retryable_lines
from tillhouse.plans.load import LoadRun
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize_to_parquet
from tillhouse.sources.branches import BranchTables


def load_changes(
    warehouse: Warehouse,
    registry: DataFrame,
    source: BranchTables,
    now: datetime,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> LoadRun:
    """Extract the registered branches' changes, then load new rows and retry skipped ones.

    Watermarks are committed last, so the next run recovers from a failed one. Rows dated after
    ``now`` are loaded but advance no watermark; one wrong clock would otherwise hide later changes.
    """
    capture = ChangeCapture(warehouse.spark, f"{warehouse.root}/capture")
    is_initial_load = not capture.committed.value()
    run = LoadRun(warehouse, now, small_batch=not is_initial_load)
    registry = run.register(registry)

    with capture.extract_for_load(
        source.registered_in(registry), run.number, overlap
    ) as changes:
        if is_initial_load:
            run.load(changes.registered_in(registry))
        else:
            _load_with_history(run, changes, capture.history(), registry)
        capture.commit(changes.where(col("modified_date") <= instant(now)), run.number)
    return run


def _load_with_history(
    run: LoadRun, changes: BranchTables, history: BranchTables, registry: DataFrame
) -> None:
    batch = _with_retryable_rows(changes, run.warehouse)
    newest_first = [desc("modified_date"), desc("load_run")]
    history = history.replace(
        category=first_per_key(history[CATEGORY], ROW_KEY, newest_first)
    )
    children = batch[SALE_ITEM], batch[PRODUCT_CATEGORY]
    with parents_of(history, *children, tie_breakers=["load_run"]) as parents:
        run.load(batch.registered_in(registry), parents.registered_in(registry))


def _with_retryable_rows(changes: BranchTables, warehouse: Warehouse) -> BranchTables:
    """Add skipped rows whose parent may have just arrived, unless they were re-extracted."""

    def build_batch(
        table: Table, skipped: DataFrame, *always_retry: DataFrame
    ) -> DataFrame:
        with_changed_parent = [
            lookup_join(
                skipped,
                changes.as_parent(key.parent),
                ["branch_key", key.column],
                "left_semi",
            )
            for key in table.foreign_keys
        ]
        rows = changes[table]
        retry_rows = union_all([*with_changed_parent, *always_retry]).join(
            rows, list(ROW_KEY), "left_anti"
        )
        return materialize_to_parquet(
            rows.union(retry_rows.select(*rows.columns).distinct())
        )

    lines = get_retryable_lines(warehouse.read(SKIPPED_LINE))
    links = first_per_key(warehouse.read(SKIPPED_LINK), ROW_KEY, [desc("load_run")])
    all_lines, all_links = run_concurrently(
        warehouse.spark,
        lambda: build_batch(
            SALE_ITEM, lines, lines.where("reason = 'missing_customer'")
        ),
        lambda: build_batch(PRODUCT_CATEGORY, links),
    )
    return changes.replace(sale_item=all_lines, product_category=all_links)
