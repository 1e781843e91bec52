"""Load branch data into the warehouse.

Every step is insert-only, and dimensions are loaded before the facts that reference them. A load
is therefore idempotent, can be restarted after a crash at any point, and never exposes orphan
rows to readers. If two loads run concurrently, the earlier one aborts.
"""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import date_key, quarter_key, to_utc_date
from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.branch import PRODUCT_CATEGORY, ROW_KEY, SALE, SALE_ITEM
from tillhouse.model.star import (
    DIM_BRANCH,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    FACT_SALES,
    SKIPPED_LINE,
    SKIPPED_LINK,
    WAREHOUSE_TABLES,
)
from tillhouse.model.table import Table
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.integrity import require_sound
from tillhouse.operators.joins import flag_possible_duplicates, prefilter_by_keys
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.operators.sets import filter_insertable_rows
from tillhouse.plans.dimensions import (
    DIMENSION_SOURCES,
    get_candidate_rows,
    resolve_product_category_pairs,
    build_date_rows,
)
from tillhouse.plans.facts import (
    LineParents,
    validate_lines,
    assign_fact_keys,
    pending_lines,
    get_skipped_lines,
)
from tillhouse.plans.ledger import LoadLedger, monthly_digests
from tillhouse.plans.warehouse import INDEXED_COLUMNS, Warehouse
from tillhouse.runtime.concurrency import map_concurrently, run_concurrently
from tillhouse.runtime.scratch import temporary_table
from tillhouse.sources.branches import BranchTables, read_branches, read_registry
from tillhouse.sources.jdbc import BranchDatabase, fetch_databases
from tillhouse.sources.stored import ConcurrentWriteError

_TARGET_BY_SKIPPED_TABLE = {
    SKIPPED_LINE: FACT_SALES,
    SKIPPED_LINK: DIM_PRODUCT_CATEGORY,
}


class LoadRun:
    """A single warehouse load, with ``now`` as its load timestamp.

    Loads ``tables`` and their dependencies. ``added`` holds the inserted row count per table.
    ``small_batch`` hints that the input is small relative to the stored data; it does not affect
    the result, but avoids full scans of the stored tables.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        now: datetime,
        tables: Iterable[Table] = WAREHOUSE_TABLES,
        small_batch: bool = False,
    ) -> None:
        self.warehouse = warehouse
        self.now = now
        self.small_batch = small_batch
        self.tables = _resolve_dependencies(tables)
        self.number = warehouse.runs.advance_to(warehouse.runs.value() + 1)
        self._started_from = {
            table: warehouse.tables[table].last_run() for table in self.tables
        }
        self.added = {
            table.name: 0 for table in WAREHOUSE_TABLES if table in self.tables
        }

    def register(self, registry: DataFrame) -> DataFrame:
        """Insert new branches and return the full branch dimension."""
        self._append(DIM_BRANCH, self._unseen(DIM_BRANCH, registry, ["branch_key"]))
        return self.warehouse.read(DIM_BRANCH)

    def load(
        self, batch: BranchTables, lookup_tables: BranchTables | None = None
    ) -> None:
        """Insert the new rows from a batch of registered branches' data.

        Branch-local ids are resolved against ``lookup_tables``, which defaults to the batch itself.
        """
        lookup_tables = lookup_tables or batch
        self.load_dimensions(batch)
        steps = []
        if DIM_PRODUCT_CATEGORY in self.tables:
            steps.append(
                partial(self.load_links, batch[PRODUCT_CATEGORY], lookup_tables)
            )
        if FACT_SALES in self.tables:
            steps.append(partial(self.load_lines, batch[SALE_ITEM], lookup_tables))
        run_concurrently(self.warehouse.spark, *steps)

    def load_unsettled(self, branches: BranchTables) -> None:
        """Load all tables from a full snapshot, skipping data unchanged since the last full load."""
        ledger = LoadLedger(self.warehouse)
        compute_digests = partial(monthly_digests, branches)
        if not (previous_digests := ledger.last()):
            digests, _ = run_concurrently(
                self.warehouse.spark, compute_digests, partial(self.load, branches)
            )
        elif changed_digests := (digests := compute_digests()) - previous_digests:
            self.load(ledger.unsettled(branches, changed_digests), branches)
        ledger.record(digests, self.number)

    def load_dimensions(self, batch: BranchTables) -> None:
        """Insert new uids and dates. These dimensions are independent, so they load concurrently."""

        def load_dimension(table: Table) -> None:
            if table is DIM_DATE:
                self._append(table, self._unseen_days(batch[SALE]))
            else:
                new_rows = self._unseen(
                    table, get_candidate_rows(batch, table), ROW_KEY
                )
                self._append_numbered(table, new_rows, ROW_KEY)

        dimensions = [
            table for table in (*DIMENSION_SOURCES, DIM_DATE) if table in self.tables
        ]
        map_concurrently(self.warehouse.spark, load_dimension, dimensions)

    def load_links(self, links: DataFrame, lookup_tables: BranchTables) -> None:
        """Insert new links, deduplicated by link uid and then by product and category."""
        table = DIM_PRODUCT_CATEGORY
        pairs = resolve_product_category_pairs(links, _pack_branch_uids(lookup_tables))
        keyed_pairs = self._with_key(self._with_key(pairs, DIM_PRODUCT), DIM_CATEGORY)
        keyed_pairs = keyed_pairs.withColumnRenamed(
            "uid_product_category", "source_uid"
        )
        self._append_numbered(table, self._unseen(table, keyed_pairs, ROW_KEY), ROW_KEY)
        if SKIPPED_LINK in self.tables:
            orphans = pairs.where("product_uid IS NULL OR category_uid IS NULL")
            self._set_aside(SKIPPED_LINK, orphans)

    def load_lines(
        self,
        lines: DataFrame,
        lookup_tables: BranchTables,
        order_by: Sequence[str] = ROW_KEY,
    ) -> None:
        """Insert new facts and record as skipped any line neither inserted nor already loaded."""
        parents = LineParents.of(_pack_branch_uids(lookup_tables), self._with_key)
        max_key = self.warehouse.tables[FACT_SALES].highest_key()
        with self._pending(lines) as pending:
            facts, skip_candidates = assign_fact_keys(
                validate_lines(pending, parents), max_key, order_by
            )

        def write_skipped_lines() -> None:
            with temporary_table(skip_candidates) as candidates:
                self._set_aside(SKIPPED_LINE, get_skipped_lines(candidates, order_by))

        steps = [partial(self._store_facts, facts.rows, facts.numbers(max_key))]
        if SKIPPED_LINE in self.tables:
            steps.append(write_skipped_lines)
        run_concurrently(self.warehouse.spark, *steps)

    def _pending(self, lines: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding the lines not yet loaded, valid only within its block."""
        if self.warehouse.tables[FACT_SALES].is_empty():
            return nullcontext(lines.withColumn("uid_taken", lit(False)))
        existing = self.warehouse.holders(FACT_SALES, lines, self.small_batch)
        return pending_lines(
            lines, prefilter_by_keys(existing, lines, ["sale_item_uid"])
        )

    def _with_key(self, df: DataFrame, dimension: Table) -> DataFrame:
        return self.warehouse.with_key(df, dimension, self.small_batch)

    def _store_facts(self, lines: DataFrame, key_range: range) -> None:
        sale_date = to_utc_date("sale_date")
        facts = lines.withColumns(
            {
                "sale_date_key": date_key(sale_date),
                "sale_quarter": quarter_key(sale_date),
                "source_id": col("id"),
                "source_modified_date": col("modified_date"),
            }
        )
        if key_range:
            self._append(FACT_SALES, facts, key_range)

    def _unseen(
        self, table: Table, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        unique_keys = [key.columns for key in table.unique]
        if table.primary_key in df.columns:
            unique_keys.insert(0, (table.primary_key,))
        existing = self.warehouse.holders(table, df, self.small_batch)
        df, existing = pack_uids(df), pack_uids(existing)
        if (
            table in INDEXED_COLUMNS
            and len(unique_keys) == 1
            and self.warehouse.tables[table].is_empty()
        ):
            # The target is empty, so only rows that share a uid need to be shuffled and deduplicated.
            flagged = flag_possible_duplicates(df, unique_keys[0], "has_rivals")
            deduplicated = filter_insertable_rows(
                flagged.where("has_rivals"), existing, unique_keys, order_by
            )
            return (
                flagged.where("NOT has_rivals")
                .unionByName(deduplicated)
                .drop("has_rivals")
            )
        needs_prefilter = self.small_batch and table is DIM_PRODUCT_CATEGORY
        return filter_insertable_rows(
            df, existing, unique_keys, order_by, few=needs_prefilter
        )

    def _unseen_days(self, sales: DataFrame) -> DataFrame:
        return build_date_rows(sales).join(
            self.warehouse.read(DIM_DATE), "full_date", "left_anti"
        )

    def _append_numbered(
        self, table: Table, df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Assign the table's next surrogate keys and append the rows, if there are any."""
        required_columns = [
            column for column in df.columns if column in (*table.columns, *order_by)
        ]
        max_key = self.warehouse.tables[table].highest_key()
        numbered = number_rows(
            df.selectExpr(*required_columns), order_by, table.primary_key, max_key
        )
        if numbered.size:
            self._append(table, numbered.rows, numbered.numbers(max_key))

    def _append(
        self, table: Table, df: DataFrame, key_range: range | None = None
    ) -> None:
        def audit(staged_df: DataFrame) -> None:
            require_sound(staged_df, table, partial(self._parents_near, staged_df))
            self._require_sole_writer(table)

        target = self.warehouse.tables[table]
        df = conform_to_schema(unpack_uids(df), table, self.now)
        self.added[table.name] = target.append(df, self.number, audit, key_range)

    def _parents_near(self, df: DataFrame, dimension: Table) -> DataFrame:
        """Read a dimension. It is stored sorted by key, so a small batch can prune it by key range."""
        dimension_df = self.warehouse.read(dimension)
        if self.small_batch and dimension in INDEXED_COLUMNS:
            return prune_by_key_ranges(dimension_df, df, dimension.primary_key)
        return dimension_df

    def _require_sole_writer(self, table: Table) -> None:
        """Raise on a concurrent load, since both runs would insert the same missing rows."""
        is_latest_run = self.warehouse.runs.value() == self.number
        if (
            not is_latest_run
            or self.warehouse.tables[table].last_run() != self._started_from[table]
        ):
            raise ConcurrentWriteError(
                f"another load is writing to {self.warehouse.root}"
            )

    def _set_aside(self, table: Table, df: DataFrame) -> None:
        """Append skipped rows, excluding exact duplicates of those recorded by earlier runs."""
        target = self.warehouse.tables[table]
        if not target.is_empty():
            existing = (
                prune_by_key_ranges(target.read(), df, "id")
                if self.small_batch
                else target.read()
            )
            df = df.select(*table.columns).subtract(existing.select(*table.columns))
        self.added[table.name] = target.append(
            df.sortWithinPartitions("id"), self.number
        )


def load_branches(
    warehouse: Warehouse,
    registry: DataFrame,
    branches: BranchTables,
    now: datetime,
    tables: Iterable[Table] = WAREHOUSE_TABLES,
) -> LoadRun:
    """Read every registered branch in full and insert the rows missing from the warehouse."""
    run = LoadRun(warehouse, now, tables)
    registered_branches = branches.registered_in(run.register(registry))
    if run.tables == set(WAREHOUSE_TABLES):
        run.load_unsettled(registered_branches)
    else:
        run.load(registered_branches)
    return run


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    now: datetime,
    tables: Iterable[Table] = WAREHOUSE_TABLES,
) -> LoadRun:
    """Run a full load from a directory of extracts."""
    registry = read_registry(spark, source_dir)
    branches = read_branches(spark, source_dir)
    return load_branches(
        Warehouse(spark, warehouse_dir), registry, branches, now, tables
    )


def load_from_databases(
    registry: DataFrame,
    connect: Callable[[str], BranchDatabase],
    warehouse_dir: str,
    now: datetime,
) -> LoadRun:
    """Run a full load from the branch databases, picking up rows regardless of their timestamp."""
    warehouse = Warehouse(registry.sparkSession, warehouse_dir)
    return load_branches(warehouse, registry, fetch_databases(registry, connect), now)


def onboard_branches(
    warehouse: Warehouse, new_branches: DataFrame, branches: BranchTables, now: datetime
) -> LoadRun:
    """Register new branches and load only their data. Existing uids keep their source branch."""
    run = LoadRun(warehouse, now)
    join_keys = ["branch_key", "database_name"]
    accepted_branches = run.register(new_branches).join(
        new_branches, join_keys, "left_semi"
    )
    run.load(branches.registered_in(accepted_branches))
    return run


def _pack_branch_uids(branches: BranchTables) -> BranchTables:
    return BranchTables(lambda table: pack_uids(branches[table]))


def _resolve_dependencies(tables: Iterable[Table]) -> set[Table]:
    required_tables = {DIM_BRANCH, *tables}
    for table in reversed(WAREHOUSE_TABLES):
        if table in required_tables:
            required_tables.add(_TARGET_BY_SKIPPED_TABLE.get(table, table))
            required_tables.update(
                foreign_key.parent for foreign_key in table.foreign_keys
            )
    return required_tables
