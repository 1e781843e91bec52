"""Detect changes by monthly digest, so that a full load can skip already processed history.

Every row is still scanned to compute one digest per table and month of ``modified_date``. Only
partial aggregates are shuffled, and even a backdated row changes its month's digest. Only the
months that differ from the last completed load are then compared with the warehouse row by row.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from tillhouse.functions.dates import month_start, to_utc_date
from tillhouse.model.branch import BRANCH_TABLES, PRODUCT_CATEGORY, ROW_KEY, SALE_ITEM
from tillhouse.model.star import SKIPPED_LINE, SKIPPED_LINK
from tillhouse.model.table import Table
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.sets import union_all
from tillhouse.plans.facts import get_retryable_lines
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime.folders import Folder
from tillhouse.sources.branches import BranchTables

Digests = set[tuple[str, str, str]]
"""(table name, month, digest) tuples. There is one per table and month, so the set stays small."""


class LoadLedger:
    """Stores the input digests of each completed full load of a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/_ledger")

    def last(self) -> Digests:
        last_run = max(self._folder.names(), key=int, default=None)
        return (
            set(map(tuple, json.loads(self._folder.read_file(last_run))))
            if last_run
            else set()
        )

    def record(self, digests: Digests, run: int) -> None:
        with self._folder.staging() as staging:
            staging.write_file("digests", json.dumps(sorted(digests)).encode())
            (staging / "digests").move_to(self._folder / str(run))

    def unsettled(
        self, branches: BranchTables, changed_digests: Digests
    ) -> BranchTables:
        """Return the rows of changed months, plus rows of other months skipped for a missing parent."""
        retryable = {
            SALE_ITEM: get_retryable_lines(self._warehouse.read(SKIPPED_LINE)),
            PRODUCT_CATEGORY: self._warehouse.read(SKIPPED_LINK),
        }

        def select_rows_to_load(table: Table) -> DataFrame:
            is_changed = _modified_month().isin(
                [month for name, month, _ in changed_digests if name == table.name]
            )
            changed_rows = branches[table].where(is_changed)
            if table not in retryable:
                return changed_rows
            unchanged_rows = branches[table].where(~is_changed)
            return changed_rows.unionByName(
                prefilter_by_keys(unchanged_rows, retryable[table], ROW_KEY)
            )

        return BranchTables(select_rows_to_load)


def monthly_digests(branches: BranchTables) -> Digests:
    """Compute an order-independent digest per table and month by summing row hashes."""
    hashed = union_all(
        branches[table].select(
            lit(table.name).alias("name"),
            _modified_month().alias("month"),
            xxhash64(*sorted(branches[table].columns))
            .cast("decimal(19,0)")
            .alias("hash"),
        )
        for table in BRANCH_TABLES
    )
    digests = hashed.groupBy("name", "month").agg(F.sum("hash").cast("string"))
    return set(map(tuple, digests.collect()))


def _modified_month() -> Column:
    return coalesce(
        month_start(to_utc_date("modified_date")).cast("string"), lit("undated")
    )
