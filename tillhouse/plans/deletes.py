"""Delete branch rows according to the ON DELETE actions of their foreign keys.

RESTRICT blocks the deletion of a row that is still referenced, and one blocked row rejects the
whole request. CASCADE also deletes the referencing rows. All requests are evaluated against the
tables as they were before any deletion, so request order does not matter.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from tillhouse.model.branch import (
    BRANCH_TABLES,
    CATEGORY,
    CUSTOMER,
    PRODUCT,
    ROW_KEY,
    SALE,
)
from tillhouse.model.table import Table
from tillhouse.operators.joins import (
    flag_possible_matches,
    flag_possible_duplicates,
    lookup_join,
    prefilter_by_keys,
)
from tillhouse.operators.sets import union_all
from tillhouse.runtime.scratch import checkpoint, materialize_to_parquet
from tillhouse.sources.branches import BranchTables
from tillhouse.sources.files import write_tables

DELETABLE_TABLES = (SALE, PRODUCT, CUSTOMER, CATEGORY)
"""Tables that a delete request can target, through its ``<table>_id`` columns."""

REMOVED_ROWS = "removed_row"
REJECTED_REQUESTS = "refused_request"

_TARGET_KEY = ("table_name", "branch_key", "row_id")


def find_existing_targets(requests: DataFrame, branches: BranchTables) -> DataFrame:
    """Return ``request_id``, ``table_name``, ``branch_key`` and ``row_id`` for targets that exist."""
    stack_args = ", ".join(
        f"'{table.name}', {table.name}_id" for table in DELETABLE_TABLES
    )
    targets = requests.selectExpr(
        "request_id",
        "branch_key",
        f"stack({len(DELETABLE_TABLES)}, {stack_args}) AS (table_name, row_id)",
    ).where("row_id IS NOT NULL")
    row_keys = union_all(
        branches[table].selectExpr(
            f"'{table.name}' AS table_name", "branch_key", "id AS row_id"
        )
        for table in DELETABLE_TABLES
    )
    existing_keys = prefilter_by_keys(row_keys, targets, _TARGET_KEY).distinct()
    return materialize_to_parquet(
        lookup_join(targets.distinct(), existing_keys, _TARGET_KEY)
    )


def find_blocked_targets(targets: DataFrame, branches: BranchTables) -> DataFrame:
    """Return the targets blocked by a RESTRICT foreign key, with their ``referring_rows`` count."""
    references = prefilter_by_keys(
        union_all(_iter_child_references(branches, "restrict")), targets, _TARGET_KEY
    )
    reference_counts = references.groupBy(*_TARGET_KEY).agg(
        count_distinct("id").alias("referring_rows")
    )
    return lookup_join(targets, reference_counts, _TARGET_KEY)


def apply_deletes(
    requests: DataFrame, branches: BranchTables, target_dir: str
) -> DataFrame:
    """Write the deduplicated remaining rows to an empty directory and return the deleted rows.

    Each deleted row carries the lowest accepted ``request_id`` that deletes it. That list and the
    blocked targets of rejected requests are written alongside the tables.
    """
    targets = find_existing_targets(requests, branches)
    blocked = checkpoint(find_blocked_targets(targets, branches))
    accepted = lookup_join(
        targets, blocked.select("request_id").distinct(), ["request_id"], "left_anti"
    )
    direct_targets = accepted.groupBy(*_TARGET_KEY).agg(
        F.min("request_id").alias("request_id")
    )
    children = prefilter_by_keys(
        union_all(_iter_child_references(branches, "cascade")), targets, _TARGET_KEY
    )
    dependents = lookup_join(children.distinct(), direct_targets, _TARGET_KEY)
    direct_deletes = direct_targets.selectExpr(
        "table_name", "branch_key", "row_id AS id", "request_id", "false AS cascaded"
    )
    cascaded_deletes = dependents.selectExpr(
        "child_table", *ROW_KEY, "request_id", "true"
    )
    deleted = materialize_to_parquet(direct_deletes.union(cascaded_deletes))

    def get_remaining_rows(table: Table) -> DataFrame:
        """Drop deleted and duplicate rows, shuffling only the rows that might be either."""
        deleted_keys = deleted.where(col("table_name") == table.name).select(*ROW_KEY)
        df = branches[table]
        is_candidate = expr("_repeats OR _is_named")
        flagged = flag_possible_matches(
            flag_possible_duplicates(df, ROW_KEY, "_repeats"),
            deleted_keys,
            ROW_KEY,
            "_is_named",
        )
        retained = lookup_join(
            flagged.where(is_candidate).distinct(), deleted_keys, ROW_KEY, "left_anti"
        )
        return flagged.where(~is_candidate).unionByName(retained).select(*df.columns)

    tables = {
        **BranchTables(get_remaining_rows).as_files(),
        REMOVED_ROWS: deleted,
        REJECTED_REQUESTS: blocked,
    }
    return write_tables(requests.sparkSession, target_dir, tables)[REMOVED_ROWS]


def _iter_child_references(
    branches: BranchTables, on_delete: str
) -> Iterator[DataFrame]:
    """For each foreign key with this ``on_delete`` action, yield child rows keyed by their parent."""
    for table in BRANCH_TABLES:
        for foreign_key in table.foreign_keys:
            if foreign_key.on_delete == on_delete:
                yield branches[table].selectExpr(
                    f"'{foreign_key.parent.name}' AS table_name",
                    f"{foreign_key.column} AS row_id",
                    f"'{table.name}' AS child_table",
                    *ROW_KEY,
                )
