"""Update branch tables with database constraints enforced, and synchronize rows that share a uid.

Updates are validated against the input tables, so their order does not matter.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, struct, when

from tillhouse.model.branch import BRANCH_TABLES, ROW_KEY, uid_column
from tillhouse.model.table import Table
from tillhouse.operators.integrity import violates_row_rule
from tillhouse.operators.joins import (
    flag_possible_duplicates,
    lookup_join,
    prefilter_by_keys,
)
from tillhouse.operators.sets import first_per_key, union_all
from tillhouse.operators.updates import update_from
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import materialize_to_parquet
from tillhouse.sources.branches import BranchTables
from tillhouse.sources.files import write_tables

UPDATE_LOG = "update_log"


def sync_branches(branches: BranchTables, target_dir: str, now: datetime) -> DataFrame:
    """Update every row to the latest version of its uid in any branch; see ``apply_updates``."""
    spark = branches[BRANCH_TABLES[0]].sparkSession
    updates = map_concurrently(
        spark, lambda table: get_latest_versions(branches, table), BRANCH_TABLES
    )
    return apply_updates(branches, updates, target_dir, now)


def get_latest_versions(branches: BranchTables, table: Table) -> DataFrame:
    """Return the latest values for each row that is not the latest version of its uid.

    Each foreign key is remapped to the lowest id with the same parent uid in the target branch.
    If there is no match, the target row keeps its existing foreign key.
    """
    uid = uid_column(table)
    value_columns = _updatable_columns(table)
    flagged = flag_possible_duplicates(branches[table], [uid], "is_shared")
    shared = materialize_to_parquet(flagged.where("is_shared").distinct())
    latest = first_per_key(shared, [uid], [desc("modified_date"), *ROW_KEY])
    parents = {
        key.column: branches.as_parent(
            key.parent, f"{uid_column(key.parent)} AS {key.column}_uid"
        )
        for key in table.foreign_keys
    }
    for column, parent_df in parents.items():
        latest = lookup_join(latest, parent_df, ["branch_key", column], "left")

    source_columns = [
        f"{column}_uid" if column in parents else column for column in value_columns
    ]
    source_df = latest.select(uid, struct(*ROW_KEY).alias("giver"), *source_columns)
    target_df = shared.select(*ROW_KEY, uid, *parents)
    updates = lookup_join(target_df, source_df, [uid]).where(
        "giver != (branch_key, id)"
    )
    for column, parent_df in parents.items():
        join_key = ["branch_key", f"{column}_uid"]
        local_ids = parent_df.groupBy(*join_key).agg(F.min(column).alias("local_id"))
        updates = lookup_join(updates, local_ids, join_key, "left")
        updates = updates.withColumn(column, coalesce("local_id", column)).drop(
            "local_id"
        )
    return updates.select(*ROW_KEY, *value_columns)


def apply_updates(
    branches: BranchTables,
    updates: Mapping[Table, DataFrame],
    target_dir: str,
    now: datetime,
) -> DataFrame:
    """Apply the updates, write all six tables to an empty directory, and return the update log.

    A table's updates have one row per ``(branch_key, id)``, with new values for some columns; ids,
    uids and ``modified_date`` cannot be set. Updated rows are timestamped with ``now``. Rejected
    updates are written to ``refused_<table>`` with the outcome ``missing_row``, ``bad_value``,
    ``missing_parent`` or ``key_clash`` (a unique key conflict with another row or update).
    """
    spark = branches[BRANCH_TABLES[0]].sparkSession
    validated = map_concurrently(
        spark, lambda table: _validate_updates(branches, table, updates[table]), updates
    )

    def build_updated_table(table: Table) -> DataFrame:
        df = branches[table].distinct()
        if table not in validated:
            return df
        accepted = (
            validated[table]
            .where("outcome = 'updated'")
            .select(*ROW_KEY, *_updatable_columns(table))
        )
        return update_from(df, accepted, ROW_KEY, now).drop("updated")

    tables = BranchTables(build_updated_table).as_files()
    for table, df in validated.items():
        tables[f"refused_{table.name}"] = df.where("outcome != 'updated'").drop(
            "changed_columns"
        )
    tables[UPDATE_LOG] = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", *ROW_KEY, "outcome", "changed_columns"
        )
        for table, df in validated.items()
    )
    return write_tables(spark, target_dir, tables)[UPDATE_LOG]


def _updatable_columns(table: Table) -> list[str]:
    read_only_columns = (*ROW_KEY, uid_column(table), "modified_date")
    return [
        column
        for column in table.as_delivered().columns
        if column not in read_only_columns
    ]


def _validate_updates(
    branches: BranchTables, table: Table, updates: DataFrame
) -> DataFrame:
    """Return the full row each update would produce, with ``outcome`` and ``changed_columns``."""
    value_columns = _updatable_columns(table)
    provided_columns = [name for name in value_columns if name in updates.columns]
    updates = materialize_to_parquet(updates.select(*ROW_KEY, *provided_columns))
    new_values = {
        name: col(name if name in provided_columns else f"old.{name}")
        for name in value_columns
    }
    current = prefilter_by_keys(branches[table], updates, ROW_KEY)
    current = current.select(*ROW_KEY, struct(*value_columns).alias("old"))
    proposed = materialize_to_parquet(
        updates.join(current.distinct(), list(ROW_KEY), "left").withColumns(
            {
                name: value.try_cast(table.field(name).type)
                for name, value in new_values.items()
            }
        )
    )

    df = proposed
    is_invalid = expr(violates_row_rule(proposed, table))
    outcome = when(isnull("old"), "missing_row").when(is_invalid, "bad_value")
    for key in table.foreign_keys:
        parent_keys = branches.as_parent(key.parent, f"true AS has_{key.column}")
        df = lookup_join(df, parent_keys, ["branch_key", key.column], "left")
        is_orphaned = f"has_{key.column} IS NULL AND {key.column} != old.{key.column}"
        outcome = outcome.when(expr(is_orphaned), "missing_parent")
    for key in table.unique[1:]:
        key_columns = ["branch_key", *key.columns]
        key_values = (
            branches[table]
            .select("id", *key_columns)
            .union(proposed.select("id", *key_columns))
        )
        conflicts = key_values.groupBy(*key_columns).agg(
            expr(f"min(id) != max(id) AS contested_{key.name}")
        )
        df = lookup_join(df, conflicts, key_columns, "left")
        is_key_changed = " OR ".join(
            f"{column} != old.{column}" for column in key.columns
        )
        outcome = outcome.when(
            expr(f"contested_{key.name} AND ({is_key_changed})"), "key_clash"
        )

    changed_count = " + ".join(
        f"int(NOT ({name} <=> old.{name}))" for name in value_columns
    )
    validated = df.withColumn("outcome", outcome.otherwise("updated"))
    return materialize_to_parquet(
        validated.selectExpr(
            *ROW_KEY,
            *value_columns,
            "outcome",
            f"if(outcome = 'updated', {changed_count}, 0) AS changed_columns",
        )
    )
