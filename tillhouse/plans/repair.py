"""Repair dirty extracts so that they satisfy the branch database's constraints.

Parent tables are repaired before their children. Foreign keys to merged parents are first remapped
to the surviving rows. A row is then quarantined if it fails a check constraint or is an orphan. The
remaining rows are deduplicated on each unique key in turn, keeping the lowest id. The repair is
idempotent.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.functions.dates import instant
from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.branch import BRANCH_TABLES, ROW_KEY
from tillhouse.model.table import Table
from tillhouse.operators.integrity import require_sound
from tillhouse.operators.joins import flag_possible_duplicates, lookup_join
from tillhouse.operators.sets import union_all
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import materialize_to_parquet
from tillhouse.sources.branches import BranchTables, read_branches
from tillhouse.sources.files import write_tables

REPAIR_LOG = "repair_log"


def repair_branches(
    branches: BranchTables, target_dir: str, now: datetime
) -> DataFrame:
    """Write the repaired tables to an empty directory and return the row-level repair log.

    Each distinct row goes either to its repaired table or, unchanged and with its ``action``, to
    ``set_aside_<table>``. Rows with remapped foreign keys get ``now`` as their ``modified_date``.
    Nothing is published unless the staged tables satisfy every constraint.
    """
    spark = branches[BRANCH_TABLES[0]].sparkSession
    plans: dict[Table, DataFrame] = {}
    while ready_tables := [
        table for table in BRANCH_TABLES if _is_ready_to_repair(table, plans)
    ]:
        plans |= map_concurrently(
            spark,
            lambda table: _plan_repairs(branches[table], table, plans),
            ready_tables,
        )

    repair_log = union_all(
        plan.where("action IS NOT NULL").selectExpr(
            f"'{table.name}' AS table_name", *ROW_KEY, "action", "survivor_id"
        )
        for table, plan in plans.items()
    )
    tables = BranchTables(
        lambda table: _select_survivors(plans[table], table, now)
    ).as_files()
    for table, plan in plans.items():
        removed_rows = plan.where("NOT (survivor_id <=> id)")
        columns = (*table.as_delivered().columns, "action", "survivor_id")
        tables[f"set_aside_{table.name}"] = unpack_uids(removed_rows.select(*columns))

    def audit(staging_dir: str) -> None:
        staged = read_branches(spark, staging_dir)
        map_concurrently(
            spark, lambda table: require_sound(staged[table], table, staged.read), plans
        )

    return write_tables(spark, target_dir, {**tables, REPAIR_LOG: repair_log}, audit)[
        REPAIR_LOG
    ]


def _is_ready_to_repair(table: Table, plans: Mapping[Table, DataFrame]) -> bool:
    return table not in plans and all(key.parent in plans for key in table.foreign_keys)


def _plan_repairs(
    df: DataFrame, table: Table, parent_plans: Mapping[Table, DataFrame]
) -> DataFrame:
    """Deduplicate rows and add ``action``, ``survivor_id`` and a ``new_<column>`` per foreign key.

    Uids in the result are packed.
    """
    flagged = pack_uids(flag_possible_duplicates(df, ROW_KEY, "_repeats"))
    df = flagged.where("NOT _repeats").union(flagged.where("_repeats").distinct())
    df = df.drop("_repeats")
    fk_columns = [key.column for key in table.foreign_keys]
    for key in table.foreign_keys:
        id_mapping = parent_plans[key.parent].selectExpr(
            "branch_key", f"id AS {key.column}", f"survivor_id AS new_{key.column}"
        )
        df = lookup_join(df, id_mapping, ["branch_key", key.column], "left")
    fault_sql = f"""CASE
        WHEN {_any_sql(f"NOT ({check.condition})" for check in table.checks)} THEN 'bad_value'
        WHEN {_any_sql(f"new_{column} IS NULL" for column in fk_columns)} THEN 'orphan'
    END AS fault"""
    df = materialize_to_parquet(df.selectExpr("*", fault_sql))

    merges = _find_merges(_remap_foreign_keys(df.where("fault IS NULL"), table), table)
    action_sql = f"""CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN merged_into IS NOT NULL THEN 'merged'
        WHEN {_any_sql(f"new_{column} != {column}" for column in fk_columns)} THEN 'repointed'
    END AS action"""
    survivor_sql = "if(fault IS NULL, coalesce(merged_into, id), NULL) AS survivor_id"
    return materialize_to_parquet(
        df.join(merges, list(ROW_KEY), "left").selectExpr("*", action_sql, survivor_sql)
    )


def _find_merges(df: DataFrame, table: Table) -> DataFrame:
    """Return the key of each duplicate row, with its final survivor's id as ``merged_into``."""
    merges = None
    for key in table.unique:
        group_keys = ["branch_key", *key.columns]
        flagged = flag_possible_duplicates(
            df.select(*group_keys, "id"), group_keys, "_repeats"
        )
        candidates = materialize_to_parquet(flagged.where("_repeats"))
        groups = candidates.groupBy(*group_keys).agg(
            F.min("id").alias("merged_into"), count("*").alias("size")
        )
        duplicates = lookup_join(candidates, groups.where("size > 1"), group_keys)
        new_merges = materialize_to_parquet(
            duplicates.where("id != merged_into").select(*ROW_KEY, "merged_into")
        )
        df = df.join(new_merges, list(ROW_KEY), "left_anti")
        merges = (
            new_merges
            if merges is None
            else _resolve_merge_chains(merges, new_merges).union(new_merges)
        )
    return merges


def _resolve_merge_chains(
    previous_merges: DataFrame, new_merges: DataFrame
) -> DataFrame:
    """Remap previous merges whose survivor has since been merged into another row."""
    id_mapping = new_merges.toDF("branch_key", "merged_into", "final")
    joined = lookup_join(
        previous_merges, id_mapping, ["branch_key", "merged_into"], "left"
    )
    return joined.selectExpr(*ROW_KEY, "coalesce(final, merged_into) AS merged_into")


def _remap_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumns(
        {key.column: col(f"new_{key.column}") for key in table.foreign_keys}
    )


def _select_survivors(plan: DataFrame, table: Table, now: datetime) -> DataFrame:
    modified_date = when(col("action") == "repointed", instant(now)).otherwise(
        col("modified_date")
    )
    df = _remap_foreign_keys(plan.where("survivor_id = id"), table).withColumn(
        "modified_date", modified_date
    )
    return unpack_uids(df.select(*table.as_delivered().columns))


def _any_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"
