"""Insert rows into a branch table as its database would, with new local ids and a timestamp."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.branch import ROW_KEY, uid_column
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.ordered import count_before, with_running_aggregates
from tillhouse.operators.sets import filter_new_rows, union_all
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.stored import AppendOnlyTable


def with_local_ids(
    rows: DataFrame, existing_ids: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids per branch, in order, after its maximum ``id`` in ``existing_ids``."""
    max_ids = existing_ids.groupBy("branch_key").agg(F.max("id").alias("_highest"))
    max_ids, ranked = run_concurrently(
        rows.sparkSession,
        lambda: broadcast_if_small(checkpoint(max_ids)),
        lambda: with_running_aggregates(
            rows, ["branch_key"], order_by, _before=count_before()
        ),
    )
    numbered = lookup_join(ranked, max_ids, ["branch_key"], "left")
    return numbered.selectExpr(
        "greatest(_highest, 0) + _before + 1 AS id", *rows.columns
    )


def insert_returning(
    target: AppendOnlyTable,
    rows: DataFrame,
    order_by: Sequence[str],
    now: datetime,
    reserved: Sequence[DataFrame] = (),
) -> DataFrame:
    """Append the rows whose uid is not stored yet, and return them with their assigned ids.

    ``rows`` must be unique by uid. New ids are also greater than those in the ``reserved`` tables.
    """
    # Fix the run number before reading, so that only one of two concurrent inserts can commit.
    run = target.last_run() + 1
    stored = target.read()
    if not target.is_empty():
        rows = filter_new_rows(rows, stored, [uid_column(target.table)])
    existing_ids = union_all(table.select(*ROW_KEY) for table in (stored, *reserved))
    target.append(
        conform_to_schema(
            with_local_ids(rows, existing_ids, order_by), target.table, now
        ),
        run,
    )
    return target.read_run(run)
