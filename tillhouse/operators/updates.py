"""Apply updates by producing new snapshots, since Parquet files are immutable."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.dates import instant
from tillhouse.operators.joins import lookup_join


def update_from(
    df: DataFrame, changes: DataFrame, on: Sequence[str], now: datetime
) -> DataFrame:
    """Update matching rows with the columns in ``changes``, which must be unique on the join key.

    Matched rows get ``now`` as their ``modified_date``, even if no value differs or ``changes`` has
    its own ``modified_date``. The added ``updated`` column flags the matched rows.
    """
    update_cols = [
        column for column in changes.columns if column not in (*on, "modified_date")
    ]
    packed_changes = changes.select(*on, struct(*update_cols).alias("_new"))
    is_matched = col("_new").isNotNull()
    new_values = {column: col(f"_new.{column}") for column in update_cols}
    new_values["modified_date"] = instant(now)
    update_exprs = {
        name: when(is_matched, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    joined = lookup_join(df, packed_changes, on, "left")
    return joined.withColumns(update_exprs).select(
        *df.columns, is_matched.alias("updated")
    )
