"""Run NumPy code on Arrow batches whose size does not depend on the session's settings."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets
from tillhouse.llm.shipping import distribute_library

Batches = Iterator[pa.RecordBatch]

ROW_BYTES = 64
"""What a row counts for besides its value, so that batches of empty values are bounded too."""


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through ``function``."""
    distribute_library(rows.sparkSession)
    return rows.mapInArrow(function, from_arrow_schema(schema))


def map_groups(
    rows: DataFrame,
    key: Iterable[str],
    function: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``function`` on the rows of each key, whose number the caller must have bounded."""
    distribute_library(rows.sparkSession)
    return rows.groupBy(*key).applyInArrow(
        lambda group: function(group), from_arrow_schema(schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """The same with the rows that each key has in two tables, either of which may have none."""
    distribute_library(left.sparkSession)
    pairs = left.groupBy(key).cogroup(right.groupBy(key))
    return pairs.applyInArrow(
        lambda one, other: function(one, other), from_arrow_schema(schema)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Batches:
    """Regroup rows into batches with ``size`` bytes or elements of ``column``, plus one value.

    Values are never cut, and the same rows give the same batches however they arrived.
    """

    def pieces() -> Iterator[tuple[int, pa.RecordBatch]]:
        passed = 0
        for batch in batches:
            values = batch[column]
            measure = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            lengths = measure(values).fill_null(0).to_numpy()
            starts = passed + lengths_to_offsets(lengths + ROW_BYTES)
            passed, windows = starts[-1], starts[:-1] // size
            for start, end in pairwise(run_offsets(windows)):
                yield windows[start], batch.slice(start, end - start)

    for _, group in groupby(pieces(), key=itemgetter(0)):
        yield pa.concat_batches([piece for _, piece in group])
