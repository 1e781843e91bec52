"""Standalone surrogate key assignment for tables stored outside the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.table import Field, Table
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.sets import filter_insertable_rows
from tillhouse.sources.stored import AppendOnlyTable


class KeyMap:
    """A persisted mapping from ``<entity>_uid`` to a gapless ``<entity>_key`` starting at 1."""

    def __init__(self, spark: SparkSession, root: str, entity: str) -> None:
        self._uid = f"{entity}_uid"
        self._key = f"{entity}_key"
        fields = (Field(self._uid, "string"), Field(self._key, "bigint"))
        self._stored = AppendOnlyTable(spark, root, Table(self._key, fields, self._key))

    def read(self) -> DataFrame:
        return self._stored.read()

    def assign(
        self, rows: DataFrame, order_by: Sequence[str], run: int | None = None
    ) -> int:
        """Assign the next keys to new uids in order of first occurrence, and return their count."""
        new_rows = filter_insertable_rows(
            rows.select(self._uid, *order_by), self.read(), [[self._uid]], order_by
        )
        max_key = self._stored.highest_key()
        numbered = number_rows(new_rows, order_by, self._key, max_key)
        return self._stored.append(numbered.rows, run, keys=numbered.numbers(max_key))
