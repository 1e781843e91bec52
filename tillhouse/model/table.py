"""Table definitions: columns, defaults, keys and constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

RUN_TIME = object()
"""Sentinel column default that resolves to the timestamp of the run writing the row."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type and ``computed`` a Spark SQL expression."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    default: object = None
    computed: str | None = None


@dataclass(frozen=True)
class Check:
    """A check constraint on one column, in Spark SQL. As in SQL, a null result passes."""

    name: str
    column: str
    condition: str


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on one or more columns."""

    name: str
    columns: tuple[str, ...]

    @classmethod
    def of(cls, column: str) -> UniqueKey:
        return cls(column, (column,))


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of ``parent``."""

    column: str
    parent: Table
    on_delete: Literal["restrict", "cascade"] = "restrict"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and partitioning.

    Keys and foreign keys apply among rows with the same ``scope`` values: branch tables store the
    rows of all branches, and each branch assigns its own ids.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str
    scope: tuple[str, ...] = ()
    unique: tuple[UniqueKey, ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row across all scopes."""
        return [*self.scope, self.primary_key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def as_delivered(self) -> Table:
        """Return this table with its source schema, which excludes computed columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if not field.computed)
        )
