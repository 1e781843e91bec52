"""Database constraints implemented as validation queries.

Parquet does not enforce constraints, so each declared constraint is checked by a query that returns
the violating rows. Row-level checks apply only to the table columns present in ``rows``, so they
can validate a raw feed against the constraints of its target table.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.model.table import ForeignKey, UniqueKey, Table
from tillhouse.operators.conform import coerce_sql, is_numeric, is_numeric_string
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.sets import (
    bitmap_position,
    find_missing_ids,
    filter_by_keys,
    union_all,
)

MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of their target table; none of them are published."""


class _Rule(NamedTuple):
    name: str
    column: str
    broken_if: str


def missing_values(rows: DataFrame, table: Table, row_key: Sequence[str]) -> DataFrame:
    """Return ``(row_key, rule, column_name, value)`` for each null in a required column."""
    return _distinct_violations(rows, row_key, _required_rules(rows, table))


def find_check_violations(
    rows: DataFrame, table: Table, row_key: Sequence[str]
) -> DataFrame:
    """Return ``(row_key, rule, column_name, value)`` for each check constraint violation."""
    return _distinct_violations(rows, row_key, _check_rules(rows, table))


def out_of_bounds(rows: DataFrame, table: Table, row_key: Sequence[str]) -> DataFrame:
    """Return ``(row_key, rule, column_name, value)`` for each value too long or out of range.

    Computed columns are evaluated on the coerced values, so they are checked only where coercion
    succeeds.
    """
    source_types = dict(rows.dtypes)
    rules = _length_rules(rows, table)
    coerced_columns = {}
    for field in table.as_delivered().fields:
        if is_numeric(field) and source_types.get(field.name, field.type) != field.type:
            is_string = source_types[field.name] == "string"
            has_value = (
                is_numeric_string(field.name)
                if is_string
                else f"{field.name} IS NOT NULL"
            )
            coerced_columns[f"_given_{field.name}"] = expr(has_value)
            coerced_columns[field.name] = expr(
                coerce_sql(field, source_types[field.name])
            )
            overflows = f"_given_{field.name} AND {field.name} IS NULL"
            rules.append(_Rule(f"{field.name}_range", field.name, overflows))
    rows = rows.withColumns(coerced_columns)
    for field in table.fields:
        if field.computed:
            rows = rows.withColumn(field.name, expr(field.computed))
            overflows = f"{field.name} IS NOT NULL AND try_cast({field.name} AS {field.type}) IS NULL"
            rules.append(_Rule(f"{field.name}_range", field.name, overflows))
    return _distinct_violations(rows, row_key, rules)


def violates_row_rule(rows: DataFrame, table: Table) -> str:
    """Return a SQL predicate matching rows that violate a not-null, check or length constraint."""
    return (
        " OR ".join(f"({rule.broken_if})" for rule in _row_rules(rows, table))
        or "false"
    )


def find_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``(rule, *scope, key_value, row_count)`` for each duplicated key value.

    Rows with the same primary key are treated as copies and count against that key only. The first
    pass shuffles only 64-bit hashes; key values are compared only where a hash repeats.
    """
    keys = [UniqueKey.of(table.primary_key), *table.unique]
    hash_exprs = [
        f"xxhash64('{key.name}', {', '.join(table.scope + key.columns)})"
        for key in keys
    ]
    key_hashes = rows.selectExpr(
        f"explode(array({', '.join(hash_exprs)})) AS fingerprint"
    )
    duplicate_hashes = key_hashes.groupBy("fingerprint").count().where("count > 1")

    stack_args = ", ".join(
        f"'{key.name}', {_concat_key_sql(key.columns)}, {hash_expr}"
        for key, hash_expr in zip(keys, hash_exprs)
    )
    key_values = rows.selectExpr(
        *table.row_key,
        f"stack({len(keys)}, {stack_args}) AS (rule, key_value, fingerprint)",
    )
    group_columns = ["rule", *table.scope, "key_value"]
    return (
        prefilter_by_keys(key_values, duplicate_hashes, ["fingerprint"])
        .groupBy(*group_columns, table.primary_key)
        .count()
        .groupBy(*group_columns)
        .agg(expr(f"sum(if(rule = '{table.primary_key}', count, 1)) AS row_count"))
        .where("row_count > 1")
    )


def find_orphans(
    rows: DataFrame, table: Table, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return ``(*row key, column_name, missing_id)`` for each foreign key with no parent row.

    ``read`` loads a parent table.
    """

    def find_orphans_for_key(key: ForeignKey) -> DataFrame:
        missing_parents = _find_missing_parents(rows, table, key, read)
        return filter_by_keys(
            rows.select(*table.row_key, key.column), missing_parents
        ).selectExpr(
            *table.row_key,
            f"'{key.column}' AS column_name",
            f"{key.column} AS missing_id",
        )

    return union_all(map(find_orphans_for_key, table.foreign_keys))


def violations(
    rows: DataFrame, table: Table, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return ``(table_name, rule, offender)`` for each constraint violation.

    ``rows`` must already have the declared types. ``read`` loads a parent table.
    """
    rules = _row_rules(rows, table)
    violation_dfs = [
        _explode_violations(rows, table.row_key, rules).selectExpr(
            "rule", "row_key AS offender"
        ),
        find_duplicate_keys(rows, table).selectExpr(
            "concat(rule, '_unique') AS rule",
            f"{_concat_key_sql([*table.scope, 'key_value'])} AS offender",
        ),
    ]
    for key in table.foreign_keys:
        offender_expr = f"{_concat_key_sql([*table.scope, key.column])} AS offender"
        missing_parents = _find_missing_parents(rows, table, key, read)
        violation_dfs.append(
            missing_parents.selectExpr(f"'{key.column}_exists' AS rule", offender_expr)
        )
    return union_all(violation_dfs).selectExpr(
        f"'{table.name}' AS table_name", "rule", "offender"
    )


def require_no_violations(violations_df: DataFrame) -> None:
    """Raise ``ConstraintError`` with a few examples if ``violations_df`` is not empty."""
    examples = violations_df.orderBy(*violations_df.columns).take(MAX_ERROR_EXAMPLES)
    if examples:
        summary = "; ".join(" ".join(map(str, example)) for example in examples)
        raise ConstraintError(f"rows break their table's rules, for example: {summary}")


def require_sound(
    rows: DataFrame, table: Table, read: Callable[[Table], DataFrame] | None = None
) -> None:
    """Raise ``ConstraintError`` if the rows have any ``violations``.

    A pre-check covers all constraints with one scan and one small shuffle. The full validation
    runs only if the pre-check finds a candidate violation.
    """
    if _find_candidate_violations(rows, table, read).orderBy("rule").take(1):
        require_no_violations(violations(rows, table, read))


def _find_candidate_violations(
    rows: DataFrame, table: Table, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Find duplicate key hashes and referenced (``wanted``) parent ids that are not ``present``.

    ``held`` counts occurrences; a row-level violation is encoded as a count of 2 so that it shows
    up as a duplicate. Trailing integer key columns are mostly sequential, so they are packed into
    64-bit bitmap words, each of which may occur once per bit set in ``present``.
    """
    entries = [f"0L, if({violates_row_rule(rows, table)}, 2, 0), 0L, 0L"]
    parent_dfs = []
    for key in (UniqueKey.of(table.primary_key), *table.unique):
        *leading_columns, last_column = key.columns
        if dict(rows.dtypes)[last_column] in ("int", "bigint"):
            word, bit = bitmap_position(last_column)
            word = (
                f"xxhash64({', '.join(leading_columns)}, {word})"
                if leading_columns
                else word
            )
            entries.append(f"{word}, 1, 0L, {bit}")
        else:
            entries.append(f"xxhash64({', '.join(key.columns)}), 1, 0L, 0L")
    for key in table.foreign_keys:
        word, bit = bitmap_position(key.parent.primary_key)
        entry = (str(len(entries)), word, "0", "0L", bit)
        parent_dfs.append(read(key.parent).selectExpr(*table.scope, *entry))
        entries.append("{}, 0, {}, 0L".format(*bitmap_position(key.column)))
    stack_args = ", ".join(
        f"{rule_index}, {entry}" for rule_index, entry in enumerate(entries)
    )
    stacked_df = rows.selectExpr(
        *table.scope,
        f"stack({len(entries)}, {stack_args}) AS (rule, word, held, wanted, present)",
    )
    has_duplicates = "sum(held) > greatest(1, bit_count(bit_or(present)))"
    return (
        union_all(
            [
                stacked_df,
                *(parent_df.toDF(*stacked_df.columns) for parent_df in parent_dfs),
            ]
        )
        .groupBy(*table.scope, "rule", "word")
        .agg(
            expr(
                f"{has_duplicates} OR bit_or(wanted) & ~bit_or(present) != 0 AS is_suspect"
            )
        )
        .where("is_suspect")
    )


def _row_rules(rows: DataFrame, table: Table) -> list[_Rule]:
    return [
        *_required_rules(rows, table),
        *_check_rules(rows, table),
        *_length_rules(rows, table),
    ]


def _find_missing_parents(
    rows: DataFrame, table: Table, key: ForeignKey, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the distinct foreign key values that have no parent row."""
    parent_keys = read(key.parent).selectExpr(
        *table.scope, f"{key.parent.primary_key} AS {key.column}"
    )
    return find_missing_ids(rows, parent_keys, parent_keys.columns)


def _required_rules(rows: DataFrame, table: Table) -> list[_Rule]:
    return [
        _Rule(f"{field.name}_required", field.name, f"{field.name} IS NULL")
        for field in table.fields
        if field.required and field.name in rows.columns
    ]


def _check_rules(rows: DataFrame, table: Table) -> list[_Rule]:
    return [
        _Rule(check.name, check.column, f"NOT ({check.condition})")
        for check in table.checks
        if check.column in rows.columns
    ]


def _length_rules(rows: DataFrame, table: Table) -> list[_Rule]:
    return [
        _Rule(
            f"{field.name.removeprefix(table.name + '_')}_length",
            field.name,
            f"char_length({field.name}) > {field.max_length}",
        )
        for field in table.fields
        if field.max_length and field.name in rows.columns
    ]


def _distinct_violations(
    rows: DataFrame, row_key: Sequence[str], rules: Sequence[_Rule]
) -> DataFrame:
    return _explode_violations(rows, row_key, rules).distinct()


def _explode_violations(
    rows: DataFrame, row_key: Sequence[str], rules: Sequence[_Rule]
) -> DataFrame:
    """Return one row per input row and violated rule. Filters first to allow predicate pushdown."""
    rules = rules or [_Rule("none", row_key[0], "false")]
    stack_args = ", ".join(
        f"'{rule.name}', '{rule.column}', string({rule.column}), {rule.broken_if}"
        for rule in rules
    )
    return (
        rows.where(" OR ".join(f"({rule.broken_if})" for rule in rules))
        .selectExpr(
            f"{_concat_key_sql(row_key)} AS row_key",
            f"stack({len(rules)}, {stack_args}) AS (rule, column_name, value, broken)",
        )
        .where("broken")
        .drop("broken")
    )


def _concat_key_sql(columns: Sequence[str]) -> str:
    return f"concat_ws(':', {', '.join(columns)})"
