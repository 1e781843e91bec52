"""Test that each declared table constraint detects a deliberately invalid row."""

from decimal import Decimal

import pytest

from tests.comparison import sorted_rows, create_df
from tests.deliveries import EAST, WEST
from tillhouse.model.branch import CUSTOMER, PRODUCT_CATEGORY, SALE, SALE_ITEM
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.integrity import ConstraintError, require_sound
from tillhouse.operators.sets import filter_insertable_rows, find_missing_ids
from tillhouse.queries.common import NOW
from tillhouse.sources.branches import read_branches


@pytest.mark.parametrize(
    "table, row, rule",
    [
        (CUSTOMER, (3, WEST, None, "c3", NOW), "customer_name_required"),
        (CUSTOMER, (3, WEST, "x" * 51, "c3", NOW), "name_length"),
        (CUSTOMER, (2, WEST, "Di", "c3", NOW), "id_unique"),
        (PRODUCT_CATEGORY, (5, WEST, 1, 1, "again", NOW), "pair_unique"),
        (SALE_ITEM, (2, EAST, 1, 1, 0, "1", "e1b", NOW), "quantity_positive"),
        (SALE_ITEM, (2, EAST, 1, 3, 1, "1", "e1b", NOW), "product_id_exists"),
    ],
)
def test_validation_detects_single_constraint_violation(
    spark, deliver, table, row, rule
):
    branches = read_branches(spark, deliver(**{f"branch_{table.name}": [row]}))
    with pytest.raises(ConstraintError, match=rule):
        require_sound(branches[table], table, branches.read)


def test_defaults_apply_to_missing_columns_but_not_explicit_nulls(spark):
    raw_df = spark.sql("SELECT ' 7 ' AS id, timestamp(NULL) AS sale_date, 'x' AS note")
    sale_df = conform_to_schema(raw_df, SALE, NOW)
    assert sale_df.dtypes == [(field.name, field.type) for field in SALE.fields]
    assert sorted_rows(sale_df, "id", "sale_date", "in_total", "modified_date") == [
        (7, None, 0, NOW)
    ]
    with pytest.raises(ValueError, match="run time"):
        conform_to_schema(raw_df, SALE)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_are_recomputed_and_overflows_become_null(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rows = [(3, "1.005", "99"), (2**31, "1", "99"), (101, "9999999999.99", "99")]
    lines_df = create_df(
        session, "quantity bigint, unit_price string, line_total string", rows
    )
    assert sorted_rows(
        conform_to_schema(lines_df, SALE_ITEM, NOW), "quantity", "line_total"
    ) == [
        (None, None),
        (3, Decimal("3.03")),
        (101, None),
    ]


def test_find_missing_ids_handles_full_bigint_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    incoming_keys = [(scope, n) for scope in (1, 2) for n in ids]
    schema = "scope int, id bigint"
    existing_keys = [(1, n) for n in ids[::2]] + [(2, 5), (3, 0)]
    incoming_df = create_df(spark, schema, [*incoming_keys, *incoming_keys, (1, None)])
    missing_df = find_missing_ids(
        incoming_df, create_df(spark, schema, existing_keys), ["scope", "id"]
    )
    assert sorted_rows(missing_df) == sorted(set(incoming_keys) - set(existing_keys))


def test_insertable_rows_exclude_key_conflicts_and_duplicates(spark):
    schema = "n int, a string, b string"
    unique_keys = [["a"], ["b"]]
    existing_df = create_df(spark, schema, [(0, "a0", "b0")])
    rows = [
        (1, "a0", "b1"),
        (2, "a2", "b0"),
        (3, "a3", "b3"),
        (4, "a3", "b4"),
        (5, "a5", "b3"),
    ]
    incoming_df = create_df(spark, schema, rows * 2)
    accepted_df = filter_insertable_rows(incoming_df, existing_df, unique_keys, ["n"])
    assert sorted_rows(accepted_df, "n") == [(3,)]
    assert filter_insertable_rows(
        incoming_df, existing_df.unionByName(accepted_df), unique_keys, ["n"]
    ).isEmpty()
