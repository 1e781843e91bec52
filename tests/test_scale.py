"""Test the physical plan properties that jobs rely on at scale."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparison import get_executed_plan, sorted_rows, create_df
from tests.deliveries import at
from tillhouse.model.branch import SALE
from tillhouse.model.period import Period
from tillhouse.operators import joins
from tillhouse.operators.sets import first_per_key
from tillhouse.plans import capture
from tillhouse.queries import reports
from tillhouse.sources import branches
from tillhouse.sources.branches import read_branches, read_registered_branches


@pytest.fixture(scope="module")
def skew_spark(spark):
    """Return a session with a 10 KB skewed-partition threshold and untruncated plan output."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


@pytest.fixture
def hot_rows(skew_spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return skew_spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(hot_rows, how):
    key_counts = hot_rows.groupBy("k").count().where("count < 2")

    def get_join_plan(joined):
        return get_executed_plan(joined.agg(F.sum(F.hash("*"))))

    assert "skew=true" not in get_join_plan(hot_rows.join(key_counts, "k", how))
    assert "skew=true" in get_join_plan(
        joins.lookup_join(hot_rows, key_counts, ["k"], how)
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_first_per_key_reduces_hot_key_before_shuffle(hot_rows):
    plan = get_executed_plan(
        first_per_key(hot_rows, ["k"], ["id"]).where("id % 1000 = 0")
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_only_tables_within_row_and_byte_limits_are_broadcast(skew_spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", 20)
    for row_count, text, is_broadcast in (
        (10, "ab", True),
        (11, "", False),
        (10, "abc", False),
    ):
        table = joins.broadcast_if_small(
            skew_spark.range(row_count).withColumn("text", lit(text))
        )
        plan = get_executed_plan(joins.lookup_join(skew_spark.range(99), table, ["id"]))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_prefilter_has_no_false_negatives_even_when_saturated(skew_spark, monkeypatch):
    table = skew_spark.range(50_000)
    batch = skew_spark.range(0, 50_000, 25)
    assert sorted_rows(joins.prefilter_by_keys(table, batch, ["id"])) == sorted_rows(
        batch
    )
    monkeypatch.setattr(joins, "FILTER_WORDS", 64)
    assert set(sorted_rows(joins.prefilter_by_keys(table, batch, ["id"]))) > set(
        sorted_rows(batch)
    )


def test_reports_push_down_filters_and_prune_columns(skew_spark, shops_dir):
    plan = get_executed_plan(reports.weekly_branch_sales(skew_spark, shops_dir))
    assert "In(branch_key, [1,2])" in plan and "GreaterThan(quantity,0)" in plan
    assert not re.search("modified_date|product_name|Python|Cartesian|NestedLoop", plan)


def test_large_registry_falls_back_to_join_with_same_result(
    spark, awkward_dir, monkeypatch
):
    columns = "branch_key", "id", "source_system"
    filtered = sorted_rows(read_registered_branches(spark, awkward_dir)[SALE], *columns)
    monkeypatch.setattr(branches, "MAX_BRANCHES_IN_FILTER", 2)
    assert (
        sorted_rows(read_registered_branches(spark, awkward_dir)[SALE], *columns)
        == filtered
    )


def test_period_filter_prunes_fact_partitions(loaded_shops):
    facts = loaded_shops.facts(Period(date(2024, 12, 30), date(2025, 1, 5)))
    assert re.search(
        r"PartitionFilters: [^\]]*sale_quarter#\d+ >= 20244", get_executed_plan(facts)
    )
    assert "GreaterThanOrEqual(sale_date_key,20241230)" in get_executed_plan(facts)
    assert sorted_rows(facts, "sale_item_uid") == [("w3a",)]


def test_watermarks_are_pushed_down_unless_over_limit(
    skew_spark, shops_dir, monkeypatch
):
    watermarks = create_df(
        skew_spark, capture.WATERMARK.ddl, [("sale", 1, at("2024-03-01 12:00"))]
    )

    def read_changed_sales():
        source = read_branches(skew_spark, shops_dir)
        return capture.filter_changed_since(source, watermarks, timedelta(hours=24))[
            SALE
        ]

    assert "GreaterThanOrEqual(modified_date," in get_executed_plan(
        read_changed_sales()
    )
    assert sorted_rows(read_changed_sales(), "sale_uid") == [("e1",), ("w3",), ("w4",)]
    monkeypatch.setattr(capture, "MAX_MARKS_IN_FILTER", 0)
    assert sorted_rows(read_changed_sales(), "sale_uid") == [("e1",), ("w3",), ("w4",)]
