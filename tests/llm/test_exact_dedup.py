import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.comparison import get_executed_plan, sorted_rows
from tests.llm.corpora import (
    create_df_with_extra_columns,
    sort_rows,
    edge_case_documents,
)
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def brute_force(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest


def force_hash_collisions(monkeypatch, **overrides):
    """Replace the given dedup key columns with constants so that all texts collide on them."""
    key_columns = dict(zip(("digest", "length", "witness"), exact_dedup._text_key()))
    key_columns |= {name: value.alias(name) for name, value in overrides.items()}
    monkeypatch.setattr(exact_dedup, "_text_key", lambda: list(key_columns.values()))


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_duplicate_groups_match_brute_force(spark, keep, choose):
    result_df = find_exact_duplicates(
        create_df_with_extra_columns(spark, edge_case_documents()), keep
    )
    assert sorted_rows(result_df) == sort_rows(
        brute_force(edge_case_documents(), choose)
    )


def test_hot_key_is_not_double_counted_across_three_rounds(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ENTRIES_PER_HOLDER", 10)
    rows = [(n, "hot" if n % 3 == 0 else str(n % 401)) for n in range(1500)]
    result_df = find_exact_duplicates(create_df_with_extra_columns(spark, rows))
    assert sorted_rows(result_df) == sort_rows(brute_force(rows, min))


def test_keeps_one_full_row_per_text_with_single_shuffle(spread_spark):
    documents_df = create_df_with_extra_columns(spread_spark, edge_case_documents())
    deduped_df = drop_exact_duplicates(documents_df, "largest")
    decision_shuffles, text_shuffles = 1, 1
    assert (
        get_executed_plan(deduped_df).count("hashpartitioning(document")
        == decision_shuffles + text_shuffles
    )
    assert "hashpartitioning(cast" not in get_executed_plan(deduped_df)
    assert deduped_df.dtypes == documents_df.dtypes and set(
        sorted_rows(deduped_df)
    ) <= set(sorted_rows(documents_df))
    expected = [(row[0],) for row in brute_force(edge_case_documents(), max) if row[3]]
    assert sorted_rows(deduped_df, "doc_id") == sort_rows(expected)


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    force_hash_collisions(monkeypatch, digest=lit(bytes(32)))
    result_df = find_exact_duplicates(
        create_df_with_extra_columns(spark, [(1, "a"), (2, "b"), (3, "a")])
    )
    assert sorted_rows(result_df, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 1)]


def test_byte_comparison_raises_when_all_hashes_collide(spark, monkeypatch):
    force_hash_collisions(
        monkeypatch, digest=lit(bytes(32)), witness=lit(0).cast("long")
    )
    with pytest.raises(DigestCollision):
        find_exact_duplicates(create_df_with_extra_columns(spark, [(1, "a"), (2, "b")]))
