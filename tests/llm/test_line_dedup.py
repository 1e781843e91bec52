import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_executed_plan, sorted_rows
from tests.llm.corpora import (
    create_df_with_extra_columns,
    sort_rows,
    ascii_lower,
    edge_case_documents,
)
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps

NOTICE = "all rights reserved"


def brute_force(rows, min_length, min_documents, choose_owner):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        is_short_or_rare = (
            len(normalize(line)) < min_length or len(doc_ids) < min_documents
        )
        return is_short_or_rare or doc_id == choose_owner(doc_ids - {None})

    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_line_dedup_matches_brute_force_on_edge_cases(spread_spark, keep, choose):
    text_with_notices = "\n".join(
        NOTICE if n in (0, 63, 64, 300) else str(n) for n in range(400)
    )
    rows = [
        *edge_case_documents(),
        (40, f"{NOTICE}\n\n{NOTICE}\n"),
        (41, text_with_notices),
        (41, f"same id, other text\n \t{NOTICE.upper()}\r"),
        *[(42, NOTICE)] * 2,
        (None, f"short\n{NOTICE}"),
        (43, f" {NOTICE}\n{NOTICE}\nshort\n{NOTICE}"),
        *((n, f"short\n{'é' * 9}\n{'🙂' * 10}") for n in (44, 45, 46)),
        *((n, text) for n, text in enumerate(["É" * 10, "é" * 10, "é" * 10], 47)),
    ]
    result_df = drop_repeated_lines(
        create_df_with_extra_columns(spread_spark, rows), 10, 3, keep
    )
    assert sorted_rows(result_df) == sort_rows(brute_force(rows, 10, 3, choose))


def test_detects_and_splits_hot_key_without_changing_result(spread_spark):
    rows = [(n or None, f"{NOTICE}\nline {n % 350}\nown line {n}") for n in range(900)]
    documents_df = create_df_with_extra_columns(spread_spark, rows)
    hot_keys_df = line_dedup._find_hot_keys(
        line_dedup._hash_lines(documents_df, 1), F.max("doc_id")
    )
    assert sorted_rows(hot_keys_df, "hot_owner", "hot_documents") == [(899, 900)]
    result_df = drop_repeated_lines(documents_df, 1, 3, "largest")
    assert sorted_rows(result_df) == sort_rows(brute_force(rows, 1, 3, max))


def test_keep_bitmaps_run_length_encode_all_ones_words(spark):
    long_text = "\n".join(NOTICE if n in (130, 1000) else str(n) for n in range(5000))
    bitmaps_df = build_keep_bitmaps(
        create_df_with_extra_columns(spark, [(1, NOTICE), (2, long_text)])
    )
    expected_entries = [
        {"full_words": 2, "bits": ~(1 << 2)},
        {"full_words": 12, "bits": ~(1 << 40)},
    ]
    assert sorted_rows(bitmaps_df, "document.doc_id", "keep_bitmap") == [
        (2, expected_entries)
    ]


def test_plan_range_partitions_hashes_once_without_python_udfs(spread_spark):
    plan = get_executed_plan(
        drop_repeated_lines(
            create_df_with_extra_columns(spread_spark, [(1, "a"), (2, "a")])
        )
    )
    assert (
        plan.count("rangepartitioning(key") == 1 and "hashpartitioning(key" not in plan
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
