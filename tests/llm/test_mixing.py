from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import sorted_rows
from tests.llm.corpora import (
    create_df_with_extra_columns,
    sort_rows,
    edge_case_documents,
    split_words,
)
from tillhouse.llm import mixing
from tillhouse.llm.mixing import (
    list_sources,
    mix_sources,
    permute,
    compute_source_targets,
)

WEIGHTS = {"web": 1, "books": 1, None: 5}
MIX_OPTIONS = dict(share=1.2, max_epochs=2, block_tokens=16, shard_blocks=2)


def make_traceable_documents():
    """Return documents whose tokens encode their doc ID and position, for tracing through the mix."""
    sources = ["web"] * 6 + ["books"] * 2 + [None, "unwanted"]
    return [
        (
            n,
            "\n".join(f"{n}.{position}" for position in range(n * 7 % 90)),
            "en",
            sources[n % 10],
        )
        for n in range(100)
    ]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        create_df_with_extra_columns(spark, make_traceable_documents()),
        WEIGHTS,
        **MIX_OPTIONS,
    )


@pytest.fixture(scope="module")
def blocks(mix):
    return sorted_rows(mix.blocks())


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or (permutations[0] == permutations[1]).mean() < 0.3


def test_redistributes_excess_from_capped_sources_by_weight():
    sizes = dict(a=10, b=100, c=445, d=445, e=0)
    weights = dict(a=3, b=2, c=1, d=3, e=9)
    assert compute_source_targets(sizes, weights, 1, 2) == dict(
        a=20, b=200, c=195, d=585, e=0
    )
    assert compute_source_targets(sizes, dict(a=1), 1, 2) == dict(
        a=20, b=0, c=0, d=0, e=0
    )


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    sizes = np.array([90_000, 20_000])
    targets = np.array([70_000, 30_000])
    schedule = mixing._Schedule(
        sizes, targets, block_tokens=1, shard_blocks=100, seed=0
    )
    tasks = iter([pa.record_batch({"id": range(schedule.tasks)})])
    slots = pa.Table.from_batches(schedule.slots(tasks)).to_pandas()
    per_shard = slots.groupby("shard").source_index.agg(["sum", "size"])
    assert set(per_shard["size"]) == {100} and per_shard["sum"].sum() == 30_000
    assert per_shard["sum"].var() == pytest.approx(100 * 0.3 * 0.7, rel=0.15)
    assert not slots.duplicated(["source_index", "epoch", "block"]).any()


def test_blocks_are_full_and_match_reported_usage(mix, blocks):
    assert len({(shard, slot) for shard, slot, *_ in blocks}) == len(blocks)
    length_counts = Counter(len(tokens) for *_, tokens in blocks)
    assert max(length_counts) == 16 and len(blocks) - length_counts[16] <= 2 * len(
        WEIGHTS
    )

    token_counts = Counter(token for *_, tokens in blocks for token in tokens)
    tokens_per_document = Counter(
        int(token.split(".")[0]) for token in token_counts.elements()
    )
    usage = mix.usage().toPandas()
    assert (
        max(token_counts.values()) == 2
        and +Counter(dict(zip(usage.doc_id, usage.taken))) == tokens_per_document
    )
    usage_by_source = usage.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert (
        usage_by_source.taken == usage_by_source.target.round()
    ).all() and usage_by_source.taken["unwanted"] == 0
    assert usage_by_source.target.sum() == pytest.approx(1.2 * usage["size"].sum())


def test_mixed_texts_contain_same_tokens_as_blocks(mix, blocks):
    texts_df = mix.texts()
    assert texts_df.dtypes == mix.documents.dtypes
    word_counts = Counter(
        word for (text,) in sorted_rows(texts_df, "text") for word in split_words(text)
    )
    assert word_counts == Counter(token for *_, tokens in blocks for token in tokens)


def test_mix_is_independent_of_partitioning_and_row_order(spread_spark, blocks):
    reordered_mix = mix_sources(
        create_df_with_extra_columns(spread_spark, make_traceable_documents()[::-1]),
        WEIGHTS,
        **MIX_OPTIONS,
    )
    assert sorted_rows(reordered_mix.blocks()) == blocks


def test_treats_each_edge_case_row_as_separate_document(spark):
    documents_df = create_df_with_extra_columns(spark, edge_case_documents())
    sources = list_sources(documents_df)
    assert sources == ["silent", "source 0", "source 1", "source 2", "É", None]
    mix = mix_sources(documents_df, dict.fromkeys(sources, 1), share=2, max_epochs=2)
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, *_ in edge_case_documents()
    ]
    assert sorted_rows(mix.usage(), "doc_id", "taken div 2") == sort_rows(
        expected_sizes
    )
    non_empty_rows = [row for row in sorted_rows(documents_df) if split_words(row[1])]
    assert sorted_rows(mix.texts()) == sort_rows(2 * non_empty_rows)


def test_rejects_too_many_sources_and_negative_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    documents_df = create_df_with_extra_columns(spark, edge_case_documents())
    with pytest.raises(ValueError, match="more than 2 sources"):
        list_sources(documents_df)
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents_df, {"É": -1})
