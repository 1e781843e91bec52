import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import get_executed_plan, sorted_rows, create_df
from tests.llm.corpora import (
    create_df_with_extra_columns,
    reference_components,
    sort_rows,
    ascii_lower,
    edge_case_documents,
    generate_text,
    split_words,
)
from tillhouse.llm.bk_trees import BKTree, hamming_distance, find_hamming_edges
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_fingerprints,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, width=3):
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        f"{xxh64_intdigest(' '.join(words[n : n + width]), 42):064b}"
        for n in shingle_starts
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return signed(int(bits or "0", 2))


def near_pairs(values, radius):
    pairs = combinations(range(len(values)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints():
    """Return random fingerprints, a dense cluster, and a chain of neighbours with distant endpoints."""
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(100)]
    values += [
        values[0] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(400)
    ]
    values += [values[1] ^ ((1 << 2 * step) - 1) for step in range(33)]
    return sorted(set(map(signed, values)))


@pytest.fixture(scope="module")
def corpus():
    original = generate_text(100, 3000)
    near_duplicates = [
        (50 + n, f"{original.upper() if n % 2 else original} {generate_text(n, n)}")
        for n in range(8)
    ]
    return [*edge_case_documents(), *near_duplicates]


@pytest.fixture(scope="module")
def expected(corpus):
    fingerprints = [reference_fingerprint(text) for _, text, *_ in corpus]
    components = reference_components(len(fingerprints), near_pairs(fingerprints, 2))
    representatives = {}
    for index in sorted(
        range(len(corpus)), key=lambda n: (corpus[n][0] is None, corpus[n][0])
    ):
        representatives.setdefault(components[index], index)
    return sort_rows(
        (
            row[0],
            fingerprints[index],
            corpus[representatives[component]][0],
            index == representatives[component],
        )
        for index, (row, component) in enumerate(zip(corpus, components))
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_implementation(width):
    texts = [
        "",
        " \n",
        "a",
        "A  b",
        "a b c",
        "a b c d",
        "a a a a a b",
        "É é",
        generate_text(0, 500),
    ]
    actual = compute_fingerprints(pa.array(texts), width).tolist()
    assert actual == [reference_fingerprint(text, width) for text in texts]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_linear_scan(radius):
    fingerprints = clustered_fingerprints()
    tree = BKTree(fingerprints, BKTree.grow(fingerprints).parents)
    for probe in fingerprints[::7]:
        neighbours = [
            value for value in fingerprints if hamming_distance(value, probe) <= radius
        ]
        assert sorted(tree.within(probe, radius)) == neighbours


@pytest.mark.parametrize("shard_size, broadcast_nodes", [(1024, 10_000), (32, 0)])
def test_resharding_and_shuffle_join_preserve_connected_components(
    spread_spark, shard_size, broadcast_nodes
):
    fingerprints = clustered_fingerprints()
    fingerprints_df = create_df(spread_spark, "fingerprint bigint", zip(fingerprints))
    edges_df = find_hamming_edges(fingerprints_df, 2, shard_size, broadcast_nodes)
    assert ("BroadcastHashJoin" in get_executed_plan(edges_df)) == bool(broadcast_nodes)
    actual_roots = reference_components(
        len(fingerprints),
        (map(fingerprints.index, edge) for edge in edges_df.collect()),
    )
    expected_roots = reference_components(
        len(fingerprints), near_pairs(fingerprints, 2)
    )
    assert [actual_roots.index(root) for root in actual_roots] == [
        expected_roots.index(root) for root in expected_roots
    ]


def test_near_duplicate_clusters_match_brute_force_on_edge_cases(
    spark, corpus, expected
):
    assert len({row[1] for row in expected if row[2] == 50}) > 1
    assert (
        sorted_rows(find_near_duplicates(create_df_with_extra_columns(spark, corpus)))
        == expected
    )


def test_keeps_one_unmodified_row_per_cluster(spark, corpus, expected):
    documents_df = create_df_with_extra_columns(spark, corpus)
    deduplicated_rows = sorted_rows(drop_near_duplicates(documents_df))
    assert set(deduplicated_rows) <= set(sorted_rows(documents_df))
    assert [row[0] for row in deduplicated_rows] == [
        row[0] for row in expected if row[3]
    ]
