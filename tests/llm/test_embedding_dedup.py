import math

import numpy as np
import pytest

from tests.comparison import sorted_rows
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    create_df_with_extra_columns,
    reference_components,
)
from tillhouse.llm import embedding_dedup
from tillhouse.llm.embedding_dedup import (
    quantize_int8,
    find_similar_vectors,
    candidate_pair_mask,
)
from tillhouse.llm.projection_forest import ProjectionForest

THRESHOLD = 0.93


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly that cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors):
    adjacency = normalize(vectors) @ normalize(vectors).T >= THRESHOLD
    labels = reference_components(len(vectors), zip(*np.nonzero(np.triu(adjacency, 1))))
    keep_ids = [labels.index(label) for label in labels]
    return [
        (n, adjacency[n].sum() - 1, keep_id, n == keep_id)
        for n, keep_id in enumerate(keep_ids)
    ]


def search(spark, vectors, forest):
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    df = create_df_with_extra_columns(spark, rows, EMBEDDING_SCHEMA)
    return sorted_rows(find_similar_vectors(df, THRESHOLD, forest=forest))


def test_deep_trees_have_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(0)
    anchors = normalize(rng.standard_normal((500, 64)))
    vectors = np.vstack(
        [
            anchors,
            vectors_at_cosine(rng, anchors, 0.9301),
            vectors_at_cosine(rng, anchors, 0.9299),
        ]
    )
    actual = search(spark, vectors, ProjectionForest(leaf_size=64))
    expected = brute_force(vectors)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) >= 990
    )


@pytest.mark.parametrize("dimensions", [2, 3, 64, 4096])
@pytest.mark.parametrize("peakedness", [1, 9])
def test_int8_prefilter_keeps_all_pairs_at_threshold(dimensions, peakedness):
    rng = np.random.default_rng(3)
    indices = np.arange(300)
    anchors = normalize(rng.standard_normal((len(indices), dimensions)) ** peakedness)
    codes = quantize_int8(
        np.vstack([anchors, vectors_at_cosine(rng, anchors, THRESHOLD)])
    )
    assert (
        candidate_pair_mask(codes, indices, len(indices) + indices, THRESHOLD)
        .diagonal()
        .all()
    )


def test_int8_prefilter_prunes_pairs_slightly_below_threshold():
    rng = np.random.default_rng(4)
    indices = np.arange(300)
    anchors = normalize(rng.standard_normal((len(indices), 64)))
    codes = quantize_int8(np.vstack([anchors, vectors_at_cosine(rng, anchors, 0.9)]))
    assert not candidate_pair_mask(
        codes, indices, len(indices) + indices, THRESHOLD
    ).any()


def test_depth_limited_trees_find_all_close_pairs(spark, monkeypatch):
    monkeypatch.setattr(ProjectionForest, "levels", lambda forest, points: 1)
    rng = np.random.default_rng(5)
    anchors = normalize(rng.standard_normal((60, 32)))
    vectors = np.vstack([anchors, vectors_at_cosine(rng, anchors, 0.99)])
    assert search(
        spark, vectors, ProjectionForest(trees=2, leaf_size=20)
    ) == brute_force(vectors)


def test_unsplittable_cluster_is_compared_exactly_in_tiles(spark, monkeypatch):
    # If detected as a clique, the cluster would bypass the tiled comparison.
    monkeypatch.setattr(embedding_dedup, "CROWDED_CELLS", 0)
    rng = np.random.default_rng(1)
    cluster = vectors_at_cosine(rng, np.repeat(np.eye(16)[:1], 70, axis=0), 0.99999)
    vectors = np.vstack([cluster, cluster[:5], rng.standard_normal((10, 16))])
    assert search(
        spark, vectors, ProjectionForest(trees=3, leaf_size=20)
    ) == brute_force(vectors)


def test_neighbor_counts_are_exact_for_cliques_and_nearby_points(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CLIQUE_SAMPLE_RATE", 0.5)
    rng = np.random.default_rng(2)
    cluster_angles = [rng.normal(centre, 0.05, 100) for centre in (0, 0.4, 2.5)]
    angles = np.concatenate(
        [*cluster_angles, rng.uniform(-1, 1.5, 25), cluster_angles[0][:20]]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert search(spark, vectors, ProjectionForest(leaf_size=40)) == brute_force(
        vectors
    )


def test_clique_missed_by_uniform_sampling_is_excluded_from_forest(spark, monkeypatch):
    point_counts = []
    original_leaves = ProjectionForest.leaves

    def spy_leaves(forest, points, levels):
        point_counts.append(points.count())
        return original_leaves(forest, points, levels)

    monkeypatch.setattr(ProjectionForest, "leaves", spy_leaves)
    monkeypatch.setattr(embedding_dedup, "CLIQUE_SAMPLE_RATE", 1e-9)
    rng = np.random.default_rng(6)
    cluster = vectors_at_cosine(rng, np.repeat(np.eye(32)[:1], 300, axis=0), 0.995)
    vectors = np.vstack([cluster, rng.standard_normal((100, 32))])
    assert search(spark, vectors, ProjectionForest(leaf_size=128)) == brute_force(
        vectors
    )
    assert point_counts == [100]


def test_loose_cluster_keeps_all_internal_and_external_edges(spark):
    rng = np.random.default_rng(7)
    centre = np.eye(64)[:1]
    loose_cluster = vectors_at_cosine(rng, np.repeat(centre, 1200, axis=0), 0.95)
    dense_core = vectors_at_cosine(
        rng, np.repeat(loose_cluster[:1], 300, axis=0), 0.995
    )
    neighbors = vectors_at_cosine(rng, loose_cluster[:50], 0.9301)
    vectors = np.vstack(
        [
            loose_cluster,
            loose_cluster[:5],
            dense_core,
            neighbors,
            rng.standard_normal((10, 64)),
        ]
    )
    assert search(spark, vectors, ProjectionForest(leaf_size=128)) == brute_force(
        vectors
    )


def test_loose_cluster_missed_by_sampling_is_not_split(spark, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup, "_clique_centres", lambda sample, threshold: {}
    )
    vectors = vectors_at_cosine(
        np.random.default_rng(8), np.repeat(np.eye(64)[:1], 600, axis=0), 0.95
    )
    assert search(spark, vectors, ProjectionForest(leaf_size=128)) == brute_force(
        vectors
    )


def test_trees_are_added_until_target_recall_is_reached(spark):
    rng = np.random.default_rng(9)
    anchors = vectors_at_cosine(rng, np.repeat(np.eye(64)[:1], 500, axis=0), 0.8)
    vectors = np.vstack([anchors, vectors_at_cosine(rng, anchors, 0.9301)])
    actual = search(spark, vectors, ProjectionForest(trees=2, leaf_size=256))
    expected = brute_force(vectors)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.995 * sum(row[1] for row in expected) >= 995
    )


def test_edge_case_vectors_match_only_when_comparable(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *[(1, [1.0, 1.0], 0)] * 2,
        (2, [1e300, 1e300], 0),
        (3, [1e-300, 1.1e-300], 0),
        (None, [1.0, 1.0], 0),
        (4, [1.0, 1.0], 1),
        (5, [1.0, 1.0, 0.0], 0),
        (6, [-1.0, -1.0], 0),
        *((n, [1.0, 1.0], None) for n in (7, 8)),
        *((n, vector, 0) for n, vector in enumerate(2 * invalid_vectors, 9)),
    ]
    result_df = find_similar_vectors(
        create_df_with_extra_columns(spark, rows, EMBEDDING_SCHEMA),
        THRESHOLD,
        within="label",
    )
    expected_matches = [(n, 4, 1, n == 1) for n in (None, 1, 1, 2, 3)]
    assert sorted_rows(result_df) == [
        *expected_matches,
        *((n, 0, n, True) for n in range(4, 21)),
    ]


def test_rejects_threshold_outside_open_unit_interval(spark):
    with pytest.raises(ValueError):
        find_similar_vectors(
            create_df_with_extra_columns(spark, [], EMBEDDING_SCHEMA), 1
        )
