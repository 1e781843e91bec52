"""Find and cluster near-duplicate vectors using a random-projection forest.

Vectors are compared within each leaf, in tiles of bounded size. A tile emits one row per matched
vector rather than one per pair. A pair that shares several leaves is counted only in the first.

Each vector belongs to many leaves, so it is first shuffled as an int8-quantized code. The
quantization error is bounded, so the codes can safely filter out vectors that have no match in a
tile. Only the remaining candidates are shuffled at full precision for verification.

To limit skew, three kinds of hot group are handled outside the forest. Identical vectors are
deduplicated into one point. A large group of points within half the threshold angle of a centroid
forms a tight clique: by the triangle inequality all its members match, so they are only counted,
and compared only with the few other points close enough to that centroid. A group within the full
threshold angle forms a loose clique, which no tree could split without losing many matches. Its
members are also compared with each other, in tiles, once per pair.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    equal_null,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    unflatten_lists,
    lengths_to_offsets,
    run_offsets,
)
from tillhouse.llm.batches import Batches, rebatch_by_size, map_batches, map_groups
from tillhouse.llm.components import label_components, with_component_minimum
from tillhouse.llm.documents import cast_long_id, uniform_hash
from tillhouse.llm.projection_forest import ProjectionForest
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import union_all
from tillhouse.runtime.scratch import materialize_to_parquet

CLIQUE_SAMPLE = 4096
"""Maximum sample size for clique detection. The sample affects cost, not which vectors match."""

CROWDED_CELLS = 128
"""Number of densest cells to oversample, to detect cliques that are a small share of the data."""

TIGHT, LOOSE = 0.5, 1.0
"""Radii of tight and loose cliques, as multiples of the threshold angle."""

CLIQUE_SAMPLE_RATE = 1 / 32
SAMPLES_PER_CLIQUE = 8
MAX_VALUES_PER_BATCH = 1 << 19

_ROUNDING_TOLERANCE = 1e-9
_are_disjoint = np.vectorize(frozenset.isdisjoint, otypes=[bool])

_CELL_SCHEMA = pa.schema(
    {
        "point": pa.int64(),
        "space": pa.int64(),
        "ticket": pa.float64(),
        "cell": pa.int64(),
    }
)
_CENTROID_SCHEMA = pa.schema(
    {"space": pa.int64(), "centre": pa.list_(pa.float64()), "loose": pa.bool_()}
)
_BIN_SCHEMA = pa.schema(
    {"point": pa.int64(), "space": pa.int64(), "bins": pa.list_(pa.int16())}
)
_PLACEMENT_SCHEMA = pa.schema(
    {
        "point": pa.int64(),
        "space": pa.int64(),
        "copies": pa.int64(),
        "clique": pa.int64(),
        "loose": pa.bool_(),
        "near_cliques": pa.list_(pa.int64()),
        "bins": pa.list_(pa.int16()),
        "code": pa.binary(),
    }
)
_TILE_PAIR_KEY = ["leaf", "low", "high"]
_TILE_ASSIGNMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_TILE_PAIR_KEY, "tile", "point"], pa.int64()),
        "in_forest": pa.bool_(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"point": pa.int64(), "links": pa.int64(), "root": pa.int64()}
)


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float,
    within: str | None = None,
    forest: ProjectionForest = ProjectionForest(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding)``.

    Candidate pairs from the ``forest`` match if their cosine similarity, in double precision, is at
    least ``threshold``. Both vectors must have the same dimension and, if ``within`` names a
    column, the same non-null value in it. ``n_links`` counts the other rows that match directly,
    ``component_id`` is the smallest id in the connected component, and rows with that id are
    ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing.
    Duplicate rows match each other. ``component_id`` is null only if every id in the component is.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    keyed = embeddings.select(cast_long_id("vec_id"), "embedding", _vector_key(within))
    points = materialize_to_parquet(
        keyed.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("component_id"),
        )
        .withColumns(
            {"point": monotonically_increasing_id(), "space": col("key.space")}
        )
    )
    num_points = points.count()
    centroids = _clique_centres(
        _sample_clique_candidates(points, num_points, forest), threshold
    )
    levels = forest.levels(num_points)
    placements = materialize_to_parquet(
        _place(points, centroids, threshold, forest, levels)
    )
    leaves = _grow_to_recall(points, placements, threshold, forest, levels)
    assignments = _assign_leaf_tiles(leaves, forest).unionByName(
        _assign_clique_tiles(placements, forest.leaf_size)
    )
    verified = _compare_tiles(
        points, _prefilter_tiles(placements, assignments, threshold), threshold
    )
    matches = materialize_to_parquet(verified.union(_count_clique_links(placements)))

    edges = matches.where("point != root").selectExpr("point AS a", "root AS b")
    match_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    components = with_component_minimum(
        points.drop("embedding"), edges, "point", "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        keyed, components.join(match_counts, "point", "left"), ["key"], "left"
    ).select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        equal_null("vec_id", component_id).alias("kept"),
    )


def quantize_int8(vectors: np.ndarray) -> pa.BinaryArray:
    """Scale each non-zero vector to a maximum absolute value of 127 and round it to int8."""
    codes = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )
    return unflatten_bytes(codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1))


def candidate_pair_mask(
    codes: pa.Array, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the ``left`` by ``right`` pairs that may match, with no false negatives.

    All codes must have the same length. Rounding changes each element by at most 0.5, which bounds
    the angular error of a quantized vector.
    """
    quantized = (
        flatten_bytes(codes)[0].view(np.int8).reshape(len(codes), -1).astype(np.float64)
    )
    norms = np.linalg.norm(quantized, axis=1, keepdims=True)
    angular_error = math.asin(min(1, math.sqrt(quantized.shape[1]) / 2 / norms.min()))
    quantized /= norms
    max_angle = min(math.pi, math.acos(threshold) + 2 * angular_error)
    return (
        quantized[left] @ quantized[right].T
        >= math.cos(max_angle) - _ROUNDING_TOLERANCE
    )


def _vector_key(within: str | None) -> Column:
    """Build a key from a vector's blocking key (``space``) and 128-bit hash; null if invalid."""
    label = col(within) if within else lit(0)
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & exists("embedding", lambda value: value != 0)
    )
    key = struct(
        xxhash64(label, F.size("embedding")).alias("space"),
        xxhash64("embedding").alias("low"),
        xxhash64(lit(1), "embedding").alias("high"),
    )
    return when(is_valid, key).alias("key")


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    # Rescale first so that squaring extreme values does not overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _map_batches_by_space(
    points: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to size-bounded batches whose points all share one ``space``."""

    def apply_by_space(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "embedding", MAX_VALUES_PER_BATCH):
            batch = batch.sort_by("space")
            for start, end in pairwise(run_offsets(batch["space"].to_numpy())):
                yield func(batch[start:end])

    return map_batches(points, apply_by_space, schema)


def _sample_clique_candidates(
    points: DataFrame, size: int, forest: ProjectionForest
) -> DataFrame:
    """Sample up to ``CLIQUE_SAMPLE`` points at random, oversampling dense cells.

    Hyperplanes split a space into more cells than there are points, so a dense cell indicates a
    cluster.
    """

    def assign_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = forest.cells(_unit_vectors(batch["embedding"]), size.bit_length())
        return pa.record_batch(
            [*batch.drop_columns("embedding").columns, cells], schema=_CELL_SCHEMA
        )

    hashed_points = points.select(
        "point", "space", uniform_hash(0, "key").alias("ticket"), "embedding"
    )
    cells = materialize_to_parquet(
        _map_batches_by_space(hashed_points, assign_cells, _CELL_SCHEMA)
    )
    dense_cells = (
        cells.groupBy("space", "cell")
        .count()
        .where(col("count") >= max(SAMPLES_PER_CLIQUE, forest.leaf_size // 8))
        .orderBy(desc("count"), "space", "cell")
        .limit(CROWDED_CELLS)
    )
    uniform_rate = lit(min(CLIQUE_SAMPLE_RATE, CLIQUE_SAMPLE / max(1, size)))
    sample_rate = greatest(uniform_rate, 3 * SAMPLES_PER_CLIQUE / col("count"))
    sampled = (
        cells.join(broadcast(dense_cells), ["space", "cell"], "left")
        .select("point", (col("ticket") / sample_rate).alias("ticket"))
        .where("ticket < 1")
        .orderBy("ticket")
        .limit(CLIQUE_SAMPLE)
    )
    return points.join(broadcast(sampled), "point").select(
        "space", "embedding", "ticket"
    )


def _clique_centres(
    sample: DataFrame, threshold: float
) -> dict[int, tuple[np.ndarray, ...]]:
    """Return the clique centroids and their ``loose`` flags for each space, tight cliques first.

    A clique requires at least ``SAMPLES_PER_CLIQUE`` sampled points.
    """

    def find_centroids(group: pa.Table) -> pa.Table:
        vectors = _unit_vectors(group.sort_by("ticket")["embedding"])
        cosines = vectors.astype(np.float32) @ vectors.T.astype(np.float32)
        centroids = []
        loose_flags = []
        unassigned = np.ones(len(vectors), bool)
        # In high dimensions, the points around a centroid are about 1.4 radii apart.
        for is_loose, angle_scale in ((False, TIGHT), (True, 1.5 * LOOSE)):
            adjacency = (
                cosines >= _scaled_angle_cosine(threshold, angle_scale)
            ) & unassigned
            neighbour_counts = adjacency.sum(axis=1)
            while neighbour_counts.max() >= SAMPLES_PER_CLIQUE:
                members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
                mean = vectors[members].mean(axis=0)
                centroids.append(mean / np.linalg.norm(mean))
                loose_flags.append(is_loose)
                neighbour_counts -= adjacency[:, members].sum(axis=1)
                adjacency[:, members] = unassigned[members] = False
        return pa.table(
            [group["space"][: len(centroids)], centroids, loose_flags],
            schema=_CENTROID_SCHEMA,
        )

    centroids_by_space = defaultdict(list)
    for space, centroid, is_loose in map_groups(
        sample, ["space"], find_centroids, _CENTROID_SCHEMA
    ).collect():
        centroids_by_space[space].append((centroid, is_loose))
    return {
        space: tuple(map(np.array, zip(*cliques)))
        for space, cliques in centroids_by_space.items()
    }


def _scaled_angle_cosine(threshold: float, scale: float) -> float:
    """Return the cosine of ``scale`` times the threshold angle, ``acos(threshold)``."""
    return math.cos(scale * math.acos(threshold))


def _place(
    points: DataFrame,
    centroids_by_space: Mapping[int, tuple[np.ndarray, ...]],
    threshold: float,
    forest: ProjectionForest,
    levels: int,
) -> DataFrame:
    """Compute each point's quantized code, bins, clique (if any) and nearby cliques it may match.

    For any two cliques, only members of the later one probe the earlier one.
    """
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids_by_space)

    def compute_placements(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _unit_vectors(batch["embedding"])
        centroids, is_loose = broadcast_centroids.value.get(
            batch["space"][0].as_py(), (vectors[:0], np.zeros(0, bool))
        )
        member_cutoff = np.where(
            is_loose,
            _scaled_angle_cosine(threshold, LOOSE),
            _scaled_angle_cosine(threshold, TIGHT),
        )
        probe_cutoff = np.where(
            is_loose,
            _scaled_angle_cosine(threshold, LOOSE + 1),
            _scaled_angle_cosine(threshold, TIGHT + 1),
        )
        cosines = vectors @ centroids.T
        assigned = np.logical_or.accumulate(
            cosines >= member_cutoff + _ROUNDING_TOLERANCE, axis=1
        )
        probe_mask = (cosines >= probe_cutoff - _ROUNDING_TOLERANCE) & ~assigned
        clique_ids = (~assigned).sum(axis=1)
        bins = forest.bins(vectors, threshold, levels)
        columns = [
            *batch.select(["point", "space", "copies"]).columns,
            pa.array(clique_ids, mask=~assigned.any(axis=1)),
            np.append(is_loose, False)[clique_ids],
            unflatten_lists(
                probe_mask.nonzero()[1], lengths_to_offsets(probe_mask.sum(axis=1))
            ),
            unflatten_lists(bins.ravel(), bins.shape[1] * np.arange(len(bins) + 1)),
            quantize_int8(vectors),
        ]
        return pa.record_batch(columns, schema=_PLACEMENT_SCHEMA)

    return _map_batches_by_space(
        points.select("point", "space", "copies", "embedding"),
        compute_placements,
        _PLACEMENT_SCHEMA,
    )


def _grow_to_recall(
    points: DataFrame,
    placements: DataFrame,
    threshold: float,
    forest: ProjectionForest,
    levels: int,
) -> DataFrame:
    """Add trees until the forest's target ``recall`` is reached, and return all their leaves.

    Additional trees contain only the points still below the target: a pair meets the target as
    soon as either of its points does.
    """
    leaf_dfs = [forest.leaves(placements.where("clique IS NULL"), levels)]
    while not (
        below_recall := materialize_to_parquet(
            forest.short_of_recall(union_all(leaf_dfs))
        )
    ).isEmpty():
        forest = replace(forest, seed=forest.seed + 1)
        remaining = points.join(below_recall, "point").select(
            "point", "space", "embedding"
        )
        binned = _map_batches_by_space(
            remaining, partial(_bin_projections, threshold, forest, levels), _BIN_SCHEMA
        )
        leaf_dfs.append(forest.leaves(materialize_to_parquet(binned), levels))
    return union_all(leaf_dfs)


def _bin_projections(
    threshold: float, forest: ProjectionForest, levels: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    bins = forest.bins(_unit_vectors(batch["embedding"]), threshold, levels)
    bin_lists = unflatten_lists(bins.ravel(), bins.shape[1] * np.arange(len(bins) + 1))
    return pa.record_batch(
        [batch["point"], batch["space"], bin_lists], schema=_BIN_SCHEMA
    )


def _assign_leaf_tiles(leaves: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Assign each point a ``tile`` per leaf, with all tiles of that leaf as its ``partners``."""
    num_tiles = ceil(col("size") / forest.leaf_size)
    return leaves.select(
        "point",
        "leaf",
        lit(True).alias("in_forest"),
        pmod(xxhash64("point"), num_tiles).alias("tile"),
        sequence(lit(0), num_tiles - 1).alias("partners"),
    )


def _assign_clique_tiles(placements: DataFrame, tile_size: int) -> DataFrame:
    """Assign clique members to even tiles and the nearby points that probe them to odd tiles.

    Even tiles are paired with odd tiles and, in a loose clique, also with each other.
    """
    members = placements.select("point", "space", "clique", lit(0), "loose").dropna(
        subset="clique"
    )
    probes = placements.select(
        "point", "space", explode("near_cliques"), lit(1), lit(False)
    )
    clique_points = members.union(probes).toDF(
        "point", "space", "clique", "side", "mingles"
    )
    tiles_per_side = [
        ceil(count_if(col("side") == side) / tile_size) for side in (0, 1)
    ]
    tile_counts = clique_points.groupBy("space", "clique").agg(
        array(*tiles_per_side).alias("tiles")
    )
    cross_side_expr = "IF(tiles[1 - side] > 0, sequence(1L - side, 2 * tiles[1 - side] - 1, 2), array())"
    same_side_expr = "IF(mingles, sequence(0L, 2 * tiles[0] - 1, 2), array())"
    assignments = lookup_join(clique_points, tile_counts, ["space", "clique"]).where(
        "mingles OR array_min(tiles) > 0"
    )
    return assignments.selectExpr(
        "point",
        "xxhash64('clique', space, clique) AS leaf",
        "false AS in_forest",
        "2 * pmod(xxhash64(point), tiles[side]) + side AS tile",
        f"concat({cross_side_expr}, {same_side_expr}) AS partners",
    )


def _count_clique_links(placements: DataFrame) -> DataFrame:
    members = placements.where("clique IS NOT NULL AND NOT loose")
    cliques = members.groupBy("space", "clique").agg(
        F.sum("copies").alias("size"), F.min("point").alias("root")
    )
    joined = lookup_join(members, cliques, ["space", "clique"])
    return joined.selectExpr("point", "size - copies AS links", "root")


def _prefilter_tiles(
    placements: DataFrame, assignments: DataFrame, threshold: float
) -> DataFrame:
    """For each ``(low, high)`` tile pair, keep only the points that may have a match in it."""
    tile_pairs = (
        assignments.join(placements.select("point", "code"), "point")
        .withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .select(*_TILE_ASSIGNMENT_SCHEMA.names, "code")
    )
    return map_groups(
        tile_pairs,
        _TILE_PAIR_KEY,
        partial(_prefilter_tile_pair, threshold),
        _TILE_ASSIGNMENT_SCHEMA,
    )


def _prefilter_tile_pair(threshold: float, meeting: pa.Table) -> pa.Table:
    left, right = _split_tile_pair(meeting)
    is_candidate = candidate_pair_mask(
        meeting["code"].combine_chunks(), left, right, threshold
    )
    is_candidate &= left[:, None] != right
    candidate_rows = np.union1d(
        left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
    )
    return (
        meeting.select(_TILE_ASSIGNMENT_SCHEMA.names)
        .take(candidate_rows)
        .cast(_TILE_ASSIGNMENT_SCHEMA)
    )


def _split_tile_pair(meeting: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the row indices of the low and high tiles, identical if a tile pairs with itself."""
    tiles = meeting["tile"].to_numpy()
    return tuple(
        np.flatnonzero(tiles == meeting[side][0].as_py()) for side in ("low", "high")
    )


def _compare_tiles(
    points: DataFrame, assignments: DataFrame, threshold: float
) -> DataFrame:
    assignments_by_point = assignments.groupBy("point").agg(
        collect_list(struct(*_TILE_PAIR_KEY, "tile")).alias("seats"),
        collect_set(when(col("in_forest"), col("leaf"))).alias("leaves"),
    )
    tile_pairs = (
        points.join(assignments_by_point, "point")
        .select("point", "copies", "embedding", "leaves", inline("seats"))
        .withColumn("earlier", expr("filter(leaves, other -> other < leaf)"))
        .drop("leaves")
    )
    return map_groups(
        tile_pairs,
        _TILE_PAIR_KEY,
        partial(_compare_tile_pair, threshold),
        _MATCH_SCHEMA,
    )


def _compare_tile_pair(threshold: float, meeting: pa.Table) -> pa.Table:
    """Verify all pairs in a tile pair and return each matched point's new match count and root."""
    low = meeting["low"][0].as_py()
    high = meeting["high"][0].as_py()
    points = meeting["point"].to_numpy()
    copies = meeting["copies"].to_numpy()
    left, right = _split_tile_pair(meeting)
    vectors = _unit_vectors(meeting["embedding"])
    is_match = vectors[left] @ vectors[right].T >= threshold
    a, b = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    a, b = left[a], right[b]

    earlier_leaves = np.empty(len(points), object)
    matched_rows = np.union1d(a, b)
    earlier_leaves[matched_rows] = [
        frozenset(leaves)
        for leaves in meeting["earlier"].take(matched_rows).to_pylist()
    ]
    is_new = _are_disjoint(earlier_leaves[a], earlier_leaves[b])
    a, b = a[is_new], b[is_new]

    match_counts = np.bincount(a, copies[b], len(points)) + np.bincount(
        b, copies[a], len(points)
    )
    roots = points[label_components(len(points), a, b)]
    return pa.table(
        [points, match_counts.astype(np.int64), roots], schema=_MATCH_SCHEMA
    ).filter(match_counts > 0)
