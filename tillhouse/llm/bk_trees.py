"""Find all pairs of 64-bit fingerprints within a Hamming radius, using sharded BK-trees.

If the bits are split into ``radius + 1`` bands, any two fingerprints within the radius match on at
least one whole band. A shard holds the fingerprints that match on one band, so each fingerprint
only searches the few shards it belongs to. Oversized shards are split recursively on their
remaining bits. This always terminates, because few free bits allow only few distinct fingerprints,
so no shard is ever truncated.
"""

from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    xxhash64,
)

from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.components import EDGE_SCHEMA, LINKS_AT_ONCE, to_star_edges
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import union_all
from tillhouse.runtime.scratch import materialize_to_parquet

FINGERPRINT_BITS = 64
PROBES_PER_ROW = 256

_FINGERPRINT_MASK = (1 << FINGERPRINT_BITS) - 1
_SHARD_KEY = ["mask", "shared"]
_TREE_SCHEMA = pa.schema(
    {
        "mask": pa.int64(),
        "shared": pa.int64(),
        "nodes": pa.list_(pa.int64()),
        "parents": pa.list_(pa.int32()),
    }
)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & _FINGERPRINT_MASK).bit_count()


class BKTree:
    """A tree (Burkhard and Keller, 1973) whose children are keyed by their distance to the parent.

    The first node is the root; ``parents`` holds the parent index of each remaining node.
    """

    def __init__(self, nodes: Sequence[int], parents: Sequence[int]) -> None:
        self.nodes, self.parents = nodes, []
        self.children: list[dict[int, int]] = [{} for _ in nodes]
        for parent in parents:
            self._attach_next(parent)

    @classmethod
    def grow(cls, nodes: Sequence[int]) -> Self:
        """Build a tree by inserting distinct fingerprints in the given order."""
        tree = cls(nodes, [])
        for fingerprint in nodes[1:]:
            parent = 0
            while child := tree.children[parent].get(
                hamming_distance(nodes[parent], fingerprint)
            ):
                parent = child
            tree._attach_next(parent)
        return tree

    def within(self, probe: int, radius: int) -> Iterator[int]:
        """Yield fingerprints within ``radius`` of ``probe``, pruning by the triangle inequality."""
        stack = [0]
        while stack:
            node = stack.pop()
            distance = hamming_distance(self.nodes[node], probe)
            if distance <= radius:
                yield self.nodes[node]
            if children := self.children[node]:
                edges = range(distance - radius, distance + radius + 1)
                stack += [children[edge] for edge in edges if edge in children]

    def _attach_next(self, parent: int) -> None:
        self.parents.append(parent)
        child = len(self.parents)
        self.children[parent][
            hamming_distance(self.nodes[parent], self.nodes[child])
        ] = child


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = 1024,
    max_broadcast_nodes: int = 250_000,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``radius``.

    The edges have the same connected components as the full set of matching pairs. Each task
    reduces its pairs to star edges, so a dense cluster produces few edges. A tree has at most
    ``shard_size`` nodes. The trees are broadcast to the probes if their total node count is at most
    ``max_broadcast_nodes``; otherwise a shuffle join is used.
    """
    if not 0 <= radius < shard_size.bit_length():
        raise ValueError(
            "radius must be between 0 and the binary logarithm of shard_size"
        )
    members = _assign_shards(fingerprints, radius, shard_size)
    nodes = sort_array(collect_list("fingerprint")).alias("nodes")
    shards = members.groupBy(*_SHARD_KEY).agg(nodes)
    trees = materialize_to_parquet(map_batches(shards, _build_trees, _TREE_SCHEMA))
    if members.count() <= max_broadcast_nodes:
        trees = broadcast(trees)

    bucket = pmod(xxhash64("fingerprint"), ceil(col("size") / PROBES_PER_ROW)).alias(
        "part"
    )
    probes = members.groupBy(*_SHARD_KEY, bucket).agg(
        collect_list("fingerprint").alias("probes")
    )
    searches = probes.join(trees, _SHARD_KEY).select("nodes", "parents", "probes")
    return map_batches(
        searches, lambda batches: _search_trees(batches, radius), EDGE_SCHEMA
    )


def _assign_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return ``(mask, shared, fingerprint, size)`` for all shards with two or more fingerprints."""
    pending = fingerprints.select(lit(0).cast("long").alias("mask"), "fingerprint")
    masks, finished = [0], []
    while masks:
        extended_masks = map_from_arrays(
            lit(masks).cast("array<long>"),
            lit([_extend_mask(mask, radius + 1) for mask in masks]).cast(
                "array<array<long>>"
            ),
        )
        banded = pending.select(
            explode(extended_masks[col("mask")]).alias("mask"), "fingerprint"
        )
        banded = banded.withColumn("shared", expr("fingerprint & mask"))
        sizes = (
            banded.groupBy(*_SHARD_KEY).agg(count("*").alias("size")).where("size > 1")
        )
        members = materialize_to_parquet(lookup_join(banded, sizes, _SHARD_KEY))
        finished.append(members.where(col("size") <= shard_size))
        pending = members.where(col("size") > shard_size)
        # Safe to collect: each mask yields at most radius + 1 new masks, regardless of the data.
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return union_all(finished)


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Split the bits outside ``mask`` into bands and return each ``mask | band`` as a signed int."""
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    band_masks = [
        sum(1 << bit for bit in free_bits[band::num_bands]) for band in range(num_bands)
    ]
    return (np.array(band_masks, np.uint64).view(np.int64) | mask).tolist()


def _build_trees(batches: Batches) -> Batches:
    for batch in batches:
        parents = (BKTree.grow(nodes.as_py()).parents for nodes in batch["nodes"])
        parents_array = pa.array(
            parents, _TREE_SCHEMA.field("parents").type, size=batch.num_rows
        )
        yield pa.record_batch([*batch.columns, parents_array], schema=_TREE_SCHEMA)


def _search_trees(batches: Batches, radius: int) -> Batches:
    def to_edge_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return to_star_edges(*np.array(pairs, np.int64).reshape(-1, 2).T)

    pairs = []
    for batch in batches:
        for nodes, parents, probes in zip(*batch.columns):
            tree = BKTree(nodes.as_py(), parents.as_py())
            for probe in probes.as_py():
                pairs += [
                    (probe, neighbor)
                    for neighbor in tree.within(probe, radius)
                    if neighbor < probe
                ]
            if len(pairs) >= LINKS_AT_ONCE:
                yield to_edge_batch(pairs)
                pairs = []
    yield to_edge_batch(pairs)
