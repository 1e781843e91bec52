"""Cluster near duplicates by finding the connected components of the similarity graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillhouse.llm.batches import Batches, map_batches
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize_to_parquet

EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})

LINKS_AT_ONCE = 1_000_000
"""Approximate maximum number of edges that a task contracts in memory at once."""


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node reachable via the edges ``(a, b)``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def to_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate((a, b)), return_inverse=True)
    roots = nodes[
        label_components(len(nodes), endpoints[: len(a)], endpoints[len(a) :])
    ]
    return pa.record_batch(
        [nodes[nodes != roots], roots[nodes != roots]], schema=EDGE_SCHEMA
    )


def with_component_minimum(
    nodes: DataFrame, links: DataFrame, node: str, value: str
) -> DataFrame:
    """Replace ``value`` with its minimum over each connected component of the edges ``(a, b)``.

    ``nodes`` must have one row per ``node``. Each task first contracts its edges locally, so the
    distributed algorithm needs few iterations.
    """
    links = materialize_to_parquet(links)
    num_partitions = max(1, math.ceil(links.count() / LINKS_AT_ONCE))
    roots = connected_components(
        map_batches(links.coalesce(num_partitions), _contract_edges, EDGE_SCHEMA)
    )
    members = roots.union(roots.select("root", "root").distinct()).toDF(node, "root")
    component_minimums = (
        members.join(nodes.select(node, value), node)
        .groupBy("root")
        .agg(F.min(value).alias("minimum"))
    )
    node_minimums = lookup_join(members, component_minimums, ["root"]).select(
        node, "minimum"
    )
    joined = nodes.join(node_minimums, node, "left")
    return joined.withColumn(value, coalesce("minimum", value)).drop("minimum")


def _contract_edges(batches: Batches) -> Batches:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        return to_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= LINKS_AT_ONCE:
            yield contract(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield contract(buffer)
