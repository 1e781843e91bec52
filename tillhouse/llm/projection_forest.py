"""A forest of random-projection trees with spill (Dasgupta and Sinha, 2013), built with Spark.

Each tree level has one random direction. A node splits its vectors by their projections onto it,
and vectors within a spill band around the split go to both children. Projections are quantized
into bins as wide as the band, so each split is computed from a small histogram and the vectors are
never shuffled while the trees are built. All nodes of all trees are split at once, level by level.

The histogram also estimates the probability that a split separates a similar pair, which increases
with the density in the band. Each leaf tracks that risk, so trees can be added where needed.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    inline,
    lead,
    least,
    lit,
    product,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import union_all
from tillhouse.runtime.scratch import materialize_to_parquet

MAX_REMAINING_WORK_RATIO = 0.9
"""A split must reduce the work per retained pair to this ratio, or the node retries next level."""

MAX_STALLED_LEVELS = 3
"""A node unsplit for this many consecutive levels is a tight cluster and becomes a large leaf."""


@dataclass(frozen=True)
class ProjectionForest:
    """Random-projection forest; ``spill`` is the band width relative to the distance threshold.

    With the default, splitting vectors spread over the whole sphere separates a pair with cosine
    similarity 0.93 about 5% of the time. The probability is higher in dense nodes and accumulates
    across levels. Trees are therefore built ``trees`` at a time, until the estimated probability of
    finding a pair at the threshold reaches ``recall`` for every vector; closer pairs exceed that.
    """

    trees: int = 8
    leaf_size: int = 1024
    spill: float = 2 / 3
    seed: int = 0
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not 0 < self.recall < 1:
            raise ValueError("recall must lie between 0 and 1")

    def levels(self, num_points: int) -> int:
        """Return a tree depth sufficient for splits that send 70% of the points to each child.

        A node that is still too large at the last level becomes a large leaf, so no pairs are lost.
        """
        return 2 * (num_points // self.leaf_size).bit_length() + MAX_STALLED_LEVELS

    def bins(
        self, vectors: np.ndarray, threshold: float, num_levels: int
    ) -> np.ndarray:
        """Return each unit vector's bin at every level of every tree, in tree-major order."""
        bin_width = self.spill * math.sqrt(2 - 2 * threshold)
        projections = vectors @ _random_directions(
            self.seed, vectors.shape[1], self.trees * num_levels
        )
        return np.floor(projections / bin_width).clip(-30_000, 30_000).astype(np.int16)

    def cells(self, vectors: np.ndarray, num_planes: int) -> np.ndarray:
        """Return each vector's LSH bucket, with one sign bit per random hyperplane."""
        sign_bits = (
            vectors @ _random_directions(self.seed, vectors.shape[1], num_planes) > 0
        )
        return sign_bits @ (1 << np.arange(num_planes))

    def leaves(self, points: DataFrame, num_levels: int) -> DataFrame:
        """Assign ``(point, space, bins)`` to leaves as ``(point, tree, leaf, size, intact)``.

        Each space has its own trees. ``intact`` is the estimated probability that a pair at the
        threshold is not separated by splits like those on the path to the leaf.
        """
        root = xxhash64("space", "tree", lit(self.seed))
        frontier = points.withColumn(
            "tree", explode(lit(list(range(self.trees))))
        ).select(
            "point",
            F.slice("bins", col("tree") * num_levels + 1, num_levels).alias("bins"),
            root.alias("root"),
            root.alias("node"),
            lit(0).alias("waited"),
            lit(1.0).alias("intact"),
        )
        leaves = []
        for remaining in reversed(range(num_levels)):
            is_leaf = (col("size") <= self.leaf_size) | (
                col("waited") == MAX_STALLED_LEVELS
            )
            is_leaf |= lit(remaining == 0)
            next_level = self._descend(frontier.withColumn("bin", get("bins", 0)))
            remaining_bins = when(~is_leaf, F.slice("bins", 2, remaining))
            next_level = materialize_to_parquet(
                next_level.withColumn("bins", remaining_bins)
            )
            leaves.append(
                next_level.where(is_leaf).select(
                    "point", "root", "node", "size", "intact"
                )
            )
            frontier = next_level.where(~is_leaf).drop("size")
            if frontier.isEmpty():
                break
        return union_all(leaves).withColumnsRenamed({"root": "tree", "node": "leaf"})

    def short_of_recall(self, leaves: DataFrame) -> DataFrame:
        """Return each ``point`` below the target recall, using its worst-case leaf in each tree."""
        per_tree = leaves.groupBy("point", "tree").agg(
            (1 - F.min("intact")).alias("missed")
        )
        per_point = per_tree.groupBy("point").agg(product("missed").alias("missed"))
        return per_point.where(col("missed") > 1 - self.recall).select("point")

    def _parting_chance(self) -> Column:
        """Estimate the probability that a pair at the threshold lands on opposite sides of the band.

        The difference between their projections is normally distributed. The probability is the
        point density around the band times the expected excess of that difference over the band
        width. It is capped at 0.5, the most that a split separates among randomly drawn pairs.
        """
        tail_prob = math.erfc(self.spill / math.sqrt(2))
        excess = (
            math.sqrt(2 / math.pi) * math.exp(-(self.spill**2) / 2)
            - self.spill * tail_prob
        )
        return least(
            excess * try_divide("crowding", col("size") * self.spill), lit(0.5)
        )

    def _descend(self, df: DataFrame) -> DataFrame:
        retention_prob = 1 - self._parting_chance()

        def build_child(side: str, condition: Column) -> Column:
            node = xxhash64("node", lit(side)).alias("node")
            size = col(side).alias("size")
            intact = (col("intact") * retention_prob).alias("intact")
            return when(condition, struct(node, size, lit(0).alias("waited"), intact))

        reduces_work = col("work") <= MAX_REMAINING_WORK_RATIO * retention_prob * F.pow(
            "size", 2
        )
        in_lower = col("bin") <= col("band")
        in_upper = col("bin") >= col("band")
        children = array_compact(
            array(build_child("lower", in_lower), build_child("upper", in_upper))
        )
        unsplit = array(
            struct("node", "size", (col("waited") + 1).alias("waited"), "intact")
        )
        next_nodes = when(
            (col("size") > self.leaf_size) & reduces_work, children
        ).otherwise(unsplit)
        with_splits = lookup_join(df, _find_best_splits(df), ["node"])
        return with_splits.select("point", "root", "bins", inline(next_nodes))


def _find_best_splits(df: DataFrame) -> DataFrame:
    """Return each node's ``size`` and the ``band`` that minimizes ``work`` in its two children.

    ``crowding`` is the maximum point count across the band and its two adjacent bins.
    """
    node_window = Window.partitionBy("node")
    bin_window = node_window.orderBy("bin")
    band = col("bin") + 1
    band_count = when(
        lead("bin").over(bin_window) == band, lead("count").over(bin_window)
    ).otherwise(0)
    peak_count = F.max("count").over(node_window.orderBy(band).rangeBetween(0, 2))
    size = F.sum("count").over(node_window)
    running_count = F.sum("count").over(bin_window)
    splits = (
        df.groupBy("node", "bin")
        .count()
        .withColumns(
            {
                "size": size,
                "band": band,
                "lower": running_count + band_count,
                "upper": size - running_count,
            }
        )
        .withColumns(
            {"work": F.pow("lower", 2) + F.pow("upper", 2), "crowding": peak_count}
        )
        .withColumn("place", row_number().over(node_window.orderBy("work", "band")))
    )
    return splits.where("place = 1").drop("bin", "count", "place")


@lru_cache(maxsize=4)
def _random_directions(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (dimensions, count)
    )
