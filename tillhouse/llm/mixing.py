"""Mix sources to target weights, in blocks of a fixed number of tokens.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output
shard samples its per-source slot counts from a multinomial distribution. A source's n-th slot is
mapped to one of its blocks through a pseudorandom permutation, with a new permutation for each
epoch (pass over the source), and the blocks are joined to the slots by index.

Blocks are represented as lists of document spans until their text is requested, so planning a mix
shuffles no text. A token is a run of characters other than ASCII whitespace.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    equal_null,
    explode,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.llm.arrays import ranges, splitmix64
from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.documents import (
    WHITE_SPACE,
    WORD_PATTERN,
    document_key,
    uniform_hash,
    coalesce_to_empty,
    join_documents,
)
from tillhouse.operators.ordered import sum_before, with_running_aggregates
from tillhouse.runtime.scratch import materialize_to_parquet

Source = str | None

MAX_SOURCES = 100_000
"""Limit on distinct sources, because sources and their weights are held in driver memory."""

SHARDS_PER_TASK = 64
FEISTEL_ROUNDS = 4

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("shard", "slot", "source_index", "epoch", "block", "length")
)


@dataclass(frozen=True)
class Mix:
    """A planned mix of ``documents``.

    ``packed`` has one row per document, with its token offset within its source. ``spans`` maps a
    range of a document (``words`` words from ``first_word``) to an ``offset`` in a shard's slot.
    """

    documents: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per row, sampled or not."""
        sampled_counts = self.spans.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.packed.join(sampled_counts, "row", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as ``(shard, slot, source, tokens)`` training blocks."""
        span = struct("shard", "slot", "offset", "first_word", "words")
        by_document = self.spans.groupBy("row", "document", "source")
        document_spans = by_document.agg(collect_list(span).alias("of"))
        tokenized = join_documents(document_spans, self.documents, "source").select(
            "source",
            "of",
            regexp_extract_all("whole.text", lit(WORD_PATTERN), 0).alias("tokens"),
        )
        tokens = F.slice("tokens", col("first_word") + 1, col("words")).alias("tokens")
        sorted_slices = sort_array(collect_list(struct("offset", tokens)))
        return (
            tokenized.select("source", "tokens", inline("of"))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_slices["tokens"]).alias("tokens"))
        )

    def texts(self) -> DataFrame:
        """Return each row of ``documents`` once per epoch that samples any of its words.

        If an epoch samples only some of a document's blocks, its text is reduced to those words.
        """
        document_spans = self.spans.groupBy("row", "document", "size", "epoch").agg(
            (F.sum("words") < col("size")).alias("is_cut"),
            sort_array(collect_list(struct("first_word", "words"))).alias("spans"),
        )
        text = col("whole.text")
        sampled_text = when(
            col("is_cut"), _extract_spans(text, col("spans"))
        ).otherwise(text)
        joined = join_documents(document_spans, self.documents, "source")
        return joined.withColumn(
            "whole", col("whole").withField("text", sampled_text)
        ).select("whole.*")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``(doc_id, text, source)`` with ``share`` times the input's token count.

    Each source contributes its target (see ``compute_source_targets``), rounded to a whole token,
    and no token is sampled more than ``max_epochs`` times. Blocks are shorter than ``block_tokens``
    only at the end of an epoch or of a source's target. Shards hold at most about ``shard_blocks``
    blocks. The mix depends only on the rows and the seed, not on the input partitioning.

    Null is treated as a separate source, and sources without a weight contribute nothing. Null and
    blank texts have size 0; long texts span multiple blocks. Duplicate rows and rows with a null or
    duplicate id are separate documents. Other columns are ignored; empty input yields an empty mix.
    """
    if (
        min(max_epochs, block_tokens, shard_blocks) < 1
        or min(share, 0, *weights.values()) < 0
    ):
        raise ValueError(
            "sizes must be positive, and share and weights must not be negative"
        )
    spark = documents.sparkSession
    document_sizes = materialize_to_parquet(
        documents.select(
            document_key("source"),
            col("source").cast("string"),
            regexp_count(coalesce_to_empty(), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    sizes = dict(_collect_by_source(document_sizes.groupBy("source").sum("size")))
    targets = compute_source_targets(sizes, weights, share, max_epochs)
    source_plan = spark.createDataFrame(
        pa.table(
            {
                "planned": pa.array(sizes, pa.string()),
                "source_index": np.arange(len(sizes)),
                "source_size": pa.array(sizes.values(), pa.int64()),
                "target": pa.array(targets.values(), pa.float64()),
            }
        )
    )
    with_targets = document_sizes.join(
        broadcast(source_plan), equal_null("source", "planned")
    ).drop("planned")
    with_sort_key = with_targets.withColumn("ticket", uniform_hash(seed, "document"))
    order_by = ["ticket", "document", "row"]
    with_offsets = with_running_aggregates(
        with_sort_key, ["source_index"], order_by, start=sum_before("size")
    )
    packed = materialize_to_parquet(with_offsets)

    schedule = _Schedule(
        np.array(list(sizes.values()), np.int64),
        np.array([round(target) for target in targets.values()], np.int64),
        block_tokens,
        shard_blocks,
        seed,
    )
    tasks = spark.range(schedule.tasks, numPartitions=max(1, schedule.tasks))
    slots = map_batches(tasks, schedule.slots, _SLOT_SCHEMA)
    spans = (
        _explode_block_spans(packed, block_tokens)
        .join(slots, ["source_index", "block"])
        .withColumn("words", expr("int(least(words, length - offset))"))
        .where("words > 0")
    )
    return Mix(documents, packed, spans)


def list_sources(documents: DataFrame) -> list[Source]:
    """Return the distinct sources sorted by code point, with null last."""
    sources = documents.select(col("source").cast("string")).distinct()
    return [row.source for row in _collect_by_source(sources)]


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate a token budget of ``share`` times the total size across sources by weight.

    Each source is capped at ``max_epochs`` times its size; any excess is redistributed by weight.
    """
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            budget * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    A Feistel network permutes the next power of four and is reapplied to out-of-range values (cycle
    walking). Permutations are never materialized, so a source may have any number of blocks.
    """
    half_widths = (np.frexp(sizes - 1)[1].astype(np.uint64) + 1) // 2
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (np.uint64(1) << half_width) - 1
        left = values[pending] >> half_width
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << half_width) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


class _Schedule:
    """Assigns blocks to shard slots, given per-source ``sizes`` and ``targets`` in tokens.

    Each task gets an even share of every source's slots and distributes it over its own shards, so
    tasks need no coordination and the totals are still exact.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        targets: np.ndarray,
        block_tokens: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self.sizes = sizes
        self.goals = targets
        self.block_tokens = block_tokens
        self.seed = seed
        self.blocks = -(-sizes // block_tokens)
        epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        self.quotas = epochs * self.blocks - (-remainder // block_tokens)
        self.shards = math.ceil(self.quotas.sum() / shard_blocks)
        self.tasks = math.ceil(self.shards / SHARDS_PER_TASK)

    def slots(self, tasks: Batches) -> Batches:
        for batch in tasks:
            for task_id in batch["id"].to_pylist():
                first_shard = task_id * SHARDS_PER_TASK
                yield from self._deal(
                    range(first_shard, min(first_shard + SHARDS_PER_TASK, self.shards))
                )

    def _deal(self, shards: range) -> Iterator[pa.RecordBatch]:
        offsets = self.quotas * shards.start // self.shards
        end_offsets = self.quotas * shards.stop // self.shards
        for shard in shards:
            rng = np.random.default_rng([self.seed, shard])
            remaining = end_offsets - offsets
            counts = _sample_source_counts(
                rng, remaining.sum() // (shards.stop - shard), remaining
            )
            order = rng.permutation(counts.sum())
            sources = np.repeat(np.arange(len(counts)), counts)[order]
            block_columns = self._filling(sources, ranges(offsets, counts)[order])
            slot_columns = [np.full(len(order), shard), np.arange(len(order))]
            yield pa.record_batch(
                [*slot_columns, sources, *block_columns], schema=_SLOT_SCHEMA
            )
            offsets = offsets + counts

    def _filling(
        self, sources: np.ndarray, slot_indexes: np.ndarray
    ) -> list[np.ndarray]:
        """Return each slot's epoch, block and length, given its index within its source."""
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(slot_indexes, self.blocks[sources])
        full_blocks = sizes // self.block_tokens
        keys = splitmix64(
            splitmix64(sources ^ (self.seed << 20)) + epochs.astype(np.uint64)
        )
        # A source's partial block stays last in each epoch, so every slot's token offset is known.
        blocks = positions.copy()
        is_full = positions < full_blocks
        blocks[is_full] = permute(
            positions[is_full], full_blocks[is_full], keys[is_full]
        )
        epoch_tokens = np.minimum(sizes, self.goals[sources] - epochs * sizes)
        lengths = np.minimum(
            self.block_tokens, epoch_tokens - positions * self.block_tokens
        )
        return [epochs, blocks, lengths]


def _sample_source_counts(
    rng: np.random.Generator, num_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to the ``remaining`` quotas, redrawing any excess."""
    counts = np.zeros_like(remaining)
    while unfilled := num_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            capacity, rng.multinomial(unfilled, capacity / capacity.sum())
        )
    return counts


def _collect_by_source(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return sorted(rows, key=lambda row: (row.source is None, row.source))


def _explode_block_spans(packed: DataFrame, block_tokens: int) -> DataFrame:
    """Explode each document into one row per block that it overlaps."""
    blocks = (
        f"sequence(start div {block_tokens}, (start + size - 1) div {block_tokens})"
    )
    begin = f"greatest(start, block * {block_tokens})"
    end = f"least(start + size, (block + 1) * {block_tokens})"
    return (
        packed.where("size > 0")
        .withColumn("block", explode(expr(blocks)))
        .selectExpr(
            "row",
            "document",
            "size",
            "source",
            "source_index",
            "block",
            f"{begin} % {block_tokens} AS offset",
            f"int({begin} - start) AS first_word",
            f"{end} - {begin} AS words",
        )
    )


def _extract_spans(text: Column, spans: Column) -> Column:
    """Concatenate the words in ``spans``, preserving each word's trailing whitespace."""

    def concat_spans(words: Column) -> Column:
        slices = transform(
            spans, lambda span: F.slice(words, span.first_word + 1, span.words)
        )
        return array_join(flatten(slices), "")

    # Bind the words to a lambda argument so the text is split once rather than once per span.
    words = regexp_extract_all(text, lit(f"{WORD_PATTERN}[{WHITE_SPACE}]*"), 0)
    return transform(array(words), concat_spans)[0]
