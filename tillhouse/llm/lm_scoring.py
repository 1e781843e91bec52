"""Score texts with an unpruned n-gram model trained on the corpus itself, at any corpus size.

The full model is never materialized. Each block of texts requests the training-set counts of its
own n-grams (see ``gram_counts``), builds the automaton states and arcs reachable from its texts
(see ``backoff``) and traverses them. The texts are re-read for that last step, so they are
shuffled only once, as compressed token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import (
    flatten_lists,
    split_lowercase_words,
    to_python_bytes,
    splitmix64,
)
from tillhouse.llm.backoff import END_TOKEN, BackoffAutomaton, NGrams, iter_ngrams
from tillhouse.llm.batches import Batches, rebatch_by_size, map_batches, map_cogroups
from tillhouse.llm.documents import cast_long_id, coalesce_to_empty
from tillhouse.llm.gram_counts import (
    REQUEST_SCHEMA,
    CountExchange,
    pack,
    pack_deltas,
    unpack,
    unpack_deltas,
    unpack_values,
)
from tillhouse.runtime.session import get_shuffle_partitions

_CORPUS_STATS_SCHEMA = pa.schema(
    {"words": pa.list_(pa.int64()), "tokens": pa.int64(), "trained": pa.int64()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "word_hashes": pa.binary(),
        "frequencies": pa.binary(),
        "tokens": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "learned": pa.list_(pa.bool_()),
    }
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    order: int = 3,
    smoothing: float = 20.0,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train on the rows of ``(doc_id, text)`` where ``learn_from`` is true, and score every row.

    Each text is tokenized into words, with ASCII lowercasing, plus one end token. The output has:

    - ``doc_id``, and ``held_out``, which is true for rows excluded from training;
    - ``n_tokens``, and ``n_known``, the number of those tokens seen in training;
    - ``train_tokens``, the total number of training tokens;
    - ``base_score`` and ``score``, the text's log10 probability under the unigram model and the
      full model respectively.

    A null or empty text consists of just the end token, and long texts are not truncated. Duplicate
    rows are each counted, and ids may be null. With no training texts, all scores are 0.
    Other columns are ignored, and empty input returns no rows.

    Words are identified by 64-bit hashes. Higher-order n-grams use hashes just wide enough to keep
    the collision rate below one in a million. ``documents`` is scanned more than once, so
    materialize it first if its rows or partitioning are nondeterministic.
    """
    if order < 2 or smoothing <= 0:
        raise ValueError("order must be at least 2 and smoothing positive")
    texts = documents.select(
        cast_long_id(),
        coalesce_to_empty(),
        coalesce(learn_from, lit(False)).alias("learned"),
    )
    total_tokens, train_tokens, vocab_size = _compute_corpus_stats(texts, block_bytes)
    exchange = CountExchange.sized_for(
        total_tokens, get_shuffle_partitions(texts.sparkSession)
    )
    model = _ModelParams(
        order, smoothing, block_bytes, train_tokens, vocab_size, exchange
    )
    # Sort so that both scans, and any task retries, produce the same block boundaries.
    sorted_texts = texts.sortWithinPartitions(*texts.columns).withColumn(
        "task", spark_partition_id()
    )
    responses = exchange.answers(map_batches(sorted_texts, model.ask, REQUEST_SCHEMA))
    blocks = map_batches(sorted_texts, model.pack_blocks, _BLOCK_SCHEMA)
    return map_cogroups(blocks, responses, "block", model.score, _SCORE_SCHEMA)


@dataclass(frozen=True)
class _ModelParams:
    """Model parameters and corpus statistics available to every task up front."""

    order: int
    smoothing: float
    block_bytes: int
    train_tokens: int
    vocabulary: int
    exchange: CountExchange

    def ask(self, batches: Batches) -> Batches:
        for block_id, batch in self._blocks(batches):
            requests = [
                {"block": block_id, **request} for request in self._questions(batch)
            ]
            yield pa.RecordBatch.from_pylist(requests, REQUEST_SCHEMA)

    def pack_blocks(self, batches: Batches) -> Batches:
        for block_id, batch in self._blocks(batches):
            tokens, word_hashes, _ = _tokenize(batch)
            frequencies = np.bincount(tokens)
            packed = {
                "block": block_id,
                "word_hashes": pack_deltas(word_hashes),
                "frequencies": pack(frequencies),
                "tokens": pack(np.argsort(_order_by_frequency(frequencies))[tokens]),
                "doc_ids": batch["doc_id"].to_pylist(),
                "learned": batch["learned"].to_pylist(),
            }
            yield pa.RecordBatch.from_pylist([packed], _BLOCK_SCHEMA)

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        responses_by_length = (
            responses.filter(pc.field("length") == n + 1) for n in range(self.order)
        )
        tokens = _order_by_frequency(unpack(block["frequencies"][0]))[
            unpack(block["tokens"][0])
        ]
        word_hashes = unpack_deltas(block["word_hashes"][0])

        levels, counts = [], []
        for (ngrams, hashes), response in zip(
            self._hashed_grams(tokens, word_hashes), responses_by_length
        ):
            ngram_counts = np.empty(len(hashes))
            ngram_counts[np.argsort(hashes)] = unpack_values(response)
            levels.append(ngrams)
            counts.append(ngram_counts)

        root_total = self.train_tokens + self.vocabulary + 1
        log_probs = BackoffAutomaton(levels, counts, root_total, self.smoothing).walk(
            tokens
        )
        doc_starts = np.flatnonzero(np.roll(tokens, 1) == END_TOKEN)
        columns = [
            block["doc_ids"][0].values,
            ~flatten_lists(block["learned"])[0],
            np.diff(doc_starts, append=len(tokens)),
            np.add.reduceat((counts[0] > 0)[tokens], doc_starts, dtype=np.int64),
            np.full(len(doc_starts), self.train_tokens),
            np.add.reduceat(np.log10((counts[0] + 1) / root_total)[tokens], doc_starts),
            np.add.reduceat(log_probs, doc_starts),
        ]
        return pa.table(columns, schema=_SCORE_SCHEMA)

    def _blocks(self, batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch_index, batch in enumerate(
            rebatch_by_size(batches, "text", self.block_bytes)
        ):
            yield batch["task"][0].as_py() << 32 | batch_index, batch

    def _questions(self, batch: pa.RecordBatch) -> Iterator[dict]:
        tokens, word_hashes, train_mask = _tokenize(batch)
        for length, (ngrams, hashes) in enumerate(
            self._hashed_grams(tokens, word_hashes), 1
        ):
            counts = np.bincount(
                ngrams.at[train_mask & (ngrams.at >= 0)], minlength=len(hashes)
            )
            yield from self.exchange.questions(length, hashes, counts)

    def _hashed_grams(
        self, tokens: np.ndarray, word_hashes: np.ndarray
    ) -> Iterator[tuple[NGrams, np.ndarray]]:
        hashes = word_hashes
        for length, ngrams in enumerate(iter_ngrams(tokens, self.order), 1):
            if length > 1:
                hashes = splitmix64(
                    splitmix64(hashes)[ngrams.history] + word_hashes[ngrams.token]
                )
            yield ngrams, hashes


def _compute_corpus_stats(texts: DataFrame, block_bytes: int) -> tuple[int, int, int]:
    """Return the total token count, training token count and training vocabulary size."""

    def compute_block_stats(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", block_bytes):
            tokens, word_hashes, train_mask = _tokenize(batch)
            words = word_hashes[np.flatnonzero(np.bincount(tokens[train_mask]))].view(
                np.int64
            )
            yield pa.record_batch(
                [[words], [len(tokens)], [train_mask.sum()]],
                schema=_CORPUS_STATS_SCHEMA,
            )

    words = map_batches(texts, compute_block_stats, _CORPUS_STATS_SCHEMA).select(
        posexplode_outer("words").alias("place", "word"), "tokens", "trained"
    )
    is_first_in_block = zeroifnull("place") == 0
    count_columns = ("tokens", "trained")
    sums = [
        F.sum(when(is_first_in_block, col(name))).alias(name) for name in count_columns
    ]
    totals = (
        words.groupBy("word").agg(*sums).agg(*map(F.sum, count_columns), count("word"))
    )
    return tuple(total or 0 for total in totals.first())


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's token ids, the sorted word hashes they index, and a training-token mask."""
    words, offsets = split_lowercase_words(batch["text"])
    encoded = words.dictionary_encode()
    # The end token uses hash 0, so it sorts first and gets token id 0.
    hashes = np.array(
        [END_TOKEN, *map(xxh64_intdigest, to_python_bytes(encoded.dictionary))],
        np.uint64,
    )
    word_hashes, token_ids = np.unique(hashes, return_inverse=True)
    tokens = np.insert(
        token_ids[1:].astype(np.int32)[encoded.indices], offsets[1:], END_TOKEN
    )
    is_train = batch["learned"].to_numpy(zero_copy_only=False)
    return tokens, word_hashes, np.repeat(is_train, np.diff(offsets) + 1)


def _order_by_frequency(frequencies: np.ndarray) -> np.ndarray:
    """Sort token ids by descending frequency. Tokens are sent as ranks, which compress better."""
    return np.argsort(frequencies, kind="stable")[::-1].astype(np.int32)
