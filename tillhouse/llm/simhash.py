"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import split_lowercase_words, to_python_bytes, ranges
from tillhouse.llm.batches import Batches, rebatch_by_size, map_batches
from tillhouse.llm.bk_trees import find_hamming_edges
from tillhouse.llm.components import with_component_minimum
from tillhouse.llm.documents import (
    document_key,
    filter_kept_documents,
    coalesce_to_empty,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize_to_parquet

HASH_SEED = 42
BATCH_BYTES = 1 << 19

_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
_FINGERPRINT_SCHEMA = pa.schema(
    {
        "document": pa.struct({"doc_id": pa.int64(), "content": pa.int64()}),
        "fingerprint": pa.int64(),
    }
)


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept)`` for every row of ``(doc_id, text)``.

    Fingerprints within Hamming distance ``radius`` are matched, with no false negatives.
    ``component_id`` is the smallest id in the connected component; null only if all ids are null.
    Exactly one row per component, one with that id, is marked ``kept``, even with duplicate rows.

    Texts are never truncated. Null and blank texts have fingerprint zero and are matched like any
    other. Other columns are ignored, and empty input returns no rows.
    """
    decisions = _compute_dedup_decisions(documents, shingle_words, radius)
    return decisions.select("document.doc_id", "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    return filter_kept_documents(
        _compute_dedup_decisions(documents, shingle_words, radius), documents
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words joined by spaces, or all words if fewer.
    """
    words, offsets = split_lowercase_words(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = ranges(offsets[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    parts = [
        words.take(pa.array(starts + n, mask=n >= text_lengths))
        for n in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *parts, pa.scalar(" ", words.type), null_handling="skip"
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, to_python_bytes(shingles), repeat(HASH_SEED)), "<u8"
    )

    # Building a histogram of byte values first takes 8 passes over the hashes instead of 64.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _compute_dedup_decisions(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
            columns = [
                batch["document"],
                compute_fingerprints(batch["text"], shingle_words),
            ]
            yield pa.record_batch(columns, schema=_FINGERPRINT_SCHEMA)

    fingerprints = map_batches(
        documents.select(document_key(), coalesce_to_empty()),
        fingerprint_batches,
        _FINGERPRINT_SCHEMA,
    )
    fingerprints = materialize_to_parquet(
        fingerprints.withColumn("row", monotonically_increasing_id())
    )
    doc_id = col("document.doc_id")
    sort_key = struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "row")
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_hamming_edges(distinct.select("fingerprint"), radius)
    representatives = with_component_minimum(distinct, edges, "fingerprint", "first")
    return lookup_join(fingerprints, representatives, ["fingerprint"]).select(
        "document",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
    )
