"""Find exact duplicates with a tree merge of sorted digest runs.

Each partition sorts its document digests into runs, which are then shuffled in rounds between
logical partitions (the ``holder`` column). In each round, a holder splits its run by the next digit
of the digest and sends each segment to the holder whose id is its own with one digit replaced by
that digit. Each digest range is therefore merged along its own binomial tree of radix ``FAN_IN``,
and every tree has a different root. This avoids skew: no holder's share grows between rounds, and a
duplicate group of any size takes one entry per run.

Equality is verified at every level using the text length and a second, independent hash, and
finally by comparing the texts themselves.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import unflatten_bytes, flatten_bytes, run_offsets
from tillhouse.llm.batches import Batches, rebatch_by_size, map_batches, map_groups
from tillhouse.llm.documents import (
    document_key,
    filter_kept_documents,
    coalesce_to_empty,
)
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.runtime.scratch import materialize_to_parquet
from tillhouse.runtime.session import get_shuffle_partitions

RADIX_BITS = 3
FAN_IN = 1 << RADIX_BITS
ENTRIES_PER_HOLDER = 500_000
INITIAL_RUN_BYTES = 16 << 20

# Big-endian so that entries sort bytewise: by text key, then with the id to keep first.
_TEXT_KEY_DTYPE = np.dtype(
    [("digest", "u1", 32), ("length", ">i8"), ("witness", ">i8")]
)
_ENTRY_DTYPE = np.dtype(
    [
        ("text", _TEXT_KEY_DTYPE),
        ("no_id", "?"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("size", ">i8"),
    ]
)
_TEXT_KEY = list(_TEXT_KEY_DTYPE.names)

# XOR masks that convert a signed id to an unsigned rank and back. The id to keep ranks lowest.
_RANK_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}

_RUN_SCHEMA = pa.schema({"holder": pa.int64(), "run": pa.binary()})
_GROUP_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "length": pa.int64(),
        "witness": pa.int64(),
        "keep_id": pa.int64(),
        "keep_row": pa.int64(),
        "group_size": pa.int64(),
    }
)


class DigestCollision(RuntimeError):
    """Raised when two different texts have the same digest, length and secondary hash."""


def find_exact_duplicates(
    documents: DataFrame, keep: str = "smallest", compare_texts: bool = True
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``(doc_id, text)``.

    Texts of any length are duplicates if they are byte-identical; null is treated as empty.
    ``digest`` is the SHA-256 of the text. Exactly one row per group is ``kept``, even if entire rows
    repeat: one with the ``"smallest"`` or ``"largest"`` id. A null id is kept only if the group has
    no other. Other columns are ignored, and empty input returns no rows.

    ``compare_texts`` costs a second scan and a shuffle of the duplicated texts, and raises
    ``DigestCollision`` instead of dropping a text that is not a true duplicate.
    """
    decisions = _build_dedup_decisions(documents, keep, compare_texts)
    return decisions.select(
        "document.doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: str = "smallest", compare_texts: bool = True
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_kept_documents(
        _build_dedup_decisions(documents, keep, compare_texts), documents
    )


def _build_dedup_decisions(
    documents: DataFrame, keep: str, compare_texts: bool
) -> DataFrame:
    if keep not in _RANK_MASKS:
        raise ValueError(f"keep must be one of {sorted(_RANK_MASKS)}")
    digests = materialize_to_parquet(
        documents.select(
            document_key(), *_text_key(), monotonically_increasing_id().alias("row")
        )
    )
    groups = materialize_to_parquet(_find_duplicate_groups(digests, _RANK_MASKS[keep]))
    if compare_texts:
        _check_digest_collisions(documents, groups)
    is_unique = col("group_size").isNull()
    return lookup_join(digests, groups, _TEXT_KEY, "left").select(
        "document",
        when(is_unique, col("document.doc_id"))
        .otherwise(col("keep_id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        "digest",
    )


def _text_key() -> list[Column]:
    return [
        unhex(sha2(coalesce_to_empty(), 256)).alias("digest"),
        octet_length(coalesce_to_empty()).cast("long").alias("length"),
        xxhash64(coalesce_to_empty()).alias("witness"),
    ]


def _find_duplicate_groups(digests: DataFrame, rank_mask: np.uint64) -> DataFrame:
    """Return one row per text that occurs more than once."""
    min_partitions = max(
        get_shuffle_partitions(digests.sparkSession),
        digests.count() // ENTRIES_PER_HOLDER,
    )
    num_rounds = 1
    while FAN_IN**num_rounds < min_partitions:
        num_rounds += 1

    def build_initial_runs(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "digest", INITIAL_RUN_BYTES):
            run = _merge_runs(_entries(batch, rank_mask))
            yield from _partition_run(run, batch["holder"][0].as_py(), 0).to_batches()

    def merge_and_partition(level: int, runs: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(_deserialize_runs(runs)), runs["holder"][0].as_py(), level
        )

    def merge_into_groups(runs: pa.Table) -> pa.Table:
        return _groups(_merge_runs(_deserialize_runs(runs)), rank_mask)

    holder = (spark_partition_id() % FAN_IN**num_rounds).alias("holder")
    merge_input = digests.select(holder, *_TEXT_KEY, "document.doc_id", "row")
    runs = map_batches(merge_input, build_initial_runs, _RUN_SCHEMA)
    for level in range(1, num_rounds):
        runs = map_groups(
            runs, ["holder"], partial(merge_and_partition, level), _RUN_SCHEMA
        )
    return map_groups(runs, ["holder"], merge_into_groups, _GROUP_SCHEMA)


def _entries(batch: pa.RecordBatch, rank_mask: np.uint64) -> np.ndarray:
    entries = np.empty(batch.num_rows, _ENTRY_DTYPE)
    entries["text"]["digest"] = flatten_bytes(batch["digest"])[0].reshape(
        batch.num_rows, -1
    )
    entries["text"]["length"] = batch["length"]
    entries["text"]["witness"] = batch["witness"]
    entries["no_id"] = batch["doc_id"].is_null()
    entries["rank"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ rank_mask
    )
    entries["row"] = batch["row"]
    entries["size"] = 1
    return entries


def _deserialize_runs(runs: pa.Table) -> np.ndarray:
    return flatten_bytes(runs["run"].combine_chunks())[0].view(_ENTRY_DTYPE)


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Merge concatenated runs, keeping the first-ranked entry and total group size for each text.

    NumPy's stable sort on byte strings detects already sorted runs and only has to merge them.
    """
    entries = np.sort(runs.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    group_starts = run_offsets(entries["text"])[:-1]
    merged = entries[group_starts]
    merged["size"] = np.add.reduceat(entries["size"], group_starts)
    return merged


def _partition_run(run: np.ndarray, holder: int, level: int) -> pa.Table:
    """Split a run by the digest digit at ``level`` and assign each segment its next holder."""
    prefixes = run["text"]["digest"][:, :8].copy().view(">u8").ravel()
    digits = ((prefixes >> (64 - RADIX_BITS * (level + 1))) % FAN_IN).astype(np.int64)
    offsets = run_offsets(digits)
    place_value = FAN_IN**level
    destinations = (
        holder + (digits[offsets[:-1]] - holder // place_value % FAN_IN) * place_value
    )
    segments = unflatten_bytes(run.view(np.uint8), offsets * _ENTRY_DTYPE.itemsize)
    return pa.table([destinations, segments], schema=_RUN_SCHEMA)


def _groups(run: np.ndarray, rank_mask: np.uint64) -> pa.Table:
    run = run[run["size"] > 1]
    text_keys = run["text"]
    columns = [
        unflatten_bytes(text_keys["digest"].flatten(), 32 * np.arange(len(run) + 1)),
        text_keys["length"].astype(np.int64),
        text_keys["witness"].astype(np.int64),
        pa.array((run["rank"] ^ rank_mask).view(np.int64), mask=run["no_id"].copy()),
        run["row"].astype(np.int64),
        run["size"].astype(np.int64),
    ]
    return pa.table(columns, schema=_GROUP_SCHEMA)


def _check_digest_collisions(documents: DataFrame, groups: DataFrame) -> None:
    *_, secondary_hash = _text_key()
    candidates = prefilter_by_keys(
        documents.select(coalesce_to_empty(), secondary_hash), groups, ["witness"]
    )
    distinct_counts = candidates.select("text").distinct().groupBy(*_text_key()).count()
    if collision := distinct_counts.where("count > 1").first():
        raise DigestCollision(
            f"different texts have the digest {collision.digest.hex()}"
        )
