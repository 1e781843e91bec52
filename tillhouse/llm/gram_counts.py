"""Compute corpus-wide counts for the n-grams in each block of a corpus.

Each block sends its distinct n-gram hashes and local counts as requests to the shards that own
them, and receives the global counts in the same order. Shards are range-partitioned by hash and a
block sends each n-gram only once, so frequent words do not cause skew. Hashes are sorted and
delta-encoded for the shuffle.

If every block wrote to every shard, a growing corpus would produce more and more small messages.
Each sender therefore writes to at most ``FAN_OUT`` receivers. Larger corpora use intermediate
relays: each one merges the requests from a subset of senders for one hash range, forwards them to
narrower ranges as if it were a block itself, and returns the global counts to those senders.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets
from tillhouse.llm.batches import map_cogroups, map_groups

KEYS_PER_SHARD = 2_000_000
FAN_OUT = 1024

SPARE_HASH_BITS = 20
"""Extra hash bits for n-grams with n > 1, beyond those needed to index every corpus token."""

MIN_HASH_BITS = 48

_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "length": pa.int32(),
        "shard": pa.int64(),
        "values": pa.binary(),
    }
)
REQUEST_SCHEMA = _RESPONSE_SCHEMA.append(pa.field("keys", pa.binary()))


@dataclass(frozen=True)
class CountExchange:
    """Routes count requests in ``hops`` stages, each splitting a hash range ``fan_out`` ways."""

    hops: int
    fan_out: int
    hash_bits: int

    @classmethod
    def sized_for(cls, tokens: int, min_shards: int) -> Self:
        num_shards = max(min_shards, math.ceil(tokens / KEYS_PER_SHARD))
        hops = 1
        while FAN_OUT**hops < num_shards:
            hops += 1
        hash_bits = min(64, max(MIN_HASH_BITS, tokens.bit_length() + SPARE_HASH_BITS))
        return cls(hops, math.ceil(num_shards ** (1 / hops)), hash_bits)

    def questions(
        self, length: int, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[dict]:
        """Build a block's requests for its n-grams of one length, without the ``block`` field."""
        sort_order = np.argsort(hashes)
        return self._split(
            length,
            hashes[sort_order] >> (64 - self._bits(length)),
            counts[sort_order],
            1,
        )

    def answers(self, questions: DataFrame, hop: int = 1) -> DataFrame:
        """Return one response per request, with global counts in ``values`` and no ``keys``."""
        if hop == self.hops:
            return map_groups(
                questions, ["length", "shard"], _build_responses, _RESPONSE_SCHEMA
            )
        sender_bucket = pmod(xxhash64("block"), lit(self.fan_out ** (self.hops - hop)))
        relayed = questions.withColumn(
            "relay", xxhash64("length", "shard", sender_bucket)
        )
        forwarded = map_groups(
            relayed, ["relay"], partial(self._ask_onward, hop + 1), REQUEST_SCHEMA
        )
        responses = self.answers(forwarded, hop + 1).withColumnRenamed("block", "relay")
        return map_cogroups(
            relayed, responses, "relay", _build_responses, _RESPONSE_SCHEMA
        )

    def _ask_onward(self, hop: int, questions: pa.Table) -> pa.Table:
        length = questions["length"][0].as_py()
        relay = questions["relay"][0].as_py()
        keys, key_indices = np.unique(
            np.concatenate(_unpack_keys(questions)), return_inverse=True
        )
        requests = self._split(
            length, keys, np.bincount(key_indices, unpack_values(questions)), hop
        )
        return pa.Table.from_pylist(
            [{"block": relay, **request} for request in requests], REQUEST_SCHEMA
        )

    def _split(
        self, length: int, keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> Iterator[dict]:
        shards = (keys >> (self._bits(length) - 32)) * self.fan_out**hop >> 32
        for start, end in pairwise(run_offsets(shards)):
            yield {
                "length": length,
                "shard": int(shards[start]),
                "keys": pack_deltas(keys[start:end]),
                "values": pack(counts[start:end]),
            }

    def _bits(self, length: int) -> int:
        return 64 if length == 1 else self.hash_bits


def unpack_values(messages: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0), *map(unpack, messages["values"])])


def pack(numbers: np.ndarray) -> bytes:
    """Compress mostly small integers with zstd, entropy-coding each byte plane separately."""
    byte_width = max(1, math.ceil(int(numbers.max()).bit_length() / 8))
    stream = zstandard.ZstdCompressor(level=1).compressobj(byte_width * len(numbers))
    parts = [bytes([byte_width])]
    for plane in numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]:
        parts += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : len(planes)] = planes.T
    return numbers.view("<u8").ravel()


def pack_deltas(numbers: np.ndarray) -> bytes:
    """Delta-encode and compress sorted integers."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_deltas(packed: pa.BinaryScalar) -> np.ndarray:
    return unpack(packed).cumsum()


def _unpack_keys(questions: pa.Table) -> list[np.ndarray]:
    return [unpack_deltas(keys) for keys in questions["keys"]]


def _build_responses(questions: pa.Table, replies: pa.Table | None = None) -> pa.Table:
    """Build responses from a relay's downstream ``replies`` or, in a shard, by summing counts."""
    keys = _unpack_keys(questions)
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    if replies is None:
        totals = np.bincount(key_indices, unpack_values(questions))
    else:
        totals = unpack_values(replies.sort_by("shard"))
    bounds = pairwise(lengths_to_offsets([len(request_keys) for request_keys in keys]))
    values = [pack(totals[key_indices[start:end]]) for start, end in bounds]
    routing_columns = questions.select(["block", "length", "shard"]).columns
    return pa.table([*routing_columns, values], schema=_RESPONSE_SCHEMA)
