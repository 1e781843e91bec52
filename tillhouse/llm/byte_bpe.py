"""Byte-level byte-pair encoding (BPE) of texts, and decoding of token ids.

Both run per partition, without a shuffle. Within a batch, each distinct word is pretokenized and
merged once (see ``merge_trees``), and its token ids are reused for every occurrence.
"""

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    unflatten_lists,
    lengths_to_offsets,
    to_python_bytes,
)
from tillhouse.llm.batches import Batches, rebatch_by_size, map_batches
from tillhouse.llm.documents import cast_long_id, coalesce_to_empty
from tillhouse.llm.merge_trees import NO_TOKEN, PairRanks, merge_pieces

# Pretokenization pattern that splits text into pieces, for vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken does not classify them as letters or digits,
# so they must be excluded from the pattern's character classes to produce the same token ids.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

MAX_RANKS = 1 << 20
"""Maximum vocabulary size, which also bounds the size of the broadcast."""

BATCH_BYTES = 2 << 20
MAX_IDS_PER_BATCH = 1 << 19

_NEW_UNICODE_RANGES = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
)
# Check one enclosing range first so that common characters skip the individual range checks.
_NEW_UNICODE_CLASS = (
    f"[{_NEW_UNICODE_RANGES[0]}-{_NEW_UNICODE_RANGES[-1]}&&[{_NEW_UNICODE_RANGES}]]"
)
_SPLIT_REGEX = regex.compile(
    regex.sub(r"\\p\{.\}", rf"[\g<0>--{_NEW_UNICODE_CLASS}]", SPLIT_PATTERN), regex.V1
)

# A space before a visible character always starts a piece, so texts can be split into words there
# without the regex. Non-ASCII whitespace starts with one of the four lead bytes excluded here.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)

# Latin and Cyrillic letters with an optional leading space form one piece in any Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

_DECODED_FIELD = pa.field("decoded", pa.binary())


class Vocabulary:
    """BPE tokens ordered by rank. Each match of ``SPLIT_PATTERN`` is encoded separately."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        byte_ranks = {
            token[0]: rank for rank, token in enumerate(tokens) if len(token) == 1
        }
        if len(byte_ranks) < 256 or len(tokens) > MAX_RANKS:
            raise ValueError(
                f"a vocabulary needs every single byte and at most {MAX_RANKS} ranks"
            )
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ranks = np.array([byte_ranks[byte] for byte in range(256)], np.int32)
        self._pair_ranks = PairRanks(tokens)

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Load a vocabulary file with a base64-encoded token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[offsets] = is_boundary[
            spaces[_IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode token ids into each text's bytes. An out-of-range id raises ``IndexError``."""
        data, token_offsets = flatten_bytes(self._tokens.take(ids))
        return unflatten_bytes(data, token_offsets[offsets])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pieces = _pretokenize(words)
        distinct_pieces = pieces.values.dictionary_encode()
        ids, offsets = flatten_lists(
            self._encode_pieces(distinct_pieces.dictionary).take(
                distinct_pieces.indices
            )
        )
        return unflatten_lists(ids, offsets[pieces.offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. A piece in the vocabulary stays one token, even if merging would differ."""
        data, offsets = flatten_bytes(pieces)
        starts, sizes = offsets[:-1], np.diff(offsets)
        piece_ranks = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        is_token = (piece_ranks != NO_TOKEN) & (sizes > 0)

        tokens = np.where(np.repeat(is_token, sizes), NO_TOKEN, self._byte_ranks[data])
        tokens[starts[is_token]] = piece_ranks[is_token]
        merge_pieces(tokens, starts[~is_token], sizes[~is_token], self._pair_ranks)
        has_token = tokens != NO_TOKEN
        return unflatten_lists(
            tokens[has_token], lengths_to_offsets(has_token)[offsets]
        )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode each ``(doc_id, text)`` row as ``(doc_id, ids)``, without special tokens.

    ``ids`` is an array or, if ``packed``, one binary value of little-endian unsigned 32-bit
    integers. When pairs have equal rank, the leftmost merges first. Texts and pieces are never
    truncated. A null or empty text yields no token ids, and invalid UTF-8 is read as U+FFFD. Rows
    are encoded independently, so ``doc_id`` may be null or duplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = _encoded_schema(packed)

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
            ids, offsets = broadcast_vocab.value.encode(batch["text"])
            ids_array = (
                unflatten_bytes(ids.astype("<u4"), 4 * offsets)
                if packed
                else unflatten_lists(ids, offsets)
            )
            yield pa.record_batch([batch["doc_id"], ids_array], schema=schema)

    return map_batches(
        documents.select(cast_long_id(), coalesce_to_empty()), encode_batches, schema
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row, packed or unpacked, into ``(doc_id, ids, decoded)``.

    ``decoded`` is binary because a token sequence may end in the middle of a UTF-8 character. Null
    ``ids`` decode to empty bytes.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    packed = dict(encoded_df.dtypes)["ids"] == "binary"
    schema = _encoded_schema(packed).append(_DECODED_FIELD)

    def decode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(
            batches, "ids", 4 * MAX_IDS_PER_BATCH if packed else MAX_IDS_PER_BATCH
        ):
            if packed:
                data, offsets = flatten_bytes(batch["ids"].fill_null(b""))
                texts = broadcast_vocab.value.decode(data.view("<u4"), offsets // 4)
            else:
                texts = broadcast_vocab.value.decode(*flatten_lists(batch["ids"]))
            yield batch.append_column(_DECODED_FIELD, texts)

    ids = encoded_df["ids"].cast("binary" if packed else "array<int>")
    return map_batches(encoded_df.select(cast_long_id(), ids), decode_batches, schema)


def _pretokenize(words: pa.BinaryArray) -> pa.ListArray:
    """Split each word with ``SPLIT_PATTERN``. Plain words, the common case, skip that regex."""
    matches = pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD_PATTERN)
    is_plain = matches.to_numpy(zero_copy_only=False)
    plain_words = words.filter(is_plain)
    other_words = to_python_bytes(words.filter(~is_plain))
    plain_pieces = unflatten_lists(
        plain_words.cast(pa.large_binary()), np.arange(len(plain_words) + 1)
    )
    regex_splits = (
        _SPLIT_REGEX.findall(word.decode(errors="replace")) for word in other_words
    )
    other_pieces = pa.array(regex_splits, plain_pieces.type, size=len(other_words))
    indices = (
        np.where(is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum())
        - 1
    )
    return pa.concat_arrays([plain_pieces, other_pieces]).take(indices)


def _encoded_schema(packed: bool) -> pa.Schema:
    return pa.schema(
        {"doc_id": pa.int64(), "ids": pa.binary() if packed else pa.list_(pa.int32())}
    )
