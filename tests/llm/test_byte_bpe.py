import base64
import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import data_dir, get_executed_plan, sorted_rows
from tests.llm.corpora import (
    create_df_with_extra_columns,
    sort_rows,
    edge_case_documents,
)
from tillhouse.llm import merge_trees, queries
from tillhouse.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_training_vocabulary()


@pytest.fixture(scope="module")
def oracle():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    pairs = map(bytes.split, lines)
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in pairs}
    )


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aeilrst'S 12.!\n\t\x1c\x85  　é€漢ы🙂́"), min_size=1))
def test_token_ids_match_tiktoken(vocabulary, oracle, texts):
    assert encode(vocabulary, texts) == [oracle(text) for text in texts]


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, oracle, plane
):
    code_points = (
        cp for cp in range(plane << 16, (plane + 1) << 16) if not 0xD800 <= cp < 0xE000
    )
    # The suffix is one pre-token after a letter or digit, two after any other visible character.
    texts = [f"{chr(cp)}'s" for cp in code_points]
    assert not [
        text
        for text, ids in zip(texts, encode(vocabulary, texts))
        if ids != oracle(text)
    ]


def test_word_is_single_pretoken_only_if_split_pattern_agrees():
    words = [f" a{chr(cp)}{suffix}" for cp in range(0x600) for suffix in ("", "b")]
    # Every word is in the vocabulary, so it gets one id if and only if it is a single pre-token.
    tokens = [*SINGLE_BYTES, *(word.encode() for word in words)]
    reference_encode = make_tiktoken_encoder(
        {token: rank for rank, token in enumerate(tokens)}
    )
    assert encode(Vocabulary(tokens), words) == [
        reference_encode(word) for word in words
    ]


@pytest.mark.parametrize("side_by_side_from", [1, 10**9])
def test_both_merge_tree_variants_break_ties_by_leftmost_pair(
    monkeypatch, side_by_side_from
):
    monkeypatch.setattr(merge_trees, "MIN_SIDE_BY_SIDE", side_by_side_from)
    tokens = [
        *SINGLE_BYTES,
        b"aba",
        b"aa",
        b"ba",
        b"ab",
        b"aaaa",
        b"bab",
        b"aab",
        b"bbb",
    ]
    rng = random.Random(0)
    texts = ["bbb", *("".join(rng.choices("aab", k=size)) for size in [*range(70)] * 3)]
    reference_encode = make_tiktoken_encoder(
        {token: rank for rank, token in enumerate(tokens)}
    )
    assert encode(Vocabulary(tokens), texts) == [
        reference_encode(text) for text in texts
    ]


def test_long_pretokens_are_merged_without_chunking(vocabulary, oracle):
    letters = random.Random(0).choices("thequickbrown", k=9000)
    texts = ["a" * 9000, "".join(letters), " " * 5000 + "x"]
    assert encode(vocabulary, texts) == [oracle(text) for text in texts]


def test_invalid_bytes_become_replacement_characters_and_unknown_ids_raise(
    vocabulary, oracle
):
    # Deliberately invalid UTF-8.
    assert encode(vocabulary, [b"a \xff b\xc3"]) == [oracle("a � b�")]
    with pytest.raises(IndexError):
        vocabulary.decode(np.array([10**6]), np.array([0, 1]))
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary(SINGLE_BYTES[1:])


def test_edge_case_rows_round_trip(spark, vocabulary, oracle):
    rows = [*edge_case_documents(), (30, "<|endoftext|>")]
    decoded_df = decode_ids(
        encode_texts(create_df_with_extra_columns(spark, rows), vocabulary), vocabulary
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    assert sorted_rows(decoded_df) == sort_rows(
        (n, oracle(text), text.encode()) for n, text in texts
    )


@pytest.mark.parametrize("kind", ["binary", "array<bigint>"])
def test_null_ids_decode_to_empty_bytes(spark, vocabulary, kind):
    encoded_df = spark.sql(f"SELECT 1 AS doc_id, CAST(NULL AS {kind}) AS ids")
    assert sorted_rows(decode_ids(encoded_df, vocabulary)) == [(1, None, b"")]


def test_tokenize_documents_hashes_ids_and_texts_without_shuffle(spark, oracle):
    def build_expected_row(doc_id, text, **_):
        ids = np.array(oracle(text), "<u4")
        hashes = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        return doc_id, len(ids), *hashes

    sf_dir = data_dir("sf0.001")
    result_df = queries.tokenize_documents(spark, sf_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    documents = pq.read_table(f"{sf_dir}/documents.parquet").to_pylist()
    assert sorted_rows(result_df) == sorted(
        build_expected_row(**row) for row in documents
    )
