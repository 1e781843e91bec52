import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import sorted_rows
from tests.llm.corpora import (
    create_df_with_extra_columns,
    sort_rows,
    ascii_lower,
    edge_case_documents,
    split_words,
)
from tillhouse.llm import gram_counts
from tillhouse.llm.backoff import END_TOKEN, BackoffAutomaton, iter_ngrams
from tillhouse.llm.lm_scoring import score_texts


def brute_force(rows, is_training_row, order, smoothing):
    """Yield reference scores by applying the smoothing formula to each n-gram, without an automaton."""
    start_token, end_token = " start", " end"
    tokenized_texts = [
        [start_token, *split_words(ascii_lower(text)), end_token]
        for _, text, *_ in rows
    ]

    def get_ngrams(tokens):
        return [
            tuple(tokens[max(0, n - order + 1) : n + 1]) for n in range(1, len(tokens))
        ]

    ngram_counts = Counter()
    context_counts = Counter()
    for row, tokens in zip(rows, tokenized_texts):
        for ngram in get_ngrams(tokens) if is_training_row(row) else []:
            ngram_counts.update(ngram[start:] for start in range(len(ngram)))
            context_counts.update(ngram[start:-1] for start in range(len(ngram)))
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (total_tokens + vocab_size + 1)
        context_count = context_counts[ngram[:-1]]
        backoff_mass = smoothing * math.sqrt(context_count)
        return (
            (ngram_counts[ngram] + backoff_mass * probability(ngram[1:]))
            / (context_count + backoff_mass)
            if context_count
            else probability(ngram[1:])
        )

    for row, tokens in zip(rows, tokenized_texts):
        in_vocab_count = sum((token,) in ngram_counts for token in tokens)
        base_score = sum(math.log10(probability((token,))) for token in tokens[1:])
        score = sum(math.log10(probability(ngram)) for ngram in get_ngrams(tokens))
        yield row[0], not is_training_row(row), len(
            tokens
        ) - 1, in_vocab_count, total_tokens, base_score, score


@pytest.mark.parametrize(
    "order, block_bytes, fan_out",
    [(2, 1 << 20, 8), (3, 300, 8), (4, 2000, 8), (3, 300, 2)],
)
def test_edge_case_scores_match_brute_force_across_block_sizes_and_fan_outs(
    spark, monkeypatch, order, block_bytes, fan_out
):
    monkeypatch.setattr(gram_counts, "FAN_OUT", fan_out)
    rows = edge_case_documents()
    scores_df = score_texts(
        create_df_with_extra_columns(spark, rows),
        col("doc_id") % 4 != 1,
        order,
        1.5,
        block_bytes,
    )
    expected_rows = brute_force(
        rows, lambda row: row[0] is not None and row[0] % 4 != 1, order, 1.5
    )
    for actual, expected in zip(
        sorted_rows(scores_df), sort_rows(expected_rows), strict=True
    ):
        assert actual[:5] == expected[:5] and actual[5:] == pytest.approx(
            expected[5:], rel=1e-9
        )


def test_probabilities_sum_to_one_in_every_reachable_state():
    unknown_token = 6
    training_tokens = np.append(
        np.random.default_rng(0).integers(unknown_token, size=60), END_TOKEN
    )
    tokens = np.append(training_tokens, [unknown_token, END_TOKEN]).astype(np.int32)
    levels = list(iter_ngrams(tokens, 3))
    training_ngram_ids = [level.at[: len(training_tokens)] for level in levels]
    counts = [
        np.bincount(ids[ids >= 0], minlength=len(level.token))
        for ids, level in zip(training_ngram_ids, levels)
    ]
    automaton = BackoffAutomaton(
        levels, counts, len(training_tokens) + unknown_token + 1, smoothing=2
    )
    for state in range(len(automaton.failure_targets)):
        _, log_probs = automaton.step(
            np.full(unknown_token + 1, state), np.arange(unknown_token + 1)
        )
        assert state not in automaton.targets or (
            10**log_probs
        ).sum() == pytest.approx(1)


def test_word_order_affects_ngram_score_but_not_unigram_baseline(spark):
    words = [f"w{n}" for n in range(40)]
    rows = [(n, " ".join(words)) for n in range(50)]
    rows.append((50, " ".join(random.Random(0).sample(words, len(words)))))
    scores_df = score_texts(
        create_df_with_extra_columns(spark, rows), col("doc_id") < 49
    ).where("held_out")
    (_, base_score, ordered_score), (_, shuffled_base_score, shuffled_score) = (
        sorted_rows(scores_df, "doc_id", "base_score", "score")
    )
    assert shuffled_score < base_score < ordered_score and base_score == pytest.approx(
        shuffled_base_score
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scores_df = score_texts(
        create_df_with_extra_columns(spark, [(1, "a b"), (2, None)]),
        lit(None).cast("boolean"),
    )
    assert sorted_rows(scores_df) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
