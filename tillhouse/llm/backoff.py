"""A smoothed n-gram model as a weighted automaton, restricted to the n-grams in one block of texts.

A state is a history of fewer than ``order`` tokens that was seen in training. It has an arc for
each token seen after it, and a failure arc to the history without its first token. The root state
(the empty history) has an arc for every token.

Each order is smoothed towards the next lower one (MacKay and Peto, 1995):

    P(w | h) = (c(hw) + m(h) P(w | h without its first token)) / (c(h) + m(h))

The prior mass ``m(h) = smoothing * sqrt(c(h))`` approximates the growth in the number of distinct
tokens that follow a history. At the root, ``P(w) = (c(w) + 1) / (N + V + 1)``.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

END_TOKEN = 0
"""The end-of-text token. In a history it also serves as the start-of-text marker."""

ROOT_STATE = 0
LANE_TOKENS = 256


class NGrams(NamedTuple):
    """The distinct n-grams of one length in a block.

    ``history`` and ``suffix`` index the (n-1)-grams without the last and first token, respectively.
    ``at`` holds the index of the n-gram ending at each position of the block, or -1 if none does.
    """

    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    at: np.ndarray


def iter_ngrams(tokens: np.ndarray, order: int) -> Iterator[NGrams]:
    """Yield the n-grams of lengths 1 to ``order``. Token ids must be contiguous."""
    vocab_size = int(tokens.max()) + 1
    zeros = np.zeros(vocab_size, np.int32)
    ngrams = NGrams(zeros, np.arange(vocab_size, dtype=np.int32), zeros, tokens)
    yield ngrams
    is_text_start = np.roll(tokens, 1) == END_TOKEN
    for length in range(2, order + 1):
        histories = np.roll(ngrams.at, 1)
        is_valid = (histories >= 0) & ((length == 2) | ~is_text_start)
        codes = histories[is_valid].astype(np.int64) * vocab_size + tokens[is_valid]
        codes, ngram_ids = np.unique(codes, return_inverse=True)
        suffix = np.empty(len(codes), np.int32)
        ngram_at = np.full(len(tokens), -1, np.int32)
        suffix[ngram_ids], ngram_at[is_valid] = ngrams.at[is_valid], ngram_ids
        history, token = (
            part.astype(np.int32) for part in np.divmod(codes, vocab_size)
        )
        ngrams = NGrams(history, token, suffix, ngram_at)
        yield ngrams


class BackoffAutomaton:
    """Automaton built from a block's n-grams and their training corpus ``counts``, by length.

    ``root_total`` is ``N + V + 1``. Weights are log10 probabilities.
    """

    def __init__(
        self,
        ngrams_by_length: Iterable[NGrams],
        counts: Sequence[np.ndarray],
        root_total: int,
        smoothing: float,
    ) -> None:
        self.order = len(counts)
        self.vocabulary = len(counts[0])
        arc_keys, targets, weights = [], [], []
        failure_targets = [[ROOT_STATE]]
        failure_weights = [[0.0]]

        # These arrays describe the previous iteration's (n-1)-grams, starting with the empty one.
        states, probs = np.array([ROOT_STATE]), np.ones(1)
        prior_masses = np.ones(1)
        totals = np.array([float(root_total)])
        next_state = start_state = ROOT_STATE + 1
        for length, (ngrams, ngram_counts) in enumerate(
            zip(ngrams_by_length, counts), 1
        ):
            probs = (
                ngram_counts + prior_masses[ngrams.history] * probs[ngrams.suffix]
            ) / totals[ngrams.history]
            has_arc = (ngram_counts > 0) | (length == 1)
            arc_keys.append(
                (states[ngrams.history] * self.vocabulary + ngrams.token)[has_arc]
            )
            weights.append(np.log10(probs[has_arc]))

            target_states = states[ngrams.suffix]
            if length < self.order:
                prior_masses = smoothing * np.sqrt(np.maximum(ngram_counts, 1))
                totals = ngram_counts + prior_masses
                failure_targets.append(target_states)
                failure_weights.append(np.log10(prior_masses / totals))
                states = next_state + np.arange(len(ngram_counts))
                next_state += len(ngram_counts)
                target_states = np.where(ngram_counts > 0, states, target_states)
            targets.append(
                np.where(ngrams.token == END_TOKEN, start_state, target_states)[has_arc]
            )

        self.arcs = pd.Index(np.concatenate(arc_keys))
        self.targets = np.concatenate(targets)
        self.weights = np.concatenate(weights)
        self.failure_targets = np.concatenate(failure_targets)
        self.failure_weights = np.concatenate(failure_weights)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token, following failure arcs until a matching arc is found."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.vocabulary + tokens[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, from a single left-to-right traversal.

        The tokens are split into vectorised lanes that advance in lockstep. A state depends on at
        most ``order - 1`` tokens, so overlapping the lanes by that many gives each one the correct
        state at its first scored token.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % LANE_TOKENS), constant_values=END_TOKEN
        )
        lanes = sliding_window_view(padded, overlap + LANE_TOKENS)[::LANE_TOKENS]
        states = np.full(len(lanes), ROOT_STATE)
        weights = np.empty(lanes.shape)
        for position in range(lanes.shape[1]):
            states, weights[:, position] = self.step(states, lanes[:, position])
        return weights[:, overlap:].ravel()[: len(tokens)]
