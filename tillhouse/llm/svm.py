"""Linear support vector machines (SVMs) over hashed byte n-gram text features."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import flatten_bytes, lengths_to_offsets, ranges, run_offsets

FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
MAX_ROWS = 1 << (32 - FEATURE_BITS)
MAX_NGRAM_LENGTH = 4

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint32,
)


class SparseFeatures(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format, with no empty rows."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, matrices: Iterable[Self]) -> Self:
        offsets, columns, values = zip(*matrices)
        sizes = np.concatenate([np.diff(row_offsets) for row_offsets in offsets])
        return cls(
            lengths_to_offsets(sizes), np.concatenate(columns), np.concatenate(values)
        )

    def take(self, rows: np.ndarray) -> Self:
        sizes = np.diff(self.offsets)[rows]
        indices = ranges(self.offsets[rows], sizes)
        return SparseFeatures(
            lengths_to_offsets(sizes), self.columns[indices], self.values[indices]
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the SVM decision score for each row. The last weight is the bias."""
        terms = weights.take(self.columns) * self.values
        return np.add.reduceat(terms, self.offsets[:-1]) + weights[-1]


def gram_features(texts: pa.Array) -> SparseFeatures:
    """Vectorize each text as square-rooted relative frequencies of its hashed 1-4 byte n-grams.

    Rows have unit L2 norm. Texts are lowercased, and each run of non-letter ASCII characters
    is collapsed to one space. The texts must be valid UTF-8.
    """
    if len(texts) > MAX_ROWS:
        raise ValueError(f"at most {MAX_ROWS} texts can be taken at once")
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    data, offsets = flatten_bytes(padded)
    letters = _LETTER_OR_SPACE[data]
    keep_mask = (letters != _SPACE) | (np.roll(letters, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )
    letters = letters[keep_mask]
    rows = rows[keep_mask]

    ngrams = letters
    keys = [rows | _hash_ngrams(letters)]
    for shift in range(1, MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | letters[shift:]
        keys.append(
            (rows[shift:] | _hash_ngrams(ngrams))[rows[shift:] == rows[:-shift]]
        )
    keys = np.sort(np.concatenate(keys))

    bounds = run_offsets(keys)
    keys = keys[bounds[:-1]]
    offsets = run_offsets(keys >> FEATURE_BITS)
    totals = np.repeat(np.diff(bounds[offsets]), np.diff(offsets))
    freqs = np.divide(np.diff(bounds), totals, dtype=np.float32)
    return SparseFeatures(
        offsets, (keys & (NUM_FEATURES - 1)).astype(np.uint16), np.sqrt(freqs)
    )


def train_svm(
    features: SparseFeatures,
    labels: np.ndarray,
    cost: float,
    epochs: int = 12,
    tolerance: float = 0.1,
) -> np.ndarray:
    """Fit weights and bias with squared hinge loss by dual coordinate descent (Hsieh, 2008)."""
    weights = np.zeros(NUM_FEATURES + 1)
    duals = np.zeros(len(labels))
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_delta = 0.0
        for row in rng.permutation(len(labels)).tolist():
            row_slice = slice(features.offsets[row], features.offsets[row + 1])
            columns = features.columns[row_slice]
            values = features.values[row_slice]
            margin = weights[columns] @ values + weights[-1]
            gradient = labels[row] * margin - 1 + ridge * duals[row]
            # The row and the constant bias feature each have a squared norm of 1, hence the 2.
            if delta := max(-duals[row], -gradient / (2 + ridge)):
                duals[row] += delta
                weights[columns] += delta * labels[row] * values
                weights[-1] += delta * labels[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < tolerance:
            break
    return weights


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return ngrams * _GOLDEN_RATIO >> (32 - FEATURE_BITS)
