"""Tree-structured conditional random field (CRF) with exact sum-product inference and training.

Operations are vectorized across all trees in a batch, one depth level at a time.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from tillhouse.llm.arrays import run_offsets


class Forest:
    """A batch of trees, defined by each node's parent index (-1 for a root) and depth."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray) -> None:
        by_depth = np.argsort(depth, kind="stable")
        levels = [
            by_depth[start:end] for start, end in pairwise(run_offsets(depth[by_depth]))
        ]
        self.parent = parent
        self.levels = [(nodes, parent[nodes]) for nodes in levels[1:]]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the subtree sum for each node, including its own value."""
        sums = values.astype(np.int64)
        for nodes, parents in reversed(self.levels):
            np.add.at(sums, parents, sums[nodes])
        return sums

    def within(self, marked: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are marked or have a marked ancestor."""
        return self.nearest(marked) >= 0

    def nearest(self, marked: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest marked ancestor (including itself), or -1."""
        ancestors = np.where(marked, np.arange(len(marked)), -1)
        for nodes, parents in self.levels:
            ancestors[nodes] = np.where(marked[nodes], nodes, ancestors[parents])
        return ancestors


@dataclass(frozen=True)
class TreeCrf:
    """CRF log potentials: ``weights[feature, state]`` and ``transitions[parent, child]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected transition counts."""
        potentials = np.exp(self.transitions)
        inside_scores = features @ self.weights
        messages = np.ones_like(inside_scores)
        for nodes, parents in reversed(forest.levels):
            messages[nodes] = _softmax(inside_scores[nodes]) @ potentials.T
            np.add.at(inside_scores, parents, np.log(messages[nodes]))

        beliefs = _softmax(inside_scores)
        transition_counts = np.zeros_like(potentials)
        for nodes, parents in forest.levels:
            cavity_beliefs = beliefs[parents] / messages[nodes]
            transition_counts += potentials * (cavity_beliefs.T @ beliefs[nodes])
            beliefs[nodes] *= cavity_beliefs @ potentials
        return beliefs, transition_counts

    def fit(
        self,
        forest: Forest,
        features: np.ndarray,
        states: np.ndarray,
        precision: float,
        steps: int = 60,
    ) -> Self:
        """Maximise the mean log likelihood per tree under a Gaussian prior centred on this model.

        ``precision`` is the prior's inverse variance. Parameters with no training signal are left
        unchanged. Uses Rprop, which adapts each parameter's step size to its gradient's sign.
        """
        children = np.flatnonzero(forest.parent >= 0)
        one_hot = np.eye(len(self.transitions))[states]
        transitions = one_hot[forest.parent[children]].T @ one_hot[children]
        observed_counts = np.vstack((features.T @ one_hot, transitions))
        num_trees = max(1, len(states) - len(children))

        model = self
        prior = np.vstack((self.weights, self.transitions))
        params = prior
        step_sizes = np.full(prior.shape, 0.1)
        prev_signs = np.zeros(prior.shape)
        for _ in range(steps):
            beliefs, transition_counts = model.marginals(forest, features)
            gradient = (
                observed_counts - np.vstack((features.T @ beliefs, transition_counts))
            ) / num_trees
            signs = np.sign(np.round(gradient - precision * (params - prior), 9))
            step_sizes *= np.select(
                [signs * prev_signs > 0, signs * prev_signs < 0], [1.2, 0.5], 1
            )
            prev_signs = np.where(signs * prev_signs < 0, 0, signs)
            params = params + prev_signs * step_sizes
            model = TreeCrf(*np.split(params, [len(self.weights)]))
        return model


def _softmax(log_values: np.ndarray) -> np.ndarray:
    values = np.exp(log_values - log_values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)
