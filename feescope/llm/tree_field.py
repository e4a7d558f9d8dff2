"""A binary tree-structured conditional random field (CRF), vectorized over a batch of trees.

The score of a labelling y is the sum over nodes of ``unary * y[node] + pairwise * y[node] * y[parent]``,
where both potentials are sums of the node's feature weights. Sum-product belief propagation computes
exact marginals in two passes.
"""

from collections.abc import Sequence

import numpy as np


class Trees:
    """A batch of trees concatenated into flat arrays.

    Each tree is a list of parent indices: -1 for the root, otherwise the index of an earlier node.
    """

    def __init__(self, parents: Sequence[Sequence[int]]):
        self.starts = np.cumsum([0, *map(len, parents)])
        self.parent = np.concatenate(parents) + np.repeat(
            self.starts[:-1], np.diff(self.starts)
        )
        self.parent[self.starts[:-1]] = -1
        depth = [0] * len(self.parent)
        for node, parent in enumerate(self.parent.tolist()):
            depth[node] = depth[parent] + 1 if parent >= 0 else 0
        self.roots, *self.levels = np.split(
            np.argsort(depth), np.cumsum(np.bincount(depth))[:-1]
        )

    def marginals(
        self, unary: np.ndarray, pairwise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals P(node = 1) and the edge marginals P(node = 1, parent = 1)."""
        # Upward pass: compute each node's log odds from its subtree, given that its parent's label is 0.
        log_odds = unary.copy()
        for level in reversed(self.levels):
            message = np.logaddexp(0, log_odds[level] + pairwise[level]) - np.logaddexp(
                0, log_odds[level]
            )
            np.add.at(log_odds, self.parent[level], message)

        # Downward pass: the parent's marginal incorporates the evidence from the rest of the tree.
        node_probs = _sigmoid(log_odds)
        edge_probs = np.zeros(len(unary))
        for level in self.levels:
            parent_probs = node_probs[self.parent[level]]
            edge_probs[level] = parent_probs * _sigmoid(
                log_odds[level] + pairwise[level]
            )
            node_probs[level] = (
                edge_probs[level] + (1 - parent_probs) * node_probs[level]
            )
        return node_probs, edge_probs


def fit_weights(
    trees: Trees,
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.5,
    n_steps: int = 200,
) -> np.ndarray:
    """Fit each feature's unary and pairwise weights by maximizing the L2-regularized likelihood with Adam.

    ``features`` has one row of feature indices per node. The log-likelihood gradient is the observed
    minus the expected count of each feature.
    """
    unique_rows, row_indices = np.unique(features, axis=0, return_inverse=True)
    observed = (labels * 1.0, labels * labels[trees.parent] * (trees.parent >= 0) * 1.0)
    weights, first_moment, second_moment = np.zeros((3, 2, features.max() + 1))
    for step in range(n_steps):
        expected = trees.marginals(*weights[:, unique_rows].sum(axis=2)[:, row_indices])
        gradient = -l2_penalty * weights
        for potential in range(2):
            residuals = np.bincount(
                row_indices, observed[potential] - expected[potential]
            )
            np.add.at(
                gradient[potential],
                unique_rows.ravel(),
                residuals.repeat(unique_rows.shape[1]),
            )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights += (
            0.1 * (1 - step / n_steps) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
