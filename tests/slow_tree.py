"""A brute-force regression tree, used as a reference implementation for the production learners."""

import numpy as np


def fitted_values(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int, min_leaf: int
) -> np.ndarray:
    """Fit a greedy tree by exhaustive split search and return each row's weighted leaf mean."""

    def weighted_sse(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = (
        [column <= threshold for column in x.T for threshold in np.unique(column)[:-1]]
        if depth
        else []
    )
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf]
    predictions = np.full(len(y), np.average(y, weights=weights))
    if splits:
        left = min(splits, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask))
        for mask in (left, ~left):
            predictions[mask] = fitted_values(
                x[mask], y[mask], weights[mask], depth - 1, min_leaf
            )
    return predictions
