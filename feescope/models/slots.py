"""The compact form in which tasks see a row: one small integer for each model input."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SlotLayout:
    """Numbers every bin of the numeric inputs and every level of the categoricals as a *slot*.

    A row has one slot per input. Each slot but an input's last also stands for a test on one
    feature: "below this bin's upper edge", or "has this level". A row passes test ``t`` if its
    slot for ``input_of[t]`` lies from ``lowest_passing[t]`` to ``t``. A categorical's last slot
    takes the baseline and all unseen levels.
    """

    def __init__(
        self, edges: Sequence[Sequence[float]], levels: Sequence[Sequence[str]]
    ):
        self.edges = [np.array(cuts, dtype=float) for cuts in edges]
        self.levels = [list(names) for names in levels]
        sizes = [len(values) + 1 for values in (*edges, *levels)]
        self.n_inputs = len(sizes)
        self.n_slots = sum(sizes)
        self.starts = np.cumsum([0, *sizes])
        self.input_of = np.repeat(np.arange(self.n_inputs), sizes)

        slots = np.arange(self.n_slots)
        is_numeric = self.input_of < len(edges)
        self.is_test = slots + 1 < self.starts[self.input_of + 1]
        self.lowest_passing = np.where(is_numeric, self.starts[self.input_of], slots)
        is_indicator = self.is_test & ~is_numeric
        self.n_features = len(edges) + int(is_indicator.sum())
        self.feature_of = np.where(
            is_numeric, self.input_of, len(edges) + is_indicator.cumsum() - 1
        )

    def encode(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        """Rows of slots from non-null Arrow columns, numeric inputs first."""
        numerics = inputs[: len(self.edges)]
        categoricals = inputs[len(self.edges) :]
        bins = [
            np.searchsorted(cuts, column.to_numpy(zero_copy_only=False), side="right")
            for cuts, column in zip(self.edges, numerics, strict=True)
        ]
        codes = [
            pc.index_in(column, pa.array(names, column.type))
            .fill_null(len(names))
            .to_numpy()
            for names, column in zip(self.levels, categoricals, strict=True)
        ]
        return np.column_stack(bins + codes) + self.starts[:-1]

    def sparse_rows(self, inputs: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        """For each row and input, a feature and its value, which is 0 for a level without a feature."""
        slots = self.encode(inputs)
        values = self.is_test[slots].astype(float)
        for index, column in enumerate(inputs[: len(self.edges)]):
            values[:, index] = column.to_numpy(zero_copy_only=False)
        return self.feature_of[slots], values

    def passes(
        self, slots: np.ndarray, rows: np.ndarray, tests: np.ndarray | int
    ) -> np.ndarray:
        """Whether each of the given rows passes its own test, or one that all share."""
        slot = slots.ravel().take(rows * self.n_inputs + self.input_of.take(tests))
        return (slot >= self.lowest_passing.take(tests)) & (slot <= tests)
