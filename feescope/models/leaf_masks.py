"""Batch scoring of many shallow trees using bitmasks instead of tree traversal."""

from collections.abc import Iterator, Sequence

import numpy as np

_WORD_BITS = 64

# Rows are processed in chunks of about this many words, so their masks stay in the CPU cache.
_WORDS_PER_STEP = 100_000


class LeafMasks:
    """Per-slot bitmasks of the leaves reachable by a row with that slot.

    ANDing the masks of a row's slots yields one set bit per tree, so each row costs one vector
    operation per input, regardless of tree depth (based on Lucchese et al., QuickScorer, 2015).
    Each tree is passed as a sequence of (leaf value, slot mask) pairs.
    """

    def __init__(
        self, trees: Sequence[Sequence[tuple[float, np.ndarray]]], n_slots: int
    ):
        words = [
            leaves[i : i + _WORD_BITS]
            for leaves in trees
            for i in range(0, len(leaves), _WORD_BITS)
        ]
        self._last_word_of_tree = (
            np.cumsum([-(-len(leaves) // _WORD_BITS) for leaves in trees]) - 1
        )
        bits = np.zeros((n_slots, len(words), _WORD_BITS), dtype=bool)
        # The extra entry is a zero sentinel for words with no set bit, which occur in multi-word trees.
        values = np.zeros((len(words), _WORD_BITS + 1))
        for word_index, leaves in enumerate(words):
            values[word_index, : len(leaves)] = [value for value, _ in leaves]
            bits[:, word_index, : len(leaves)] = np.column_stack(
                [slot_mask for _, slot_mask in leaves]
            )
        self._masks = np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]
        self._values = values.ravel()
        self._offsets = np.arange(len(words)) * (_WORD_BITS + 1)

    def totals(self, slots: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        return np.concatenate(
            [chunk.sum(axis=1) for chunk in self._reached_values(slots)]
        )

    def running_totals(self, slots: np.ndarray) -> np.ndarray:
        """Return each row's cumulative sum of leaf values after each tree."""
        chunks = self._reached_values(slots)
        return np.concatenate(
            [chunk.cumsum(axis=1)[:, self._last_word_of_tree] for chunk in chunks]
        )

    def _reached_values(self, slots: np.ndarray) -> Iterator[np.ndarray]:
        n_chunks = 1 + len(slots) * len(self._offsets) // _WORDS_PER_STEP
        for chunk in np.array_split(slots, n_chunks):
            leaf_mask = self._masks[chunk[:, 0]]
            for column in chunk.T[1:]:
                leaf_mask &= self._masks[column]
            yield self._values[
                self._offsets + np.bitwise_count(leaf_mask - np.uint64(1))
            ]
