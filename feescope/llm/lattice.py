"""Segment a batch of words into vocabulary pieces using suffix-array matching.

The words are concatenated and indexed with a suffix array. Two binary searches per piece find the
range of all its occurrences. These form the edges of a lattice, which are sorted by position and
relaxed from left to right.

A unigram model keeps the edge with the best cumulative score (Viterbi). A BPE model has no such
score, but a path is its encoding if and only if no merge crosses the boundary between any two
adjacent pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). It therefore
keeps the unique edge that is compatible with the path ending at that edge's start.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# These limit per-task memory usage and do not affect results.
_CHARACTERS_PER_INDEX = 250_000
_PAIR_CACHE_SIZE = 2_000_003

_NO_PIECE = -1

# (starts, ends, piece ids) for a batch of edges that can be relaxed together.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceLattice:
    """Segments words into ``pieces``. ``scores`` are unigram scores, or BPE priorities if ``merges`` is set."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], merges: bool):
        self._pieces = pieces
        self._scores = np.array(scores)
        self._score_of = dict(zip(pieces, scores, strict=True))
        self._lengths = np.array([len(piece) for piece in pieces])
        self._width = int(self._lengths.max())
        self._relax = self._relax_by_merges if merges else self._relax_by_score
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

        # Pad each piece with the minimum and maximum symbol to get search bounds for its occurrences.
        padded = np.zeros((2, len(pieces), self._width), np.uint32)
        padded[1] = np.iinfo(np.int32).max
        padded[:, np.arange(self._width) < self._lengths[:, None]] = _text_to_symbols(
            "".join(pieces)
        )
        bounds = padded.view(f"U{self._width}")[..., 0]
        self._alphabetical = np.argsort(bounds[0])
        self._lowest, self._highest = bounds[:, self._alphabetical]

    def segment(self, words: Sequence[str]) -> tuple[pa.Array, list[str]]:
        """Return each word's piece ids and the out-of-vocabulary characters, whose ids follow the pieces'."""
        word_lengths = np.array([len(word) for word in words], np.int64)
        word_starts = np.append(0, np.cumsum(word_lengths + 1))
        text = np.insert(_text_to_symbols("".join(words)), np.cumsum(word_lengths), 0)
        last_piece = np.full(len(text), _NO_PIECE, np.int32)
        self._relax(self._edges_by_position(text), last_piece)

        step_sizes = np.append(self._lengths, 1)
        on_path = np.zeros(len(text), bool)
        positions = word_starts[1:] - 1
        while len(positions := positions[text[positions - 1] != 0]):
            on_path[positions] = True
            positions = positions - step_sizes[last_piece[positions]]

        ends = np.flatnonzero(on_path)
        path = last_piece[ends]
        oov_symbols, oov_indices = np.unique(
            text[ends[path == _NO_PIECE] - 1], return_inverse=True
        )
        path[path == _NO_PIECE] = len(self._pieces) + oov_indices
        paths = pa.ListArray.from_arrays(np.searchsorted(ends, word_starts), path)
        return paths, [chr(symbol - 1) for symbol in oov_symbols]

    def _edges_by_position(self, text: np.ndarray) -> Iterator[Edges]:
        """Yield lattice edges batched by start position.

        Positions are relative to the last boundary that no edge crosses, so independent spans are
        relaxed together.
        """
        for offset in range(0, len(text), _CHARACTERS_PER_INDEX):
            chunk_size = min(_CHARACTERS_PER_INDEX, len(text) - offset)
            starts, piece_ids = self._occurrences(
                text[offset : offset + chunk_size + self._width]
            )
            starts, piece_ids = (
                starts[starts < chunk_size],
                piece_ids[starts < chunk_size],
            )

            max_ends = np.zeros(chunk_size + 1, np.int64)
            indices = np.arange(chunk_size + 1)
            np.maximum.at(max_ends, starts + 1, starts + self._lengths[piece_ids])
            span_offsets = indices - np.maximum.accumulate(
                indices * (np.maximum.accumulate(max_ends) <= indices)
            )
            shape = (chunk_size, chunk_size, len(self._pieces))
            sorted_keys = np.sort(
                np.ravel_multi_index((span_offsets[starts], starts, piece_ids), shape)
            )
            positions, starts, piece_ids = np.unravel_index(sorted_keys, shape)

            starts = starts + offset
            ends = starts + self._lengths[piece_ids]
            for low, high in pairwise(
                [0, *(np.flatnonzero(np.diff(positions)) + 1), len(positions)]
            ):
                yield starts[low:high], ends[low:high], piece_ids[low:high]

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every vocabulary match in ``text``."""
        order = suffix_array(text, self._width)
        padded = np.append(text, np.zeros(self._width, np.uint32))
        suffixes = np.ndarray(
            len(text), f"U{self._width}", padded, strides=padded.strides
        )
        first_ranks = np.searchsorted(suffixes, self._lowest, "left", order)
        counts = np.searchsorted(suffixes, self._highest, "right", order) - first_ranks
        ranks = np.arange(counts.sum()) + np.repeat(
            first_ranks - np.cumsum(counts) + counts, counts
        )
        return order[ranks], np.repeat(self._alphabetical, counts)

    def _relax_by_score(self, edges: Iterator[Edges], last_piece: np.ndarray) -> None:
        """Run the Viterbi pass. Scores reset after an out-of-vocabulary character, as every path crosses it."""
        best_scores = np.zeros(len(last_piece))
        for starts, ends, piece_ids in edges:
            path_scores = best_scores[starts] + self._scores[piece_ids]
            improved = (last_piece[ends] == _NO_PIECE) | (
                path_scores > best_scores[ends]
            )
            last_piece[ends[improved]], best_scores[ends[improved]] = (
                piece_ids[improved],
                path_scores[improved],
            )

    def _relax_by_merges(self, edges: Iterator[Edges], last_piece: np.ndarray) -> None:
        for starts, ends, piece_ids in edges:
            is_compatible = self._which_may_follow(last_piece[starts], piece_ids)
            last_piece[ends[is_compatible]] = piece_ids[is_compatible]

    def _which_may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply ``_may_follow`` to each pair, using a fixed-size cache of ``2 * pair_key + result`` entries."""
        n_pieces = len(self._pieces)
        pair_keys = (left.astype(np.int64) + 1) * n_pieces + right
        entries = self._verdicts[pair_keys % _PAIR_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = 2 * new_keys + [
                self._may_follow(k // n_pieces - 1, k % n_pieces)
                for k in new_keys.tolist()
            ]
            self._verdicts[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _may_follow(self, left: int, right: int) -> bool:
        """Replay both pieces' merges by priority, leftmost first, and check that none crosses their boundary."""
        right_history = self._history(right)
        if right_history[-1][0] != self._pieces[right]:
            return False
        if left == _NO_PIECE:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_priority), (head, _, right_priority) = (
                left_history[i],
                right_history[j],
            )
            boundary_priority = self._score_of.get(tail + head, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return a piece's BPE merge history as (first part, last part, next merge priority) per step."""
        if piece_id not in self._histories:
            parts, steps = list(self._pieces[piece_id]), []
            while True:
                priorities = [
                    self._score_of.get(a + b, -math.inf) for a, b in pairwise(parts)
                ]
                best_priority = max(priorities, default=-math.inf)
                steps.append((parts[0], parts[-1], best_priority))
                if best_priority == -math.inf:
                    break
                merge_index = priorities.index(best_priority)
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self._histories[piece_id] = steps
        return self._histories[piece_id]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols of each suffix.

    Supports up to a million symbols. Uses prefix doubling, packing as many ranks per round as fit
    in one int64 alongside the position.
    """
    position_bits = len(text).bit_length()
    prefix_length = 1
    rank = np.cumsum(np.bincount(text) > 0)[text]
    while True:
        rank_bits = int(rank.max()).bit_length()
        n_ranks = (63 - position_bits) // rank_bits
        keys = np.zeros(len(text), np.int64)
        for shift in range(0, n_ranks * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: len(rank[shift:])] |= rank[shift:]
        keys = np.sort(keys << position_bits | np.arange(len(text)))
        order = keys & ((1 << position_bits) - 1)
        prefix_length = n_ranks * prefix_length
        if prefix_length >= depth:
            return order
        rank[order] = np.cumsum(np.diff(keys >> position_bits, prepend=-1) > 0)


def _text_to_symbols(text: str) -> np.ndarray:
    """Encode text as code points plus one, reserving 0 as the word terminator."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32) + 1
