"""Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

Each hash randomly rotates a vector and returns the closest signed axis. The rotation is approximated by
three rounds of random sign flips and a fast Hadamard transform. Each table combines several hashes into
a vector's *primary* bucket and also *probes* the next closest buckets (multi-probe LSH).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_SIMULATED_PAIRS, _SIMULATED_TABLES = 4000, 4
_CELLS_PER_VECTOR = 16
_CELL_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to each column in place. Length must be a power of two."""
    for level in range(len(columns).bit_length() - 1):
        upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return columns


@dataclass(frozen=True)
class CrossPolytope:
    """LSH with ``tables`` tables of 2 ** ``bits`` buckets (cells). ``probes`` includes the primary bucket."""

    tables: int
    bits: int
    probes: int
    seed: int = 42

    @classmethod
    def tuned(
        cls, n_vectors: int, dimension: int, min_cosine: float, recall: float
    ) -> "CrossPolytope":
        """Choose enough buckets to keep random collisions per vector low at any scale, and enough tables that
        simulated pairs at exactly ``min_cosine`` reach the target ``recall``. Closer pairs have higher recall.
        """
        dimension = max(dimension, 2)
        bits = max(12, (_CELLS_PER_VECTOR * n_vectors).bit_length())
        anchors, orthogonal = np.random.default_rng(0).normal(
            size=(2, _SIMULATED_PAIRS, dimension)
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbours = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
        trial_lsh = cls(_SIMULATED_TABLES, bits, probes=bits // 4)
        n_missed = np.count_nonzero(
            ~probes_collide(trial_lsh.cells(anchors), trial_lsh.cells(neighbours)),
            axis=0,
        )
        # Miss rates vary between tables, so assume the worst observed rate for all of them.
        miss_rate = (n_missed.max() + 1) / (_SIMULATED_PAIRS + 2)
        return replace(trial_lsh, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors to bucket ids indexed by (vector, table, probe), with the primary bucket first."""
        n_vectors = len(vectors)
        padded_dim = _padded_dimension(vectors.shape[1])
        columns = np.zeros((padded_dim, n_vectors), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        # The last hash uses only enough axes to fill the remaining bits.
        n_axes = [
            min(padded_dim, 1 << (bits_left - 1))
            for bits_left in range(self.bits, 0, -padded_dim.bit_length())
        ]
        shape = (self.tables, len(n_axes), 3, padded_dim, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        return np.stack(
            [self._table(columns, rotations, n_axes) for rotations in signs], axis=1
        ).view(np.int32)

    def _table(
        self, columns: np.ndarray, rotations: np.ndarray, n_axes: list[int]
    ) -> np.ndarray:
        """Return one table's lowest-cost buckets, where cost is the sum of squared gaps to the closest axes."""
        n_vectors = columns.shape[1]
        buckets = np.zeros((n_vectors, 1), np.uint32)
        costs = np.zeros((n_vectors, 1), np.float32)
        for rotation, width in zip(rotations, n_axes, strict=True):
            rotated = columns
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            axes, gaps = _closest_axes(
                np.ascontiguousarray(rotated[:width].T), self.probes
            )
            buckets = (
                buckets[:, :, None] * _CELL_HASH_MULTIPLIER + axes[:, None, :]
            ).reshape(n_vectors, -1)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(n_vectors, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, best_indices, 1)
            costs = np.take_along_axis(costs, best_indices, 1)
        return buckets


def probes_collide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check whether either vector probes the other's primary bucket. The last axis holds one table's probes."""
    return ((left[..., :1] == right) | (right[..., :1] == left)).any(axis=-1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by a power of two to avoid overflow or underflow when squaring."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _padded_dimension(dimension: int) -> int:
    """Round up to a power of two, at least 64, since the rotation approximation is poor in low dimensions."""
    return max(64, 1 << (dimension - 1).bit_length())


def _closest_axes(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(rotated))
    magnitudes = np.abs(rotated)
    axes, values = [], []
    for _ in range(min(count, rotated.shape[1])):
        axis = magnitudes.argmax(axis=1)
        axes.append(2 * axis + (rotated[rows, axis] < 0))
        values.append(magnitudes[rows, axis])
        magnitudes[rows, axis] = -1
    return np.stack(axes, axis=1).astype(np.uint32), values[0][:, None] - np.stack(
        values, axis=1
    )
