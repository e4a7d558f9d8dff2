import numpy as np
import pytest

from feescope.llm.cross_polytope import (
    CrossPolytope,
    hadamard_transform,
    probes_collide,
    normalize_rows,
)
from feescope.llm.embeddings import near_duplicate_vectors
from feescope.workspace import create_small_dataframe
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_neighbours(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=vectors.shape)
    noise = normalize_rows(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    columns = np.random.default_rng(0).normal(size=(16, 5))
    np.testing.assert_allclose(hadamard_transform(columns.copy()), matrix @ columns)


@pytest.mark.parametrize(
    ("n_vectors", "dimension"), [(100, 3), (10**4, 64), (10**8, 64), (10**6, 300)]
)
def test_held_out_pairs_at_similarity_threshold_collide_at_any_scale(
    n_vectors, dimension
):
    lsh = CrossPolytope.tuned(n_vectors, dimension, 0.93, 0.999)
    vectors = normalize_rows(np.random.default_rng(8).normal(size=(2000, dimension)))
    cells = lsh.cells(vectors)
    neighbour_cells = lsh.cells(make_neighbours(vectors, 0.93, 9))
    assert probes_collide(cells, neighbour_cells).any(axis=1).mean() >= 0.995
    assert (
        dimension < 64
        or probes_collide(cells, neighbour_cells[::-1]).any(axis=1).mean() < 0.02
    )


def test_edges_and_groups_match_brute_force_when_skewed_buckets_are_tiled(
    either_size, spark
):
    bases = normalize_rows(np.random.default_rng(1).normal(size=(60, 48)))
    clusters = np.vstack(
        [
            make_neighbours(bases[[0] * 90], 0.98, 2),
            make_neighbours(bases[[0, 1] * 120], 0.993, 6),
        ]
    )
    similar = make_neighbours(bases, 0.96, 3)
    below_threshold = make_neighbours(bases, 0.9299, 4)
    vectors = np.vstack(
        [
            bases,
            7 * similar,
            below_threshold,
            make_neighbours(similar, 0.95, 5),
            clusters,
            bases[[1] * 50],
            bases,
        ]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - len(bases)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    groups = corpus.naive_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = list(zip(groups, vectors.tolist(), labels.astype(int).tolist(), strict=True))
    result_df = near_duplicate_vectors(
        create_small_dataframe(spark, rows, SCHEMA), recall=0.99999, part_size=16
    )
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), group, i == group) for i, group in groups.items()
    ]


def test_edge_case_vectors_produce_no_false_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0], None),
        (13, [1.0], None),
    ]
    rows += [(20, [3.0, 4.0], 1), (21, [3e300, 4e300], 1), (22, [3e-310, 4e-310], 1)]
    rows += [
        (23, [3.0, 4.0, 0.0], 1),
        (24, [-1.0], 1),
        (24, [-1.0], 1),
        (None, [3.0, 4.0], 1),
    ]
    actual = near_duplicate_vectors(
        corpus.with_clashing_columns(create_small_dataframe(spark, rows, SCHEMA))
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 23, None]] + [
        (24, 1, 24, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(create_small_dataframe(spark, [], SCHEMA)).isEmpty()
