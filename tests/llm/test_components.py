from itertools import pairwise
from random import Random

from feescope.llm.components import connected_components
from feescope.workspace import create_small_dataframe
from tests.llm.corpus import naive_connected_components


def test_components_match_reference_for_chains_stars_and_self_loops(either_size, spark):
    rng = Random(3)
    ids = rng.sample(range(-(10**6), 10**6), 400)
    edges = [
        *pairwise(ids[:120]),
        *((ids[120], leaf) for leaf in ids[121:300]),
        (5, 5),
        (2**63 - 1, -(2**63)),
    ]
    edges += [tuple(rng.sample(ids[300:], 2)) for _ in range(45)] * 2
    actual = connected_components(
        create_small_dataframe(spark, edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        naive_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert connected_components(
        create_small_dataframe(spark, [], "node long, other long")
    ).isEmpty()
