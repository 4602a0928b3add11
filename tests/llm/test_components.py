import random

import numpy as np
import pytest

from shoptrail.llm.components import connected_components, compute_star_edges
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import to_sorted_tuples
from tests.llm.support import reference_connected_components


def build_mixed_graph() -> list[tuple[int, int]]:
    """Return the edges of a long shuffled path, an ascending path, a star centred on the largest ID and a random graph."""
    rng = random.Random(4)
    path = rng.sample(range(-300, 300), 600)
    return [
        *zip(path, path[1:]),
        *((node, node + 1) for node in range(1000, 1300)),
        *((2**63 - 1, leaf) for leaf in range(2000, 2500)),
        *(tuple(rng.sample(range(3000, 3600), 2)) for _ in range(300)),
    ]


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["shuffled", "broadcast"])
def test_components_match_brute_force_across_partitions(
    spark, many_partitions, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    edges = build_mixed_graph()
    edges_df = create_dataframe(
        spark, [*edges, *edges[:50], (7777, 7777), (None, 8888)], "a bigint, b bigint"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_sorted_tuples(connected_components(edges_df)) == to_sorted_tuples(
        expected.items()
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_dataframe(spark, [], "a bigint, b bigint")
    ).isEmpty()


def test_star_edges_preserve_connected_components():
    edges = build_mixed_graph()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = compute_star_edges(*np.array(edges).T).to_pydict()
    assert dict(zip(actual["node"], actual["root"])) == {
        node: root for node, root in expected.items() if node != root
    }
