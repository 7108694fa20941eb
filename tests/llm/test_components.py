import random

from domuscope.llm.components import connected_components
from tests.llm.made_up import reference_connected_components


def test_components_match_label_propagation(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(299, leaf) for leaf in range(200, 299)],
        *[(rng.randrange(-50, 50), rng.randrange(-50, 50)) for _ in range(60)],
    ]
    degenerate_edges = [(400, 400), (None, 401), edges[0]]
    actual = connected_components(
        spark.createDataFrame(edges + degenerate_edges, "a long, b long").coalesce(2)
    ).collect()
    expected = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    )
