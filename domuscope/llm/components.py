"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each edge points from its ``high``
node to its ``low`` node. Neither step increases the edge count or collects adjacency lists. Each needs only a node's
minimum neighbour, which is partially aggregated before the shuffle and joined back from a materialized table, so
adaptive query execution can split the edges of a high-degree node across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope.llm.execution import stored, stores_result


@stores_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``links`` is an undirected edge list with two columns. Roots have no row of their own in the result. Duplicate
    edges count once; self-loops and edges with a null endpoint are ignored.
    """
    edges = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    edges = edges.filter("low < high")
    while True:
        min_neighbours = _find_min_neighbours(edges)
        if _is_star_forest(min_neighbours):
            return min_neighbours.select("node", "root")
        edges = _large_star(edges, min_neighbours)
        edges = _small_star(edges, _find_min_neighbours(edges))


def with_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself if it is not in ``components``."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    by_node = edges.groupBy(F.col("high").alias("node"))
    return stored(
        by_node.agg(
            F.min("low").alias("root"), (F.min("low") < F.max("low")).alias("forks")
        )
    )


def _is_star_forest(min_neighbours: DataFrame) -> bool:
    """Check for convergence: no node has two smaller neighbours, or both a smaller and a larger one."""
    inner_nodes = min_neighbours.select(F.col("root").alias("node")).join(
        min_neighbours, "node", "left_semi"
    )
    return min_neighbours.filter("forks").isEmpty() and inner_nodes.isEmpty()


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(min_neighbours, F.col("low") == F.col("node"), "left")
    return stored(joined.select("high", F.coalesce("root", "low").alias("low")))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    joined = edges.join(min_neighbours, F.col("high") == F.col("node"))
    high = F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low"))
    return stored(
        joined.select(high.alias("high"), F.col("root").alias("low")).distinct()
    )
