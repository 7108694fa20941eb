"""Group hash buckets into bounded candidate blocks without materializing candidate pairs.

Near duplicates collide in many buckets, so buckets with the same minimum node (the *leader*) are merged into one
*neighbourhood*. Two nodes that share a bucket also share a neighbourhood, and each node's payload is shuffled once
per neighbourhood instead of once per bucket or pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope.llm.execution import stored, stores_result


@stores_result
def neighbourhoods(entries: DataFrame, resides: Column | None = None) -> DataFrame:
    """Return the distinct (``leader``, ``node``) pairs for ``entries``, a table of ``node`` and ``bucket``.

    Buckets with fewer than two nodes are ignored. For multi-probe LSH, ``resides`` is true for entries indexed in
    their bucket and false for those that only probe it; a bucket then also needs at least one indexed entry.
    """
    has_indexed_entry = F.lit(True) if resides is None else F.max(resides)
    candidate_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("node").alias("leader"),
            ((F.count("*") > 1) & has_indexed_entry).alias("counts"),
        )
        .filter("counts")
    )
    return (
        entries.join(stored(candidate_buckets.drop("counts")), "bucket")
        .select("leader", "node")
        .distinct()
    )


def required_block_count(block_fraction: Column) -> Column:
    """Aggregate: count the blocks needed when each node takes ``block_fraction`` of a block, capped at 1."""
    scale = 1 << 20
    # Sum fixed-point integers so that the result does not depend on row order.
    return F.ceil(
        F.sum(F.floor(F.least(block_fraction, F.lit(1.0)) * scale)) / scale
    ).cast("int")


def node_block_id(num_blocks_col: str) -> Column:
    """Hash a ``node`` to a zero-based block id in its neighbourhood, given the block count in ``num_blocks_col``."""
    return F.pmod(F.xxhash64("leader", "node"), F.col(num_blocks_col)).cast("int")


def explode_block_ids(num_blocks_col: str) -> Column:
    """Generate one row per zero-based block id, given the block count in ``num_blocks_col``."""
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))
