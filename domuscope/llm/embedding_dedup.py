"""Cluster near-duplicate embeddings by cosine similarity, using cross-polytope LSH.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each vector is rotated by three rounds
of random sign flips and a fast Hadamard transform, then hashed to its nearest signed axis. A table's bucket id combines
several such hashes. Besides its own bucket, a vector probes those where one hash uses the second-nearest axis.

Exact duplicates are collapsed first. Candidates are verified by cosine similarity in tiles of bounded size. Each tile
emits only link counts per vector and its local connected components, so pairs are never materialized as rows.

In a hot (oversized) neighbourhood, the vectors within half the threshold angle of the centroid form a *clique*. By the
triangle inequality they are all linked, so one similarity per vector replaces their pairwise comparisons. Only the
outliers outside the largest clique are compared with the rest, so the cost is the neighbourhood size times the number
of outliers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope.llm.candidates import node_block_id, explode_block_ids, neighbourhoods
from domuscope.llm.components import connected_components, with_component_root
from domuscope.llm.execution import prepare_python_workers, stored, stores_result

_FEWEST_AXES = 64
_VALUES_AT_ONCE = 1 << 16
_CENTRE_STEPS = 1 << 16
_ROUNDING_MARGIN = 1e-9
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column, whose length must be a power of two."""
    dim, num_vectors = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, num_vectors)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe cross-polytope LSH and its settings for near-duplicate detection.

    Attributes:
        threshold: Minimum cosine similarity of linked vectors. A lower value needs more tables for the same recall.
        tables: Number of independent hash tables.
        hashes: Number of hashes per bucket id. Each divides random collisions by twice the dimension (at least 128).
        probes: Number of buckets a vector probes per table, including its own; at most ``hashes + 1``.
        block_rows: Approximate maximum number of vectors on each side of a tile.
    """

    threshold: float = 0.98
    tables: int = 12
    hashes: int = 4
    probes: int = 4
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.probes <= self.hashes + 1):
            raise ValueError(
                "threshold must lie in (0, 1] and probes between 1 and hashes + 1"
            )
        if min(self.tables, self.hashes, self.block_rows) < 1:
            raise ValueError("tables, hashes and block_rows must be positive")

    @property
    def clique_cosine(self) -> float:
        """The cosine of half the threshold angle. Any two vectors at least this similar to a third are linked."""
        return math.sqrt((1 + self.threshold) / 2) + _ROUNDING_MARGIN

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids that each row probes, grouped by table, with its own bucket first in each group."""
        dim = max(_FEWEST_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (self.tables, self.hashes, 3, dim, 1)
        )
        batch_size = max(_VALUES_AT_ONCE // dim, 1)
        results = []
        for start in range(0, len(vectors), batch_size):
            batch = _rescale_vectors(vectors[start : start + batch_size])
            columns = np.zeros((dim, len(batch)), np.float32)
            columns[: batch.shape[1]] = batch.T
            results.append(
                np.vstack(
                    [
                        self._visits(columns, table, signs[table])
                        for table in range(self.tables)
                    ]
                ).T
            )
        return np.vstack(results)

    def _visits(self, columns: np.ndarray, table: int, signs: np.ndarray) -> np.ndarray:
        first, second, margin = map(
            np.array,
            zip(*[_find_nearest_axes(columns, rotation) for rotation in signs]),
        )
        multipliers = np.cumprod(
            np.full((self.hashes, 1), _ODD_MULTIPLIER), axis=0
        ).astype(np.int64)
        primary = (first * multipliers).sum(axis=0) + table
        probe_order = np.argsort(margin, axis=0, kind="stable")[: self.probes - 1]
        return np.vstack(
            [
                primary,
                primary
                + np.take_along_axis(
                    (second - first) * multipliers, probe_order, axis=0
                ),
            ]
        )


def _find_nearest_axes(
    columns: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nearest and second-nearest signed axis of each rotated column, and the margin between them."""
    for signs in rotation:
        columns = hadamard_transform(columns * signs)
    scores = np.hstack([columns.T, -columns.T])
    row_idx = np.arange(columns.shape[1])
    first = scores.argmax(axis=1)
    best_score = scores[row_idx, first]
    scores[row_idx, first] = -np.inf
    second = scores.argmax(axis=1)
    return first, second, best_score - scores[row_idx, second]


@stores_result
def near_duplicate_vectors(
    rows: DataFrame,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Return each row's id, ``n_links`` (the number of other rows linked to it), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id is kept. Vectors are
    compared only if they have the same length and, if ``within`` names a column, the same value in it. Pairs below the
    threshold are never linked.

    A vector that is null, empty or all zeros, or has a null or non-finite element, has no links. Neither does a row
    with a null ``within`` value or a null id; the latter is kept, with a null component. Duplicate rows are linked to
    each other and get the same result; an id with several vectors may merge their components. Other columns are
    ignored, and an empty input produces an empty result.
    """
    prepare_python_workers(rows.sparkSession)
    vectors = _digest_vectors(rows, id_col, vector_col, within)
    by_vector = vectors.filter("digest IS NOT NULL").groupBy(
        "digest", "scope", "vector"
    )
    nodes = stored(
        by_vector.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    probes = stored(_visits(nodes, hashing)).select(
        "node", "scope", F.posexplode("buckets").alias("probe", "code")
    )
    entries = probes.select(
        "node", "probe", F.xxhash64("scope", "code").alias("bucket")
    )
    members = neighbourhoods(entries, resides=F.col("probe") % hashing.probes == 0)

    hot_leaders = stored(
        members.groupBy("leader").count().filter(F.col("count") > hashing.block_rows)
    )
    # The collected list is bounded: a node has at most one leader per probed bucket.
    candidates = stored(
        members.groupBy("node")
        .agg(F.collect_list("leader").alias("leaders"))
        .join(nodes, "node")
    )
    cliques = stored(_assign_cliques(candidates, hot_leaders, hashing))
    partials = stored(
        _verified(candidates, hot_leaders, cliques, hashing).unionByName(
            _summarize_cliques(cliques)
        )
    )
    link_counts = partials.groupBy("digest").agg(F.sum("links").alias("links"))
    components = with_component_root(
        nodes.select("digest", "node", "copies"),
        connected_components(partials.select("node", "root")),
    )
    row_id = F.col("id")
    return (
        vectors.select("id", "digest")
        .join(stored(components.join(link_counts, "digest", "left")), "digest", "left")
        .select(
            row_id.alias(id_col),
            (
                F.coalesce("links", F.lit(0))
                + F.coalesce(F.col("copies") - 1, F.lit(0))
            ).alias("n_links"),
            F.coalesce("root", row_id).alias("component_id"),
            F.coalesce("root", row_id).eqNullSafe(row_id).alias("kept"),
        )
    )


def _digest_vectors(
    rows: DataFrame, id_col: str, vector_col: str, within: str | None
) -> DataFrame:
    """Return ``id``, ``vector``, comparison ``scope`` and, for valid rows, a 128-bit ``digest`` of vector and scope."""
    label = F.col(within) if within else F.lit(0)
    renamed = rows.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).alias("vector"),
        label.alias("label"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite
        & F.exists("vector", lambda value: value != 0)
        & F.expr("id IS NOT NULL AND label IS NOT NULL")
    )
    scope = F.struct("label", F.size("vector").alias("length"))
    digest = F.struct(
        *[
            F.xxhash64(F.lit(half), scope, "vector").alias(half)
            for half in ("high", "low")
        ]
    )
    return renamed.select(
        "id", "vector", scope.alias("scope"), F.when(is_valid, digest).alias("digest")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _visits(nodes: DataFrame, hashing: CrossPolytopeLSH) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in lengths.unique():
                same_length = batch.filter(pc.equal(lengths, length))
                codes = hashing.buckets(_to_matrix(same_length["vector"]))
                buckets = pa.FixedSizeListArray.from_arrays(
                    codes.ravel(), codes.shape[1]
                ).cast(pa.list_(pa.int64()))
                yield same_length.select(["node", "scope"]).append_column(
                    "buckets", buckets
                )

    schema = nodes.select(
        "node", "scope", F.lit(None).cast("array<long>").alias("buckets")
    ).schema
    return nodes.select("node", "scope", "vector").mapInArrow(assign_buckets, schema)


def _cosine_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(ones).to_numpy()
    cosines = np.empty(len(lengths))
    for length in np.unique(lengths):
        left, right = (
            _rescale_vectors(_to_matrix(side.filter(lengths == length)))
            for side in (ones, others)
        )
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        cosines[lengths == length] = (left * right).sum(axis=1) / np.where(
            norms > 0, norms, 1
        )
    return pa.array(cosines)


def _explode_leaders(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("leader", F.explode("leaders"))


def _compute_hot_bucket_centroids(hot_members: DataFrame) -> DataFrame:
    """Compute each hot neighbourhood's ``centre`` by summing its rescaled vectors, as integers for determinism."""
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector")).alias("peak")
    return (
        hot_members.select("leader", "scope", "vector", max_abs)
        .select(
            "leader", "scope", "peak", F.posexplode("vector").alias("axis", "value")
        )
        .groupBy("leader", "scope", "axis")
        .agg(
            F.sum(
                F.rint(F.col("value") / F.col("peak") * _CENTRE_STEPS).cast("long")
            ).alias("total")
        )
        .groupBy("leader", "scope")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "total")))["total"].alias(
                "centre"
            )
        )
    )


def _assign_cliques(
    candidates: DataFrame, crowded: DataFrame, hashing: CrossPolytopeLSH
) -> DataFrame:
    """Assign candidates near a hot neighbourhood's centroid to its ``clique``, preferring the largest neighbourhood."""
    hot_members = _explode_leaders(candidates).join(crowded, "leader")
    return (
        hot_members.join(
            stored(_compute_hot_bucket_centroids(hot_members)), ["leader", "scope"]
        )
        .filter(
            F.arrow_udf(_cosine_similarities, "double")("vector", "centre")
            >= hashing.clique_cosine
        )
        .groupBy("digest", "node", "copies")
        .agg(
            F.max(F.struct("count", F.xxhash64("leader", "scope").alias("clique")))[
                "clique"
            ].alias("clique")
        )
    )


def _summarize_cliques(cliques: DataFrame) -> DataFrame:
    totals = stored(
        cliques.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    return cliques.join(totals, "clique").selectExpr(
        "digest", "node", "root", "total - copies AS links"
    )


def _plan_blocks(
    crowded: DataFrame, labelled_candidates: DataFrame, block_rows: int
) -> DataFrame:
    """Return each hot neighbourhood's largest clique (``main``) and its block counts.

    ``main_blocks`` is the number of blocks for that clique and ``stray_blocks`` the number for the outliers.
    """

    def count_blocks(num_rows: Column) -> Column:
        return F.ceil(num_rows / block_rows).cast("int")

    hot_members = _explode_leaders(labelled_candidates).join(
        crowded, "leader", "left_semi"
    )
    clique_sizes = hot_members.groupBy("leader", "clique").agg(
        F.count("*").alias("size")
    )
    return clique_sizes.groupBy("leader").agg(
        F.max(F.struct("size", "clique"))["clique"].alias("main"),
        count_blocks(F.max("size")).alias("main_blocks"),
        count_blocks(F.sum("size") - F.max("size")).alias("stray_blocks"),
    )


def _verified(
    candidates: DataFrame,
    crowded: DataFrame,
    cliques: DataFrame,
    hashing: CrossPolytopeLSH,
) -> DataFrame:
    """Verify candidates tile by tile and return each tile's link counts and local component roots.

    A tile compares a block of outliers with itself or with another block of the same neighbourhood. A vector outside
    all cliques is treated as a singleton clique, and a neighbourhood that is not hot as a single block of outliers.
    """
    labelled = candidates.join(cliques.select("digest", "clique"), "digest", "left")
    labelled = labelled.withColumn("clique", F.coalesce("clique", "digest.high"))
    in_main = F.col("clique") == F.col("main")
    outlier_blocks = F.col("stray_blocks")
    block_id = F.when(in_main, outlier_blocks + node_block_id("main_blocks")).otherwise(
        node_block_id("stray_blocks")
    )
    tiles = (
        _explode_leaders(labelled)
        .join(
            stored(_plan_blocks(crowded, labelled, hashing.block_rows)),
            "leader",
            "left",
        )
        .fillna({"stray_blocks": 1, "main_blocks": 0})
        .filter(outlier_blocks > 0)
        .withColumns(
            {
                "block": block_id,
                "faced": outlier_blocks
                + F.when(in_main, 0).otherwise(F.col("main_blocks")),
            }
        )
        .withColumn("facing", explode_block_ids("faced"))
        .withColumns(
            {
                "tile_row": F.least("block", "facing"),
                "tile_column": F.greatest("block", "facing"),
            }
        )
        .groupBy("leader", "scope", "tile_row", "tile_column")
    )
    schema = candidates.selectExpr(
        "digest", "node", "node AS root", "copies AS links"
    ).schema
    return tiles.applyInArrow(lambda tile: _link_tile(tile, hashing.threshold), schema)


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    vectors = _rescale_vectors(_to_matrix(tile["vector"]))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("tile_row", "tile_column")
    )
    linked = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    if tile["tile_row"][0] == tile["tile_column"][0]:
        linked = np.triu(linked, 1)
    cliques = tile["clique"].to_numpy()
    linked &= cliques[left, None] != cliques[right]
    # To avoid double counting, a pair that shares several neighbourhoods counts only under the smallest leader.
    membership = _earlier_leader_membership(tile)
    left_idx, right_idx = np.nonzero(
        linked & (membership[left] @ membership[right].T == 0)
    )
    src = np.concatenate([left[left_idx], right[right_idx]])
    dst = np.concatenate([right[right_idx], left[left_idx]])

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    result = {
        "digest": tile["digest"],
        "node": tile["node"],
        "root": tile["node"].take(roots),
        "links": link_counts,
    }
    return pa.table(result).filter(link_counts > 0)


def _earlier_leader_membership(tile: pa.Table) -> np.ndarray:
    """Return a 0/1 membership matrix with a row per node and a column per leader smaller than the tile's leader."""
    leader_lists = tile["leaders"].combine_chunks()
    leaders = pc.list_flatten(leader_lists)
    row_idx = pc.list_parent_indices(leader_lists)
    is_smaller = pc.less(leaders, tile["leader"][0])
    encoded = leaders.filter(is_smaller).dictionary_encode()
    membership = np.zeros((len(tile), len(encoded.dictionary)), np.float32)
    membership[row_idx.filter(is_smaller).to_numpy(), encoded.indices.to_numpy()] = 1
    return membership
