"""An exact k-nearest-neighbour join that avoids a cross join.

1. Partition space into cells of similar row count using a bounded sample, and assign points to cells.
2. Search each query's own cell to get an upper bound on the distance to its neighbours.
3. Search the other cells within that radius; for most queries there are none.

Dense cells are salted on both sides, points by ``chunk`` and queries by ``lane``, so that the work
per task is bounded regardless of data skew.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from domuscope.functions.hashing import hash_bucket
from domuscope.functions.vectors import (
    apply_to_vectors,
    as_matrix,
    is_complete,
    sample_distinct_vectors,
    to_vector,
)
from domuscope.operators.cells import Cells, squared_distances
from domuscope.operators.reshaping import create_local_df
from domuscope.runtime import materialize

NEIGHBOURS_COLUMN = "neighbours"

_SAMPLE_PER_CELL = 16
_SAMPLING_BUCKETS = 256
_POINTS_PER_PROBE, _QUERIES_PER_PROBE = 128, 512


@dataclass(frozen=True)
class EuclideanMetric:
    """Orders neighbours by squared distance, after dividing each difference by its axis' scale.

    Attributes:
        decimals: Round squared distances to this many decimals, so that nearly equal distances tie.
        slack: Relative tolerance. Skip cells that cannot contain a point closer by more than this
            fraction. The k-th neighbour is then at most 1 + ``slack`` times as far away as the true one.
    """

    scales: Sequence[float]
    decimals: int | None = None
    slack: float = 0.0

    def score(
        self, sq_distances: np.ndarray, queries: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Convert a query-by-point matrix of squared distances to the scores that rank neighbours."""
        return (
            sq_distances if self.decimals is None else sq_distances.round(self.decimals)
        )

    def reach(self, scores: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the squared search radius each query needs to match or improve on its score."""
        margin = 0.0 if self.decimals is None else 10.0**-self.decimals
        return (scores + margin) * (1 + 1e-12) / (1 + self.slack) ** 2


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for the join. None of them changes the result of an exact search.

    Attributes:
        cell_rows: Target number of points per cell.
        max_cells: Maximum number of cells. Bounds the sample and the spatial index sent to every task.
        task_rows: Maximum number of points, and of queries, per search task.
    """

    cell_rows: int = 8_192
    max_cells: int = 65_536
    task_rows: int = 262_144


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    coordinates: Sequence[str],
    payload_cols: Sequence[str],
    k: int,
    metric: EuclideanMetric,
    config: PartitionConfig = PartitionConfig(),
    recall: float = 1.0,
) -> DataFrame:
    """Add each query's ``k`` nearest points as the array column ``neighbours``, nearest first.

    A neighbour is a struct of its ``score``, the point's ``payload_cols``, which also break ties
    in ascending order, and its ``squared_distance``. Duplicate points count separately. Points
    without finite coordinates are ignored, and queries without them get a null array.

    At least a ``recall`` fraction of the queries is searched exactly. Below 1, the queries with the most
    candidate cells skip the second pass and keep the ``k`` neighbours found in their own cell.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall must lie between 0 and 1")
    valid_points = points.filter(is_complete(coordinates)).select(
        *coordinates, F.struct(*payload_cols).alias("point")
    )
    n_locations = valid_points.agg(
        F.approx_count_distinct(F.xxhash64(*coordinates))
    ).first()[0]
    if n_locations == 0:
        return queries.withColumn(
            NEIGHBOURS_COLUMN, F.lit(None).cast(_neighbours_type(valid_points))
        )

    search = _CellSearch(valid_points, n_locations, coordinates, k, metric, config)
    # The generated IDs are non-deterministic, so materialize them before use.
    id_cols = {"_query": F.monotonically_increasing_id(), "_cell": search.cell_of_row()}
    indexed_queries = materialize(queries.withColumns(id_cols))
    query_vectors = indexed_queries.select(
        "_query", to_vector(coordinates).alias("at"), F.col("_cell").alias("cell")
    )
    first_pass = materialize(search.in_own_cells(query_vectors))
    second_pass = search.in_other_cells(
        first_pass if recall == 1 else _select_second_pass_queries(first_pass, recall)
    )
    candidates = first_pass.select("_query", NEIGHBOURS_COLUMN).union(
        second_pass.select("_query", NEIGHBOURS_COLUMN)
    )
    top_k = F.slice(
        F.sort_array(F.flatten(F.collect_list(NEIGHBOURS_COLUMN))), 1, k
    ).alias(NEIGHBOURS_COLUMN)
    return indexed_queries.join(
        candidates.groupBy("_query").agg(top_k), "_query", "left"
    ).select(*queries.columns, NEIGHBOURS_COLUMN)


def _select_second_pass_queries(first_pass: DataFrame, recall: float) -> DataFrame:
    """Select queries with fewer than k neighbours, then those with the fewest candidate cells until ``recall`` is met."""
    # Bucket costs on a log2 scale and break ties by hash, so at most a few thousand values are collected.
    cost_tier = F.ceil(F.log2(F.greatest(F.size("in_reach"), F.lit(1))))
    cost = F.when(
        F.col("worst") < math.inf,
        cost_tier * _SAMPLING_BUCKETS + hash_bucket(_SAMPLING_BUCKETS, "at"),
    ).otherwise(0)
    costs, counts = np.array(
        [(0, 0), *sorted(first_pass.groupBy(cost).count().collect())]
    ).T
    return first_pass.filter(
        cost <= int(costs[np.searchsorted(counts.cumsum(), recall * counts.sum())])
    )


def _neighbours_type(points: DataFrame) -> ArrayType:
    score_field, distance_field = (
        StructField(name, DoubleType()) for name in ("score", "squared_distance")
    )
    return ArrayType(
        StructType([score_field, *points.schema["point"].dataType, distance_field])
    )


class _CellSearch:
    """A two-pass neighbour search over points partitioned by cell and chunk."""

    def __init__(
        self,
        points: DataFrame,
        n_locations: int,
        coordinates: Sequence[str],
        k: int,
        metric: EuclideanMetric,
        config: PartitionConfig,
    ):
        self.coordinates = coordinates
        self.k = k
        self.metric = metric
        self.sizing = config
        target_cells = min(math.ceil(n_locations / config.cell_rows), config.max_cells)
        sample = sample_distinct_vectors(
            points, coordinates, target_cells * _SAMPLE_PER_CELL, n_locations
        )
        self.cells = Cells.around(sample, np.array(metric.scales), _SAMPLE_PER_CELL)

        # Only the first k points with identical coordinates can be selected. Spark also applies this limit
        # before the shuffle, so a hot key never sends all of its rows to one task.
        row_number = F.row_number().over(
            Window.partitionBy(*coordinates).orderBy("point")
        )
        first_k = points.withColumn("place", row_number).filter(F.col("place") <= k)
        assigned_points = materialize(first_k.withColumn("cell", self.cell_of_row()))

        bounds = {"low": F.min, "high": F.max}
        corners = [
            F.array(*map(bound, coordinates)).alias(name)
            for name, bound in bounds.items()
        ]
        extents = (
            assigned_points.groupBy("cell")
            .agg(F.count("*").alias("count"), *corners)
            .toArrow()
        )
        low, high = (as_matrix(extents[name], len(coordinates)) for name in bounds)
        self.cells = self.cells.with_bounds(extents["cell"].to_numpy(), low, high)
        chunk_counts = np.ceil(extents["count"].to_numpy() / config.task_rows).astype(
            np.int32
        )
        # Safe to broadcast: one row per cell, and there are no more cells than sampled points.
        self.chunks = F.broadcast(
            create_local_df(
                points.sparkSession, cell=extents["cell"], chunks=chunk_counts
            )
        )
        self.points = assigned_points.join(self.chunks, "cell").select(
            "cell",
            hash_bucket(F.col("chunks"), *coordinates, "place").alias("chunk"),
            to_vector(coordinates).alias("at"),
            "point",
        )

    def cell_of_row(self) -> Column:
        return apply_to_vectors(self.cells.locate, self.coordinates, "long")

    def in_own_cells(self, queries: DataFrame) -> DataFrame:
        """Search one chunk of each query's cell, and list the cells within the resulting search radius in ``in_reach``."""
        cells, metric = self.cells, self.metric

        def find_cells_in_radius(
            query_vectors: pa.Array, score_bounds: pa.Array
        ) -> pa.Array:
            return _find_candidate_cells(cells, metric, query_vectors, score_bounds)

        query_chunks = queries.join(self.chunks, "cell").withColumns(
            {"chunk": hash_bucket(F.col("chunks"), "at"), "worst": F.lit(math.inf)}
        )
        return self._search(query_chunks).withColumn(
            "in_reach",
            F.arrow_udf(find_cells_in_radius, "array<bigint>")("at", "worst"),
        )

    def in_other_cells(self, first_pass: DataFrame) -> DataFrame:
        """Search every remaining chunk that could match or improve on a query's current k-th best score."""
        chunk_key = F.struct("cell", "chunk")
        query_chunks = (
            first_pass.select(
                "_query", "at", "worst", chunk_key.alias("home"), "in_reach"
            )
            .withColumn("cell", F.explode("in_reach"))
            .join(self.chunks, "cell")
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .filter(chunk_key != F.col("home"))
        )
        return self._search(query_chunks)

    def _search(self, query_chunks: DataFrame) -> DataFrame:
        """Cogroup each chunk with its queries, salted by ``lane``, and search each group."""
        chunk_keys = ["cell", "chunk"]
        n_salts = F.col("lanes")
        required_salts = F.ceil(F.count("*") / self.sizing.task_rows).cast("int")
        # Only one row per chunk, so collect the counts instead of materializing a table.
        salt_counts = query_chunks.sparkSession.createDataFrame(
            query_chunks.groupBy(chunk_keys)
            .agg(required_salts.alias("lanes"))
            .toArrow()
        )
        salted_queries = query_chunks.join(salt_counts, chunk_keys, "left").select(
            *chunk_keys,
            hash_bucket(n_salts, "_query").alias("lane"),
            "_query",
            "at",
            "worst",
        )
        replicated_points = self.points.join(salt_counts, chunk_keys).withColumn(
            "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        neighbours_field = StructField(NEIGHBOURS_COLUMN, _neighbours_type(self.points))
        k = self.k
        metric = self.metric
        group_keys = (*chunk_keys, "lane")
        return (
            salted_queries.groupBy(*group_keys)
            .cogroup(replicated_points.groupBy(*group_keys))
            .applyInArrow(
                lambda query_batch, chunk: _search_chunk(query_batch, chunk, k, metric),
                StructType([*salted_queries.schema, neighbours_field]),
            )
        )


def _build_list_array(
    row_indices: np.ndarray, n_rows: int, items: pa.Array
) -> pa.ListArray:
    """Group ``items`` into ``n_rows`` lists by ``row_indices``, which must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def _find_candidate_cells(
    cells: Cells,
    metric: EuclideanMetric,
    query_vectors: pa.Array,
    score_bounds: pa.Array,
) -> pa.Array:
    queries = as_matrix(query_vectors, len(cells.scales))
    pairs = [np.empty((0, 2), np.int64)]
    for cell, query_idx in cells.within(
        queries, metric.reach(score_bounds.to_numpy(), queries)
    ):
        pairs.append(np.column_stack([query_idx, np.full(len(query_idx), cell)]))
    query_idx, cell_ids = np.concatenate(pairs).T
    order = np.argsort(query_idx, kind="stable")
    return _build_list_array(query_idx[order], len(queries), pa.array(cell_ids[order]))


def _search_chunk(
    query_batch: pa.Table, chunk: pa.Table, k: int, metric: EuclideanMetric
) -> pa.Table:
    """Find each query's nearest points in one chunk, and tighten its score bound in ``worst``."""
    n_dims = len(metric.scales)
    queries = as_matrix(query_batch["at"], n_dims)
    points = as_matrix(chunk["at"], n_dims)
    score_bounds = query_batch["worst"].to_numpy().copy()
    query_idx, scores, point_idx, sq_distances = _find_candidate_neighbours(
        queries, points, score_bounds, k, metric
    )

    payload = chunk["point"].combine_chunks().take(point_idx)
    names = ["score", *[field.name for field in payload.type], "squared_distance"]
    candidates = pa.record_batch([scores, *payload.flatten(), sq_distances], names)
    sort_keys = [(name, "ascending") for name in ("_row", *names)]
    order = pc.sort_indices(
        candidates.append_column("_row", query_idx),
        sort_keys,
        null_placement="at_start",
    ).to_numpy()
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k_idx = order[ranks < k]
    kth_idx = order[ranks == k - 1]

    score_bounds[query_idx[kth_idx]] = scores[kth_idx]
    neighbours = _build_list_array(
        query_idx[top_k_idx],
        len(query_batch),
        candidates.take(top_k_idx).to_struct_array(),
    )
    return (
        query_batch.drop_columns("worst")
        .append_column("worst", pa.array(score_bounds))
        .append_column(NEIGHBOURS_COLUMN, neighbours)
    )


def _find_candidate_neighbours(
    queries: np.ndarray,
    points: np.ndarray,
    score_bounds: np.ndarray,
    k: int,
    metric: EuclideanMetric,
) -> list[np.ndarray]:
    """Return query indices, scores, point indices and squared distances for a superset of each query's top k.

    Runs the join's two-pass search locally, and tightens ``score_bounds`` in place.
    """
    scales = np.array(metric.scales)
    cells = Cells.around(points, scales, _POINTS_PER_PROBE)
    members = cells.members(points)
    query_cells = cells.locate(queries)
    sq_radii = metric.reach(score_bounds, queries)
    candidates = [
        (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0))
    ]

    def probe_cell(cell: int, query_idx: np.ndarray) -> None:
        query_batch = queries[query_idx]
        cell_points = points[members[cell]]
        sq_distances = squared_distances(query_batch, cell_points, scales)
        scores = metric.score(sq_distances, query_batch, cell_points)
        if len(cell_points) >= k:
            score_bounds[query_idx] = np.minimum(
                score_bounds[query_idx], np.partition(scores, k - 1, axis=1)[:, k - 1]
            )
            sq_radii[query_idx] = metric.reach(score_bounds[query_idx], query_batch)
        row_idx, col_idx = matches = np.nonzero(scores <= score_bounds[query_idx, None])
        candidates.append(
            (
                query_idx[row_idx],
                scores[matches],
                members[cell][col_idx],
                sq_distances[matches],
            )
        )

    second_pass = (
        (cell, query_idx[query_cells[query_idx] != cell])
        for cell, query_idx in cells.within(queries, sq_radii)
    )
    for cell, query_idx in itertools.chain(cells.members(queries).items(), second_pass):
        for start in range(0, len(query_idx), _QUERIES_PER_PROBE):
            probe_cell(cell, query_idx[start : start + _QUERIES_PER_PROBE])
    return [np.concatenate(parts) for parts in zip(*candidates)]
