"""Agglomerative clustering of weighted groups and points using Ward linkage (Ward 1963).

Merging groups of a and b points costs a * b / (a + b) times the squared distance between their centroids,
and the lowest-cost merge is always applied next. Reciprocal nearest neighbours merge regardless of
any other merges (Murtagh 1983), so many pairs can be merged in a single distributed step.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.statistics import stable_mean
from domuscope.functions.vectors import as_matrix, to_vector
from domuscope.ml.base import Estimator
from domuscope.ml.grid import pooled_points
from domuscope.ml.preprocessing import Scaler, ScalerModel
from domuscope.ml.zones import Zones, build_weighted_points
from domuscope.operators.cells import squared_distances
from domuscope.operators.neighbours import (
    NEIGHBOURS_COLUMN,
    EuclideanMetric,
    find_nearest_neighbours,
)
from domuscope.operators.reshaping import create_local_df
from domuscope.runtime import materialize, workspace

_UNKNOWN = -1
_CELLS_PER_REGION = 20


@dataclass(eq=False)
class Ward(Estimator):
    """Clusters points into ``k`` regions after pre-aggregating them on a grid sized by ``cells``.

    Regardless of input size, distributed steps merge at least half of the cells and continue until at most
    ``finish_at`` groups remain to merge on the driver. The model labels training and new points by the nearest cell.
    """

    k: int = 15
    columns: Sequence[str] = C.COORDINATES
    cells: int = 2_048
    finish_at: int = 4_096

    def _fit(self, dataset: DataFrame) -> Zones:
        scaler = Scaler(self.columns).fit(dataset)
        with workspace(dataset.sparkSession):
            points_df = build_weighted_points(dataset, self.columns)
            pooled_df = pooled_points(
                points_df, scaler, self.cells, at_least=_CELLS_PER_REGION * self.k
            )
            cells_df = materialize(
                pooled_df.withColumn("code", F.xxhash64(*self.columns))
            )
            clustered_df = _agglomerate(
                cells_df,
                cells_df,
                scaler,
                self.k,
                min(cells_df.count() // 2, self.finish_at),
            )
            regions = clustered_df.toArrow().sort_by(
                [(name, "ascending") for name in self.columns]
            )
        centroids = np.column_stack([regions[name].to_numpy() for name in self.columns])
        return Zones.fitted(
            pd.factorize(regions["group_code"].to_numpy())[0], centroids, scaler
        )


def merge_groups(
    df: DataFrame,
    key: str,
    k: int = 15,
    columns: Sequence[str] = C.COORDINATES,
    finish_at: int = 4_096,
) -> DataFrame:
    """Cluster points into ``k`` groups with exact Ward linkage, keeping points with the same ``key`` together.

    A group is identified by its lowest key, and cost ties resolve to the lowest pair of identifiers. Groups are
    merged in distributed steps until at most ``finish_at`` remain; the final merges, which are sequential,
    run on the driver using the remaining centroids.

    Returns:
        One row per ``key`` with its ``n_points``, its ``group_code`` and that group's ``group_points``.
    """
    points_df = materialize(df.select(key, *columns).dropna())
    scaler = Scaler(columns).fit(points_df)
    groups_df = materialize(
        _aggregate_groups(points_df.withColumn("copies", F.lit(1)), F.col(key), columns)
    )
    members_df = groups_df.select(
        F.col("code").alias(key), F.col("copies").alias("n_points"), "code"
    )
    return _agglomerate(groups_df, members_df, scaler, k, finish_at)


def _agglomerate(
    groups_df: DataFrame,
    members_df: DataFrame,
    scaler: ScalerModel,
    k: int,
    finish_at: int,
) -> DataFrame:
    """Merge ``groups_df`` into ``k`` groups and label ``members_df`` with its final groups, joining on ``code``."""
    columns = list(scaler.scales)
    while groups_df.count() > max(finish_at, 2 * k):
        merges_df = materialize(_find_safe_merges(groups_df, scaler, k))
        merged_code = F.coalesce("into", "code")
        groups_df = materialize(
            _aggregate_groups(
                groups_df.join(merges_df, "code", "left"), merged_code, columns
            )
        )
        reassigned_df = members_df.join(merges_df, "code", "left").withColumn(
            "code", merged_code
        )
        members_df = materialize(reassigned_df.drop("into"))

    remaining = (
        groups_df.select("code", "copies", to_vector(columns).alias("at"))
        .toArrow()
        .sort_by("code")
    )
    sizes = remaining["copies"].to_numpy()
    labels = _merge_last_groups(
        as_matrix(remaining["at"], len(columns)), sizes, scaler, k
    )
    assignments_df = create_local_df(
        groups_df.sparkSession,
        code=remaining["code"],
        group_code=remaining["code"].take(labels),
        group_points=np.bincount(labels, sizes).astype(np.int64)[labels],
    )
    return members_df.join(F.broadcast(assignments_df), "code").drop("code")


def _aggregate_groups(
    df: DataFrame, group_key: Column, columns: Sequence[str]
) -> DataFrame:
    mean_exprs = [
        stable_mean(F.col(name), F.col("copies")).alias(name) for name in columns
    ]
    return df.groupBy(group_key.alias("code")).agg(
        *mean_exprs, F.sum("copies").alias("copies")
    )


class _MergeCost(EuclideanMetric):
    """Ranks neighbours by Ward merge cost. The last coordinate holds the group size."""

    def score(
        self, squared_dists: np.ndarray, queries: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        query_sizes = queries[:, -1:]
        point_sizes = points[:, -1]
        return query_sizes * point_sizes / (query_sizes + point_sizes) * squared_dists

    def reach(self, scores: np.ndarray, queries: np.ndarray) -> np.ndarray:
        # At a given distance, a single-point neighbour has the lowest merge cost.
        return super().reach(scores * (1 + 1 / queries[:, -1]), queries)


def _find_safe_merges(groups_df: DataFrame, scaler: ScalerModel, k: int) -> DataFrame:
    """Return reciprocal nearest neighbours that are safe to merge, as ``code`` and the lower code it merges ``into``.

    The k - 1 highest-cost merges in the dendrogram must not be applied. A group never merges for less than its
    nearest-neighbour cost, so the 2 (k - 1) highest-cost candidates guarantee k - 1 merges that cost at least as
    much, and every pair that sorts before them is safe.
    """
    metric = _MergeCost([*scaler.scales.values(), math.inf])
    neighbours_df = find_nearest_neighbours(
        groups_df, groups_df, [*scaler.scales, "copies"], ["code"], 2, metric
    )
    nearest = F.filter(
        NEIGHBOURS_COLUMN, lambda neighbour: neighbour["code"] != F.col("code")
    )[0]
    candidate = F.struct(
        nearest["score"].alias("cost"),
        F.least("code", nearest["code"]).alias("into"),
        F.greatest("code", nearest["code"]).alias("code"),
    )
    candidates_df = materialize(neighbours_df.select(candidate.alias("offer")))
    cutoff_df = (
        candidates_df.orderBy(F.desc("offer"))
        .limit(2 * (k - 1) + 1)
        .agg(F.min("offer"))
    )
    reciprocal_df = candidates_df.groupBy("offer").count().where(F.col("count") == 2)
    return reciprocal_df.where(F.col("offer") <= cutoff_df.scalar()).select(
        "offer.code", "offer.into"
    )


def _merge_last_groups(
    centroids: np.ndarray, sizes: np.ndarray, scaler: ScalerModel, k: int
) -> np.ndarray:
    """Merge a bounded number of groups in memory, labelling each with the lowest group index in its final cluster.

    A merge never lowers another group's minimum cost, so a stale cost is recomputed only when it becomes the lowest.
    """
    centroids = np.array(centroids, order="F")
    sizes = sizes.astype(float)
    scales = np.array(list(scaler.scales.values()))
    labels = np.arange(len(sizes))
    nearest = np.full(len(sizes), _UNKNOWN)
    costs = np.zeros(len(sizes))
    for _ in range(len(sizes) - k):
        while nearest[group := costs.argmin()] == _UNKNOWN:
            pair_costs = (
                sizes[group]
                * sizes
                / (sizes[group] + sizes)
                * squared_distances(centroids[[group]], centroids, scales)[0]
            )
            pair_costs[np.isinf(costs)] = pair_costs[group] = np.inf
            nearest[group], costs[group] = pair_costs.argmin(), pair_costs.min()
        target, source = sorted([group, nearest[group]])
        sizes[target] += sizes[source]
        centroids[target] += (
            (centroids[source] - centroids[target]) * sizes[source] / sizes[target]
        )
        labels[labels == source] = target
        costs[source] = np.inf
        nearest[(nearest == target) | (nearest == source)] = nearest[target] = _UNKNOWN
    return labels
