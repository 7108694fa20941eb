"""Location zones: nearest-centre cluster assignment and the statistics used to update centres."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.statistics import stable_mean
from domuscope.functions.vectors import apply_to_vectors, as_matrix, to_vector
from domuscope.ml.base import Model, Persistable
from domuscope.ml.preprocessing import ScalerModel
from domuscope.operators.cells import nearest_centres, squared_norms
from domuscope.operators.reshaping import create_local_df
from domuscope.runtime import materialize, ship_package

# All centres are sent to every task, so the number of centres per model is capped.
MAX_CENTRES = 1_000_000


def _nearest_labels(
    labels: np.ndarray, points: np.ndarray, **geometry: np.ndarray
) -> np.ndarray:
    return labels[nearest_centres(points, **geometry)]


def build_weighted_points(
    df: DataFrame, columns: Sequence[str] = C.COORDINATES
) -> DataFrame:
    """Return distinct non-null locations with their row count in ``copies``, materialized for reuse."""
    located_df = df.dropna(subset=list(columns))
    return materialize(located_df.groupBy(*columns).agg(F.count("*").alias("copies")))


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster point count, mean and sum of squared distances to the centre."""

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray


@dataclass(eq=False)
class Zones(Model, Persistable):
    """Model that adds a ``cluster`` column with the label of the nearest centre.

    The label is null if coordinates are missing or there are no centres. Distance is Euclidean
    after dividing each difference by that centre's scale. Ties go to the centre listed first.
    Several centres may share a label. ``scaler`` is the scaler used to fit the model, if any.
    """

    labels: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    columns: Sequence[str] = C.COORDINATES
    scaler: ScalerModel | None = None

    @classmethod
    def fitted(
        cls, labels: np.ndarray, centres: np.ndarray, scaler: ScalerModel
    ) -> Self:
        scales = np.tile(list(scaler.scales.values()), (len(centres), 1))
        return cls(labels, centres, scales, tuple(scaler.scales), scaler)

    @classmethod
    def from_table(
        cls, centres_df: DataFrame, columns: Sequence[str] = C.COORDINATES
    ) -> Self:
        """Build a model from ``zone_id``, coordinate and ``<coordinate>_scale`` columns.

        A scale of 0 is replaced with 1.
        """
        scale_columns = [f"{name}_scale" for name in columns]
        vectors_df = centres_df.select(
            C.ZONE, to_vector(columns).alias("at"), to_vector(scale_columns).alias("by")
        )
        arrow_table = vectors_df.limit(MAX_CENTRES + 1).toArrow().sort_by(C.ZONE)
        if len(arrow_table) > MAX_CENTRES:
            raise ValueError(
                f"over {MAX_CENTRES} centres: use the nearest-neighbour join instead"
            )
        centres, scales = (
            as_matrix(arrow_table[name], len(columns)) for name in ("at", "by")
        )
        return cls(
            arrow_table[C.ZONE].to_numpy(),
            centres,
            np.where(scales == 0, 1.0, scales),
            columns,
        )

    def to_table(self, spark: SparkSession, **extra_columns: np.ndarray) -> DataFrame:
        """Return one row per centre in the :meth:`from_table` schema, plus any ``extra_columns``."""
        return create_local_df(
            spark,
            **{C.ZONE: self.labels},
            **dict(zip(self.columns, self.centres.T)),
            **{
                f"{name}_scale": scale
                for name, scale in zip(self.columns, self.scales.T)
            },
            **extra_columns,
        )

    def label(self) -> Column:
        """Return an expression for the label of each row's nearest centre."""
        if not len(self.centres):
            return F.lit(None).cast("long")
        predict_labels = partial(
            _nearest_labels, self.labels, centres=self.centres, scales=self.scales
        )
        return apply_to_vectors(predict_labels, self.columns, "long")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(C.CLUSTER, self.label())

    def assign(self, points: DataFrame) -> ClusterStats:
        """Aggregate the output of :func:`build_weighted_points` by nearest centre.

        An empty cluster keeps its current centre as its mean.
        """
        n_centres = len(self.centres)
        weight = F.col("copies")
        stats = ClusterStats(
            np.zeros(n_centres, np.int64), self.centres.copy(), np.zeros(n_centres)
        )
        if n_centres == 0:
            return stats
        centres, scales = self.centres, self.scales

        @F.arrow_udf("position long, square double")
        def find_nearest_centre(vectors: pa.Array) -> pa.Array:
            coordinates = as_matrix(vectors, centres.shape[1])
            centre_indices = nearest_centres(coordinates, centres, scales)
            sq_distances = squared_norms(
                coordinates - centres[centre_indices], scales[centre_indices]
            )
            return pa.StructArray.from_arrays(
                [centre_indices, sq_distances], ["position", "square"]
            )

        ship_package(points.sparkSession)
        totals = (
            points.withColumn("nearest", find_nearest_centre(to_vector(self.columns)))
            .groupBy("nearest.position")
            .agg(
                F.sum(weight).alias("count"),
                F.array(
                    *[stable_mean(F.col(name), weight) for name in self.columns]
                ).alias("mean"),
                F.sum(weight * F.col("nearest.square")).alias("squares"),
            )
            .toArrow()
        )
        non_empty_indices = totals["position"].to_numpy()
        stats.counts[non_empty_indices] = totals["count"].to_numpy()
        stats.means[non_empty_indices] = as_matrix(totals["mean"], len(self.columns))
        stats.squares[non_empty_indices] = totals["squares"].to_numpy()
        return stats

    def to_document(self, folder: str) -> dict:
        return {
            "columns": list(self.columns),
            "labels": self.labels.tolist(),
            "centres": self.centres.tolist(),
            "scales": self.scales.tolist(),
            "scaler": self.scaler and self.scaler.to_document(folder),
        }

    @classmethod
    def from_document(cls, document: dict, folder: str) -> Self:
        columns = document["columns"]
        scaler = document["scaler"]
        return cls(
            np.array(document["labels"], np.int64),
            np.reshape(document["centres"], (-1, len(columns))),
            np.reshape(document["scales"], (-1, len(columns))),
            columns,
            scaler and ScalerModel.from_document(scaler, folder),
        )
