"""Feature scaling and imputation, fitted once and applied consistently to new data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope.functions.statistics import stable_mean, is_non_constant
from domuscope.ml.base import Estimator, Model, Persistable
from domuscope.operators.cleaning import column_means


@dataclass(eq=False)
class ScalerModel(Model, Persistable):
    """Adds a z-score ``<column>_z`` for each input column. If any input is null, all of the row's z-scores are null."""

    means: dict[str, float]
    scales: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        all_non_null = F.lit(True)
        for name in self.means:
            all_non_null &= F.col(name).isNotNull()
        return dataset.withColumns(
            {
                f"{name}_z": F.when(
                    all_non_null, (F.col(name) - mean) / self.scales[name]
                )
                for name, mean in self.means.items()
            }
        )

    def to_document(self, folder: str) -> dict:
        return {"means": self.means, "scales": self.scales}

    @classmethod
    def from_document(cls, document: dict, folder: str) -> Self:
        return cls(**document)


@dataclass(eq=False)
class Scaler(Estimator):
    """Computes means and population standard deviations over rows with no missing values in ``columns``.

    A constant column gets a scale of 1, and therefore a z-score of 0.
    """

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        means = [
            F.coalesce(stable_mean(F.col(name)), F.lit(0.0)) for name in self.columns
        ]
        stddevs = [
            F.when(is_non_constant(name), F.stddev_pop(name)) for name in self.columns
        ]
        scales = [F.when(stddev > 0, stddev).otherwise(1.0) for stddev in stddevs]
        complete_df = dataset.dropna(subset=list(self.columns))
        stats = complete_df.agg(F.array(*means), F.array(*scales)).first()
        return ScalerModel(*[dict(zip(self.columns, values)) for values in stats])


@dataclass(eq=False)
class ImputerModel(Model, Persistable):
    """Casts features to double and fills nulls from ``values``, which also records the feature order."""

    values: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: F.coalesce(F.col(name).cast("double"), F.lit(value))
                for name, value in self.values.items()
            }
        )

    def to_document(self, folder: str) -> dict:
        return {
            "features": list(self.values),
            "fill_values": list(self.values.values()),
        }

    @classmethod
    def from_document(cls, document: dict, folder: str) -> Self:
        return cls(dict(zip(document["features"], document["fill_values"])))


@dataclass(eq=False)
class MeanImputer(Estimator):
    """Uses each feature's mean as its fill value, or 0 if all of its values are missing."""

    features: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        means = column_means(dataset, self.features)
        return ImputerModel({name: mean or 0.0 for name, mean in means.items()})
