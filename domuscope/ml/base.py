"""Base classes for estimators and models."""

import copy
from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, Self

from pyspark import ml
from pyspark.ml.param import Param
from pyspark.ml.util import DefaultParamsWriter, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.sources import versions


class Estimator(ml.Estimator):
    """Base class for estimators whose hyperparameters are dataclass fields.

    Each field is also exposed as a Spark ``Param``, so ``getParam("max_depth")`` works with ``ParamGridBuilder``.
    """

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def params(self) -> list[Param]:
        return [
            Param(self, field.name, f"see {type(self).__name__}")
            for field in fields(self)
        ]

    def hasParam(self, paramName: str) -> bool:
        return any(field.name == paramName for field in fields(self))

    def getParam(self, paramName: str) -> Param:
        return {param.name: param for param in self.params}[paramName]

    def isSet(self, param: Param | str) -> bool:
        return self.hasParam(self._resolveParam(param).name)

    def getOrDefault(self, param: Param | str) -> Any:
        return getattr(self, self._resolveParam(param).name)

    def set(self, param: Param, value: Any) -> None:
        setattr(self, self._resolveParam(param).name, value)

    def extractParamMap(
        self, extra: Mapping[Param, Any] | None = None
    ) -> dict[Param, Any]:
        return {param: getattr(self, param.name) for param in self.params} | dict(
            extra or {}
        )

    def copy(self, extra: Mapping[Param, Any] | None = None) -> Self:
        clone = copy.copy(self)
        for param, value in (extra or {}).items():
            if param.parent == self.uid:
                clone.set(param, value)
        return clone


class Model(ml.Model):
    """Base class for models whose fitted parameters are dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class Persistable(MLWritable):
    """Mixin for atomic, versioned persistence: partial writes are never visible and the previous version is kept."""

    @abstractmethod
    def to_document(self, folder: str) -> dict:
        """Serialise the model to a JSON-compatible dict, writing large artifacts under ``folder``."""

    @classmethod
    @abstractmethod
    def from_document(cls, document: dict, folder: str) -> Self:
        """Deserialise a model from the output of :meth:`to_document`."""

    def save(self, folder: str, tag: str | None = None) -> None:
        """Save the model as a new version in ``folder``, creating the directory if needed."""
        spark = SparkSession.active()
        version = versions.next_version(spark, str(folder), "model", tag)
        versions.commit_with_metadata(spark, version, self.to_document(version.path))

    @classmethod
    def load(cls, folder: str) -> Self | None:
        """Load the latest committed model from ``folder``, or return None if there is none."""
        spark = SparkSession.active()
        version = next(versions.list_committed_versions(spark, str(folder)), None)
        return version and cls.from_document(
            versions.read_version_metadata(spark, version), version.path
        )

    def write(self) -> MLWriter:
        """Return a writer so the model can be saved as a ``PipelineModel`` stage."""
        return _StageWriter(self)


def fit_and_save(
    fit_fn: Callable[[DataFrame, str], Model | None], dataset: DataFrame, folder: str
) -> Model | None:
    """Fit a model directly in the directory :meth:`Persistable.save` would use, so large artifacts are written once.

    Nothing is saved if there is no training data.
    """
    version = versions.next_version(dataset.sparkSession, str(folder), "model")
    model = fit_fn(dataset, version.path)
    if isinstance(model, Persistable):
        versions.commit_with_metadata(
            dataset.sparkSession, version, model.to_document(version.path)
        )
    return model


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save(path)


@dataclass(eq=False)
class Regressor(Estimator):
    """Base class for estimators that predict ``label`` from numeric ``features`` with no missing values."""

    features: Sequence[str]
    label: str = C.PRICE


class RegressionModel(Model):
    """Adds a ``prediction`` column, which is null for rows with a missing feature."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(C.PREDICTION, self.prediction())


class NullModel(RegressionModel):
    """Always predicts null. Returned when fitting on an empty dataset."""

    def prediction(self) -> Column:
        return F.lit(None).cast("double")
