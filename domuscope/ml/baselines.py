"""Simple baseline predictors to benchmark other models against."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.statistics import stable_mean, is_non_constant
from domuscope.ml.base import Estimator, Model, NullModel
from domuscope.ml.linear import LinearModel
from domuscope.runtime import materialize


@dataclass(eq=False)
class GroupMeanModel(Model):
    """Predicts the mean of the row's group, or the ``overall`` mean for a null or unseen group."""

    by: str
    means: DataFrame
    overall: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = F.coalesce("_mean", F.lit(self.overall)).alias(C.PREDICTION)
        return dataset.join(self.means, self.by, "left").select(
            *dataset.columns, prediction
        )


@dataclass(eq=False)
class GroupMean(Estimator):
    """Computes the mean label for each value of ``by``, or only the overall mean if ``by`` is None."""

    by: str | None = None
    label: str = C.PRICE

    def _fit(self, dataset: DataFrame) -> Model:
        mean_expr = stable_mean(F.col(self.label))
        overall_mean = dataset.agg(mean_expr).first()[0]
        if overall_mean is None:
            return NullModel()
        if self.by is None:
            return LinearModel(overall_mean, {})
        group_means_df = (
            dataset.dropna(subset=[self.by])
            .groupBy(self.by)
            .agg(mean_expr.alias("_mean"))
        )
        return GroupMeanModel(self.by, materialize(group_means_df), overall_mean)


@dataclass(eq=False)
class SimpleLinearRegression(Estimator):
    """Least-squares regression on a single feature. The slope is 0 if the feature is constant."""

    feature: str
    label: str = C.PRICE

    def _fit(self, dataset: DataFrame) -> LinearModel | NullModel:
        x, y = self.feature, self.label
        slope, mean_x, mean_y = (
            dataset.dropna(subset=[x, y])
            .agg(
                F.when(is_non_constant(x), F.regr_slope(y, x)).otherwise(0.0),
                F.avg(x),
                F.avg(y),
            )
            .first()
        )
        return (
            NullModel()
            if mean_y is None
            else LinearModel(mean_y - slope * mean_x, {x: slope})
        )
