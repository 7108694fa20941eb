"""Baseline model performance on the test set, used as the benchmark for all other models."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.registry import in_price_range
from domuscope.ml.baselines import GroupMean, SimpleLinearRegression
from domuscope.operators import evaluation
from domuscope.operators.splits import get_test_rows, mark_test_sales, get_training_rows
from domuscope.runtime import materialize, run_concurrently
from domuscope.sources.datasets import DataFolder

_GROUPINGS = {"overall_mean": None, "commune_mean": C.COMMUNE, "rooms_mean": C.ROOMS}


def _load_split_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    lines = DataFolder(spark, data_dir).residential_lines().filter(in_price_range())
    return materialize(mark_test_sales(lines).select(C.IS_TEST, C.PRICE, *columns))


def _predict_from_built_area(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _load_split_lines(spark, data_dir, C.BUILT_AREA)
    return (
        SimpleLinearRegression(C.BUILT_AREA)
        .fit(get_training_rows(lines))
        .transform(get_test_rows(lines))
    )


def baseline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the overall, per-commune and per-room-count mean price baselines by test MSE."""
    lines = _load_split_lines(spark, data_dir, C.COMMUNE, C.ROOMS)

    def fit_and_predict(name: str) -> DataFrame:
        model = GroupMean(_GROUPINGS[name]).fit(get_training_rows(lines))
        return model.transform(get_test_rows(lines)).withColumn("model", F.lit(name))

    predictions = run_concurrently(
        spark, {name: functools.partial(fit_and_predict, name) for name in _GROUPINGS}
    )
    scores = evaluation.score(
        functools.reduce(DataFrame.unionByName, predictions.values()), ["model"]
    )
    valid_scores = scores.select("model", "n_test", "mse", "r2").dropna(subset=["mse"])
    return evaluation.rank_models(valid_scores, len(predictions))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test prices with a linear regression on built area, in bands of 50,000 euros."""
    return evaluation.band_table(_predict_from_built_area(spark, data_dir))


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram and density curve of the built-area regression's residuals."""
    return evaluation.residual_histogram(_predict_from_built_area(spark, data_dir))
