"""Feature drift between a model's training data and its prediction requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope.operators.reshaping import unpivot_series, create_local_df
from domuscope.operators.tallies import add_cumulative_sums, assign_slices

_MEAN_COL_BY_COUNT_COL = {"n_training": "training_mean", "n_requests": "request_mean"}


def compute_feature_drift(
    training_df: DataFrame, requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per feature with each dataset's non-null count, null count and mean.

    ``n_below`` and ``n_above`` count the request values outside the training range. ``ks_distance`` is the exact
    Kolmogorov-Smirnov distance: the maximum difference between the two empirical CDFs. It is null if either
    dataset has no values. Each dataset is scanned once, and no single task sorts an entire feature.
    """
    feature_exprs = {name: F.col(name).cast("double") for name in features}
    training_long_df, requests_long_df = (
        unpivot_series(df, feature_exprs, "feature").withColumn("side", F.lit(side))
        for df, side in zip((training_df, requests_df), _MEAN_COL_BY_COUNT_COL)
    )
    count_exprs = [
        F.count_if(F.col("side") == side).alias(side) for side in _MEAN_COL_BY_COUNT_COL
    ]
    counts_df = assign_slices(
        training_long_df.union(requests_long_df)
        .groupBy("feature", "value")
        .agg(*count_exprs),
        ["feature"],
    )
    null_counts_df = counts_df.filter("value IS NULL").select(
        "feature",
        *[F.col(side).alias(f"{side}_null") for side in _MEAN_COL_BY_COUNT_COL],
    )

    def empirical_cdf(side: str) -> Column:
        return F.try_divide(F.col(f"{side}_below") + F.col(side), f"{side}_total")

    def count_out_of_range_requests(training_cdf: float) -> Column:
        is_out_of_range = (F.col("n_training") == 0) & (
            empirical_cdf("n_training") == training_cdf
        )
        return F.sum(F.when(is_out_of_range, F.col("n_requests")))

    def weighted_mean(side: str) -> Column:
        return F.try_divide(F.sum(F.col(side) * F.col("value")), F.sum(side))

    metrics_df = (
        add_cumulative_sums(
            counts_df.dropna(subset="value"), ["feature"], list(_MEAN_COL_BY_COUNT_COL)
        )
        .groupBy("feature")
        .agg(
            *[F.sum(side).alias(side) for side in _MEAN_COL_BY_COUNT_COL],
            *[
                weighted_mean(side).alias(name)
                for side, name in _MEAN_COL_BY_COUNT_COL.items()
            ],
            count_out_of_range_requests(0).alias("n_below"),
            count_out_of_range_requests(1).alias("n_above"),
            F.max(
                F.abs(empirical_cdf("n_training") - empirical_cdf("n_requests"))
            ).alias("ks_distance"),
        )
    )
    count_columns = [
        f"{side}{suffix}" for side in _MEAN_COL_BY_COUNT_COL for suffix in ("", "_null")
    ]
    return (
        create_local_df(training_df.sparkSession, feature=list(features))
        .join(metrics_df, "feature", "left")
        .join(null_counts_df, "feature", "left")
        .fillna(0, [*count_columns, "n_below", "n_above"])
        .select(
            "feature",
            *count_columns,
            *_MEAN_COL_BY_COUNT_COL.values(),
            "n_below",
            "n_above",
            "ks_distance",
        )
    )
