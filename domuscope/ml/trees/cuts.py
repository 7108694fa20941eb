"""Candidate split thresholds for best-split trees, computed from the full training set without sampling."""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope.operators.tallies import (
    SERIES_COLUMN,
    Tally,
    add_rank_stats,
    compute_value_counts,
)


def compute_candidate_thresholds(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> tuple[np.ndarray, ...]:
    """Return up to ``max_bins - 1`` ascending thresholds per feature, each the midpoint of two adjacent values.

    Features with at most ``max_bins`` distinct values get one bin per value, however rare. Others use quantile binning.
    """
    if not 2 <= max_bins <= 256:
        raise ValueError(f"bins must be from 2 to 256, not {max_bins}")
    value_counts = compute_value_counts(
        df, {name: F.col(name).cast("float") for name in features}
    )
    count_col = F.col("copies")
    feature_stats_df = value_counts.counts.groupBy(SERIES_COLUMN).agg(
        F.count("*").alias("distinct"), F.sum(count_col).alias("rows")
    )
    # Cap each value's weight so that a very frequent value takes up one bin rather than several.
    capped_weight = F.when(F.col("distinct") <= max_bins, 1).otherwise(
        F.least(count_col, F.ceil(F.col("rows") / max_bins))
    )
    capped_counts = Tally(
        value_counts.beside(feature_stats_df).withColumn("copies", capped_weight),
        value_counts.keys,
        value_counts.series,
    )
    bin_ranges = (
        add_rank_stats(capped_counts)
        .groupBy(
            SERIES_COLUMN,
            F.floor((F.col("below") + count_col / 2) * max_bins / F.col("n")).alias(
                "bin"
            ),
        )
        .agg(
            F.min("value").cast("float").alias("low"),
            F.max("value").cast("float").alias("high"),
        )
        .toArrow()
        .sort_by("bin")
    )
    thresholds = []
    for name in features:
        feature_bins = bin_ranges.filter(pc.field(SERIES_COLUMN) == name)
        lower = feature_bins["high"].to_numpy()[:-1]
        upper = feature_bins["low"].to_numpy()[1:]
        midpoints = lower / 2 + upper / 2
        thresholds.append(np.where(midpoints < upper, midpoints, lower))
    return tuple(thresholds)
