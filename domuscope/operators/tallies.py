"""Value counts: the frequency of each distinct value in a series.

Every distribution report starts from value counts. They take one scan with partial aggregation before
the shuffle, and prices and areas repeat so often that downstream steps run on a much smaller table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domuscope.operators.reshaping import unpivot_series
from domuscope.runtime import materialize

SERIES_COLUMN = "series"


@dataclass(frozen=True)
class Tally:
    """Value counts per group.

    Attributes:
        counts: The grouping ``keys``, a ``value``, its frequency (``copies``) and its ``slice``.
            Slices are range partitions of the sorted counts, each small enough for one task.
        keys: The grouping columns: ``series`` and any additional ones.
        series: The names of the series, including those with no values.
    """

    counts: DataFrame
    keys: list[str]
    series: list[str]

    def only(self, *series: str) -> "Tally":
        """Filter the value counts to the given series."""
        counts = self.counts.filter(F.col(SERIES_COLUMN).isin(*series))
        return replace(self, counts=counts, series=list(series))

    def beside(self, group_stats: DataFrame) -> DataFrame:
        """Join the counts to ``group_stats``, which has one row per group.

        Series are defined in code, so per-series statistics are small enough to broadcast. For other
        groupings they are materialized first, so Spark can choose a join strategy by size and split skewed groups.
        """
        return self.counts.join(
            (
                F.broadcast(group_stats)
                if self.keys == [SERIES_COLUMN]
                else materialize(group_stats)
            ),
            self.keys,
        )


def compute_value_counts(
    df: DataFrame, series: Mapping[str, Column], by: Sequence[str] = ()
) -> Tally:
    """Compute value counts for each named expression, grouped by ``by``. Nulls are excluded."""
    keys = [SERIES_COLUMN, *by]
    numeric_series = {name: expr.cast("double") for name, expr in series.items()}
    values = unpivot_series(df, numeric_series, SERIES_COLUMN, keep=by).dropna()
    return Tally(
        assign_slices(
            values.groupBy(*keys, "value").agg(F.count("*").alias("copies")), keys
        ),
        keys,
        list(series),
    )


def assign_slices(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``counts`` (one row per group and ``value``) and materialize it with the partition ID as ``slice``."""
    # Range boundaries are sampled and can change between evaluations, so materialize the slices before use.
    return materialize(
        counts.repartitionByRange(*keys, "value").withColumn(
            "slice", F.spark_partition_id()
        )
    )


def add_cumulative_sums(
    counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_below``, the sum over smaller values, and ``<col>_total`` to the output of :func:`assign_slices`.

    To avoid sorting a whole group in one task, each slice's running sum is offset by the total of the preceding slices.
    """
    slice_keys = [*keys, "slice"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        counts.groupBy(slice_keys)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *slice_keys,
            *[
                (F.sum(name).over(group_window.orderBy("slice")) - F.col(name)).alias(
                    f"{name}_below"
                )
                for name in sum_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy(slice_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{name}_below": F.col(f"{name}_below")
        + F.sum(name).over(running_window)
        - F.col(name)
        for name in sum_cols
    }
    return counts.join(offsets, slice_keys).withColumns(prefix_sums).drop("slice")


def add_rank_stats(tally: Tally) -> DataFrame:
    """Return the value counts with ``below``, the number of smaller values, and each group's ``n`` and ``mean``."""
    weighted_counts = tally.counts.withColumn("mass", F.col("copies") * F.col("value"))
    return add_cumulative_sums(weighted_counts, tally.keys, ["copies", "mass"]).select(
        *tally.counts.drop("slice").columns,
        F.col("copies_below").alias("below"),
        F.col("copies_total").alias("n"),
        (F.col("mass_total") / F.col("copies_total")).alias("mean"),
    )
