"""Reshaping helpers for reports: unpivoting, local DataFrames and top-N ranking."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def unpivot_series(
    df: DataFrame,
    series: Mapping[str, Column],
    name_col: str,
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and named expression in ``series``, in a single scan."""
    entries = [
        F.struct(F.lit(name).alias(name_col), expr.alias(value_col))
        for name, expr in series.items()
    ]
    return df.select(*keep, F.inline(F.array(*entries)))


def create_local_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small local DataFrame from column values, which Spark reads without running a task."""
    return spark.createDataFrame(pa.table(columns))


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only those rows are moved to a single partition."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, rank)
