"""Offset and span utilities: cumulative sums over large groups, and merging of overlapping spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def with_shuffled_offset(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_hash: Column,
    size: Column,
    ties: Sequence[str],
) -> DataFrame:
    """Add an ``offset`` column with the cumulative ``size`` of the preceding rows in each group.

    Rows are ordered by ``sort_hash``, a 64-bit hash, then by ``ties``. To avoid sorting a whole group in one
    task, the leading hash bits split it into even buckets, each offset by the total of the preceding buckets.
    The bucket count scales with the session's shuffle partitions and does not affect the result. Group keys
    must not be null.
    """
    bucket_bits = (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucketed_df = df.withColumns(
        {
            "draw": sort_hash,
            "extent": size.cast("long"),
            "slice": F.shiftright(sort_hash, 64 - bucket_bits),
        }
    )
    bucket_keys = [*group_cols, "slice"]
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    bucket_offsets_df = (
        bucketed_df.groupBy(bucket_keys)
        .agg(F.sum("extent").alias("total"))
        .select(
            *bucket_keys,
            (F.sum("total").over(group_window) - F.col("total")).alias("base")
        )
    )
    bucket_window = (
        Window.partitionBy(bucket_keys)
        .orderBy("draw", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("base") + F.sum("extent").over(bucket_window) - F.col("extent")
    return bucketed_df.join(bucket_offsets_df, bucket_keys).select(
        *df.columns, offset.alias("offset")
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge the ``start`` and ``end`` pairs of each document ``key`` into one array of sorted, disjoint ``spans``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def spans_or_empty(spans_col: str) -> Column:
    """Return ``spans_col`` with nulls replaced by an empty array."""
    return F.coalesce(spans_col, F.array().cast(SPANS_SCHEMA))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of ``spans``, which must be disjoint."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
