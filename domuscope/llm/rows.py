"""Helpers for joining operator results back to the input DataFrame without column name collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact, non-null join key that distinguishes rows even when ids are null or duplicated."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not already exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def left_join_by_key(df: DataFrame, key: Column, right_df: DataFrame) -> DataFrame:
    """Left join ``df`` to ``right_df``, matching the ``key`` expression to the right side's ``key`` column.

    Joined columns replace existing columns of the same name. The right side grows with the corpus, so it is
    never broadcast: a sort-merge join keeps the plan the same at every data size.
    """
    right_key = unused_column_name(df, "key")
    left_df = df.drop(*right_df.drop("key").columns)
    return left_df.join(
        right_df.withColumnRenamed("key", right_key).hint("merge"),
        key == F.col(right_key),
        "left",
    ).drop(right_key)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing existing columns of the same name."""
    temp_col = unused_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def repeat_rows(
    df: DataFrame, key: Column, counts_df: DataFrame, text_col: str
) -> DataFrame:
    """Deduplicate by ``key``, then repeat each row by the ``times`` column of ``counts_df``. Drop unmatched rows."""
    non_text_cols = [
        F.col("`{}`".format(name.replace("`", "``")))
        for name in df.columns
        if name != text_col
    ]
    tie_break = F.xxhash64(F.struct(*non_text_cols).cast("string"))
    return (
        df.select(
            key.alias("key"), tie_break.alias("tie_break"), F.struct("*").alias("row")
        )
        .join(counts_df, "key")
        .withColumn(
            "twin", F.row_number().over(Window.partitionBy("key").orderBy("tie_break"))
        )
        .filter("twin = 1")
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))))
        .select("row.*")
    )
