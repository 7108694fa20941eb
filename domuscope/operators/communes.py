"""Joins and upserts for the commune indicators dimension table.

These joins use no broadcast hints. Spark broadcasts the indicators when their measured size allows,
and otherwise uses a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope import schemas
from domuscope.operators.conversion import conform_to_schema


def normalize_indicators(indicators: DataFrame) -> DataFrame:
    """Cast the indicator table to its declared schema and fill null indicators with 0."""
    typed_df = conform_to_schema(indicators, schemas.INDICATORS, "commune indicators")
    return typed_df.select(schemas.INDICATORS.names).fillna(0, list(C.INDICATORS))


def with_indicators(
    df: DataFrame, indicators: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the seven indicators by commune. Unmatched rows are dropped, or get nulls in a left join."""
    dimension_df = normalize_indicators(indicators).drop(C.COMMUNE_NAME)
    return df.join(dimension_df, C.COMMUNE, how).select(*df.columns, *C.INDICATORS)


def filter_known_communes(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the rows whose commune exists in ``indicators``."""
    return df.join(indicators.select(C.COMMUNE), C.COMMUNE, "left_semi")


def with_commune_names(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Left-join the commune name and a ``known_commune`` flag onto ``df``."""
    names_df = indicators.select(
        C.COMMUNE, C.COMMUNE_NAME, F.lit(True).alias("known_commune")
    )
    return df.join(names_df, C.COMMUNE, "left").fillna({"known_commune": False})


def diff_indicator_versions(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the upsert result: every commune in either table with its latest values and ``change_kind``."""

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            C.COMMUNE, F.struct(C.COMMUNE_NAME, *C.INDICATORS).alias(struct_name)
        )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        pack_values(existing_df, "old")
        .join(pack_values(incoming_df, "new"), C.COMMUNE, "full")
        .withColumn("newest", F.coalesce(new, old))
        .select(C.COMMUNE, "newest.*", change_kind.alias("change_kind"))
    )
