"""Cleaning steps that prepare dwellings for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.registry import in_price_range
from domuscope.functions.statistics import stable_mean
from domuscope.functions.tidying import calendar_parts, clip_upper, log_area, tidy_rooms
from domuscope.functions.vectors import to_vector
from domuscope.profiles import DEFAULT_LIMITS, OutlierLimits, PreparationProfile
from domuscope.runtime import materialize


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each given column, or None if it has no non-null values."""
    values_df = df.select(F.posexplode(to_vector(columns)).alias("position", "value"))
    means = dict(
        values_df.groupBy("position").agg(stable_mean(F.col("value"))).collect()
    )
    return {name: means.get(position) for position, name in enumerate(columns)}


def fill_with_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in each given column with the column mean. This scans ``df`` twice."""
    means = column_means(df, columns)
    return df.withColumns(
        {name: F.coalesce(name, F.lit(mean)) for name, mean in means.items()}
    )


def split_date(df: DataFrame, date_parts: Sequence[str]) -> DataFrame:
    """Replace the date column with the given calendar columns."""
    calendar_exprs = calendar_parts(F.col(C.DATE))
    return df.withColumns({name: calendar_exprs[name] for name in date_parts}).drop(
        C.DATE
    )


def cap_and_log_transform(
    df: DataFrame, limits: OutlierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Cap room count and land area, then log-transform both areas. Used for sales and requests."""
    return df.withColumns(
        {
            C.ROOMS: tidy_rooms(F.col(C.ROOMS), limits),
            C.BUILT_AREA: log_area(F.col(C.BUILT_AREA)),
            C.LAND_AREA: log_area(clip_upper(F.col(C.LAND_AREA), limits.max_land)),
        }
    )


def clean_dwellings(dwellings: DataFrame, profile: PreparationProfile) -> DataFrame:
    """Filter dwellings by price range, impute missing coordinates, and cap and transform features.

    Coordinate means are computed over all dwellings with a price, including out-of-range prices.
    """
    priced_df = materialize(dwellings.filter(F.col(C.PRICE).isNotNull()))
    valid_df = fill_with_means(priced_df, C.COORDINATES).filter(
        in_price_range(profile.limits)
    )
    if profile.zero_land_sums:
        valid_df = valid_df.fillna(0, list(C.LAND_SUMS))
    return cap_and_log_transform(split_date(valid_df, profile.calendar), profile.limits)
