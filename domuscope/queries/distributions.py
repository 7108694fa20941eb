"""Price and area distributions across all house and apartment lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.operators import normality
from domuscope.operators.distributions import density_curve, histogram
from domuscope.operators.summaries import approximate_quartiles, describe
from domuscope.operators.tallies import SERIES_COLUMN, Tally, compute_value_counts
from domuscope.plans import exploration
from domuscope.sources.datasets import DataFolder


def _price_and_land_counts(spark: SparkSession, data_dir: str) -> Tally:
    lines = DataFolder(spark, data_dir).residential_lines()
    return compute_value_counts(lines, exploration.price_and_land_series())


def _built_area_counts(
    spark: SparkSession, data_dir: str, *group_columns: str
) -> Tally:
    lines = DataFolder(spark, data_dir).residential_lines()
    return compute_value_counts(lines, exploration.built_area_series(), group_columns)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles for each numeric column."""
    numeric_columns = (C.PRICE, *C.COORDINATES, C.ROOMS, C.BUILT_AREA, C.LAND_AREA)
    lines = DataFolder(spark, data_dir).residential_lines()
    summary = describe(
        compute_value_counts(lines, {name: F.col(name) for name in numeric_columns})
    )
    return summary.withColumnRenamed(SERIES_COLUMN, "column_name")


def price_and_land_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100-bin histograms of price (raw, trimmed) and land area (raw, capped, log-transformed)."""
    return histogram(_price_and_land_counts(spark, data_dir))


def price_and_land_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates to overlay on the price and land area histograms."""
    return density_curve(_price_and_land_counts(spark, data_dir))


def built_area_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare histograms of raw and log-transformed built area with fitted normal distributions."""
    return normality.normal_fit(_built_area_counts(spark, data_dir))


def built_area_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of raw and log-transformed built area to compare with the normal fit."""
    return density_curve(_built_area_counts(spark, data_dir)).drop("scaled_count")


def built_area_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for raw and log-transformed built area."""
    return normality.quantile_plot(_built_area_counts(spark, data_dir))


def built_area_qq_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit normal Q-Q lines to built area for each commune with at least three values and nonzero variance."""
    qq_fits = normality.quantile_lines(_built_area_counts(spark, data_dir, C.COMMUNE))
    return qq_fits.filter((F.col("n") >= 3) & F.col("r").isNotNull())


def rooms_price_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per room count with a 95% bootstrap confidence interval."""
    return exploration.room_price_intervals(
        DataFolder(spark, data_dir).residential_lines()
    )


def approx_yearly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of price, built area and land area, per year and overall."""
    lines = (
        DataFolder(spark, data_dir)
        .residential_lines()
        .withColumn("sale_year", F.year(C.DATE))
    )
    return approximate_quartiles(
        lines, (C.PRICE, C.BUILT_AREA, C.LAND_AREA), "sale_year"
    )
