"""Sales volume and prices of dwellings eligible for the market study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.registry import in_price_range
from domuscope.operators import market
from domuscope.operators.dwellings import find_dwellings
from domuscope.operators.summaries import describe, missing_values
from domuscope.operators.tallies import SERIES_COLUMN, compute_value_counts
from domuscope.plans.exploration import chart_points, explore
from domuscope.plans.preparation import build_market_dwellings
from domuscope.profiles import STUDY_PROFILE
from domuscope.runtime import scratch_path
from domuscope.sources.datasets import DataFolder


def _load_market_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return build_market_dwellings(
        find_dwellings(data.lines(), STUDY_PROFILE), data.indicators()
    )


def _load_dwellings_in_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_market_dwellings(spark, data_dir).filter(in_price_range())


def _write_exploration_reports(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    data = DataFolder(spark, data_dir)
    return explore(
        find_dwellings(data.lines(), STUDY_PROFILE),
        data.indicators(),
        scratch_path(spark, "reports"),
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration reports and return price and land area statistics before and after trimming."""
    return _write_exploration_reports(spark, data_dir)["summary"]


def exploration_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration reports and return built-area Q-Q points and price error bars by room count."""
    return chart_points(_write_exploration_reports(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dwellings' numeric and calendar columns by missing value count."""
    return missing_values(_load_market_dwellings(spark, data_dir).drop(C.STREET))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly time series of mean dwelling prices."""
    return market.monthly_trend(_load_dwellings_in_price_range(spark, data_dir))


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume and mean price by calendar month across all years."""
    return market.seasonality(_load_dwellings_in_price_range(spark, data_dir))


def price_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per room count, before and after clamping the counts."""
    return market.prices_by_rooms(_load_dwellings_in_price_range(spark, data_dir))


def top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 communes by number of dwellings sold."""
    return market.busiest_communes(
        _load_dwellings_in_price_range(spark, data_dir),
        DataFolder(spark, data_dir).indicators(),
    )


def top_commune_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly mean prices in the top 15 communes by sales volume with the overall market."""
    return market.busiest_commune_trends(
        _load_dwellings_in_price_range(spark, data_dir)
    )


def commune_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics, including exact quartiles, by commune and dwelling type."""
    price_counts = compute_value_counts(
        _load_dwellings_in_price_range(spark, data_dir),
        {C.PRICE: F.col(C.PRICE)},
        by=[C.COMMUNE, C.TYPE],
    )
    return describe(price_counts).drop(SERIES_COLUMN, "skewness", "kurtosis")


def price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume and mean price per 1/64-degree grid cell."""
    return market.price_grid(_load_market_dwellings(spark, data_dir))


def approx_sales_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sale count per commune; counting lines would overcount multi-line sales."""
    return market.estimated_sales(DataFolder(spark, data_dir).lines())
