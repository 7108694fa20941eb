"""Queries that parse registry lines and build dwelling and modelling tables from them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from domuscope.operators import audit, sales
from domuscope.operators.conversion import summarize_parse_results
from domuscope.operators.dwellings import dwellings_with_land, find_dwellings
from domuscope.operators.summaries import column_profile
from domuscope.plans.ingestion import convert_registry
from domuscope.plans.preparation import (
    hold_out_sales,
    prepare_modelling_table,
    write_modelling_table,
)
from domuscope.profiles import STUDY_PROFILE, TRAINING_PROFILE
from domuscope.runtime import scratch_path
from domuscope.sources.datasets import DataFolder
from domuscope.sources.tables import overwrite_table


def convert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's numeric and date columns and list those that failed to parse."""
    raw_lines = DataFolder(spark, data_dir).raw_lines()
    return convert_registry(raw_lines, scratch_path(spark, "quarantine"))


def conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, missing and malformed values in each parsed column."""
    return summarize_parse_results(DataFolder(spark, data_dir).raw_lines())


def build_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated dwellings of all sales with their land area totals, and read them back."""
    dwellings = dwellings_with_land(
        DataFolder(spark, data_dir).lines(), TRAINING_PROFILE
    )
    return overwrite_table(dwellings, scratch_path(spark, "dwellings"))


def build_eligible_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwellings with land area totals for ordinary sales that have a single dwelling type."""
    return dwellings_with_land(DataFolder(spark, data_dir).lines(), STUDY_PROFILE)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price model's training table and read it back."""
    data = DataFolder(spark, data_dir)
    return write_modelling_table(
        data.lines(),
        data.indicators(),
        TRAINING_PROFILE,
        scratch_path(spark, "training"),
    )


def study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market study's cleaned table and read it back."""
    data = DataFolder(spark, data_dir)
    return write_modelling_table(
        data.lines(), data.indicators(), STUDY_PROFILE, scratch_path(spark, "study")
    )


def study_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned study table: its size, column types and remaining missing values."""
    data = DataFolder(spark, data_dir)
    return column_profile(
        prepare_modelling_table(data.lines(), data.indicators(), STUDY_PROFILE)
    )


def sale_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's eligibility for the market study and the reason for any exclusion."""
    return sales.classify_sale_eligibility(DataFolder(spark, data_dir).lines())


def single_dwelling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price covers exactly one dwelling, including apartments without land."""
    profile = replace(STUDY_PROFILE, keep_landless=True, single_dwelling=True)
    return find_dwellings(DataFolder(spark, data_dir).lines(), profile)


def outbuilding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each dwelling to the outbuilding lines of the same sale."""
    return sales.join_dwellings_to_outbuildings(DataFolder(spark, data_dir).lines())


def parcel_land_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum outbuilding land area by land class for each sale that includes a dwelling."""
    return sales.sum_outbuilding_land(DataFolder(spark, data_dir).lines())


def commune_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the house and apartment lines dropped during preparation, by commune and rule."""
    data = DataFolder(spark, data_dir)
    return audit.count_dropped_by_commune(data.lines(), data.indicators())


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and sales remaining after each stage of the training and study preparation pipelines."""
    data = DataFolder(spark, data_dir)
    return audit.compute_funnel(data.lines(), data.indicators())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of house and apartment sales to the test set."""
    return hold_out_sales(
        DataFolder(spark, data_dir).lines(), scratch_path(spark, "split")
    )
