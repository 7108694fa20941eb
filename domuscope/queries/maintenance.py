"""Incremental updates to stored tables from new registry releases and indicator editions."""

from pyspark.sql import DataFrame, SparkSession

from domuscope.operators.communes import normalize_indicators
from domuscope.operators.dwellings import dwellings_with_land
from domuscope.plans import maintenance
from domuscope.profiles import TRAINING_PROFILE
from domuscope.runtime import scratch_path
from domuscope.sources.datasets import DataFolder
from domuscope.sources.indicator_csv import parse_indicators
from domuscope.sources.tables import overwrite_table


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all releases into the line table, replacing revised sales, and return the updated table."""
    data = DataFolder(spark, data_dir)
    table_path = scratch_path(spark, "lines")
    maintenance.init_line_table(data.raw_lines(), table_path)
    return maintenance.merge_releases(data.revisions(), table_path)


def refresh_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the releases to the stored dwelling table and return the removed and added rows."""
    data = DataFolder(spark, data_dir)
    table_path = scratch_path(spark, "dwellings")
    overwrite_table(dwellings_with_land(data.lines(), TRAINING_PROFILE), table_path)
    return maintenance.refresh_dwelling_table(data.revisions(), table_path)


def upsert_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new indicator edition and return every commune with its change type."""
    data = DataFolder(spark, data_dir)
    table_path = scratch_path(spark, "indicators")
    overwrite_table(normalize_indicators(data.indicators()), table_path)
    edition = parse_indicators(data.table("indicator_csv"))
    return maintenance.merge_indicator_edition(edition, table_path)
