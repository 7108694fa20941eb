"""Build the tables for model training and analysis from registry lines."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.registry import is_residential
from domuscope.operators.cleaning import clean_dwellings, split_date
from domuscope.operators.communes import filter_known_communes, with_indicators
from domuscope.operators.dwellings import dwellings_with_land
from domuscope.operators.splits import exact_holdout_predicate
from domuscope.plans.ingestion import ingest_indicators, ingest_registry
from domuscope.profiles import TEST_SHARE, TRAINING_PROFILE, PreparationProfile
from domuscope.runtime import materialize, run_concurrently, workspace
from domuscope.sources.tables import VersionedTable, overwrite_table


def prepare_modelling_table(
    lines: DataFrame, indicators: DataFrame, profile: PreparationProfile
) -> DataFrame:
    """Build the modelling table from typed ``lines``: cleaned dwellings with land sums and indicators."""
    return prepare_dwellings(dwellings_with_land(lines, profile), indicators, profile)


def prepare_dwellings(
    dwellings: DataFrame, indicators: DataFrame, profile: PreparationProfile
) -> DataFrame:
    """Build the modelling table from dwellings that already have their land sums.

    Cleaning materializes intermediate rows, so the indicator columns are joined afterwards.
    """
    matched_dwellings = filter_known_communes(dwellings, indicators).select(
        dwellings.columns
    )
    table = with_indicators(clean_dwellings(matched_dwellings, profile), indicators)
    return table.select(
        sorted(
            table.columns, key=lambda name: (name == C.STREET, name in profile.calendar)
        )
    )


def write_modelling_table(
    lines: DataFrame,
    indicators: DataFrame,
    profile: PreparationProfile,
    table_path: str,
) -> DataFrame:
    """Overwrite ``table_path`` with the modelling table, and return it as read back from storage."""
    with workspace(lines.sparkSession):
        return overwrite_table(
            prepare_modelling_table(lines, indicators, profile), table_path
        )


def build_market_dwellings(dwellings: DataFrame, indicators: DataFrame) -> DataFrame:
    """Filter dwellings to known communes and add date parts, without any cleaning."""
    return split_date(
        filter_known_communes(dwellings, indicators), (C.YEAR, C.MONTH, C.PERIOD)
    )


def prepare_from_files(
    spark: SparkSession,
    registry_path: str,
    indicators_path: str,
    output_dir: str,
    profile: PreparationProfile = TRAINING_PROFILE,
) -> DataFrame:
    """Ingest the registry and indicator CSV files and write the modelling table as ``<profile>_table``.

    Each stage is written under ``output_dir`` and tagged with a fingerprint of its inputs. A rerun
    skips the completed stages and rebuilds those whose inputs have changed.
    """
    ingested = run_concurrently(
        spark,
        {
            "lines": lambda: ingest_registry(spark, registry_path, output_dir),
            "indicators": lambda: ingest_indicators(spark, indicators_path, output_dir),
        },
    )
    upstream_tags = [
        VersionedTable(spark, f"{output_dir}/{name}").tag() for name in ingested
    ]
    fingerprint = hashlib.sha256(repr((upstream_tags, profile)).encode()).hexdigest()[
        :16
    ]
    table = VersionedTable(spark, f"{output_dir}/{profile.name}_table")
    with workspace(spark):
        return table.ensure(
            fingerprint,
            lambda: prepare_modelling_table(
                ingested["lines"], ingested["indicators"], profile
            ),
        )


def hold_out_sales(
    lines: DataFrame, output_dir: str, test_share: float = TEST_SHARE
) -> DataFrame:
    """Split the house and apartment lines by sale into ``training_lines`` and ``test_lines``.

    Returns:
        One row per sale with its line count and ``is_test``, true for exactly ``test_share`` of the sales.
    """
    residential = lines.filter(is_residential())
    sales = materialize(residential.groupBy(C.SALE).agg(F.count("*").alias("n_lines")))
    is_test = exact_holdout_predicate(sales, C.SALE, test_share)
    run_concurrently(
        lines.sparkSession,
        {
            "training": lambda: overwrite_table(
                residential.filter(~is_test), f"{output_dir}/training_lines"
            ),
            "test": lambda: overwrite_table(
                residential.filter(is_test), f"{output_dir}/test_lines"
            ),
        },
    )
    return sales.withColumn(C.IS_TEST, is_test)
