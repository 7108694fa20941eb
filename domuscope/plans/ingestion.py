"""Ingest source files into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from domuscope import columns as C
from domuscope.operators.conversion import (
    UNREADABLE_COL,
    convert_lines,
    find_unparseable_lines,
)
from domuscope.sources import indicator_csv
from domuscope.sources.registry_csv import RegistryFileSet, get_rejected_lines
from domuscope.sources.tables import VersionedTable, overwrite_table
from domuscope.sources.text import compute_fingerprint, list_files


class UnreadableValueError(ValueError):
    """Raised when a strict conversion finds a non-missing value that cannot be parsed."""


def ingest_registry(
    spark: SparkSession, source_path: str, output_dir: str
) -> DataFrame:
    """Load the registry files in ``source_path`` into ``lines`` and ``rejected_lines`` under ``output_dir``.

    The lines are read once and written once. Neither table is rebuilt if its source fingerprint is unchanged.
    """
    table = VersionedTable(spark, f"{output_dir}/lines")
    fingerprint = compute_fingerprint(spark, source_path)
    lines = table.ensure(
        fingerprint,
        lambda: RegistryFileSet(list_files(spark, source_path)).checked_lines(),
    )
    VersionedTable(spark, f"{output_dir}/rejected_lines").ensure(
        fingerprint, lambda: get_rejected_lines(table.last_write())
    )
    return lines


def ingest_indicators(
    spark: SparkSession, source_path: str, output_dir: str
) -> DataFrame:
    """Load the indicator file into ``indicators`` and ``rejected_indicators`` under ``output``.

    Nothing is redone if the stored table was made from exactly this file.
    """

    def load() -> DataFrame:
        lines = indicator_csv.read_indicator_lines(spark, source_path)
        overwrite_table(
            indicator_csv.get_rejected_indicator_lines(lines),
            f"{output_dir}/rejected_indicators",
        )
        return indicator_csv.parse_indicators(lines)

    return VersionedTable(spark, f"{output_dir}/indicators").ensure(
        compute_fingerprint(spark, source_path), load
    )


def convert_registry(
    raw_lines: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Convert every line, and copy the raw lines with unparseable values to ``quarantine_path``.

    Raises:
        UnreadableValueError: ``strict`` is set and the quarantine table is not empty.
    """
    quarantined_lines = overwrite_table(
        find_unparseable_lines(raw_lines), quarantine_path
    )
    if strict and (line := quarantined_lines.first()):
        invalid_values = {name: line[name] for name in line[UNREADABLE_COL].split(",")}
        raise UnreadableValueError(
            f"sale {line[C.SALE]} has {invalid_values}; see {quarantine_path} for all"
        )
    return convert_lines(raw_lines)
