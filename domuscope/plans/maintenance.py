"""Incremental table updates. Every job is idempotent and safe to rerun after an interruption."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.operators.communes import diff_indicator_versions
from domuscope.operators.conversion import cast_lines
from domuscope.operators.dwellings import dwellings_with_land
from domuscope.operators.revisions import (
    changed_rows,
    latest_versions,
    newer_than_stored,
)
from domuscope.profiles import TRAINING_PROFILE, PreparationProfile
from domuscope.runtime import materialize
from domuscope.sources.tables import VersionedTable, overwrite_table


def init_line_table(raw_lines: DataFrame, table_path: str) -> DataFrame:
    """Write the initial load. Its ``published_at`` is null, so any release supersedes it."""
    return overwrite_table(
        raw_lines.withColumn(C.PUBLISHED_AT, F.lit(None).cast("timestamp")), table_path
    )


def merge_release(release: DataFrame, table_path: str) -> None:
    """Upsert ``release`` by sale, replacing all lines of each sale for which it has a newer version."""
    table = VersionedTable(release.sparkSession, table_path)
    existing_lines = table.read()
    table.upsert(
        newer_than_stored(release.select(existing_lines.columns), existing_lines),
        [C.SALE],
    )


def merge_releases(revisions: DataFrame, table_path: str) -> DataFrame:
    """Merge the releases in ``revisions`` one at a time, oldest first, and return the updated table.

    Each release is committed separately, so an interruption loses at most one.
    """
    published_micros = F.unix_micros(F.col(C.PUBLISHED_AT).cast("timestamp"))
    for (release_micros,) in sorted(
        revisions.select(published_micros).dropna().distinct().collect()
    ):
        merge_release(revisions.filter(published_micros == release_micros), table_path)
    return VersionedTable(revisions.sparkSession, table_path).read()


def refresh_dwelling_table(
    revisions: DataFrame,
    table_path: str,
    profile: PreparationProfile = TRAINING_PROFILE,
) -> DataFrame:
    """Rebuild the stored dwellings of the revised sales, and return the rows that changed.

    ``revisions`` must include the latest release of each sale it contains. Only sales that actually
    changed are written.
    """
    table = VersionedTable(revisions.sparkSession, table_path)
    revised_sales = materialize(revisions.select(C.SALE).distinct())
    new_dwellings = materialize(
        dwellings_with_land(cast_lines(latest_versions(revisions)), profile)
    )
    changes = materialize(
        changed_rows(
            table.read().join(revised_sales, C.SALE, "left_semi"), new_dwellings
        )
    )
    if not changes.isEmpty():
        changed_sales = materialize(changes.select(C.SALE).distinct())
        inserts = new_dwellings.join(changed_sales, C.SALE, "left_semi")
        # Key-only rows act as tombstones, so old rows are deleted even if a sale no longer has a dwelling.
        upserts = inserts.unionByName(changed_sales, allowMissingColumns=True)
        table.upsert(upserts, [C.SALE], delete_where=F.col(C.TYPE).isNull())
    return changes


def merge_indicator_edition(new_indicators: DataFrame, table_path: str) -> DataFrame:
    """Upsert a new edition of the indicators by commune, and return every commune with its ``change_kind``."""
    table = VersionedTable(new_indicators.sparkSession, table_path)
    diff = materialize(diff_indicator_versions(table.read(), new_indicators))
    changes = diff.filter(F.col("change_kind").isin("inserted", "updated"))
    table.upsert(changes.drop("change_kind"), [C.COMMUNE])
    return diff
