"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALTS_COL = "salts"
_SALT_COUNT = 64


def compute_salt(value: Column) -> Column:
    """Hash ``value`` to a deterministic salt between 0 and 63."""
    return F.hash(value).bitwiseAND(_SALT_COUNT - 1)


def salt_bitmask(salt: Column) -> Column:
    """Aggregate a group's salts into the bitmask required by :func:`salted_join`."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt)).alias(
        _SALTS_COL
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Left-join ``lookup_df`` (one row per key) onto ``df`` by ``join_key`` and ``salt_column``.

    Each lookup row is replicated only for the salts that its key uses. A typical key therefore needs
    one or two copies, and only skewed keys are spread across all salts.
    """
    # The position of the n-th lowest set bit is the number of binary digits that follow it.
    bit_position = F.expr(f"length(substring_index(bin({_SALTS_COL}), '1', -_nth))")
    replicated_df = lookup_df.withColumn(
        "_nth", F.explode(F.sequence(F.lit(1), F.bit_count(_SALTS_COL)))
    ).withColumn(salt_column, bit_position)
    return df.join(
        replicated_df.drop(_SALTS_COL, "_nth"), [join_key, salt_column], "left"
    )


def drop_superseded(
    df: DataFrame,
    other_df: DataFrame,
    key_columns: Sequence[str],
    version_column: str,
    or_equal: bool = False,
) -> DataFrame:
    """Drop rows whose key has a later version in ``other_df``, or an equal one if ``or_equal`` is set.

    ``other_df`` is deduplicated to one row per key and version. This leaves both join inputs as plain
    shuffles, the plan shape that adaptive query execution (AQE) needs to split skewed partitions.
    """
    versions_df = other_df.select(
        [F.col(name).alias(f"_other_{name}") for name in (*key_columns, version_column)]
    )
    other_version = F.col(f"_other_{version_column}")
    current_version = F.col(version_column)
    key_conditions = [
        F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key_columns
    ]
    is_superseded = (
        other_version >= current_version
        if or_equal
        else other_version > current_version
    )
    return df.join(
        versions_df.distinct(), [*key_conditions, is_superseded], "left_anti"
    )


def split_runs(runs_df: DataFrame, count_column: str, max_chunk_size: int) -> DataFrame:
    """Split run-length encoded rows into chunks whose ``count_column`` is at most ``max_chunk_size``.

    The added ``skipped`` column holds each chunk's offset within its run. The chunks of a very long
    run can then be expanded by different tasks.
    """
    count = F.col(count_column)
    start = F.col("_start")
    chunks_df = runs_df.withColumn("skipped", F.lit(0))
    # Split in two passes to keep the offset arrays small, even for runs of trillions of rows.
    for chunk_size in (max_chunk_size << 16, max_chunk_size):
        chunks_df = chunks_df.withColumn(
            "_start", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk_size)))
        ).withColumns(
            {
                "skipped": F.col("skipped") + start,
                count_column: F.least(count - start, F.lit(chunk_size)),
            }
        )
    return chunks_df.drop("_start")
