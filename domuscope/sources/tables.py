"""Crash-safe, versioned Parquet tables that support overwrite, append and upsert."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope.operators.joins import drop_superseded
from domuscope.sources.files import SharedPath
from domuscope.sources.versions import Version, list_committed_versions, next_version

_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
_VERSION, _DELETED = "_version", "_deleted"

# Tag prefix for a compacted upsert, which replaces all upserts from a given version number onwards.
_DELTA_KIND = "since"

# Rows where this column is non-null are written but filtered out on read, so a load needs only one pass.
REJECTED_COLUMN = "_set_aside"


class VersionedTable:
    """A merge-on-read table stored as its latest full snapshot plus subsequent deltas.

    An upsert writes only the changed keys, so its cost does not depend on the size of the table.
    Once the live version count exceeds ``max_upserts``, the newest deltas are compacted. The whole
    table is rewritten only when the deltas reach the size of the base data. Versions older than the
    latest snapshot are never read again; expiring them is left to the storage owner.
    """

    def __init__(self, spark: SparkSession, folder: str, max_upserts: int = 32):
        self.spark = spark
        self.folder = str(folder)
        self.max_upserts = max_upserts

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        base_paths = [
            version.path for version in live_versions if version.kind != _UPSERT
        ]
        upsert_paths = [
            version.path for version in live_versions if version.kind == _UPSERT
        ]
        if not upsert_paths:
            return _drop_rejected_rows(self.spark.read.parquet(*base_paths))
        df = changes_df = self.spark.read.parquet(*upsert_paths)
        if base_paths:
            base_df = _drop_rejected_rows(self.spark.read.parquet(*base_paths))
            df = base_df.withColumns(
                {_VERSION: F.lit(0), _DELETED: F.lit(False)}
            ).unionByName(df)
        return _filter_current_rows(df.filter(~F.col(_DELETED)), changes_df).drop(
            _VERSION, _DELETED
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the result read back from storage."""
        version = next_version(self.spark, self.folder, _FULL, tag)
        self._write(df, version)
        return _drop_rejected_rows(
            self.spark.read.schema(df.schema).parquet(version.path)
        )

    def last_write(self) -> DataFrame:
        """Return the rows of the latest committed write, including rejected rows."""
        return self.spark.read.parquet(self._latest().path)

    def ensure(self, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, rebuilding it first unless its latest write is tagged ``tag``."""
        return self.read() if self.tag() == tag else self.replace(build(), tag)

    def tag(self) -> str | None:
        """Return the tag of the latest committed write, if any."""
        latest = self._latest()
        return latest and latest.tag

    def append(self, df: DataFrame, tag: str) -> None:
        """Append ``df`` unless the latest write has the same ``tag``, as when a batch is replayed on restart."""
        latest = self._latest()
        if latest and latest.kind == _UPSERT:
            raise ValueError(
                f"{self.folder} is kept by upserts and cannot be appended to"
            )
        if latest and latest.tag == tag:
            # Force evaluation: a streaming query commits its state only if the micro-batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            self._write(df, next_version(self.spark, self.folder, _APPEND, tag))

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows for each key it contains. A key may have multiple rows.

        Rows matching ``delete_where`` are tombstones: they delete existing rows without being inserted.
        All upserts to a table must use the same ``key_columns``.
        """
        version = next_version(self.spark, self.folder, _UPSERT)
        version_column = F.lit(version.number).alias(
            _VERSION, metadata={"key": list(key_columns)}
        )
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._write(df.select("*", version_column, is_deleted.alias(_DELETED)), version)
        if len(live_versions := self._live_versions()) > self.max_upserts:
            self._merge_newest(live_versions)

    def _merge_newest(self, live_versions: list[Version]) -> None:
        """Compact back to the oldest version no larger than all newer ones combined, at least doubling its size."""
        sizes = [
            SharedPath(self.spark, version.path).size() for version in live_versions
        ]
        to_compact = live_versions[
            : 1
            + max(i for i, size in enumerate(sizes) if i <= 1 or size <= sum(sizes[:i]))
        ]
        if to_compact == live_versions or to_compact[-1].kind != _UPSERT:
            self.replace(self.read())
        else:
            changes_df = self.spark.read.parquet(
                *[version.path for version in to_compact]
            )
            tag = f"{_DELTA_KIND}{_first_write_number(to_compact[-1])}"
            self._write(
                _filter_current_rows(changes_df, changes_df),
                next_version(self.spark, self.folder, _UPSERT, tag),
            )

    def _latest(self) -> Version | None:
        return next(list_committed_versions(self.spark, self.folder), None)

    def _live_versions(self) -> list[Version]:
        live_versions = []
        for version in list_committed_versions(self.spark, self.folder):
            if not live_versions or version.number < _first_write_number(
                live_versions[-1]
            ):
                live_versions.append(version)
            if version.kind == _FULL:
                break
        return live_versions

    @staticmethod
    def _write(df: DataFrame, version: Version) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(version.path)


def _first_write_number(version: Version) -> int:
    """Return the oldest version number compacted into ``version``, or its own number if not a compacted upsert."""
    return (
        int(version.tag.removeprefix(_DELTA_KIND))
        if version.kind == _UPSERT and version.tag
        else version.number
    )


def _filter_current_rows(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return drop_superseded(
        df, changes_df, changes_df.schema[_VERSION].metadata["key"], _VERSION
    )


def _drop_rejected_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.col(REJECTED_COLUMN).isNull()).drop(REJECTED_COLUMN)
        if REJECTED_COLUMN in df.columns
        else df
    )


def overwrite_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return the result read back from storage."""
    return VersionedTable(df.sparkSession, folder).replace(df)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a versioned table, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
