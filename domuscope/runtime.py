"""Spark runtime utilities: session configuration, shared scratch storage and package distribution."""

import contextvars
import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from urllib.parse import unquote

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from domuscope.sources.files import ManagedTempFolder, SharedPath

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so it must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_setup_lock = threading.RLock()
_scratch_folders: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()
_cleanup_counts: Counter[SparkSession] = Counter()
_workspace: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "workspace", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("domuscope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _checkpoint_root(spark: SparkSession) -> str:
    """Set up and return the shared checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not root:
            if not _is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            root = ManagedTempFolder(
                spark, f"file:{tempfile.gettempdir()}", "domuscope"
            ).path
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root


def _get_scratch_folder(spark: SparkSession) -> str:
    with _setup_lock:
        root = _checkpoint_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = ManagedTempFolder(
                spark, root, "domuscope"
            ).path
        return _scratch_folders[cache_key]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    return f"{_get_scratch_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit. Results needed later must be written elsewhere."""
    folder = ManagedTempFolder(spark, _get_scratch_folder(spark), "workspace")
    token = _workspace.set(folder.path)
    try:
        yield
    finally:
        _workspace.reset(token)
        folder.discard()


def working_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, inside the active :func:`workspace` if there is one."""
    return f"{_workspace.get() or _get_scratch_folder(spark)}/rows-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it can be reused without recomputation.

    The Parquet copy survives executor loss, supports column pruning and provides the size statistics
    that Spark uses to choose broadcast joins.
    """
    path = working_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each write in this context finishes, instead of waiting for garbage collection."""
    with _setup_lock:
        owns_setting = (
            bool(_cleanup_counts[spark])
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if owns_setting:
            _cleanup_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _setup_lock:
            _cleanup_counts[spark] -= owns_setting
            if not _cleanup_counts[spark]:
                del _cleanup_counts[spark]
                if owns_setting:
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to truncate its lineage, preserving partitioning and order."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint()


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame backed by a few small files across all cores, before expensive per-row work.

    Inputs with at least one row group per two cores are returned unchanged, regardless of file count: Spark
    splits them on read, so a shuffle would only copy the data.
    """
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    row_groups = 0.0
    if len(files) >= parallelism:
        return df
    for file in files:
        row_groups += SharedPath(spark, unquote(file)).size() / _ROW_GROUP_BYTES
        if 2 * row_groups >= parallelism:
            return df
    return df.repartition(parallelism)


def _build_package_archive(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already shipped.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        folder = (
            f"file:{SparkFiles.getRootDirectory()}"
            if _is_local(spark)
            else _get_scratch_folder(spark)
        )
        archive = SharedPath(
            spark, f"{folder}/package/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        archive.create_file(_build_package_archive(package_dir))
        sc.addPyFile(archive.uri())
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
