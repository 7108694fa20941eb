"""Test temporary storage and package distribution to executors."""

import subprocess
import sys
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

import domuscope
from domuscope import runtime


def get_input_files(df) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def test_workspace_removes_only_its_own_tables(spark):
    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.workspace(spark):
        outer_df = runtime.materialize(spark.range(4))
        with runtime.workspace(spark):
            inner_df = runtime.run_concurrently(
                spark, {"job": lambda: runtime.materialize(outer_df)}
            )["job"]
        assert not any(path.exists() for path in get_input_files(inner_df))
        assert outer_df.count() == 4
    assert not any(path.exists() for path in get_input_files(outer_df))
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "a.setting.that.is.absent")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        runtime.materialize(spark.range(3))


def test_only_small_tables_are_repartitioned(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/50% of a+b"
    spark.range(1_000, numPartitions=1).write.parquet(path)
    df = spark.read.parquet(path)
    num_partitions = (
        runtime.repartition_if_needed(df)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert num_partitions == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(runtime, "_ROW_GROUP_BYTES", 1)
    assert runtime.repartition_if_needed(df) is df


def test_run_concurrently_propagates_job_failure(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, {"sound": lambda: 1, "faulty": lambda: 1 / 0})


def test_external_session_uses_its_checkpoint_dir_and_receives_package(
    small_dir, tmp_path
):
    script = f"""
import sys
sys.path.insert(0, {str(Path(domuscope.__file__).parents[1])!r})
from pyspark.sql import SparkSession
from domuscope.queries.location import zone_map
from domuscope.runtime import materialize
settings = {{"spark.checkpoint.dir": {str(tmp_path)!r}, "spark.ui.enabled": "false"}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
print(materialize(zone_map(spark, {small_dir!r})).inputFiles())
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert tmp_path.name in result.stdout


def test_releasing_shuffles_restores_session_config(spark, configure):
    config_key = runtime._SHUFFLE_CLEANUP
    with runtime.releasing_shuffles(spark):
        with runtime.releasing_shuffles(spark):
            pass
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key, None) is None
    configure({config_key: "false"})
    with runtime.releasing_shuffles(spark):
        assert spark.conf.get(config_key) == "false"
