"""Shared test helpers."""

import datetime
import math
import uuid
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return _to_arrow_table(data).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within ``tolerance``."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        rows_match = actual_row == expected_row or all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    ranks = pd.DataFrame({"one": x, "other": y}).dropna().rank()
    return ranks["one"].corr(ranks["other"])


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def limit_tree_count(regressors: dict, max_trees: int) -> dict:
    return {
        name: (
            replace(regressor, trees=min(regressor.trees, max_trees))
            if hasattr(regressor, "trees")
            else regressor
        )
        for name, regressor in regressors.items()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_stage_io(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[list[int], list[int]]:
    """Run ``job`` and return its per-stage input and output record counts, omitting zeros."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in sorted(stage_ids)]
    input_counts = [stage.inputRecords() for stage in stages]
    output_counts = [stage.outputRecords() for stage in stages]
    return list(filter(None, input_counts)), list(filter(None, output_counts))


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )

    def sort_key(row: tuple) -> list:
        normalized = [(row[i] is None, _normalize_value(row[i])) for i in column_order]
        return [*normalized, *[value for value in row if isinstance(value, float)]]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return value.timestamp() if isinstance(value, datetime.datetime) else value


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
