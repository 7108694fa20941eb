"""Helpers for materializing intermediate results and running Python UDFs in the corpus operators."""

import functools
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from domuscope.runtime import releasing_shuffles, ship_package, working_path, workspace

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, by default under ``spark.checkpoint.dir``, so it survives executor loss.

    Reading the result back truncates the lineage, so upstream shuffle files are released immediately. An
    operator's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = path or working_path(spark)
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate tables."""

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = working_path(df.sparkSession)
        with workspace(df.sparkSession):
            return stored(step(df, *args, **kwargs), path)

    return wrapper


def prepare_python_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size for long texts, unless already configured."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 << 20))


def make_batched_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap the row-wise function ``func`` as an Arrow UDF. Nulls are passed to it as None."""
    prepare_python_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply_to_batch, spark_type)
