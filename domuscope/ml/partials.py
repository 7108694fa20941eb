"""Array-valued partial aggregates, serialised as rows that Spark can shuffle and merge.

A histogram or Gram matrix is shuffled as one binary value rather than thousands of rows. These values
are only exchanged between tasks of a running job; this is not a storage format.
"""

import functools
import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from domuscope.runtime import ship_package

Batches = Iterable[pa.RecordBatch]
KeyedValues = Iterable[tuple[int, Any]]

SCHEMA = (
    StructType()
    .add("key", LongType())
    .add("source", LongType())
    .add("value", BinaryType())
)


def encode(key: int, value: Any) -> pa.RecordBatch:
    """Serialise a key-value pair as a single-row batch, tagged with the source partition id."""
    partition_id = TaskContext.get().partitionId()
    payload = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch({"key": [key], "source": [partition_id], "value": [payload]})


def decode(batches: Batches) -> Iterator[tuple[int, Any]]:
    """Yield the deserialised key-value pairs from batches produced by :func:`encode`."""
    for batch in batches:
        for key, value in zip(batch["key"].to_pylist(), batch["value"]):
            yield key, pickle.loads(value.as_buffer())


def emit(df: DataFrame, partition_fn: Callable[[Batches], KeyedValues]) -> DataFrame:
    """Apply ``partition_fn`` to each partition of ``df`` and return its key-value pairs as encoded rows."""

    def process_partition(batches: Batches) -> Batches:
        return itertools.starmap(encode, partition_fn(batches))

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, SCHEMA)


def repartition_by_key(
    partials_df: DataFrame, num_partitions: int, num_salts: int = 1
) -> DataFrame:
    """Repartition by key, salting each key across at most ``num_salts`` partitions, and sort by key and source."""
    salted_key = F.col("key") * num_salts + F.col("source") % num_salts
    repartitioned_df = partials_df.repartitionById(
        num_partitions, F.pmod(salted_key, F.lit(num_partitions)).cast("int")
    )
    return repartitioned_df.sortWithinPartitions("key", "source")


def iter_key_groups(batches: Batches) -> Iterator[tuple[int, Iterator[Any]]]:
    """Yield each key with an iterator over its values, for a partition produced by :func:`repartition_by_key`."""
    for key, entries in itertools.groupby(decode(batches), lambda entry: entry[0]):
        yield key, (value for _, value in entries)


def reduce_by_key(
    partials_df: DataFrame,
    combine: Callable[[Any, Any], Any],
    num_partitions: int,
    num_salts: int = 1,
    finish: Callable[[int, Any], Any] = lambda key, value: value,
) -> DataFrame:
    """Reduce each key's values to at most ``num_salts`` results, combining pairwise in a deterministic order."""

    def reduce_partition(batches: Batches) -> KeyedValues:
        for key, values in iter_key_groups(batches):
            yield key, finish(key, functools.reduce(combine, values))

    return emit(
        repartition_by_key(partials_df, num_partitions, num_salts), reduce_partition
    )


def collect_partials(partials_df: DataFrame) -> list[tuple[int, Any]]:
    """Collect partial aggregates to the driver. The caller must bound their number and size."""
    return list(decode(partials_df.toArrow().to_batches()))
