"""Training data packed into NumPy blocks for iterative, multi-pass algorithms."""

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope.functions.statistics import stable_mean
from domuscope.functions.vectors import as_matrix, is_complete, sample_distinct_vectors
from domuscope.ml import partials
from domuscope.runtime import checkpoint, ship_package

BLOCK_ROWS = 16_384
_MIN_BLOCKS = 8
_BLOCKS_PER_PARTITION = 64
_MERGE_FAN_IN = 32
_MAX_PENDING_TRANSFORMS = 10


@dataclass(frozen=True)
class Block:
    """Deduplicated training rows. ``features`` has shape (n_features, n_rows); other arrays have shape (n_rows,).

    Attributes:
        weights: Sample weight of each row, initially its occurrence count.
        keys: Content hash of each row, used to seed its random draws.
    """

    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    keys: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def take(self, indices: np.ndarray) -> "Block":
        # Indices are always in range; mode="wrap" is only used because it is faster than bounds checking.
        return Block(
            *[array.take(indices, axis=-1, mode="wrap") for array in self.arrays()]
        )

    @staticmethod
    def joined(blocks: Sequence["Block"]) -> "Block":
        arrays_by_field = zip(*[block.arrays() for block in blocks])
        return Block(*[np.concatenate(arrays, axis=-1) for arrays in arrays_by_field])


Encoding = Callable[[np.ndarray], np.ndarray]
BlockTransform = Callable[[Block], Block]


@dataclass(frozen=True)
class LabelSummary:
    """The number of training rows, and the mean and range of their labels."""

    count: int
    mean: float | None
    low: float | None
    high: float | None


class TrainingSet:
    """Training data for a single fit, providing label statistics and packed blocks.

    Duplicate rows are aggregated into one weighted row before any shuffle, and rows are assigned to blocks
    by content hash. Blocks are therefore evenly sized even for skewed data, and deterministic regardless
    of input order, partitioning and task retries.

    Raises:
        ValueError: A row has a missing feature or label.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], label: str):
        self._names = columns = [*features, label]
        self._rows = df.select([F.col(name).cast("double") for name in columns])
        *label_stats, complete_count, self._distinct = self._rows.agg(
            F.count("*"),
            stable_mean(F.col(label)),
            F.min(label),
            F.max(label),
            F.count_if(is_complete(columns)),
            F.approx_count_distinct(F.xxhash64(*columns)),
        ).first()
        self.labels = LabelSummary(*label_stats)
        if complete_count < self.labels.count:
            raise ValueError(
                f"{self.labels.count - complete_count} training rows lack a value; fill them first"
            )

    def sample(self, size: int) -> np.ndarray:
        """Return a deterministic sample of up to ``size`` distinct rows, with the label in the last column."""
        return sample_distinct_vectors(self._rows, self._names, size, self._distinct)

    def blocks(
        self, encode: Encoding, block_rows: int = BLOCK_ROWS
    ) -> "TrainingBlocks":
        """Pack all rows into blocks, applying ``encode`` to the features. Use the result as a context manager."""
        spark = self._rows.sparkSession
        columns = self._names
        ship_package(spark)
        num_blocks = max(_MIN_BLOCKS, math.ceil(self._distinct / block_rows))
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = min(
            num_blocks, max(num_cores, math.ceil(num_blocks / _BLOCKS_PER_PARTITION))
        )
        blocks_df = (
            self._rows.groupBy(columns)
            .agg(F.count("*").alias("_copies"))
            .select(
                F.array(columns).alias("row"),
                "_copies",
                F.xxhash64(*columns).alias("key"),
            )
            .withColumn("block", F.pmod("key", F.lit(num_blocks)).cast("int"))
            .repartitionById(num_partitions, "block")
            .groupBy("block")
            .applyInArrow(
                lambda table: _pack_block(table, len(columns), encode), partials.SCHEMA
            )
        )
        return TrainingBlocks(
            checkpoint(blocks_df).persist(), num_partitions, self.labels.count
        )


class TrainingBlocks:
    """Cached blocks representing ``count`` rows in total, checkpointed to survive executor loss."""

    def __init__(self, blocks_df: DataFrame, num_partitions: int, count: int):
        self.spark = blocks_df.sparkSession
        self.cores = self.spark.sparkContext.defaultParallelism
        self.partitions = num_partitions
        self.count = count
        self._frame = blocks_df
        self._pending: tuple[BlockTransform, ...] = ()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._frame.unpersist()

    def change(self, transform: BlockTransform) -> None:
        """Apply ``transform`` to every block in all subsequent passes.

        Pending transforms are replayed on each pass and only checkpointed once several have accumulated,
        which is cheaper than rewriting all blocks each time.
        """
        self._pending += (transform,)
        if len(self._pending) >= _MAX_PENDING_TRANSFORMS:
            pending, previous_df = self._pending, self._frame

            def apply_pending(batches: partials.Batches) -> partials.KeyedValues:
                return (
                    (key, _apply_transforms(pending, block))
                    for key, block in partials.decode(batches)
                )

            self._frame = checkpoint(
                partials.emit(previous_df, apply_pending)
            ).persist()
            self._pending = ()
            previous_df.unpersist()

    def emit(self, map_fn: Callable[[Block], partials.KeyedValues]) -> DataFrame:
        """Apply ``map_fn`` to each partition's concatenated blocks (at most 64) and return the key-value pairs."""
        return self._per_partition(lambda blocks: map_fn(Block.joined(list(blocks))))

    def total(self, map_fn: Callable[[Block], Any], combine: Callable = np.add) -> Any:
        """Apply ``map_fn`` to every block and reduce the results, which must be small, to a single value."""
        partials_df = self._per_partition(
            lambda blocks: [(0, functools.reduce(combine, map(map_fn, blocks)))]
        )
        return functools.reduce(
            combine,
            [
                value
                for _, value in partials.collect_partials(
                    self._thinned(partials_df, combine)
                )
            ],
        )

    def total_by_key(
        self,
        map_fn: Callable[[list[Block]], partials.KeyedValues],
        combine: Callable,
        finish: Callable[[int, Any], Any],
        blocks_per_batch: int,
    ) -> dict[int, Any]:
        """Reduce large partial results by key, collecting only the output of ``finish`` for each key.

        ``map_fn`` receives each partition as a list of batches, each concatenating up to ``blocks_per_batch`` blocks.
        """

        def map_block_batches(blocks: Iterator[Block]) -> partials.KeyedValues:
            block_batches = []
            while batch := list(itertools.islice(blocks, blocks_per_batch)):
                block_batches.append(Block.joined(batch))
            return map_fn(block_batches)

        partials_df = self._thinned(self._per_partition(map_block_batches), combine)
        return dict(
            partials.collect_partials(
                partials.reduce_by_key(
                    partials_df, combine, self.partitions, finish=finish
                )
            )
        )

    def _per_partition(
        self, partition_fn: Callable[[Iterator[Block]], partials.KeyedValues]
    ) -> DataFrame:
        pending = self._pending

        def process_partition(batches: partials.Batches) -> partials.KeyedValues:
            blocks = (
                _apply_transforms(pending, block)
                for _, block in partials.decode(batches)
            )
            first = next(blocks, None)
            return (
                () if first is None else partition_fn(itertools.chain([first], blocks))
            )

        return partials.emit(self._frame, process_partition)

    def _thinned(self, partials_df: DataFrame, combine: Callable) -> DataFrame:
        """Pre-aggregate when there are many partitions, to limit the fan-in of the final reduce."""
        if self.partitions <= _MERGE_FAN_IN:
            return partials_df
        num_salts = math.isqrt(self.partitions)
        return partials.reduce_by_key(
            partials_df, combine, max(num_salts, self.cores), num_salts
        )


def _pack_block(table: pa.Table, num_columns: int, encode: Encoding) -> pa.Table:
    table = table.sort_by("key")
    values = np.ascontiguousarray(as_matrix(table["row"], num_columns).T)
    weights = table["_copies"].to_numpy().astype(float)
    keys = table["key"].to_numpy()
    block = Block(encode(values[:-1]), values[-1], weights, keys.view(np.uint64))
    return pa.Table.from_batches([partials.encode(table["block"][0].as_py(), block)])


def _apply_transforms(transforms: Sequence[BlockTransform], block: Block) -> Block:
    for transform in transforms:
        block = transform(block)
    return block
