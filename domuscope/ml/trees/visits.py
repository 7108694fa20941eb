"""Score many rows with a large forest by joining each row to the piece (subtree) of each tree that contains its leaf.

A tree's top piece routes each row to that piece, so the cost is rows * trees plus one pass over the forest. Trees are
processed in batches so that only one join's shuffle data is on disk at a time. Each join reads all rows and shuffles
them once per tree, so the rows are first packed into a compact encoding that preserves their distinct values.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope.functions.vectors import as_matrix
from domuscope.ml import partials
from domuscope.ml.trees.nodes import to_tree_input
from domuscope.ml.trees.pieces import SPLIT_BYTES, Piece
from domuscope.ml.trees.ranks import (
    collect_distinct_values,
    values_to_ranks,
    ranks_to_values,
)
from domuscope.runtime import checkpoint, materialize, releasing_shuffles

# Rows that a task processes per batch, and whose totals are serialized as a single value.
_BATCH_ROWS = 1 << 17
# Rows packed into each stored binary value. Spark reads a few thousand such values at a time.
_STORED_ROWS = 32
_TASKS_PER_CORE = 4
_VISITS_SCHEMA = "tree int, part int, visitors binary"


@dataclass(frozen=True)
class _RowCodec:
    """Encodes rows as records of a row ID and ``width`` features, rank-encoded against ``values`` if provided."""

    width: int
    values: tuple[np.ndarray, ...] | None

    @property
    def record(self) -> np.dtype:
        return np.dtype(
            [
                ("serial", np.int64),
                ("features", np.uint16 if self.values else np.float32, (self.width,)),
            ]
        )

    def pack(self, batches: partials.Batches) -> partials.Batches:
        for batch in batches:
            records, features = np.empty(len(batch), self.record), to_tree_input(
                as_matrix(batch["at"], self.width)
            )
            records["serial"] = batch["_serial"].to_numpy()
            records["features"] = (
                values_to_ranks(self.values, features) if self.values else features
            ).T
            chunks = [
                records[start : start + _STORED_ROWS].tobytes()
                for start in range(0, len(batch), _STORED_ROWS)
            ]
            yield pa.record_batch({"records": pa.array(chunks, pa.binary())})

    def gathered(
        self, chunks: Iterable[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Buffer consecutive chunks into batches and yield each batch's records and decoded features."""
        buffer = bytearray()
        for chunk in chunks:
            buffer += chunk
            if len(buffer) >= _BATCH_ROWS * self.record.itemsize:
                yield self._opened(buffer)
                buffer = bytearray()
        if buffer:
            yield self._opened(buffer)

    def _opened(self, buffer: bytearray) -> tuple[np.ndarray, np.ndarray]:
        records = np.frombuffer(buffer, self.record)
        features = records["features"].T
        return records, (
            ranks_to_values(self.values, features)
            if self.values
            else np.ascontiguousarray(features)
        )


def sum_by_visits(
    df: DataFrame,
    n_features: int,
    pieces: DataFrame,
    binary_places: int,
    bytes_per_core: int,
    max_top_splits: int,
) -> DataFrame:
    """Sum the predictions of ``pieces`` into a fixed-point ``total`` for each ``_serial`` in ``df``.

    ``df`` must be materialized, with its features in ``at``. Each join is limited to about ``bytes_per_core`` of
    shuffle data per core and ``max_top_splits`` splits across its top pieces, unless a single tree needs more.
    """
    spark = df.sparkSession
    is_top = F.col("part") == 0
    packing = _RowCodec(
        n_features, collect_distinct_values(df, F.col("at"), n_features)
    )
    packed_df = materialize(df.mapInArrow(packing.pack, "records binary"))
    n_cores = spark.sparkContext.defaultParallelism
    packed_bytes = packed_df.agg(F.sum(F.length("records"))).first()[0] or 0
    size_exprs = (
        F.count_if(is_top),
        F.sum("n_splits"),
        F.max(F.when(is_top, F.col("n_splits"))),
    )
    n_trees, n_splits, largest_top_splits = pieces.agg(*size_exprs).first()
    # All rows may be routed to the same piece, so replicate pieces and salt the join key to limit skew on large inputs.
    n_replicas = min(packed_bytes // bytes_per_core + 1, n_cores)
    bytes_per_tree = packed_bytes + n_replicas * SPLIT_BYTES * n_splits / n_trees
    trees_per_join = max(
        math.floor(
            min(
                n_cores * bytes_per_core / bytes_per_tree,
                max_top_splits / largest_top_splits,
            )
        ),
        1,
    )

    totals_df = spark.createDataFrame([], partials.SCHEMA).limit(0)
    for first_tree in range(0, n_trees, trees_per_join):
        batch_pieces_df = pieces.filter(
            F.col("tree").between(first_tree, first_tree + trees_per_join - 1)
        )
        tops = batch_pieces_df.filter(is_top).toArrow()
        # The join runs in the SparkSession of the pieces. A streaming micro-batch has a different session.
        with releasing_shuffles(pieces.sparkSession):
            routed_df = packed_df.mapInArrow(
                partial(_visits, tops, packing), _VISITS_SCHEMA
            )
            replicas_df = batch_pieces_df.select(
                "tree",
                "part",
                *Piece._fields,
                F.explode(F.lit(list(range(n_replicas)))).alias("copy")
            )
            cogrouped_df = (
                replicas_df.unionByName(
                    routed_df.withColumn("copy", F.spark_partition_id() % n_replicas),
                    allowMissingColumns=True,
                )
                .repartition(_TASKS_PER_CORE * n_cores, "tree", "part", "copy")
                .sortWithinPartitions("tree", "part", F.col("visitors").isNotNull())
            )
            predictions_df = partials.emit(
                cogrouped_df, partial(_predict_leaf_values, packing, binary_places)
            )
            bucketed_df = (
                predictions_df.union(totals_df)
                .repartition(n_cores, "key")
                .sortWithinPartitions("key")
            )
            totals_df = checkpoint(partials.emit(bucketed_df, _sum_partial_predictions))
    return totals_df.mapInArrow(_decode_totals, "_serial long, total long")


def _visits(
    tops: pa.Table, packing: _RowCodec, batches: partials.Batches
) -> partials.Batches:
    """Route rows through each top piece in ``tops`` and yield them grouped by destination piece."""
    routes = list(
        zip(tops["tree"].to_pylist(), Piece.all_in(tops), tops["onward"].to_numpy())
    )
    for records, features in packing.gathered(
        chunk for batch in batches for chunk in batch["records"].to_pylist()
    ):
        for tree, top_piece, leaf_to_part in routes:
            parts, index_groups = zip(
                *_group_indices(leaf_to_part.take(top_piece.leaves(features)))
            )
            join_keys = {
                "tree": np.full(len(parts), tree, np.int32),
                "part": np.int32(parts),
            }
            yield pa.record_batch(
                join_keys
                | {
                    "visitors": [
                        records.take(indices).tobytes() for indices in index_groups
                    ]
                }
            )


def _predict_leaf_values(
    packing: _RowCodec, binary_places: int, batches: partials.Batches
) -> partials.KeyedValues:
    """Yield leaf predictions keyed by row ID bucket. Each piece must precede its routed rows in the input."""
    entries = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for _, group in itertools.groupby(
        entries, lambda entry: (entry["tree"], entry["part"])
    ):
        piece = Piece.from_row(next(group))
        for records, features in packing.gathered(
            entry["visitors"] for entry in group if entry["visitors"]
        ):
            row_ids = records["serial"]
            predictions = piece.fixed_point(features, binary_places)
            buckets, offsets = np.divmod(row_ids, _BATCH_ROWS)
            for start, stop in itertools.pairwise(
                [0, *np.flatnonzero(np.diff(buckets)) + 1, len(row_ids)]
            ):
                yield int(buckets[start]), (
                    offsets[start:stop].astype(np.int32),
                    predictions[start:stop],
                )


def _sum_partial_predictions(batches: partials.Batches) -> partials.KeyedValues:
    for bucket, partial_sums in partials.iter_key_groups(batches):
        total = np.zeros(_BATCH_ROWS, np.int64)
        is_seen = np.zeros(_BATCH_ROWS, bool)
        for offsets, values in partial_sums:
            np.add.at(total, offsets, values)
            is_seen[offsets] = True
        yield bucket, (np.flatnonzero(is_seen).astype(np.int32), total[is_seen])


def _decode_totals(batches: partials.Batches) -> partials.Batches:
    for bucket, (offsets, total) in partials.decode(batches):
        yield pa.record_batch(
            {"_serial": offsets + np.int64(bucket * _BATCH_ROWS), "total": total}
        )


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct key with the indices at which it occurs. ``keys`` must be small non-negative integers."""
    counts = np.bincount(keys)
    order = keys.astype(np.min_scalar_type(len(counts))).argsort(kind="stable")
    distinct_keys = np.flatnonzero(counts)
    return zip(distinct_keys, np.split(order, counts[distinct_keys].cumsum()))
