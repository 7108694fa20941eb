"""Averaging tree ensembles: decision tree, bagging, random forests and extremely randomised trees."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import ClassVar, Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.hashing import hash_bucket
from domuscope.functions.vectors import (
    apply_to_vectors,
    as_matrix,
    is_complete,
    to_vector,
)
from domuscope.ml.base import Model, Regressor, Persistable, NullModel
from domuscope.ml.blocks import BLOCK_ROWS, LabelSummary, TrainingSet
from domuscope.ml.trees.cuts import compute_candidate_thresholds
from domuscope.ml.trees.growth import TASK_BYTES, GrowthConfig, grow_trees
from domuscope.ml.trees.nodes import MAX_TREE_DEPTH
from domuscope.ml.trees.pieces import (
    SPLIT_BYTES,
    Piece,
    append_pieces,
    read_pieces,
    sum_piece_predictions,
    assemble_trees,
)
from domuscope.ml.trees.ranks import make_random_splitter
from domuscope.ml.trees.rules import BestSplitter, Splitter
from domuscope.ml.trees.visits import sum_by_visits
from domuscope.profiles import SEED
from domuscope.runtime import materialize, ship_package, working_path

_LANE_ROWS = 1 << 18
# Per-core size limit for a single shuffle during prediction.
_SHUFFLE_BYTES = 256 << 20
# Inputs up to this fraction of the shuffle limit are broadcast instead.
_BROADCAST_FRACTION = 1 / 64


@dataclass(eq=False)
class ForestModel(Model, Persistable):
    """Adds a ``prediction`` column with the mean over ``trees`` trees, or null if the row has a missing feature.

    The trees are stored in the ``pieces`` DataFrame. There are four prediction strategies, with bit-identical results:

    - A forest with at most ``shard_splits`` splits (16 bytes each) is broadcast.
    - A larger forest stays on the executors, where each shard of that size is cogrouped with each bucket of rows.
    - If that would exceed the shuffle limit, each row is routed only to its piece of each tree, a few trees at a time.
    - An input of a few megabytes is broadcast instead, so the pieces are scanned once and never shuffled.

    ``grown_in`` is the directory that contains exactly these pieces, so saving the model there needs no copy.
    """

    features: Sequence[str]
    trees: int
    max_depth: int | None
    labels: LabelSummary
    pieces: DataFrame
    shard_splits: int = 1 << 22
    grown_in: str | None = None

    @cached_property
    def n_splits(self) -> int:
        return self.pieces.agg(F.sum("n_splits")).first()[0]

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the forest's total reduction in squared error."""
        gains = dict(
            self.pieces.select(F.posexplode("gains"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        total_gain = sum(sorted(gains.values())) or 1.0
        return {
            name: gains[index] / total_gain for index, name in enumerate(self.features)
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        low, high = self.labels.low, self.labels.high
        fraction_bits = min(
            62 - self.trees.bit_length() - math.frexp(max(-low, high))[1], 1_000
        )
        if self.n_splits <= self.shard_splits:
            trees_bc = self._broadcast
            total = apply_to_vectors(
                lambda rows: sum_piece_predictions(trees_bc.value, rows, fraction_bits),
                self.features,
                "long",
            )
            summed_df = dataset.withColumn(C.PREDICTION, total)
        else:
            summed_df = self._sum_on_executors(
                dataset.drop(C.PREDICTION), fraction_bits
            )
        # Rounding can push the mean slightly outside the label range, so clamp it.
        mean = F.col(C.PREDICTION) / self.trees / 2.0**fraction_bits
        return summed_df.withColumn(
            C.PREDICTION,
            F.when(mean < low, low).when(mean > high, high).otherwise(mean),
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        table = self.pieces.toArrow()
        # Pieces saved by earlier versions have no routing information and are used without being assembled.
        trees = (
            Piece.all_in(table) if table["onward"].null_count else assemble_trees(table)
        )
        return self.pieces.sparkSession.sparkContext.broadcast(trees)

    @cached_property
    def _has_routes(self) -> bool:
        """Whether the tree tops reference their subtree pieces. False for models saved by earlier versions."""
        return self.pieces.filter(F.col("onward").isNull()).isEmpty()

    def _sum_on_executors(self, dataset: DataFrame, fraction_bits: int) -> DataFrame:
        spark = dataset.sparkSession
        n_features = len(self.features)
        ship_package(spark)
        # The generated IDs are non-deterministic, so materialize them before using them as a join key.
        indexed_df = materialize(
            dataset.withColumn("_serial", F.monotonically_increasing_id())
        )
        vectors_df = indexed_df.filter(is_complete(self.features)).select(
            "_serial", to_vector(self.features).alias("at")
        )
        n_rows = indexed_df.count()
        n_cores = spark.sparkContext.defaultParallelism
        n_buckets = max(math.ceil(n_rows / _LANE_ROWS), 1)
        n_shards = math.ceil(
            max(self.n_splits / self.shard_splits, 4 * n_cores / n_buckets)
        )
        cogroup_bytes = (
            n_buckets * self.n_splits * SPLIT_BYTES + n_shards * n_rows * 8 * n_features
        )
        if (
            0 < n_rows * 8 * n_features <= _BROADCAST_FRACTION * _SHUFFLE_BYTES
            and n_buckets == 1
        ):
            totals_df = self._sum_in_one_scan(vectors_df, fraction_bits)
        elif cogroup_bytes > n_cores * _SHUFFLE_BYTES and self._has_routes:
            totals_df = sum_by_visits(
                vectors_df,
                n_features,
                self.pieces,
                fraction_bits,
                _SHUFFLE_BYTES,
                self.shard_splits,
            )
        else:
            totals_df = self._sum_in_tiles(
                vectors_df, n_buckets, n_shards, fraction_bits
            )
        return indexed_df.join(
            totals_df.withColumnRenamed("total", C.PREDICTION), "_serial", "left"
        ).drop("_serial")

    def _sum_in_one_scan(self, vectors_df: DataFrame, fraction_bits: int) -> DataFrame:
        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_ids, matrix = vectors_bc.value
            piece_rows = (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            )
            total = sum_piece_predictions(
                map(Piece.from_row, piece_rows), matrix, fraction_bits
            )
            yield pa.record_batch({"_serial": row_ids, "total": total})

        table = vectors_df.toArrow()
        sc = vectors_df.sparkSession.sparkContext
        vectors_bc = sc.broadcast(
            (table["_serial"].to_numpy(), as_matrix(table["at"], len(self.features)))
        )
        return (
            self.pieces.select(*Piece._fields)
            .mapInArrow(predict_partition, "_serial long, total long")
            .groupBy("_serial")
            .agg(F.sum("total").alias("total"))
        )

    def _sum_in_tiles(
        self, vectors_df: DataFrame, n_buckets: int, n_shards: int, fraction_bits: int
    ) -> DataFrame:
        def predict_tile(bucket: pa.Table, shard: pa.Table) -> pa.Table:
            total = sum_piece_predictions(
                Piece.all_in(shard), as_matrix(bucket["at"], n_features), fraction_bits
            )
            return pa.table({"_serial": bucket["_serial"], "total": total})

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        n_features = len(self.features)
        vectors_df = vectors_df.withColumn(
            "lane", hash_bucket(n_buckets, "_serial")
        ).withColumn("shard", explode_range(n_shards))
        pieces_df = self.pieces.withColumn("lane", explode_range(n_buckets)).withColumn(
            "shard", hash_bucket(n_shards, "tree", "part")
        )
        return (
            vectors_df.groupBy("lane", "shard")
            .cogroup(pieces_df.groupBy("lane", "shard"))
            .applyInArrow(predict_tile, "_serial long, total long")
            .groupBy("_serial")
            .agg(F.sum("total").alias("total"))
        )

    def to_document(self, folder: str) -> dict:
        if folder != self.grown_in:
            append_pieces(self.pieces, f"{folder}/pieces")
        params = {
            "features": list(self.features),
            "trees": self.trees,
            "max_depth": self.max_depth,
        }
        return params | {"labels": asdict(self.labels)}

    @classmethod
    def from_document(cls, document: dict, folder: str) -> Self:
        pieces_df = read_pieces(SparkSession.active(), f"{folder}/pieces")
        return cls(
            **document
            | {"labels": LabelSummary(**document["labels"]), "pieces": pieces_df}
        )


@dataclass(eq=False)
class _BaseForest(Regressor):
    """Base class with the parameters shared by all averaging ensembles.

    Attributes:
        max_depth: Maximum tree depth. None grows trees fully, up to the 62 levels that node IDs can represent.
        bins: Maximum number of bins per feature for best-split trees.
        task_bytes: Maximum size of the training data that a task grows subtrees from at a time.
    """

    bootstrap: ClassVar[bool]

    trees: int = 100
    max_depth: int | None = None
    seed: int = SEED
    bins: int = 64
    block_rows: int = BLOCK_ROWS
    task_bytes: int = TASK_BYTES

    def _rule(self, dataset: DataFrame) -> Splitter:
        return BestSplitter(
            compute_candidate_thresholds(dataset, self.features, self.bins)
        )

    def _fit(self, dataset: DataFrame) -> ForestModel | NullModel:
        return self.fit_in(dataset, working_path(dataset.sparkSession))

    def fit_in(self, dataset: DataFrame, folder: str) -> ForestModel | NullModel:
        """Fit the model, writing the trees incrementally under ``folder``, which must be unused."""
        return self._grow(dataset, [self.max_depth], folder)[0]

    def fit_depths(
        self, dataset: DataFrame, depths: Sequence[int | None]
    ) -> list[ForestModel | NullModel]:
        """Fit one model per ``max_depth`` in ``depths``, as ``fit`` would, growing shared levels only once."""
        return self._grow(dataset, depths, working_path(dataset.sparkSession))

    def _grow(
        self, dataset: DataFrame, depths: Sequence[int | None], folder: str
    ) -> list[ForestModel | NullModel]:
        depth_limits = [
            MAX_TREE_DEPTH if depth is None else min(depth, MAX_TREE_DEPTH)
            for depth in depths
        ]
        if self.trees < 1 or min(depth_limits) < 1:
            raise ValueError("a forest needs at least one tree, of depth 1 or more")
        training_set = TrainingSet(dataset, self.features, self.label)
        if not training_set.labels.count:
            return [NullModel() for _ in depths]
        *shallower_depths, max_depth = sorted(set(depth_limits))
        config = GrowthConfig(
            self._rule(dataset),
            max_depth,
            self.bootstrap,
            self.seed,
            tuple(shallower_depths),
        )
        with training_set.blocks(config.rule.encode, self.block_rows) as blocks:
            pieces_df = grow_trees(
                blocks,
                config,
                self.trees,
                training_set.labels.mean,
                f"{folder}/pieces",
                self.task_bytes,
            )
        make_model = partial(
            ForestModel,
            self.features,
            self.trees,
            grown_in=None if shallower_depths else folder,
        )
        return [
            make_model(
                depth, training_set.labels, pieces_df.filter(F.col("depth") == limit)
            )
            for depth, limit in zip(depths, depth_limits)
        ]


@dataclass(eq=False)
class DecisionTree(_BaseForest):
    """A single tree trained on all rows, using the best split at every node."""

    bootstrap = False
    trees: int = 1
    bins: int = 256


@dataclass(eq=False)
class RandomForest(_BaseForest):
    """Best-split trees, each trained on its own bootstrap sample, with all features considered at every split."""

    bootstrap = True


@dataclass(eq=False)
class Bagging(RandomForest):
    """Bagging ensemble that averages ten bootstrapped trees."""

    trees: int = 10


@dataclass(eq=False)
class ExtraTrees(_BaseForest):
    """Extremely randomised trees, trained on all rows using the best of one random threshold per feature."""

    bootstrap = False

    def _rule(self, dataset: DataFrame) -> Splitter:
        return make_random_splitter(dataset, self.features)
