"""Storage of a forest as a table of tree fragments (pieces), each no larger than the output of one task.

A piece is itself a valid tree, made of some subtrees and the paths from the root to them. Branches that lead to
other pieces predict 0. A forest's total is therefore the sum over its pieces in any grouping, so no process needs
to hold a whole forest, or even a whole tree, in memory. Part 0 is the top of its tree; its ``onward`` column maps
each of its leaves to the part that predicts that leaf's rows. ``depth`` is the depth the tree was truncated at.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from domuscope.ml.trees.nodes import ROOT, Splits, Tree, to_tree_input

PIECES_SCHEMA = (
    "tree int, part int, depth int, n_splits int, gains array<double>, onward array<int>, "
    "feature binary, threshold binary, value binary"
)
SPLIT_BYTES = 16

_LEAF = -1
_BINARY_DTYPES = ("<i2", "<f4", "<f8")
_LEVELS_PER_PASS = 4
# Sized so that a batch roughly fits in the CPU cache.
_ROWS_PER_BATCH = 16_384
# Pack the fields needed for traversal into one record so that a single lookup fetches them all.
_NODE_DTYPE = np.dtype(
    [("left", np.intp), ("threshold", np.float32), ("start", np.uint32)]
)


class Piece(NamedTuple):
    """A tree fragment in level order: ``feature`` per node (-1 if leaf), ``threshold`` per split, ``value`` per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(splits: Splits, root_value: float = 0.0) -> "Piece":
        tree = Tree.of(splits, root_value)
        is_leaf = tree.left == np.arange(len(tree.node))
        return Piece(
            np.where(is_leaf, _LEAF, tree.feature),
            tree.threshold[~is_leaf],
            tree.value[is_leaf],
        )

    @staticmethod
    def from_row(row: Mapping[str, bytes]) -> "Piece":
        return Piece(
            *[
                np.frombuffer(row[name], dtype)
                for name, dtype in zip(Piece._fields, _BINARY_DTYPES)
            ]
        )

    @staticmethod
    def all_in(table: pa.Table) -> list["Piece"]:
        return list(map(Piece.from_row, table.select(Piece._fields).to_pylist()))

    @staticmethod
    def joined(pieces: Sequence["Piece"]) -> "Piece":
        """Merge the pieces of one tree into a single piece that predicts their sum."""
        feature, threshold, value = map(np.concatenate, zip(*pieces))
        nodes, node_idx = np.unique(
            np.concatenate([piece.nodes() for piece in pieces]), return_inverse=True
        )
        features = np.full(len(nodes), _LEAF, feature.dtype)
        thresholds = np.zeros(len(nodes), threshold.dtype)
        is_split = feature != _LEAF
        features[node_idx[is_split]], thresholds[node_idx[is_split]] = (
            feature[is_split],
            threshold,
        )
        values = np.bincount(node_idx[~is_split], value, len(nodes))
        return Piece(features, thresholds[features != _LEAF], values[features == _LEAF])

    def nodes(self) -> np.ndarray:
        """Return the ID of each node in the full tree."""
        levels, is_split = [ROOT], self.feature != _LEAF
        while level_size := len(levels[-1]):
            levels.append(Splits(levels[-1][is_split[:level_size]]).children())
            is_split = is_split[level_size:]
        return np.concatenate(levels)

    def to_row(
        self,
        tree: int,
        part: int,
        depth: int,
        gains: np.ndarray,
        leaf_parts: Sequence[int] = (),
    ) -> pa.RecordBatch:
        """Serialise the piece as a table row. ``gains`` is its reduction in squared error per feature."""
        int_columns = {
            "tree": tree,
            "part": part,
            "depth": depth,
            "n_splits": len(self.threshold),
        }
        binary_columns = zip(self._fields, self, _BINARY_DTYPES)
        return pa.record_batch(
            {name: np.int32([value]) for name, value in int_columns.items()}
            | {
                "gains": [gains.astype(float)],
                "onward": [np.array(leaf_parts, np.int32)],
            }
            | {
                name: [values.astype(dtype).tobytes()]
                for name, values, dtype in binary_columns
            }
        )

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each column of ``features``. Finished rows are dropped after each pass."""
        n_rows = features.shape[1]
        is_split = self.feature != _LEAF
        # A leaf is its own left child, so rows that reach one stay there for the rest of the pass.
        records = np.empty(len(is_split), _NODE_DTYPE)
        split_idx = np.flatnonzero(is_split)
        records["left"], records["threshold"] = np.arange(len(is_split)), np.inf
        records["left"][split_idx], records["threshold"][split_idx] = (
            np.arange(1, len(is_split), 2),
            self.threshold,
        )
        records["start"] = self.feature.clip(0).astype(np.uint32) * n_rows
        values = features.ravel()
        node_idx = np.empty(n_rows, np.intp)
        for start in range(0, n_rows, _ROWS_PER_BATCH):
            rows = np.arange(start, min(start + _ROWS_PER_BATCH, n_rows))
            current = np.zeros(len(rows), np.intp)
            while len(rows):
                for _ in range(_LEVELS_PER_PASS):
                    # Indices are always in range; mode="clip" is just faster than bounds checking.
                    node = records.take(current, mode="clip")
                    current = node["left"] + (
                        values.take(node["start"] + rows, mode="clip")
                        > node["threshold"]
                    )
                node_idx[rows] = current
                active = np.flatnonzero(is_split.take(current))
                rows = rows.take(active)
                current = current.take(active)
        return node_idx - is_split.cumsum(dtype=np.int32).take(node_idx)

    def fixed_point(self, features: np.ndarray, fraction_bits: int) -> np.ndarray:
        """Predict each column of ``features`` as a fixed-point integer scaled by ``2**fraction_bits``."""
        return (
            np.rint(np.ldexp(self.value, fraction_bits))
            .astype(np.int64)
            .take(self.leaves(features))
        )


def assemble_trees(table: pa.Table) -> list[Piece]:
    """Merge the pieces in ``table`` by tree, so that each row traverses each tree only once."""
    pieces_by_tree = defaultdict(list)
    for tree, piece in zip(table["tree"].to_pylist(), Piece.all_in(table)):
        pieces_by_tree[tree].append(piece)
    return [Piece.joined(pieces_by_tree.pop(tree)) for tree in sorted(pieces_by_tree)]


def sum_piece_predictions(
    pieces: Iterable[Piece], rows: np.ndarray, fraction_bits: int
) -> np.ndarray:
    """Sum the pieces' predictions for a matrix with one row per example, in fixed point so order does not matter."""
    features = to_tree_input(rows)
    total = np.zeros(len(rows), np.int64)
    for piece in pieces:
        total += piece.fixed_point(features, fraction_bits)
    return total


def append_pieces(pieces_df: DataFrame, folder: str) -> None:
    # A row can be many megabytes, so the Parquet writer must check its buffer size after every row.
    options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.block.size": 32 << 20,
    }
    pieces_df.write.options(**options).parquet(
        folder, mode="append", compression="zstd"
    )


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PIECES_SCHEMA).parquet(folder)
