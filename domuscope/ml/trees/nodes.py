"""Tree representations: a list of splits, and node arrays for vectorised traversal.

Node IDs follow binary heap numbering: the root is 1 and the children of n are 2n and 2n + 1. Separate
tasks can therefore grow parts of the same tree, and their splits only need to be concatenated.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

ROOT = np.array([1])
MAX_TREE_DEPTH = 62

# With few nodes and many rows, evaluating every split on all rows is faster than per-row traversal.
_FEW_NODES, _ROWS_PER_NODE = 255, 64
# Inputs larger than the CPU cache are re-read for every split, so a lower node limit applies.
_CACHE_BYTES, _FEWER_NODES = 2 << 20, 63
# Larger trees evaluate every split in their top levels, then switch to per-row traversal in batches.
_LEVELS_TRIED = 6
_ROWS_PER_TRY = 512
_ROWS_AT_ONCE = 16_384


class Splits(NamedTuple):
    """Parallel arrays with one entry per split. A row goes left if its ``feature`` is at most ``threshold``.

    ``gain`` is the reduction in squared error.
    """

    node: np.ndarray = np.empty(0, np.int64)
    feature: np.ndarray = np.empty(0, np.int32)
    threshold: np.ndarray = np.empty(0, np.float32)
    gain: np.ndarray = np.empty(0)
    left_mean: np.ndarray = np.empty(0)
    right_mean: np.ndarray = np.empty(0)
    left_weight: np.ndarray = np.empty(0)
    right_weight: np.ndarray = np.empty(0)

    @staticmethod
    def joined(parts: Sequence["Splits"]) -> "Splits":
        return Splits(*map(np.concatenate, zip(Splits(), *parts)))

    def same_cuts(self, other: "Splits") -> bool:
        fields = ("node", "feature", "threshold")
        return all(
            np.array_equal(getattr(self, name), getattr(other, name)) for name in fields
        )

    def children(self) -> np.ndarray:
        return _interleave(2 * self.node, 2 * self.node + 1)

    def leading_to(self, nodes: np.ndarray) -> "Splits":
        """Return the splits on the paths from the root to ``nodes``."""
        is_ancestor = np.isin(
            self.node, nodes[:, None] >> np.arange(1, MAX_TREE_DEPTH + 1)
        )
        return Splits(*[values[is_ancestor] for values in self])

    def down_to(self, depth: int) -> "Splits":
        """Return the splits in the first ``depth`` levels."""
        within_depth = self.node < 1 << depth
        return Splits(*[values[within_depth] for values in self])

    def predicting_only(self, children: np.ndarray) -> "Splits":
        """Return a copy with the mean set to 0 for every child node not in ``children``."""
        left_mask, right_mask = (
            np.isin(2 * self.node + side, children) for side in (0, 1)
        )
        return self._replace(
            left_mean=self.left_mean * left_mask,
            right_mean=self.right_mean * right_mask,
        )

    def child_weights(self) -> np.ndarray:
        return _interleave(self.left_weight, self.right_weight)


class Tree(NamedTuple):
    """Parallel arrays with one entry per node, sorted by ``node``. A leaf is its own ``left`` child."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(splits: Splits, root_value: float = 0.0) -> "Tree":
        order = np.argsort(splits.node)
        parents = splits.node[order]
        node = np.append(ROOT, _interleave(2 * parents, 2 * parents + 1))
        value = np.append(
            root_value, _interleave(splits.left_mean[order], splits.right_mean[order])
        )
        feature = np.zeros(len(node), np.int32)
        left = np.arange(len(node), dtype=np.int32)
        threshold = np.full(len(node), np.inf, np.float32)
        split_idx = np.searchsorted(node, parents)
        feature[split_idx], threshold[split_idx] = (
            splits.feature[order],
            splits.threshold[order],
        )
        left[split_idx] = 1 + 2 * np.arange(len(split_idx))
        return Tree(node, feature, threshold, left, value)

    def to_lists(self) -> dict[str, list]:
        """Convert the tree to JSON-serialisable lists, with null thresholds for leaves."""
        lists = {name: values.tolist() for name, values in self._asdict().items()}
        return lists | {
            "threshold": [
                None if value == np.inf else value for value in lists["threshold"]
            ]
        }

    @staticmethod
    def from_lists(lists: dict[str, list]) -> "Tree":
        threshold = np.array(
            [np.inf if value is None else value for value in lists["threshold"]],
            np.float32,
        )
        return Tree(
            **{name: np.array(values) for name, values in lists.items()}
            | {"threshold": threshold}
        )

    def descend(self, features: np.ndarray) -> np.ndarray:
        """Return the node index of the leaf reached by each column of ``features``."""
        if self._is_small_for(features):
            return self._select(features, np.arange(len(self.node)))
        n_rows = features.shape[1]
        values = features.ravel()
        rows = np.arange(n_rows)
        threshold = cast_bounds(features, self.threshold)
        offsets = self.feature.astype(np.intp) * n_rows
        left = self.left.astype(np.min_scalar_type(len(self.left)))
        top_levels = min(
            max((n_rows // _ROWS_PER_TRY).bit_length() - 1, 1), _LEVELS_TRIED
        )
        node_idx = np.full(
            n_rows,
            self._select(features, np.flatnonzero(self.node < 2 << top_levels)),
            np.intp,
        )
        for start in range(0, n_rows, _ROWS_AT_ONCE):
            current = node_idx[start : start + _ROWS_AT_ONCE]
            batch_rows = rows[start : start + _ROWS_AT_ONCE]
            for _ in range(int(self.node[-1]).bit_length() - 1 - top_levels):
                # Indices are always in range; mode="wrap" is just faster than bounds checking.
                flat_idx = offsets.take(current, mode="wrap")
                flat_idx += batch_rows
                goes_right = values.take(flat_idx, mode="wrap") > threshold.take(
                    current, mode="wrap"
                )
                current[:] = left.take(current, mode="wrap") + goes_right.view(np.uint8)
        return node_idx

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.value.take(self.descend(features))

    def route(self, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the position of each row's leaf in ``leaves``, or ``len(leaves)`` if it is not listed."""
        lookup = np.full(len(self.node), len(leaves), np.min_scalar_type(len(leaves)))
        lookup[np.searchsorted(self.node, leaves)] = np.arange(len(leaves))
        if len(lookup) == 1:
            return np.full(features.shape[1], lookup[0])
        return (
            self._select(features, lookup)
            if self._is_small_for(features)
            else lookup.take(self.descend(features))
        )

    def _is_small_for(self, features: np.ndarray) -> bool:
        max_nodes = _FEW_NODES if features.nbytes <= _CACHE_BYTES else _FEWER_NODES
        return 1 < len(self.node) <= min(max_nodes, features.shape[1] // _ROWS_PER_NODE)

    def _select(
        self, features: np.ndarray, node_codes: np.ndarray, node_idx: int = 0
    ) -> np.ndarray:
        """Return the code of each row's leaf in the subtree at ``node_idx``. Codes must fit in one byte.

        If ``node_codes`` covers only the top levels, the tree is treated as truncated at that depth.
        """
        child = self.left[node_idx]
        if child == node_idx or child >= len(node_codes):
            return np.uint8(node_codes[node_idx])
        left = self._select(features, node_codes, child)
        right = self._select(features, node_codes, child + 1)
        goes_right = features[self.feature[node_idx]] > features.dtype.type(
            self.threshold[node_idx]
        )
        return left ^ (left ^ right) * goes_right.view(np.uint8)


def cast_bounds(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cast ``bounds`` to the dtype of integer ``features`` for faster comparison, clipping infinities to its range."""
    if features.dtype.kind == "f":
        return bounds
    return bounds.clip(0, np.iinfo(features.dtype).max).astype(features.dtype)


def to_tree_input(rows: np.ndarray) -> np.ndarray:
    """Convert a matrix with one row per example to the feature-major float32 layout used for training."""
    with np.errstate(over="ignore"):
        return np.ascontiguousarray(rows.T, np.float32)


def sum_tree_predictions(trees: Sequence[Tree], rows: np.ndarray) -> np.ndarray:
    """Sum the predictions of ``trees`` for a matrix with one row per example."""
    features = to_tree_input(rows)
    return sum(tree.predict(features) for tree in trees)


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([left, right]).ravel()
