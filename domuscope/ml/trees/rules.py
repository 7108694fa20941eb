"""Random and best-split strategies, expressed as aggregations that can be merged across partitions.

A split is scored from the total weight and the weighted label sum on each side. The two statistics are
always summed together, so they are packed into one complex number, referred to as an *amount*.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Any, NamedTuple, Self

import numpy as np

from domuscope.ml.blocks import Block
from domuscope.ml.trees.chance import uniform_per_feature
from domuscope.ml.trees.nodes import Splits, cast_bounds
from domuscope.ml.trees.tiles import (
    Tile,
    find_out_of_bounds_rows,
    sums_by_pattern,
    to_tiles,
)

# Features that split the rows identically have equal gain. Seeded jitter of this magnitude, well above
# floating-point error, breaks the tie deterministically.
_NUDGE = 1e-7
_NUDGES, _THRESHOLDS = 1, 2

# Relative gain tolerance within which a feature's thresholds tie. Ties resolve to the lowest threshold.
_TIE = 1e-9

# Lookup table in which row r holds the six bits of the bit pattern r.
_ANSWERS = 6
_PATTERNS = (np.arange(1 << _ANSWERS)[:, None] >> np.arange(_ANSWERS) & 1).astype(
    complex
)

# Wider bit patterns are worth their cost once nodes average this many rows.
_ROWS_FOR_MORE_ANSWERS, _MORE_ANSWERS = 4_096, 9

# Maximum row count of a small node ("twig"). Most nodes in a fully grown tree are this small.
TWIG_ROWS = _ANSWERS

# Number of rows used to initialize the node ranges. Few later rows fall outside them.
_FIRST_ROWS = 8_192

# Minimum rows per node and bin pair at which a joint histogram of two features is faster than two separate ones.
_ROWS_PER_PAIR = 4


def amounts_of(rows: Block) -> np.ndarray:
    """Pack each row's weight (real part) and weighted label (imaginary part) into a complex number."""
    amounts = np.empty(len(rows), complex)
    amounts.real, amounts.imag = rows.weights, rows.weights * rows.labels
    return amounts


class NodeBatch(NamedTuple):
    """A batch of nodes from one tree, with the previous aggregation step's result in ``found``."""

    seed: int
    tree: int
    numbers: np.ndarray
    found: Any = None

    def draws(self, features: int, stream_id: int) -> np.ndarray:
        return uniform_per_feature(
            (self.seed, self.tree, stream_id), self.numbers, features
        )


@dataclass
class Runs:
    """Rows sorted by node, with each node's row count in ``sizes``. Every node has at least one row."""

    features: np.ndarray
    amounts: np.ndarray
    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def twigs(self) -> np.ndarray | None:
        """Feature values indexed by (row within node, feature, node), or None unless all nodes are equal-size twigs."""
        size = self.sizes[0]
        if size > TWIG_ROWS or (self.sizes != size).any():
            return None
        return np.array([self.features[:, offset::size] for offset in range(size)])

    def node_of_row(self) -> np.ndarray:
        return np.arange(len(self.sizes)).repeat(self.sizes)

    @staticmethod
    def joined(parts: Sequence["Runs"]) -> "Runs":
        if len(parts) == 1:
            return parts[0]
        columns = zip(*[(part.features, part.amounts, part.sizes) for part in parts])
        return Runs(*[np.concatenate(arrays, axis=-1) for arrays in columns])


@dataclass
class RowBatch:
    """A batch of unsorted rows, with cached derived arrays that are shared across trees."""

    rows: Block

    @cached_property
    def amounts(self) -> np.ndarray:
        return amounts_of(self.rows)

    @cached_property
    def tiles(self) -> list[Tile]:
        return to_tiles(self.rows.features)


def order_by_node(
    node_indices: np.ndarray, row_indices: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ``row_indices`` by node and return the non-empty nodes, the sorted indices and the row count per node."""
    selected_nodes = node_indices.take(row_indices).astype(np.min_scalar_type(n_nodes))
    sizes = np.bincount(selected_nodes, minlength=n_nodes)
    nonempty = np.flatnonzero(sizes)
    return (
        nonempty,
        row_indices.take(selected_nodes.argsort(kind="stable")),
        sizes[nonempty],
    )


class AggregationStep(NamedTuple):
    """One pass: ``measure`` aggregates by node, ``combine`` merges partition results and ``conclude`` finalizes them.

    The first axis of an aggregate indexes the nodes; ``neutral`` is the identity value, used for empty nodes.
    ``sweep`` adds a row batch to the accumulator, if any, without sorting. It takes each row's node index and the
    node count, which is also the sentinel index for rows that belong to no node.
    """

    measure: Callable[[Runs, Any], np.ndarray]
    combine: np.ufunc
    neutral: float
    conclude: Callable[[np.ndarray, NodeBatch], Any]
    sweep: Callable[[RowBatch, np.ndarray, int, Any, np.ndarray | None], np.ndarray]


def _pack_bit_pattern(bits: np.ndarray) -> np.ndarray:
    """Pack boolean ``bits`` along the first axis into integers, least significant bit first."""
    pattern = np.zeros(bits.shape[1:], np.uint8)
    for bit in bits.view(np.uint8)[::-1]:
        pattern += pattern
        pattern += bit
    return pattern


@cache
def _unpack_bit_patterns(patterns: int) -> np.ndarray:
    """Return a matrix in which column c holds the bits of the pattern c."""
    return (
        np.arange(patterns) >> np.arange(patterns.bit_length() - 1)[:, None] & 1
    ).astype(float)


def _min_max_by_run(features: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Return each feature's minimum and maximum within the runs of rows that begin at ``starts``."""
    # Non-negative floats sort like their integer bit patterns, and short runs of integers reduce much faster.
    bits = features.view(np.int32) if features.dtype == np.float32 else features
    low = np.minimum.reduceat(bits, starts, axis=1)
    high = np.maximum.reduceat(bits, starts, axis=1)
    signed_features = np.flatnonzero(low.min(axis=1) < 0)
    low = low.view(features.dtype)
    high = high.view(features.dtype)
    for feature in signed_features:
        low[feature] = np.minimum.reduceat(features[feature], starts)
        high[feature] = np.maximum.reduceat(features[feature], starts)
    return [low, high]


def _compute_split_gains(
    left_residual: np.ndarray, left_weight: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the reduction in squared error, given the left side's weighted sum of residuals from the node mean."""
    weight_product = left_weight * (weight - left_weight)
    gains = left_residual * (weight_product > 0)
    gains *= gains
    gains *= weight
    gains /= np.maximum(weight_product, np.finfo(float).tiny, out=weight_product)
    return gains


def _select_best_splits(
    nodes: NodeBatch,
    thresholds: np.ndarray,
    left_residual: np.ndarray,
    left_weight: np.ndarray,
    total: np.ndarray,
) -> Splits:
    """Select each node's best split from one candidate per feature, dropping splits that do not reduce the error."""
    weight, mean = total.real, total.imag / total.real
    gains = _compute_split_gains(left_residual, left_weight, weight[:, None])
    feature = (gains * (1 + _NUDGE * nodes.draws(gains.shape[1], _NUDGES))).argmax(
        axis=1
    )
    # Rounding error alone can produce a gain of this magnitude when all labels are equal.
    split_nodes = np.flatnonzero(gains.max(axis=1) > 1e-18 * weight * mean * mean)
    best = split_nodes, feature[split_nodes]
    left = left_weight[best]
    right = weight[split_nodes] - left_weight[best]
    return Splits(
        nodes.numbers[split_nodes],
        feature[split_nodes].astype(np.int32),
        thresholds[best].astype(np.float32),
        gains[best],
        mean[split_nodes] + left_residual[best] / left,
        mean[split_nodes] - left_residual[best] / right,
        left,
        right,
    )


class _BaseSplitter:
    """Default pass-through hooks for converting splits and rows between tree-growing stages."""

    def routes(self, splits: Splits) -> Splits:
        """Return the splits used to route encoded rows."""
        return splits

    def unpacked(self, runs: Runs) -> tuple[Self, Runs]:
        """Return the splitter and rows that a task uses to grow subtrees from encoded ``runs``."""
        return self, runs


@dataclass(frozen=True)
class RandomSplitter(_BaseSplitter):
    """Selects the best split from one uniformly sampled threshold per feature (Geurts, Ernst and Wehenkel 2006)."""

    features: int

    @property
    def row_bytes(self) -> int:
        return 4 * self.features + 16

    @property
    def node_bytes(self) -> int:
        return 24 * self.features

    def encode(self, features: np.ndarray) -> np.ndarray:
        return features.astype(np.float32)

    def decode(self, splits: Splits) -> Splits:
        return splits

    def steps(self) -> list[AggregationStep]:
        return [
            AggregationStep(
                self._ranges,
                np.minimum,
                np.inf,
                self._draw_thresholds,
                self._sweep_ranges,
            ),
            AggregationStep(
                self._left_amounts, np.add, 0.0, self._choose, self._sweep_left_amounts
            ),
        ]

    @staticmethod
    def _ranges(runs: Runs, _: None) -> np.ndarray:
        if runs.twigs is not None:
            min_max = [runs.twigs.min(axis=0), runs.twigs.max(axis=0)]
        else:
            min_max = _min_max_by_run(runs.features, runs.starts)
        ranges = np.array(min_max, np.float32)
        ranges[1] *= -1
        return ranges.T

    def _sweep_ranges(
        self,
        batch: RowBatch,
        node_indices: np.ndarray,
        n_nodes: int,
        _: None,
        acc: np.ndarray | None,
    ) -> np.ndarray:
        """Update the feature ranges, sorting and aggregating only the out-of-range rows that can widen them."""
        ranges = np.full((n_nodes + 1, self.features, 2), -np.inf, np.float32)
        ranges[:-1] = np.inf if acc is None else acc
        for row_slice in (
            (slice(0, _FIRST_ROWS), slice(_FIRST_ROWS, None))
            if acc is None
            else (slice(0, None),)
        ):
            low, high = (
                to_tiles(cast_bounds(batch.rows.features, bounds.T))
                for bounds in (ranges[..., 0], -ranges[..., 1])
            )
            out_of_bounds = row_slice.start + find_out_of_bounds_rows(
                [tile.only(row_slice) for tile in batch.tiles],
                node_indices[row_slice],
                low,
                high,
            )
            if len(out_of_bounds):
                nonempty, order, sizes = order_by_node(
                    node_indices, out_of_bounds, n_nodes
                )
                runs = Runs(
                    batch.rows.features.take(order, axis=1, mode="wrap"),
                    batch.amounts.take(order),
                    sizes,
                )
                ranges[nonempty] = np.minimum(
                    ranges[nonempty], self._ranges(runs, None)
                )
        return ranges[:-1]

    def _draw_thresholds(self, ranges: np.ndarray, nodes: NodeBatch) -> np.ndarray:
        low, high = ranges[..., 0], -ranges[..., 1]
        thresholds = nodes.draws(self.features, _THRESHOLDS)
        thresholds *= high - low
        thresholds += low
        thresholds = thresholds.astype(np.float32)
        np.copyto(thresholds, low, where=~(thresholds < high) & (thresholds != low))
        return thresholds

    def _left_amounts(self, runs: Runs, thresholds: np.ndarray) -> np.ndarray:
        """Sum each node's amounts to the left of each feature's threshold, with the node total in the last column.

        Rows are aggregated once per feature group, keyed by their left/right bit pattern, using roughly as many
        patterns as there are rows per node. Twigs use a lookup table of all row subset sums instead.
        """
        n_nodes = len(thresholds)
        amounts = np.empty((self.features + 1, n_nodes), complex)
        if runs.twigs is not None:
            size = len(runs.twigs)
            subset_sums = (
                runs.amounts.reshape(n_nodes, size) @ _PATTERNS[: 1 << size, :size].T
            )
            subset_indices = _pack_bit_pattern(runs.twigs <= thresholds.T).astype(
                np.intp
            )
            subset_indices += np.arange(n_nodes) << size
            subset_sums.take(subset_indices, out=amounts[:-1], mode="wrap")
            amounts[-1] = subset_sums[:, -1]
            return amounts.T
        node_indices = runs.node_of_row()
        n_groups = math.ceil(
            self.features
            / min(max((len(node_indices) // n_nodes).bit_length() - 1, 3), _ANSWERS)
        )
        for start, stop in itertools.pairwise(
            self.features * group // n_groups for group in range(n_groups + 1)
        ):
            group_thresholds = thresholds.T[start:stop]
            goes_left = runs.features[start:stop] <= (
                group_thresholds
                if n_nodes == 1
                else group_thresholds.repeat(runs.sizes, axis=1)
            )
            flat_indices = _pack_bit_pattern(goes_left).astype(np.intp)
            flat_indices *= n_nodes
            flat_indices += node_indices
            pattern_sums = np.zeros((1 << len(group_thresholds), n_nodes), complex)
            np.add.at(pattern_sums.reshape(-1), flat_indices, runs.amounts)
            np.matmul(
                _unpack_bit_patterns(len(pattern_sums)),
                pattern_sums.view(float),
                out=amounts[start:stop].view(float),
            )
        amounts[-1] = np.add.reduceat(runs.amounts, runs.starts)
        return amounts.T

    def _sweep_left_amounts(
        self,
        batch: RowBatch,
        node_indices: np.ndarray,
        n_nodes: int,
        thresholds: np.ndarray,
        acc: np.ndarray | None,
    ) -> np.ndarray:
        sums, group_size = [], (
            _MORE_ANSWERS
            if len(node_indices) >= n_nodes * _ROWS_FOR_MORE_ANSWERS
            else _ANSWERS
        )
        for tile, threshold_tile in zip(
            batch.tiles, to_tiles(np.vstack([thresholds, thresholds[:1]]).T)
        ):
            sums += sums_by_pattern(
                tile, node_indices, threshold_tile, batch.amounts, group_size
            )
        left = [
            pattern_sums @ (1 - _unpack_bit_patterns(pattern_sums.shape[1]).T)
            for pattern_sums in sums
        ]
        amounts = np.column_stack([*left, sums[-1].sum(axis=1)])[:n_nodes]
        return amounts if acc is None else acc + amounts

    @staticmethod
    def _choose(amounts: np.ndarray, nodes: NodeBatch) -> Splits:
        left, total = amounts[:, :-1], amounts[:, -1]
        left_residual = left.imag - left.real * (total.imag / total.real)[:, None]
        return _select_best_splits(nodes, nodes.found, left_residual, left.real, total)


@dataclass(frozen=True)
class BestSplitter(_BaseSplitter):
    """Selects the best split from all candidate thresholds in ``cuts`` (at most 255 per feature).

    Trees are grown on bin indices, and :meth:`decode` converts their thresholds back to feature values.
    """

    cuts: tuple[np.ndarray, ...]

    @property
    def features(self) -> int:
        return len(self.cuts)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.cumsum([0, *[len(cuts) + 1 for cuts in self.cuts]])

    @cached_property
    def _pairs(self) -> list[tuple[int, int]]:
        """Pairs of feature indices, in ascending order of bin count."""
        order = np.diff(self._offsets).argsort(kind="stable").tolist()
        return list(zip(order[::2], order[1::2]))

    @property
    def row_bytes(self) -> int:
        return self.features + 16

    @property
    def node_bytes(self) -> int:
        return 16 * int(self._offsets[-1])

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            list(map(np.searchsorted, self.cuts, features.astype(np.float32))), np.uint8
        )

    def decode(self, splits: Splits) -> Splits:
        bin_edges = np.concatenate(
            [np.append(cuts, np.float32(np.inf)) for cuts in self.cuts]
        )
        edge_indices = self._offsets[splits.feature] + splits.threshold.astype(int)
        return splits._replace(threshold=bin_edges[edge_indices])

    def steps(self) -> list[AggregationStep]:
        return [
            AggregationStep(
                self._histograms_of_runs,
                np.add,
                0.0,
                self.choose,
                self._sweep_histograms,
            )
        ]

    def _sweep_histograms(
        self,
        batch: RowBatch,
        node_indices: np.ndarray,
        n_nodes: int,
        _: None,
        acc: np.ndarray | None,
    ) -> np.ndarray:
        histograms = self.histograms(
            batch.rows.features, batch.amounts, node_indices, n_nodes + 1
        )[:-1]
        return histograms if acc is None else acc + histograms

    def _histograms_of_runs(self, runs: Runs, _: None) -> np.ndarray:
        return self.histograms(
            runs.features, runs.amounts, runs.node_of_row(), len(runs.sizes)
        )

    def histograms(
        self,
        features: np.ndarray,
        amounts: np.ndarray,
        node_indices: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """Sum the amounts by node and bin, with the bins of all features concatenated."""
        result = np.zeros((n_nodes, self._offsets[-1]), complex)
        feature_hists = np.split(result, self._offsets[1:-1], axis=1)
        unpaired = set(range(self.features))
        for first, second in self._pairs:
            shape = (
                n_nodes,
                feature_hists[first].shape[1],
                feature_hists[second].shape[1],
            )
            if math.prod(shape) <= min(
                len(amounts) // _ROWS_PER_PAIR, np.iinfo(np.uint16).max
            ):
                flat_indices = (
                    node_indices.astype(np.uint16) * shape[1] + features[first]
                ) * shape[2] + features[second]
                joint_hist = np.zeros(shape, complex)
                np.add.at(joint_hist.reshape(-1), flat_indices.astype(np.intp), amounts)
                feature_hists[first][:], feature_hists[second][:] = joint_hist.sum(
                    axis=2
                ), joint_hist.sum(axis=1)
                unpaired -= {first, second}
        node_offsets = (node_indices * self._offsets[-1]).astype(
            np.min_scalar_type(result.size)
        )
        for feature in unpaired:
            flat_indices = (node_offsets + features[feature]).astype(np.intp)
            np.add.at(
                result.reshape(-1)[self._offsets[feature] :], flat_indices, amounts
            )
        return result

    def choose(self, histograms: np.ndarray, nodes: NodeBatch) -> Splits:
        """Find the best splits by scanning the non-empty bins, with one segment per node and feature."""
        n_nodes, n_bins = histograms.shape
        total = histograms[:, : self._offsets[1]].sum(axis=1)
        nonempty_bins = np.flatnonzero(histograms.real != 0)
        segment_offsets = np.arange(n_nodes)[:, None] * n_bins + self._offsets[:-1]
        starts = np.searchsorted(nonempty_bins, segment_offsets.ravel())
        ends = np.append(starts[1:], len(nonempty_bins)) - 1
        lengths = ends - starts + 1

        node_indices = nonempty_bins // n_bins
        left = histograms.ravel().take(nonempty_bins)
        weight = total.real.take(node_indices)
        # Make each segment sum to zero so that a single cumulative sum covers all segments.
        left.imag -= left.real * (total.imag / total.real).take(node_indices)
        left.real[ends] -= weight[ends]
        left = np.cumsum(left)
        # Remove rounding error carried over from earlier segments so it cannot affect a small node's split.
        left.imag -= np.append(0, left.imag[ends[:-1]]).repeat(lengths)
        left[ends] = 0

        gains = _compute_split_gains(left.imag, left.real, weight)
        candidates = np.flatnonzero(
            gains >= (np.maximum.reduceat(gains, starts) * (1 - _TIE)).repeat(lengths)
        )
        best = candidates[np.searchsorted(candidates, starts)].reshape(
            segment_offsets.shape
        )
        # If empty bins follow the best bin, place the threshold at the midpoint of the gap.
        bins = (
            nonempty_bins[best] + nonempty_bins.take(best + 1, mode="clip") - 1
        ) // 2 - segment_offsets
        return _select_best_splits(nodes, bins, left.imag[best], left.real[best], total)


Splitter = RandomSplitter | BestSplitter
