"""Tree-growing logic that runs locally on the rows of a single Spark task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

from domuscope.ml.blocks import Block
from domuscope.ml.trees.chance import bootstrap_sample, times_drawn
from domuscope.ml.trees.nodes import Splits, Tree
from domuscope.ml.trees.rules import (
    TWIG_ROWS,
    NodeBatch,
    Splitter,
    Runs,
    RowBatch,
    AggregationStep,
    amounts_of,
    order_by_node,
)

# Maximum rows and bytes of aggregates per call, sized to roughly fit in the CPU cache.
_ROWS_PER_CALL, _BYTES_PER_CALL = 65_536, 4 << 20
_ROWS_PER_DRAW = 32_768

# Filtering and sorting the rows of active nodes is faster than a full scan up to this fraction of all rows.
_SORTED_SHARE = 0.35

# Node IDs and the rows that belong to those nodes.
_PendingBatch = tuple[np.ndarray, Runs]

# Maps row weights and keys to each row's count in one tree's bootstrap sample.
_Sampler = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GrowthConfig:
    """Settings that fully determine the trees for a dataset. Trees are also kept truncated at ``shallower`` depths."""

    rule: Splitter
    max_depth: int
    bootstrap: bool
    seed: int
    shallower: tuple[int, ...] = ()

    @property
    def depths(self) -> tuple[int, ...]:
        return *self.shallower, self.max_depth

    def rows_for(self, tree: int, rows: Block) -> Block:
        return bootstrap_sample(rows, self.seed, tree) if self.bootstrap else rows

    def sampling(self, tree: int) -> _Sampler | None:
        return (
            partial(times_drawn, seed=self.seed, tree=tree) if self.bootstrap else None
        )

    @property
    def nodes_per_call(self) -> int:
        return max(_BYTES_PER_CALL // self.rule.node_bytes, 1)


def route_to_leaves(
    rows: Block, top_tree: Tree, leaves: np.ndarray
) -> tuple[np.ndarray, Runs]:
    """Route rows to ``leaves`` and return the indices of the non-empty leaves and their rows, sorted by leaf."""
    if len(top_tree.node) == 1 and len(rows):
        return np.arange(1), Runs(
            rows.features, amounts_of(rows), np.array([len(rows)])
        )
    return _sort_by_leaf(rows, top_tree.route(rows.features, leaves), len(leaves))


def _sort_by_leaf(
    rows: Block, leaf_indices: np.ndarray, leaves: int
) -> tuple[np.ndarray, Runs]:
    nonempty, order, sizes = order_by_node(
        leaf_indices, np.flatnonzero(leaf_indices < leaves), leaves
    )
    sorted_rows = _take_rows(rows, rows.weights, order)
    return nonempty, Runs(sorted_rows.features, amounts_of(sorted_rows), sizes)


def _sample_positions(
    rows: Block, is_active: np.ndarray, sampler: _Sampler
) -> tuple[np.ndarray, np.ndarray]:
    """Sample only the active rows, returning the sampled row indices and a sample weight for every input row."""
    weights = np.zeros(len(rows))
    for start in range(0, len(rows), _ROWS_PER_DRAW):
        selection = slice(start, start + _ROWS_PER_DRAW)
        if not is_active[selection].all():
            selection = start + np.flatnonzero(is_active[selection])
        weights[selection] = sampler(rows.weights[selection], rows.keys[selection])
    return np.flatnonzero(weights > 0), weights


def _take_rows(rows: Block, weights: np.ndarray, indices: np.ndarray) -> Block:
    """Select the rows at ``indices`` with the given ``weights``. Keys are dropped, as no more sampling is done."""
    # Indices are always in range; mode="wrap" is just faster than bounds checking.
    selected = [
        values.take(indices, axis=-1, mode="wrap")
        for values in (rows.features, rows.labels, weights)
    ]
    return Block(*selected, rows.keys[:0])


def accumulate_node_stats(
    step: AggregationStep,
    batch: RowBatch,
    top_tree: Tree,
    nodes: NodeBatch,
    sampler: _Sampler | None,
    total: np.ndarray | None,
) -> np.ndarray | None:
    """Add a batch to the running ``total`` for leaf ``nodes`` of ``top_tree``. Return None until a row reaches one."""
    n_nodes = len(nodes.numbers)
    leaf_indices = top_tree.route(batch.rows.features, nodes.numbers)
    if sampler:
        sampled_indices, weights = _sample_positions(
            batch.rows, leaf_indices < n_nodes, sampler
        )
        batch = RowBatch(_take_rows(batch.rows, weights, sampled_indices))
        leaf_indices = leaf_indices.take(sampled_indices)
    n_active_rows = np.count_nonzero(leaf_indices < n_nodes)
    if not n_active_rows:
        return total
    if n_active_rows > _SORTED_SHARE * len(leaf_indices):
        return step.sweep(
            batch, leaf_indices.astype(np.intp), n_nodes, nodes.found, total
        )
    nonempty, runs = _sort_by_leaf(batch.rows, leaf_indices, n_nodes)
    batch_stats = step.measure(
        runs, None if nodes.found is None else nodes.found[nonempty]
    )
    if total is None:
        total = np.full(
            (n_nodes, *batch_stats.shape[1:]), step.neutral, batch_stats.dtype
        )
    total[nonempty] = step.combine(total[nonempty], batch_stats)
    return total


def grow_subtrees(
    config: GrowthConfig, tree: int, node_ids: np.ndarray, runs: Runs
) -> Splits:
    """Grow subtrees from nodes whose rows are all in memory, until no node can be split further.

    Small nodes are queued by size until all larger nodes are split, so they can be batched across tree levels.
    """
    splits = []
    pending_by_size = {size: [] for size in range(TWIG_ROWS + 1, 1, -1)}
    if len(node_ids):
        pending_by_size[TWIG_ROWS + 1].append((node_ids, runs))
    for pending in pending_by_size.values():
        while pending:
            node_ids, runs = _pop_pending_batches(pending, config.nodes_per_call)
            nodes = NodeBatch(config.seed, tree, node_ids)
            for step in config.rule.steps():
                nodes = nodes._replace(
                    found=step.conclude(step.measure(runs, nodes.found), nodes)
                )
            splits.append(nodes.found)
            for size, child_batch in _iter_splittable_children(
                config, node_ids, runs, nodes.found
            ):
                pending_by_size[size].append(child_batch)
    return Splits.joined(splits)


def _pop_pending_batches(pending: list[_PendingBatch], max_nodes: int) -> _PendingBatch:
    """Pop and concatenate batches from the end of ``pending`` up to the row and node limits, taking at least one."""
    batches, n_rows, n_nodes = [], 0, 0
    while pending:
        node_ids, runs = pending[-1]
        n_rows = n_rows + len(runs.amounts)
        n_nodes = n_nodes + len(node_ids)
        if batches and (n_rows > _ROWS_PER_CALL or n_nodes > max_nodes):
            break
        batches.append(pending.pop())
    node_ids, runs = zip(*batches)
    return np.concatenate(node_ids), Runs.joined(runs)


def _iter_splittable_children(
    config: GrowthConfig, node_ids: np.ndarray, runs: Runs, splits: Splits
) -> Iterator[tuple[int, _PendingBatch]]:
    """Yield batches of child nodes that may be split further, keyed by node size capped at ``TWIG_ROWS + 1``."""
    can_expand = (node_ids < 1 << (config.max_depth - 1)) & (runs.sizes > 2)
    if not can_expand.any():
        return
    is_split = slice(None)
    if len(splits.node) < len(node_ids):
        is_split = np.isin(node_ids, splits.node, assume_unique=True, kind="sort")
        can_expand &= is_split
    feature = np.zeros(len(node_ids), np.intp)
    threshold = np.zeros(len(node_ids), runs.features.dtype)
    feature[is_split], threshold[is_split] = splits.feature, splits.threshold
    n_rows = len(runs.amounts)
    if len(node_ids) == 1:
        goes_right = runs.features[feature[0]] > threshold[0]
    else:
        flat_indices = (feature * n_rows).repeat(runs.sizes)
        flat_indices += np.arange(n_rows)
        goes_right = runs.features.ravel().take(
            flat_indices, mode="wrap"
        ) > threshold.repeat(runs.sizes)

    # Place all left children before all right children to avoid a sort.
    right_indices = np.flatnonzero(goes_right)
    right_sizes = np.diff(
        right_indices.searchsorted(runs.starts), append=len(right_indices)
    )
    child_ids = np.concatenate([2 * node_ids, 2 * node_ids + 1])
    sizes = np.concatenate([runs.sizes - right_sizes, right_sizes])
    order = np.concatenate([np.flatnonzero(~goes_right), right_indices])
    ends = sizes.cumsum()

    size_buckets = np.minimum(sizes, TWIG_ROWS + 1) * np.concatenate(
        [can_expand, can_expand]
    )
    for bucket in range(2, TWIG_ROWS + 2):
        remaining = np.flatnonzero(size_buckets == bucket)
        while len(remaining):
            cum_sizes = sizes[remaining[: config.nodes_per_call]].cumsum()
            cum_sizes = cum_sizes[: max(cum_sizes.searchsorted(_ROWS_PER_CALL), 1)]
            selected = remaining[: len(cum_sizes)]
            remaining = remaining[len(cum_sizes) :]
            row_indices = order.take(
                (ends[selected] - cum_sizes).repeat(sizes[selected])
                + np.arange(cum_sizes[-1])
            )
            # Indices are always in range; mode="wrap" is just faster than bounds checking.
            features = runs.features.take(row_indices, axis=1, mode="wrap")
            yield bucket, (
                child_ids[selected],
                Runs(features, runs.amounts.take(row_indices), sizes[selected]),
            )
