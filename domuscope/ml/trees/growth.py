"""Distributed training of tree ensembles, based on PLANET (Panda, Herbach, Basu and Bayardo 2009).

Large nodes are split level by level: each partition computes statistics for its rows, Spark aggregates
them by tree, and only the chosen splits are collected. A node that holds at most half of the rows and
fits a fixed memory budget is trained locally instead: its rows are shuffled to a single task, which
grows the entire subtree. Random draws depend only on the tree, node and row, so the trees are the same
wherever local training starts, and a shallower tree is a truncation of a deeper one.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from domuscope.ml import partials
from domuscope.ml.blocks import Block, TrainingBlocks
from domuscope.ml.trees.nodes import ROOT, Splits, Tree
from domuscope.ml.trees.pieces import PIECES_SCHEMA, Piece, append_pieces, read_pieces
from domuscope.ml.trees.rules import NodeBatch, Runs, RowBatch, AggregationStep
from domuscope.ml.trees.subtrees import (
    GrowthConfig,
    accumulate_node_stats,
    grow_subtrees,
    route_to_leaves,
)
from domuscope.runtime import releasing_shuffles

# Growing subtrees needs several times this much memory in each Python worker of an executor.
TASK_BYTES = 16 << 20
_BLOCKS_PER_SLAB = 8
_MEASURE_BYTES = 16 << 20

# Each shuffle moves up to this many task budgets of data per core, regardless of the number of trees.
_BUDGETS_PER_WAVE = 16
_TASKS_PER_CORE = 4

# These limit the data collected per pass, and therefore the number of trees grown together.
_OPEN_NODES_PER_TREE = 1 << 12
_OPEN_NODES_AT_ONCE = 1 << 19


@dataclass
class _TreeTop:
    """The upper levels of a tree: its splits so far, its open nodes and the nodes deferred to subtree tasks."""

    open: np.ndarray
    splits: Splits = Splits()
    handed_over: list[tuple[int, float]] = field(default_factory=list)


@dataclass(frozen=True)
class _SubtreeTask:
    """A unit of local training: the subtrees under ``leaves``, reached from the root by the splits in ``path``."""

    tree: int
    part: int
    path: Splits
    leaves: np.ndarray
    rows: float

    def leaves_above(self, depth: int) -> np.ndarray:
        return self.leaves[self.leaves < 1 << depth]


def grow_trees(
    blocks: TrainingBlocks,
    recipe: GrowthConfig,
    trees: int,
    mean_label: float,
    folder: str,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Grow ``trees`` trees per configured depth, write their pieces to the unused ``folder`` and return them."""
    spark = blocks.spark
    row_bytes = recipe.rule.row_bytes
    max_task_rows = min(
        task_bytes / row_bytes, blocks.count * min(0.5, trees / blocks.cores)
    )
    max_wave_rows = _BUDGETS_PER_WAVE * blocks.cores * task_bytes / row_bytes
    max_open_nodes = min(
        2**recipe.max_depth,
        max(_OPEN_NODES_PER_TREE, blocks.count / max_task_rows),
        blocks.count / 64 + 1,
    )
    batch_size = max(1, int(_OPEN_NODES_AT_ONCE / max_open_nodes))
    for start in range(0, trees, batch_size):
        tree_tops = _grow_tree_tops(
            blocks, recipe, range(start, min(start + batch_size, trees)), max_task_rows
        )
        tasks_by_tree = {
            tree: list(_plan_subtree_tasks(tree, top, max_task_rows))
            for tree, top in tree_tops.items()
        }
        top_rows = [
            _tree_top_to_row(
                recipe,
                tree,
                depth,
                top.splits.down_to(depth),
                tasks_by_tree[tree],
                mean_label,
            )
            for tree, top in tree_tops.items()
            for depth in recipe.depths
        ]
        append_pieces(
            spark.createDataFrame(
                pa.Table.from_batches(top_rows).combine_chunks()
            ).coalesce(1),
            folder,
        )
        tasks = itertools.chain.from_iterable(tasks_by_tree.values())
        for wave in _batch_by_weight(
            [(task, task.rows) for task in tasks], max_wave_rows
        ):
            with releasing_shuffles(spark):
                append_pieces(
                    _run_errands(blocks, recipe, tree_tops, [task for task, _ in wave]),
                    folder,
                )
    return read_pieces(spark, folder)


def _grow_tree_tops(
    blocks: TrainingBlocks, recipe: GrowthConfig, trees: range, max_task_rows: float
) -> dict[int, _TreeTop]:
    """Split the large nodes of all ``trees`` together, one level at a time."""
    tree_tops = {tree: _TreeTop(ROOT) for tree in trees}
    for depth in range(1, recipe.max_depth + 1):
        active_tops = {tree: top for tree, top in tree_tops.items() if len(top.open)}
        if not active_tops:
            break
        paths = {
            tree: top.splits.leading_to(top.open) for tree, top in active_tops.items()
        }
        routing_trees = {
            tree: Tree.of(recipe.rule.routes(path)) for tree, path in paths.items()
        }
        nodes = {
            tree: NodeBatch(recipe.seed, tree, top.open)
            for tree, top in active_tops.items()
        }
        for step in recipe.rule.steps():
            results = _run_step(blocks, recipe, step, routing_trees, nodes)
            nodes = {
                tree: nodes[tree]._replace(found=results[tree]) for tree in results
            }

        # Shuffling a node's rows is only worthwhile if they are smaller than the statistics for its subtree.
        n_partial_stats = (2.0 ** (recipe.max_depth - depth) - 1) * blocks.partitions
        break_even_rows = (
            n_partial_stats * recipe.rule.node_bytes / recipe.rule.row_bytes
        )
        for tree, top in active_tops.items():
            # A tree has no result if its bootstrap sample is empty.
            splits = results.get(tree, Splits())
            children = splits.children()
            weights = splits.child_weights()
            row_limit = (
                max_task_rows
                if len(children) > _OPEN_NODES_PER_TREE
                else min(max_task_rows, break_even_rows)
            )
            top.splits = Splits.joined([top.splits, splits])
            top.open = children[weights > row_limit]
            if depth < recipe.max_depth:
                top.handed_over += zip(
                    children[weights <= row_limit], weights[weights <= row_limit]
                )
    return tree_tops


def _run_step(
    blocks: TrainingBlocks,
    recipe: GrowthConfig,
    step: AggregationStep,
    routing_trees: dict[int, Tree],
    nodes: dict[int, NodeBatch],
) -> dict:
    """Run one aggregation pass over all rows for the open nodes of multiple trees."""
    # Small batches stay in the CPU cache, but large statistics need many rows to amortise their cost.
    max_stats_bytes = (
        max(len(node_batch.numbers) for node_batch in nodes.values())
        * recipe.rule.node_bytes
    )
    blocks_per_batch = _BLOCKS_PER_SLAB * (1 + (max_stats_bytes >> 20))

    def compute_stats(merged_blocks: list[Block]) -> partials.KeyedValues:
        # Share the cost of preparing each row batch across as many trees as the statistics budget allows.
        stats_sizes = [
            (tree, len(node_batch.numbers) * recipe.rule.node_bytes)
            for tree, node_batch in nodes.items()
        ]
        for tree_batch in _batch_by_weight(stats_sizes, _MEASURE_BYTES):
            totals = {tree: None for tree, _ in tree_batch}
            for row_batch in map(RowBatch, merged_blocks):
                for tree, total in totals.items():
                    totals[tree] = accumulate_node_stats(
                        step,
                        row_batch,
                        routing_trees[tree],
                        nodes[tree],
                        recipe.sampling(tree),
                        total,
                    )
            yield from (
                (tree, total) for tree, total in totals.items() if total is not None
            )

    def finalize(tree: int, total: np.ndarray) -> object:
        return step.conclude(total, nodes[tree])

    return blocks.total_by_key(compute_stats, step.combine, finalize, blocks_per_batch)


def _batch_by_weight(
    weighted_items: list[tuple], budget: float
) -> Iterator[list[tuple]]:
    """Group consecutive (item, weight) pairs into batches within ``budget``. An oversized item gets its own batch."""
    batch, batch_weight = [], 0.0
    for item, weight in weighted_items:
        if batch and batch_weight + weight > budget:
            yield batch
            batch, batch_weight = [], 0.0
        batch.append((item, weight))
        batch_weight += weight
    if batch:
        yield batch


def _plan_subtree_tasks(
    tree: int, top: _TreeTop, max_task_rows: float
) -> Iterator[_SubtreeTask]:
    nodes_by_size = sorted(top.handed_over, key=lambda node: node[1])
    for part, batch in enumerate(
        _batch_by_weight(nodes_by_size, max_task_rows), start=1
    ):
        leaves, weights = map(np.array, zip(*batch))
        yield _SubtreeTask(
            tree, part, top.splits.leading_to(leaves), leaves, weights.sum()
        )


def _run_errands(
    blocks: TrainingBlocks,
    recipe: GrowthConfig,
    crowns: dict[int, _TreeTop],
    errands: list[_SubtreeTask],
) -> DataFrame:
    """Run the subtree tasks and return their pieces. Tasks are assigned largest first to balance the partitions."""
    errands = sorted(errands, key=lambda task: -task.rows)
    routing_trees = {
        tree: Tree.of(recipe.rule.routes(crowns[tree].splits))
        for tree in {task.tree for task in errands}
    }
    task_ids_by_tree = sorted(
        range(len(errands)), key=lambda task_id: errands[task_id].tree
    )

    def route_rows_to_tasks(block: Block) -> partials.KeyedValues:
        for tree, group in itertools.groupby(
            task_ids_by_tree, lambda task_id: errands[task_id].tree
        ):
            task_ids = list(group)
            leaves = np.concatenate([errands[task_id].leaves for task_id in task_ids])
            leaf_indices, runs = route_to_leaves(
                recipe.rows_for(tree, block), routing_trees[tree], leaves
            )
            sizes = np.bincount(leaf_indices, runs.sizes, len(leaves)).astype(int)
            start = 0
            for task_id in task_ids:
                task_sizes, sizes = np.split(sizes, [len(errands[task_id].leaves)])
                stop = start + task_sizes.sum()
                yield task_id, (
                    runs.features[:, start:stop],
                    runs.amounts[start:stop],
                    task_sizes,
                )
                start = stop

    def grow_pieces(batches: partials.Batches) -> Iterator[pa.RecordBatch]:
        for task_id, chunks in partials.iter_key_groups(batches):
            task = errands[task_id]
            splits = _run_subtree_task(recipe, task, chunks)
            for depth in recipe.depths:
                if len(leaves := task.leaves_above(depth)):
                    path = task.path.leading_to(leaves).predicting_only(leaves)
                    subtree_splits = splits.down_to(depth)
                    piece = Piece.of(
                        recipe.rule.decode(Splits.joined([path, subtree_splits]))
                    )
                    yield piece.to_row(
                        task.tree,
                        task.part,
                        depth,
                        _sum_gains_by_feature(recipe, subtree_splits),
                    )

    n_partitions = min(len(errands), _TASKS_PER_CORE * blocks.cores)
    return partials.repartition_by_key(
        blocks.emit(route_rows_to_tasks), n_partitions
    ).mapInArrow(grow_pieces, PIECES_SCHEMA)


def _run_subtree_task(
    recipe: GrowthConfig, task: _SubtreeTask, chunks: Iterator[tuple]
) -> Splits:
    splitter, runs = recipe.rule.unpacked(_merge_rows_by_leaf(chunks))
    return grow_subtrees(replace(recipe, rule=splitter), task.tree, task.leaves, runs)


def _merge_rows_by_leaf(chunks: Iterator[tuple]) -> Runs:
    """Merge the row chunks from all partitions and sort them by leaf, without retaining another copy."""
    features, amounts, sizes = zip(*chunks)
    features = np.hstack(features)
    amounts = np.hstack(amounts)
    order = np.concatenate(
        [np.arange(len(counts)).repeat(counts) for counts in sizes]
    ).argsort(kind="stable")
    return Runs(features.take(order, axis=1), amounts.take(order), sum(sizes))


def _tree_top_to_row(
    recipe: GrowthConfig,
    tree: int,
    depth: int,
    splits: Splits,
    errands: list[_SubtreeTask],
    mean_label: float,
) -> pa.RecordBatch:
    part_by_leaf = {
        leaf: task.part for task in errands for leaf in task.leaves_above(depth)
    }
    leaves = np.setdiff1d(np.append(ROOT, splits.children()), splits.node)
    leaf_parts = np.array([part_by_leaf.get(leaf, 0) for leaf in leaves])
    piece = Piece.of(
        recipe.rule.decode(splits.predicting_only(leaves[leaf_parts == 0])), mean_label
    )
    return piece.to_row(
        tree, 0, depth, _sum_gains_by_feature(recipe, splits), leaf_parts
    )


def _sum_gains_by_feature(recipe: GrowthConfig, splits: Splits) -> np.ndarray:
    return np.bincount(splits.feature, splits.gain, recipe.rule.features)
