"""Spatial partitioning into balanced k-d tree cells, used to prune nearest-neighbour searches."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_POINTS_PER_TILE = 512


def squared_distances(
    queries: np.ndarray, points: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return the query-by-point matrix of squared distances.

    Differences are divided by ``scales``, given either per axis or per point and axis.
    """
    total = np.zeros((len(queries), len(points)))
    for axis in range(queries.shape[1]):
        delta = queries[:, axis, None] - points[:, axis]
        delta /= scales[..., axis]
        delta *= delta
        total += delta
    return total


def squared_norms(deltas: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Return each row's scaled squared norm, summed in the same order as :func:`squared_distances`."""
    return np.cumsum((deltas / scales) ** 2, axis=1)[:, -1]


def axis_distances_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each point's per-axis distance to the bounding box, or 0 where it is within bounds."""
    return np.maximum(np.maximum(low - points, points - high), 0)


@dataclass(frozen=True)
class Cells:
    """A k-d tree whose leaves are the cells, identified by node index.

    Node ``i`` routes a point to ``child[i]``, or to ``child[i] + 1`` if its coordinate on ``axis[i]``
    exceeds ``cut[i]``. A leaf has ``child[i] == i``. ``low`` and ``high`` hold the bounding box of
    the points in each node's subtree.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scales: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, scales: np.ndarray, cell_size: int) -> "Cells":
        """Build the tree by repeatedly splitting ``points`` at the median of the widest scaled axis.

        A node becomes a leaf when it has at most ``cell_size`` points or they are all identical.
        """
        partitions, nodes = [points], []
        for node, partition in enumerate(partitions):
            partitions[node] = None
            low = partition.min(axis=0)
            high = partition.max(axis=0)
            widths = np.abs((high - low) / scales)
            axis = widths.argmax()
            if len(partition) <= cell_size or widths[axis] == 0:
                nodes.append((axis, np.inf, node, low, high))
                continue
            values = partition[:, axis]
            median = np.partition(values, len(values) // 2)[len(values) // 2]
            right_mask = values > median if median == low[axis] else values >= median
            left_max = values[~right_mask].max()
            right_min = values[right_mask].min()
            midpoint = left_max / 2 + right_min / 2
            nodes.append(
                (
                    axis,
                    midpoint if midpoint < right_min else left_max,
                    len(partitions),
                    low,
                    high,
                )
            )
            partitions += [partition[~right_mask], partition[right_mask]]
        return cls(*map(np.array, zip(*nodes)), scales)

    def with_bounds(
        self, cell_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "Cells":
        """Return a copy with the given cell bounds, propagated up to the root.

        The bounds must cover all points in each cell.
        """
        lows, highs = self.low.copy(), self.high.copy()
        lows[cell_ids], highs[cell_ids] = low, high
        for node in np.flatnonzero(self.child != np.arange(len(self.child)))[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(
                axis=0
            )
        return replace(self, low=lows, high=highs)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        row_indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        while True:
            next_nodes = self.child[nodes] + (
                points[row_indices, self.axis[nodes]] > self.cut[nodes]
            )
            if np.array_equal(next_nodes, nodes):
                return nodes
            nodes = next_nodes

    def members(self, points: np.ndarray) -> dict[int, np.ndarray]:
        """Group the row indices of ``points`` by cell ID."""
        assignments = self.locate(points)
        order = np.argsort(assignments, kind="stable")
        cell_ids, starts = np.unique(assignments[order], return_index=True)
        return dict(zip(cell_ids.tolist(), np.split(order, starts[1:])))

    def within(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell ID with the indices of the queries whose search radius reaches its bounding box.

        ``sq_radii`` holds each query's squared search radius. The caller may reduce it in place
        between cells to prune the rest of the traversal.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, row_indices = stack.pop()
            deltas = axis_distances_to_box(
                queries[row_indices], self.low[node], self.high[node]
            )
            row_indices = row_indices[
                squared_norms(deltas, self.scales) <= sq_radii[row_indices]
            ]
            if len(row_indices) and self.child[node] == node:
                yield node, row_indices
            elif len(row_indices):
                stack += [
                    (self.child[node], row_indices),
                    (self.child[node] + 1, row_indices),
                ]


def nearest_centres(
    points: np.ndarray, centres: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return the index of the centre nearest to each point, breaking ties by lowest index.

    Points are processed in spatial tiles. A centre is pruned for a tile if its minimum distance to
    the tile exceeds another centre's maximum distance to it.
    """
    scales = np.broadcast_to(scales, centres.shape)
    tiles = Cells.around(points, scales[0], _POINTS_PER_TILE)
    nearest = np.empty(len(points), np.int64)
    for tile, indices in tiles.members(points).items():
        low, high = tiles.low[tile], tiles.high[tile]
        min_sq_distances = squared_norms(
            axis_distances_to_box(centres, low, high), scales
        )
        max_sq_distances = squared_norms(
            np.maximum(centres - low, high - centres), scales
        )
        candidates = np.flatnonzero(min_sq_distances <= max_sq_distances.min())
        nearest[indices] = candidates[
            squared_distances(
                points[indices], centres[candidates], scales[candidates]
            ).argmin(1)
        ]
    return nearest
