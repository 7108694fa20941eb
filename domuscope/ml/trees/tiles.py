"""Compare rows against their nodes' bounds without sorting the rows by node for each tree.

A tile holds up to 18 features. The first 16 are stored row-major, so a single lookup fetches a node's bounds for all
of them, and each row's comparison results are packed into one integer bitmask.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LANES, _TILE_FEATURES = 16, 18
# Sized to roughly fit in the CPU cache.
_ROWS_PER_BATCH = 8_192


class Tile(NamedTuple):
    """A block of ``width`` features: up to 16 as columns of ``lanes``, and any others as rows of ``rest``."""

    width: int
    lanes: np.ndarray
    rest: np.ndarray

    def only(self, row_slice: slice) -> "Tile":
        return Tile(self.width, self.lanes[row_slice], self.rest[:, row_slice])

    def compared(
        self, compare: np.ufunc, bounds: "Tile", node_indices: np.ndarray
    ) -> np.ndarray:
        """Compare each row with its node's ``bounds``, returning one bit per feature, least significant bit first."""
        # Indices are always in range; mode="wrap" is just faster than bounds checking.
        mask = compare(self.lanes, bounds.lanes.take(node_indices, axis=0, mode="wrap"))
        bits = np.packbits(mask, bitorder="little").view("<u2").astype(np.uint32)
        for shift, (values, feature_bounds) in enumerate(
            zip(self.rest, bounds.rest), _LANES
        ):
            bits |= (
                compare(values, feature_bounds.take(node_indices, mode="wrap")).astype(
                    np.uint32
                )
                << shift
            )
        return bits


def to_tiles(values: np.ndarray) -> list[Tile]:
    """Split a matrix with one row per feature into tiles. Unused lanes are zero-padded so they compare equal."""
    tiles = []
    for start in range(0, len(values), _TILE_FEATURES):
        tile_values = values[start : start + _TILE_FEATURES]
        lanes = np.zeros((values.shape[1], _LANES), values.dtype)
        lanes[:, : len(tile_values)] = tile_values[:_LANES].T
        tiles.append(
            Tile(len(tile_values), lanes, np.ascontiguousarray(tile_values[_LANES:]))
        )
    return tiles


def find_out_of_bounds_rows(
    tiles: list[Tile], node_indices: np.ndarray, low: list[Tile], high: list[Tile]
) -> np.ndarray:
    """Return the indices of rows with any feature value outside their node's tiled bounds."""
    out_of_bounds = np.zeros(len(node_indices), np.uint32)
    for row_slice, batch_nodes in _stretches(node_indices):
        for tile, lower, upper in zip(tiles, low, high):
            batch_tile = tile.only(row_slice)
            out_of_bounds[row_slice] |= batch_tile.compared(
                np.less, lower, batch_nodes
            ) | batch_tile.compared(np.greater, upper, batch_nodes)
    return np.flatnonzero(out_of_bounds != 0)


def sums_by_pattern(
    tile: Tile,
    node_indices: np.ndarray,
    thresholds: Tile,
    amounts: np.ndarray,
    group_size: int,
) -> list[np.ndarray]:
    """For each group of ``group_size`` features, sum ``amounts`` by node and bit pattern of exceeded thresholds."""
    group_starts = range(0, tile.width, group_size)
    n_nodes = len(thresholds.lanes)
    sums = [
        np.zeros((n_nodes, 1 << min(group_size, tile.width - start)), amounts.dtype)
        for start in group_starts
    ]
    for row_slice, batch_nodes in _stretches(node_indices):
        goes_right = tile.only(row_slice).compared(np.greater, thresholds, batch_nodes)
        nodes_uint32 = batch_nodes.astype(goes_right.dtype)
        for start, group_sums in zip(group_starts, sums):
            flat_indices = goes_right >> start
            flat_indices &= group_sums.shape[1] - 1
            flat_indices += nodes_uint32 * group_sums.shape[1]
            np.add.at(
                group_sums.reshape(-1), flat_indices.astype(np.intp), amounts[row_slice]
            )
    return sums


def _stretches(node_indices: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(node_indices), _ROWS_PER_BATCH):
        row_slice = slice(start, start + _ROWS_PER_BATCH)
        yield row_slice, node_indices[row_slice]
