"""Random-threshold splitting on rank-encoded features.

A rank is half the size of a value, which saves space in every pass and shuffle. Each distinct value has its own
rank and thresholds are still drawn from the original value range, so the resulting trees are identical.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope.functions.vectors import to_vector
from domuscope.ml.trees.nodes import Splits
from domuscope.ml.trees.rules import NodeBatch, RandomSplitter, Runs, RowBatch

_MOST_VALUES = np.iinfo(np.uint16).max
# A threshold paired with the rank of the largest value that does not exceed it.
_THRESHOLD_DTYPE = np.dtype([("value", np.float32), ("rank", np.uint16)])


def collect_distinct_values(
    df: DataFrame, vectors: Column, n_features: int
) -> tuple[np.ndarray, ...] | None:
    """Return each feature's sorted distinct values, or None if any feature has too many for uint16 ranks."""
    values = vectors.cast("array<float>")
    # If this limit is reached, at least one feature has too many distinct values.
    table = (
        df.select(F.posexplode(values))
        .distinct()
        .limit(n_features * _MOST_VALUES + 1)
        .toArrow()
    )
    feature, value = (column.to_numpy() for column in table.columns)
    if np.bincount(feature, minlength=n_features).max() > _MOST_VALUES:
        return None
    return tuple(np.unique(value[feature == i]) for i in range(n_features))


def values_to_ranks(values: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Encode each entry of a feature-major matrix as the rank of the largest of ``values`` that does not exceed it."""
    return np.array(
        [
            distinct[1:].searchsorted(row, "right")
            for distinct, row in zip(values, features)
        ],
        np.uint16,
    )


def ranks_to_values(values: Sequence[np.ndarray], ranks: np.ndarray) -> np.ndarray:
    decoded = np.empty(ranks.shape, np.float32)
    for feature, distinct in enumerate(values):
        distinct.take(ranks[feature], out=decoded[feature], mode="clip")
    return decoded


def make_random_splitter(df: DataFrame, features: Sequence[str]) -> RandomSplitter:
    """Create a rank-based splitter, falling back to raw values if any feature has too many distinct values."""
    values = collect_distinct_values(df, to_vector(features), len(features))
    return (
        RankedRandomSplitter(len(features), values)
        if values
        else RandomSplitter(len(features))
    )


@dataclass(frozen=True)
class RankedRandomSplitter(RandomSplitter):
    """A :class:`RandomSplitter` that rank-encodes features using their sorted distinct ``values``."""

    values: tuple[np.ndarray, ...]

    def encode(self, features: np.ndarray) -> np.ndarray:
        return values_to_ranks(self.values, super().encode(features))

    def routes(self, splits: Splits) -> Splits:
        ranks = self.encode(np.tile(splits.threshold, (self.features, 1)))
        return splits._replace(
            threshold=ranks[splits.feature, np.arange(len(splits.node))]
        )

    def unpacked(self, runs: Runs) -> tuple[RandomSplitter, Runs]:
        return RandomSplitter(self.features), replace(
            runs, features=self._values_of(runs.features)
        )

    def _values_of(self, ranks: np.ndarray) -> np.ndarray:
        return ranks_to_values(self.values, ranks)

    def _draw_thresholds(self, ranges: np.ndarray, nodes: NodeBatch) -> np.ndarray:
        low, high = map(self._values_of, np.abs(ranges.T).astype(np.intp))
        sampled = super()._draw_thresholds(np.array([low, -high]).T, nodes)
        thresholds = np.empty(sampled.shape, _THRESHOLD_DTYPE)
        thresholds["value"], thresholds["rank"] = sampled, self.encode(sampled.T).T
        return thresholds

    def _left_amounts(self, runs: Runs, thresholds: np.ndarray) -> np.ndarray:
        return super()._left_amounts(runs, thresholds["rank"])

    def _sweep_left_amounts(
        self,
        batch: RowBatch,
        node_of_row: np.ndarray,
        n_nodes: int,
        thresholds: np.ndarray,
        acc: np.ndarray | None,
    ) -> np.ndarray:
        return super()._sweep_left_amounts(
            batch, node_of_row, n_nodes, thresholds["rank"], acc
        )

    @staticmethod
    def _choose(amounts: np.ndarray, nodes: NodeBatch) -> Splits:
        return RandomSplitter._choose(
            amounts, nodes._replace(found=nodes.found["value"])
        )
