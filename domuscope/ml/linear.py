"""Single-pass ordinary least squares regression."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope.functions.vectors import as_matrix, to_vector
from domuscope.ml import partials
from domuscope.ml.base import RegressionModel, Regressor, Persistable, NullModel

# Singular values of the standardised features below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(eq=False)
class LinearModel(RegressionModel, Persistable):
    """Predicts the intercept plus each feature times its coefficient."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        terms = [
            F.col(name) * coefficient for name, coefficient in self.coefficients.items()
        ]
        return sum(terms, F.lit(self.intercept))

    def to_document(self, folder: str) -> dict:
        return {"intercept": self.intercept, "coefficients": self.coefficients}

    @classmethod
    def from_document(cls, document: dict, folder: str) -> Self:
        return cls(**document)


class _Factor(NamedTuple):
    """The R factor from the QR decomposition of a batch of (1, features, label) rows, with per-column min and max."""

    triangle: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> "_Factor":
        design_matrix = np.column_stack([np.ones(len(rows)), rows])
        return _Factor(
            np.linalg.qr(design_matrix, mode="r"), rows.min(axis=0), rows.max(axis=0)
        )

    def combined(self, other: "_Factor") -> "_Factor":
        r_factor = np.linalg.qr(np.vstack([self.triangle, other.triangle]), mode="r")
        return _Factor(
            r_factor, np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        )


@dataclass(eq=False)
class LinearRegression(Regressor):
    """Ordinary least squares with an intercept and no regularisation.

    Uses tall-skinny QR (TSQR): each partition is reduced to a small R factor, and the factors are merged
    (Demmel, Grigori, Hoemmen and Langou 2012). Unlike the normal equations, this stays accurate when one
    very large estate makes the summed land features nearly collinear. Constant features get a coefficient
    of 0, and rank-deficient problems use the minimum-norm solution in standardised coefficients.
    """

    def _fit(self, dataset: DataFrame) -> LinearModel | NullModel:
        columns = [*self.features, self.label]

        def factor_partition(batches: partials.Batches) -> partials.KeyedValues:
            matrices = (
                as_matrix(batch["row"], len(columns)) for batch in batches if len(batch)
            )
            factors = list(map(_Factor.of, matrices))
            return [(0, functools.reduce(_Factor.combined, factors))] if factors else []

        partials_df = partials.emit(
            dataset.select(to_vector(columns).alias("row")), factor_partition
        )
        num_reducers = min(dataset.sparkSession.sparkContext.defaultParallelism, 256)
        partial_factors = partials.collect_partials(
            partials.reduce_by_key(
                partials_df, _Factor.combined, num_reducers, num_reducers
            )
        )
        if not partial_factors:
            return NullModel()
        factor = functools.reduce(
            _Factor.combined, [factor for _, factor in partial_factors]
        )
        if not np.isfinite([factor.low, factor.high]).all():
            raise ValueError("some training rows lack a value; fill them first")
        return _solve_least_squares(factor, self.features)


def _solve_least_squares(factor: _Factor, features: Sequence[str]) -> LinearModel:
    # The intercept column is first, so the first row of R gives the means and the remaining submatrix is centred.
    means = factor.triangle[0, 1:] / factor.triangle[0, 0]
    centred = factor.triangle[1:, 1:]
    non_constant = np.flatnonzero(factor.low[:-1] < factor.high[:-1])
    norms = np.linalg.norm(centred[:, non_constant], axis=0)
    coefficients = np.zeros(len(features))
    if len(non_constant):
        scaled_coefficients = np.linalg.lstsq(
            centred[:, non_constant] / norms, centred[:, -1], _RANK_TOLERANCE
        )[0]
        coefficients[non_constant] = scaled_coefficients / norms
    intercept = float(means[-1] - means[:-1] @ coefficients)
    return LinearModel(intercept, dict(zip(features, coefficients.tolist())))
