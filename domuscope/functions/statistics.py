"""Statistical expressions that Spark lacks. All of them run in the JVM."""

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator coefficients of the normal quantile function, lowest power first, for
# the central, tail and far-tail regions (Wichura 1988, algorithm AS 241).
_CENTRAL_COEFFS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_TAIL_COEFFS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def evaluate_polynomial(x: Column, coefficients: Sequence[Column | float]) -> Column:
    """Evaluate a polynomial at ``x`` by Horner's method. Coefficients are ordered lowest power first."""
    return functools.reduce(lambda acc, coeff: x * acc + coeff, reversed(coefficients))


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    return evaluate_polynomial(x, coefficients[0]) / evaluate_polynomial(
        x, coefficients[1]
    )


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile of a probability in (0, 1), accurate to 15 digits."""

    def tail_quantile(r: Column) -> Column:
        return F.when(r <= 5, _evaluate_rational(r - 1.6, _TAIL_COEFFS)).otherwise(
            _evaluate_rational(r - 5, _FAR_TAIL_COEFFS)
        )

    offset = probability - 0.5
    central = offset * _evaluate_rational(0.180625 - offset * offset, _CENTRAL_COEFFS)
    # Transforming a one-element array binds r to a lambda variable, so it is not recomputed in every term.
    tail = F.transform(
        F.array(F.sqrt(-F.log(F.least(probability, 1 - probability)))), tail_quantile
    )[0]
    return F.when(F.abs(offset) <= 0.425, central).otherwise(F.signum(offset) * tail)


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    z = (x - mean) / stddev
    return F.exp(-z * z / 2) / (stddev * math.sqrt(2 * math.pi))


def stable_sum(value: Column, weight: Column | int = 1) -> Column:
    """Aggregate: compute a floating-point sum that does not depend on row order.

    Sums and means are hashed and compared downstream, where the rounding error of a plain sum would
    change a model between runs. Each value is split into fixed-point components that sum exactly.
    """
    coarse = F.rint(value * 2.0**8) / 2.0**8
    fine = F.rint((value - coarse) * 2.0**28) / 2.0**28
    residual = value - coarse - fine
    return F.sum(coarse * weight) + (F.sum(fine * weight) + F.sum(residual * weight))


def stable_mean(value: Column, weight: Column | int = 1) -> Column:
    """Aggregate: compute the mean using :func:`stable_sum`. The result is exact for a constant column."""
    mean = stable_sum(value, weight) / F.sum(F.when(value.isNotNull(), weight))
    return F.least(F.greatest(mean, F.min(value)), F.max(value))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check whether the values differ. Variance is unreliable, as rounding can make it nonzero."""
    return F.min(value) < F.max(value)
