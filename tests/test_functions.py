"""Test column expressions against hand-computed values and the standard library."""

import datetime
import hashlib
import math
import random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from domuscope.functions import hashing, parsing, statistics, tidying
from domuscope.operators.reshaping import create_local_df


def evaluate(spark, function, values):
    return [
        row[0]
        for row in create_local_df(spark, x=list(values))
        .select(function(F.col("x")))
        .collect()
    ]


# The malformed values are synthetic.
CASES = {
    parsing.parse_number: {
        "1234,5": 1234.5,
        "1234.5": 1234.5,
        " -3 ": -3.0,
        "+0,25": 0.25,
        "999999999999999": 1e15 - 1,
        **dict.fromkeys(
            [
                None,
                "",
                "1,234,5",
                "NaN",
                "Infinity",
                "1e3",
                "12d",
                ".5",
                "5.",
                "7\n",
                "1 000",
            ]
        ),
    },
    parsing.parse_whole_number: {
        "3": 3,
        "3,0": 3,
        "04601": 4601,
        " 2 ": 2,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                None,
                "3,5",
                "2A004",
                "2147483648",
                "3,0000000000000000001",
                "?",
                " ",
                "-",
                ".",
            ]
        ),
    },
    parsing.parse_date: {
        "2024-02-29": datetime.date(2024, 2, 29),
        "1900-01-01": datetime.date(1900, 1, 1),
        **dict.fromkeys(
            [None, "2023-02-29", "15/01/2025", "2021-3-7", "2100-01-01", "2021-03-07 "]
        ),
    },
    parsing.is_missing: {None: True, "": True, "  ": True, "\t": False, "x": False},
    parsing.finite: {1.5: 1.5, **dict.fromkeys([None, math.nan, math.inf, -math.inf])},
    tidying.tidy_rooms: {-1: -1, 0: 1, 10: 10, 11: 10, None: None},
    tidying.log_area: {0.0: 0.0, -1.0: None, -2.0: None, None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_clip_upper_preserves_null(spark):
    assert evaluate(
        spark, lambda x: tidying.clip_upper(x, 6000), [5.0, 9000.0, None]
    ) == [5.0, 6000.0, None]


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        datetime.datetime(year, 12, 31, 23, 59, 59, 999, datetime.UTC)
        for year in (1969, 2024)
    ]
    assert evaluate(spark, tidying.utc_day, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_normal_quantile_matches_standard_library(spark):
    probabilities = [
        1e-300,
        1e-14,
        1e-6,
        0.01,
        0.075,
        0.3,
        0.5,
        0.8,
        0.925,
        0.999,
        1 - 1e-12,
    ]
    expected = [NormalDist().inv_cdf(probability) for probability in probabilities]
    assert evaluate(spark, statistics.normal_quantile, probabilities) == pytest.approx(
        expected, rel=1e-13
    )


def test_stable_mean_is_order_independent(spark):
    rng = random.Random(1)
    values = [rng.lognormvariate(0, 3) for _ in range(5_000)]
    df = create_local_df(spark, x=values)
    means = {
        df.repartition(partitions).agg(statistics.stable_mean(F.col("x"))).first()[0]
        for partitions in (1, 3, 8)
    }
    assert len(means) == 1
    assert means.pop() == pytest.approx(math.fsum(values) / len(values), rel=1e-15)


def test_stable_mean_is_exact_for_constant_values(spark):
    assert (
        create_local_df(spark, x=[0.1, 0.1, None, 0.1])
        .agg(statistics.stable_mean(F.col("x")))
        .first()[0]
        == 0.1
    )


def test_is_held_out_matches_md5_reference(spark):
    keys = [f"é{number}" for number in range(500)]
    expected = [
        int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) < 0.2 * 2**32
        for key in keys
    ]
    assert evaluate(spark, hashing.is_held_out, keys) == expected
