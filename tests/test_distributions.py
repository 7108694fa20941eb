"""Tests for summary statistics, densities, Q-Q plots and bootstrap intervals against pandas and NumPy."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.operators.joins import split_runs
from domuscope.operators.reshaping import create_local_df
from domuscope.operators.tallies import compute_value_counts
from domuscope.queries import distributions as queries
from domuscope.queries import market
from domuscope.queries.preparation_sql import (
    ELIGIBLE_DWELLINGS,
    IN_KNOWN_COMMUNE,
    RESIDENTIAL_LINES,
)
from tests.support import to_pandas, run_duckdb_query

SAMPLE_VALUES = [1, 2, 3, 4, 10]


def make_value_counts(spark, values):
    return compute_value_counts(
        create_local_df(spark, x=np.array(values, float)), {"x": F.col("x")}
    )


def normal_scores(count: int) -> np.ndarray:
    probabilities = (np.arange(1, count + 1) - 0.3175) / (count + 0.365)
    probabilities[0], probabilities[-1] = 1 - 0.5 ** (1 / count), 0.5 ** (1 / count)
    return np.array(
        [NormalDist().inv_cdf(probability) for probability in probabilities]
    )


def fit_qq_line(values: np.ndarray) -> tuple[float, float, float]:
    scores = normal_scores(len(values))
    return (
        *np.polyfit(scores, np.sort(values), 1),
        np.corrcoef(scores, np.sort(values))[0, 1],
    )


def load_built_areas(data_dir: str) -> pd.DataFrame:
    lines = to_pandas(run_duckdb_query(RESIDENTIAL_LINES, data_dir))
    valid_lines = lines[lines[C.PRICE].between(1000, 1_300_000, "neither")].dropna(
        subset=C.BUILT_AREA
    )
    log_input = valid_lines[valid_lines[C.BUILT_AREA] > -1]
    log_areas = log_input.assign(series="log", value=np.log1p(log_input[C.BUILT_AREA]))
    return pd.concat(
        [valid_lines.assign(series="raw", value=valid_lines[C.BUILT_AREA]), log_areas]
    )


def test_long_run_is_split_into_contiguous_chunks(spark):
    chunks = to_pandas(
        split_runs(create_local_df(spark, copies=[400_001]), "copies", 2)
    ).sort_values("skipped")
    assert list(chunks.skipped) == list(range(0, 400_001, 2))
    assert list(chunks.copies) == [2] * 200_000 + [1]


def test_built_area_qq_points_match_numpy(spark, any_dir):
    points = to_pandas(queries.built_area_qq_points(spark, any_dir))
    areas = load_built_areas(any_dir)
    assert len(points) == len(areas)
    for series, values in areas.groupby("series").value:
        actual = points[points.series == series].sort_values("value_rank")
        np.testing.assert_allclose(actual.sorted_value, np.sort(values))
        np.testing.assert_allclose(
            actual.normal_quantile, normal_scores(len(values)), atol=1e-10
        )
        np.testing.assert_allclose(
            actual[["slope", "intercept", "r"]].drop_duplicates(), [fit_qq_line(values)]
        )


def test_qq_lines_by_commune_match_numpy(spark, any_dir):
    expected = {
        key: pytest.approx((len(values), *fit_qq_line(values)))
        for key, values in load_built_areas(any_dir)
        .groupby(["series", C.COMMUNE])
        .value
        if len(values) >= 3 and values.nunique() > 1
    }
    assert {
        row[:2]: row[2:]
        for row in queries.built_area_qq_by_commune(spark, any_dir).collect()
    } == expected


def test_bootstrap_intervals_contain_mean_price_per_room_count(spark, any_dir):
    lines = to_pandas(run_duckdb_query(RESIDENTIAL_LINES, any_dir)).query(
        f"1000 < {C.PRICE} < 1300000"
    )
    expected = lines.groupby(lines[C.ROOMS].clip(upper=10).replace(0, 1))[C.PRICE].agg(
        ["size", "mean"]
    )
    rows = sorted(queries.rooms_price_bootstrap(spark, any_dir).collect())
    actual = [(row[C.ROOMS], row.n, row.mean_price) for row in rows]
    assert actual == list(map(pytest.approx, expected.itertuples(name=None)))
    assert all(
        1000 < row.ci_low <= row.mean_price <= row.ci_high < 1_300_000 for row in rows
    )


def test_chart_points_include_all_areas_and_raw_and_capped_room_counts(spark, any_dir):
    points = to_pandas(market.exploration_chart_points(spark, any_dir)).sort_values(
        "point_no"
    )
    dwellings = to_pandas(
        run_duckdb_query(
            f"SELECT * FROM ({ELIGIBLE_DWELLINGS}) WHERE {IN_KNOWN_COMMUNE}", any_dir
        )
    )
    dwellings = dwellings.query(f"1000 < {C.PRICE} < 1300000")
    assert (points.groupby("chart").cumcount() + 1 == points.point_no).all()

    for name, rooms in (
        ("rooms_raw", dwellings[C.ROOMS]),
        ("rooms_capped", dwellings[C.ROOMS].clip(upper=10).replace(0, 1)),
    ):
        chart = points[points.chart == name]
        expected = dwellings.groupby(rooms)[C.PRICE].agg(["mean", "size"])
        np.testing.assert_allclose(chart[["x", "y", "n"]], expected.reset_index())
        assert (
            chart.y.between(chart.ci_low, chart.ci_high).all()
            and chart.slope.isna().all()
        )

    areas = np.sort(dwellings[C.BUILT_AREA].dropna())
    for name, values in (("qq_raw", areas), ("qq_log", np.log1p(areas[areas > -1]))):
        chart = points[points.chart == name]
        np.testing.assert_allclose(chart.y, values)
        assert (
            (chart.n == len(values)).all()
            and chart.x.is_monotonic_increasing
            and chart.ci_low.isna().all()
        )
        if len(values):
            np.testing.assert_allclose(
                chart[["slope", "intercept"]].iloc[0], np.polyfit(chart.x, chart.y, 1)
            )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = to_pandas(
        run_duckdb_query(
            f"SELECT *, year(date_mutation)::TEXT AS year FROM {RESIDENTIAL_LINES}",
            data_dir,
        )
    )
    report = queries.approx_yearly_quartiles(spark, data_dir).collect()
    assert len(report) == 3 * (lines.year.nunique() + 1)
    for row in report:
        group_lines = (
            lines if row.sale_year == "all" else lines[lines.year == row.sale_year]
        )
        values = np.sort(group_lines[row.column_name].dropna())
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            rank_bounds = (
                np.floor((probability - 0.001) * row.n),
                np.ceil((probability + 0.001) * row.n) + 1,
            )
            low, high = values[np.clip(rank_bounds, 1, row.n).astype(int) - 1]
            assert low <= estimate <= high


def test_approximate_sale_counts_are_close_to_exact_counts(spark, any_dir):
    sales = to_pandas(run_duckdb_query(RESIDENTIAL_LINES, any_dir)).groupby(C.COMMUNE)[
        C.SALE
    ]
    expected = {
        code: (len(ids), pytest.approx(ids.nunique(), rel=0.05)) for code, ids in sales
    }
    assert {
        row[0]: row[1:]
        for row in market.approx_sales_per_commune(spark, any_dir).collect()
    } == expected
