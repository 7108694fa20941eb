"""Tests for scaling, k-means and Ward clustering against their mathematical definitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.ml.preprocessing import Scaler, ScalerModel
from domuscope.ml.ward import Ward, merge_groups
from domuscope.operators.reshaping import create_local_df
from domuscope.queries import location, preparation_sql
from domuscope.sources.datasets import DataFolder
from tests.support import to_pandas, run_duckdb_query

AXES = list(C.COORDINATES)


def make_points_df(spark, points, **extra_columns):
    return create_local_df(
        spark, **dict(zip(AXES, np.transpose(points))), **extra_columns
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares of the standardised points."""
    scaled = pd.DataFrame(points / points.std(axis=0))
    return (
        ((scaled - scaled.groupby(np.asarray(labels)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def reference_ward(points: np.ndarray, codes: np.ndarray, k: int) -> np.ndarray:
    """Return each point's final group code from brute-force Ward clustering, comparing all pairs at each merge."""
    scaled = points / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    codes = np.array(codes)
    while len(groups := np.unique(codes)) > k:
        index = np.searchsorted(groups, codes)
        sizes = np.bincount(index)
        means = np.column_stack([np.bincount(index, axis) / sizes for axis in scaled.T])
        costs = (
            np.outer(sizes, sizes)
            / np.add.outer(sizes, sizes)
            * ((means[:, None] - means) ** 2).sum(axis=2)
        )
        np.fill_diagonal(costs, np.inf)
        target, source = np.unravel_index(costs.argmin(), costs.shape)
        codes[index == source] = groups[target]
    return codes


def reference_ward_tie_merges(
    points: np.ndarray, codes: np.ndarray, k: int
) -> dict[int, int]:
    """Map each code to its group, assuming only identical points need merging and breaking ties by code."""
    min_codes = pd.Series(codes).groupby(list(points.T)).transform("min")
    merges = sorted(
        (target, code) for target, code in zip(min_codes, codes) if target != code
    )[: len(codes) - k]
    return dict(zip(codes, codes)) | {code: target for target, code in merges}


def test_scaler_uses_population_stddev_of_complete_rows(spark, tmp_path):
    df = create_local_df(
        spark, a=[1.0, 2.0, 3.0, 4.0, 10.0, 99.0], b=[0.1] * 5 + [None]
    )
    Scaler(["a", "b"]).fit(df).save(tmp_path)
    z_scores = ScalerModel.load(tmp_path).transform(df).select("a_z", "b_z").collect()
    assert z_scores[-2] == pytest.approx((6 / 3.162278, 0), rel=1e-6)
    assert tuple(z_scores[-1]) == (None, None)


def test_kmeans_zones_converge_with_low_inertia(spark, sample_dir):
    lines = to_pandas(location.kmeans_zones(spark, sample_dir))
    assert (lines.cluster.isna() == lines[AXES].isna().any(axis=1)).all()
    lines = lines.dropna()
    points = lines[AXES].to_numpy()
    assigned_centres = lines[[f"centre_{axis}" for axis in AXES]].to_numpy()
    centres = np.unique(assigned_centres, axis=0)
    scale = points.std(axis=0)
    squared_distances = (((points - assigned_centres) / scale) ** 2).sum(axis=1)
    assert lines.cluster.nunique() == len(centres) == 400
    np.testing.assert_allclose(
        squared_distances,
        (((points[:, None] - centres) / scale) ** 2).sum(axis=2).min(axis=1),
    )
    assert compute_inertia(points, lines.cluster) >= 0.99 * squared_distances.sum()
    assert squared_distances.sum() < 0.003 * 2 * len(points)


def test_ward_is_exact_on_small_input(spark):
    points = (
        np.random.default_rng(3).normal(size=(120, 2)).repeat([1, 2, 3] * 40, axis=0)
    )
    points_df = make_points_df(spark, points)
    labels = to_pandas(Ward(6).fit(points_df).transform(points_df)).cluster
    assert (
        len(set(zip(labels, reference_ward(points, np.arange(len(points)), 6))))
        == labels.nunique()
        == 6
    )


def test_approximate_ward_inertia_is_close_to_exact_ward(spark, sample_dir):
    points_df = DataFolder(spark, sample_dir).residential_lines().select(AXES).dropna()
    approx = to_pandas(Ward(15).fit(points_df).transform(points_df))
    keyed_df = points_df.withColumn("spot", F.xxhash64(*AXES))
    exact = to_pandas(
        keyed_df.join(merge_groups(keyed_df, "spot", 15, finish_at=10_000), "spot")
    )
    assert approx.cluster.nunique() == 15
    assert compute_inertia(
        approx[AXES].to_numpy(), approx.cluster
    ) <= 1.2 * compute_inertia(exact[AXES].to_numpy(), exact.group_code)


def test_ward_zones_label_every_line_with_coordinates(spark, any_dir):
    lines = to_pandas(location.ward_zones(spark, any_dir))
    assert len(lines) == len(
        run_duckdb_query(preparation_sql.RESIDENTIAL_LINES, any_dir)
    )
    assert (lines.cluster.isna() == lines[AXES].isna().any(axis=1)).all()
    assert (lines.groupby(AXES).cluster.nunique() == 1).all()
    assert set(lines.cluster.dropna()) == set(range(15 if len(lines) else 0))


def test_commune_groups_match_reference_ward(spark, any_dir):
    groups = to_pandas(location.ward_commune_groups(spark, any_dir))
    lines = to_pandas(
        run_duckdb_query(preparation_sql.RESIDENTIAL_LINES, any_dir)
    ).dropna(subset=[C.COMMUNE, *AXES])
    codes = lines[C.COMMUNE].to_numpy(int)
    labels = reference_ward(lines[AXES].to_numpy(), codes, 15) if len(lines) else codes
    expected = {
        (code, (codes == code).sum(), group, (labels == group).sum())
        for code, group in zip(codes, labels)
    }
    assert sorted(groups.itertuples(index=False)) == sorted(expected)


@pytest.mark.parametrize("k", [1, 5])
def test_distributed_merges_match_reference_ward(spark, k):
    rng = np.random.default_rng(4)
    codes = np.append(rng.integers(0, 40, 200) ** 2 // 40, [90, 91])
    # The last two points are mutual nearest neighbours by merge cost, but too far apart to share a cluster.
    points = np.vstack([rng.normal(size=(40, 2))[codes[:-2]], [[200, 0], [260, 0]]])
    groups = merge_groups(
        make_points_df(spark, points, key=codes), "key", k, finish_at=16
    )
    assert dict(groups.select("key", "group_code").collect()) == dict(
        zip(codes, reference_ward(points, codes, k))
    )


@pytest.mark.parametrize("finish_at", [4_096, 20])
def test_merge_cost_ties_are_broken_by_lowest_code(spark, finish_at):
    points = np.tile(
        [[-1, -1], [-1, 1], [1, -1], [1, 1], [0, 2], [0, -2], [2, 0], [-2, 0]], (4, 1)
    ).astype(float)
    codes = np.random.default_rng(5).permutation(len(points))
    groups = merge_groups(
        make_points_df(spark, points, key=codes), "key", 10, finish_at=finish_at
    )
    assert dict(
        groups.select("key", "group_code").collect()
    ) == reference_ward_tie_merges(points, codes, 10)


def test_more_zones_reduce_inertia_and_increase_r_squared(spark, sample_dir, empty_dir):
    baseline, *high_k_rows = sorted(
        location.zone_count_comparison(spark, sample_dir).collect()
    )
    assert baseline.total_ss == pytest.approx(2 * baseline.n_points)
    assert baseline.inertia < 0.1 * baseline.total_ss
    for row in high_k_rows:
        assert row.n_clusters == row.k and row.inertia < 0.003 * row.total_ss
        assert 0 < baseline.price_r2 < row.price_r2 < 1
    assert location.zone_count_comparison(spark, empty_dir).isEmpty()


def test_study_clusters_cover_the_study_table(spark, any_dir):
    clusters = to_pandas(location.study_cluster_map(spark, any_dir))
    points = to_pandas(run_duckdb_query(preparation_sql.STUDY_TABLE, any_dir))[AXES]
    assert (
        len(clusters)
        == (clusters.n_points > 0).sum()
        == min(500, len(points.drop_duplicates()))
    )
    assert clusters.n_points.sum() == len(points)
