"""Test the regressors against single-machine reference implementations and held-out rows."""

import pickle
import tracemalloc
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.vectors import to_vector
from domuscope.ml.blocks import Block, TrainingSet
from domuscope.ml.linear import LinearModel, LinearRegression
from domuscope.ml.preprocessing import MeanImputer
from domuscope.ml.trees import growth, nodes, rules, subtrees, visits
from domuscope.ml.trees.chance import bootstrap_sample, uniform
from domuscope.ml.trees.cuts import compute_candidate_thresholds
from domuscope.ml.trees.forest import (
    DecisionTree,
    ExtraTrees,
    ForestModel,
    RandomForest,
)
from domuscope.ml.trees.pieces import Piece, sum_piece_predictions
from domuscope.operators.reshaping import create_local_df
from domuscope.plans.study import build_candidate_regressors
from domuscope.runtime import run_concurrently
from tests.support import to_pandas, r_squared, measure_stage_io, limit_tree_count

FEATURES = ["a", "b", "c", "flat"]


def make_examples(num_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate examples with 10% duplicate rows and low-cardinality features, so binning is lossless."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.integers(0, 30, (num_rows, 3)), np.full(num_rows, 7)]
    ).astype(float)
    y = 100 + 3 * x[:, 0] + 40 * (x[:, 1] > 12) + rng.normal(0, 4, num_rows)
    x[: num_rows // 10], y[: num_rows // 10] = x[-1], y[-1]
    return x, y


def make_examples_df(spark, x, y):
    return create_local_df(
        spark, id=range(len(y)), **dict(zip(FEATURES, x.T)), **{C.PRICE: y}
    )


def collect_predictions(model, df) -> np.ndarray:
    return to_pandas(model.transform(df)).sort_values("id").prediction.to_numpy()


def check_all_regressors(spark, check) -> None:
    """Run ``check`` on all nine regressors concurrently, with a reduced tree count."""
    regressors = limit_tree_count(build_candidate_regressors(FEATURES), 4)
    run_concurrently(
        spark,
        {
            name: partial(check, name, regressor)
            for name, regressor in regressors.items()
        },
    )


def reference_tree_predictions(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Return the fitted values of a tree built by exhaustive threshold search."""

    def squared_error(mask):
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    fitted = np.full(len(y), np.average(y, weights=weights))
    left_masks = [column <= value for column in x.T for value in np.unique(column)[:-1]]
    if depth and left_masks:
        left = min(
            left_masks, key=lambda mask: squared_error(mask) + squared_error(~mask)
        )
        for mask in (left, ~left):
            fitted[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1
            )
    return fitted


@pytest.mark.parametrize("count", [3, 400])
def test_linear_regression_matches_minimum_norm_least_squares(spark, tmp_path, count):
    x, y = make_examples(count)
    x[:, 2] = 2 * x[:, 0] - x[:, 1]
    LinearRegression(FEATURES).fit(make_examples_df(spark, x, y).repartition(5)).save(
        tmp_path
    )
    model = LinearModel.load(tmp_path)
    scale = x[:, :3].std(axis=0)
    expected = (
        np.linalg.pinv((x - x.mean(axis=0))[:, :3] / scale, 1e-10)
        @ (y - y.mean())
        / scale
    )
    assert model.coefficients == pytest.approx(dict(zip(FEATURES, [*expected, 0])))
    assert model.intercept == pytest.approx(y.mean() - x[:, :3].mean(axis=0) @ expected)


def test_linear_regression_handles_nearly_collinear_features(spark):
    x, _ = make_examples(300)
    x[0, :2] = 1e10
    model = LinearRegression(FEATURES).fit(
        make_examples_df(spark, x, 5 * x[:, 0] - 5 * x[:, 1])
    )
    assert list(model.coefficients.values()) == pytest.approx([5, -5, 0, 0], abs=1e-5)


def test_decision_tree_matches_exhaustive_split_search(spark):
    x, y = make_examples(300)
    df = make_examples_df(spark, x, y)
    predictions = collect_predictions(DecisionTree(FEATURES, max_depth=4).fit(df), df)
    np.testing.assert_allclose(
        predictions, reference_tree_predictions(x, y, np.ones(len(y)), 4)
    )


@pytest.mark.parametrize(
    "forest",
    [DecisionTree(FEATURES), ExtraTrees(FEATURES, trees=3)],
    ids=["best", "random"],
)
def test_fully_grown_trees_reproduce_training_labels(spark, forest):
    df = make_examples_df(spark, *make_examples(6_000))
    result = to_pandas(forest.fit(df).transform(df))
    np.testing.assert_allclose(
        result.prediction, result.groupby(FEATURES)[C.PRICE].transform("mean")
    )


@pytest.mark.parametrize("kind", [DecisionTree, RandomForest, ExtraTrees])
@pytest.mark.parametrize(
    "task_bytes", [1, 4_000], ids=["never_handed_over", "handed_over_when_small"]
)
def test_distributed_growth_produces_same_trees(spark, kind, task_bytes):
    train_df = make_examples_df(spark, *make_examples(900))
    test_df = make_examples_df(spark, *make_examples(300, seed=1))
    forest = kind(FEATURES, trees=3, max_depth=6)
    distributed = replace(forest, block_rows=15, task_bytes=task_bytes)
    np.testing.assert_allclose(
        collect_predictions(distributed.fit(train_df), test_df),
        collect_predictions(forest.fit(train_df), test_df),
    )


@pytest.mark.parametrize(
    "rule",
    [rules.RandomSplitter(8), rules.BestSplitter((np.arange(29.0),) * 8)],
    ids=["random", "best"],
)
def test_subtrees_are_independent_of_node_batching(rule, monkeypatch):
    rng = np.random.default_rng(0)
    # Low-cardinality labels cause many tied splits, and a few huge labels introduce rounding errors.
    labels = rng.integers(1, 6, 2_000) * rng.choice([0.1, 1e7], 2_000, p=[0.95, 0.05])
    runs = rules.Runs(
        rule.encode(rng.integers(0, 30, (8, 2_000))), 1 + 1j * labels, np.array([2_000])
    )

    def compute_splits() -> set:
        splits = subtrees.grow_subtrees(
            subtrees.GrowthConfig(rule, 62, False, 1), 0, np.array([1]), runs
        )
        return set(zip(splits.node, splits.feature, splits.threshold))

    batched_splits = compute_splits()
    monkeypatch.setattr(subtrees, "_BYTES_PER_CALL", 1)
    monkeypatch.setattr(rules, "TWIG_ROWS", 0)
    assert compute_splits() == batched_splits


def test_small_node_stats_are_exact_and_use_under_1kb_per_node():
    rng, (range_step, sum_step), num_nodes = (
        np.random.default_rng(0),
        rules.RandomSplitter(18).steps(),
        2_000,
    )
    x = rng.normal(np.arange(-9, 9), 1, (num_nodes, 8, 18)).astype(np.float32)
    y = 1 + 1j * rng.random((num_nodes, 8))
    runs = rules.Runs(
        nodes.to_tree_input(x.reshape(-1, 18)), y.ravel(), np.full(num_nodes, 8)
    )
    assert np.array_equal(
        range_step.measure(runs, None), np.dstack([x.min(axis=1), -x.max(axis=1)])
    )
    tracemalloc.start()
    try:
        sums = sum_step.measure(runs, x[:, 0])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    left_sums = ((x <= x[:, :1]) * y[..., None]).sum(axis=1)
    np.testing.assert_allclose(
        sums, np.column_stack([left_sums, y.sum(axis=1)]), rtol=1e-12
    )
    assert peak_bytes < 1_000 * num_nodes


def test_routing_weights_only_rows_in_active_nodes(monkeypatch):
    x, y = make_examples(20_000)
    block = Block(
        nodes.to_tree_input(x), y, np.ones(len(y)), np.arange(len(y), dtype="u8")
    )
    root_runs = rules.Runs(block.features, rules.amounts_of(block), np.array([len(y)]))
    row_counts = []
    tree = nodes.Tree.of(
        subtrees.grow_subtrees(
            subtrees.GrowthConfig(rules.RandomSplitter(4), 2, False, 1),
            0,
            nodes.ROOT,
            root_runs,
        )
    )
    monkeypatch.setattr(
        subtrees,
        "amounts_of",
        lambda subset: row_counts.append(len(subset)) or rules.amounts_of(subset),
    )
    _, runs = subtrees.route_to_leaves(block, tree, tree.node[-2:])
    expected = np.concatenate(
        [y[tree.node[tree.descend(block.features)] == leaf] for leaf in tree.node[-2:]]
    )
    assert np.array_equal(runs.amounts.imag, expected) and row_counts == [
        len(expected)
    ] != [len(y)]


@pytest.mark.parametrize(
    "rule",
    [rules.RandomSplitter(8), rules.BestSplitter((np.arange(9.0),) * 8)],
    ids=["random", "best"],
)
def test_pass_over_most_rows_matches_sorted_stats_without_copying(rule, monkeypatch):
    rng, num_rows = np.random.default_rng(0), 60_000
    x = rng.exponential(3, (8, num_rows))
    block = Block(
        rule.encode(x),
        x.sum(axis=0),
        rng.integers(1, 4, num_rows) * 1.0,
        np.arange(num_rows, dtype="u8"),
    )
    root_runs = rules.Runs(
        block.features, rules.amounts_of(block), np.array([num_rows])
    )
    batches = [
        block.take(indices) for indices in np.array_split(np.arange(num_rows), 3)
    ]
    blocks = SimpleNamespace(
        total_by_key=lambda compute_stats, *_: dict(compute_stats(batches))
    )
    for depth in (3, 9):
        config = subtrees.GrowthConfig(rule, depth, False, 1)
        tree = nodes.Tree.of(
            splits := subtrees.grow_subtrees(config, 0, nodes.ROOT, root_runs)
        )
        node_batch = rules.NodeBatch(
            1, 0, np.setdiff1d(splits.children(), splits.node)[:-1]
        )
        _, runs = subtrees.route_to_leaves(block, tree, node_batch.numbers)
        weights = dict(zip(splits.children(), splits.child_weights()))
        assert list(np.add.reduceat(runs.amounts.real, runs.starts)) == [
            weights[leaf] for leaf in node_batch.numbers
        ]
        with monkeypatch.context() as patch:
            patch.delattr(Block, "take")
            for step in rule.steps():
                expected = step.measure(runs, node_batch.found)
                actual = growth._run_step(
                    blocks, config, step, {0: tree}, {0: node_batch}
                )[0]
                np.testing.assert_allclose(actual, expected, rtol=1e-12)
                node_batch = node_batch._replace(
                    found=step.conclude(expected, node_batch)
                )


@pytest.mark.parametrize("width", [1, 16, 17, 18, 40])
@pytest.mark.parametrize("count", [2, 50])
@pytest.mark.parametrize("kind", [np.float32, np.uint16])
def test_sweep_stats_match_reference_for_any_feature_count(width, count, kind):
    rng, (range_step, sum_step) = (
        np.random.default_rng(0),
        rules.RandomSplitter(width).steps(),
    )
    x, thresholds = (
        rng.integers(0, 65_535, shape).astype(kind)
        for shape in [(width, 10_000), (count, width)]
    )
    y = rng.random(10_000)
    node_ids = rng.integers(0, count + 1, 10_000)
    batch = rules.RowBatch(Block(x, y, np.ones(len(y)), np.arange(len(y), dtype="u8")))
    stats = zip(
        range_step.sweep(batch, node_ids, count, None, None),
        sum_step.sweep(batch, node_ids, count, thresholds, None),
    )
    for node_id, (bounds, sums) in enumerate(stats):
        node_x = x[:, node_ids == node_id].astype(float)
        node_y = 1 + 1j * y[node_ids == node_id]
        assert np.array_equal(bounds.T, [node_x.min(axis=1), -node_x.max(axis=1)])
        np.testing.assert_allclose(
            sums,
            [*(node_x <= thresholds[node_id, :, None]) @ node_y, node_y.sum()],
            rtol=1e-12,
        )


def test_bootstrap_pass_samples_only_rows_in_active_nodes(monkeypatch):
    (x, y), splitter, sampled_keys = (
        make_examples(70_000),
        rules.BestSplitter((np.arange(29.0),) * 4),
        [],
    )
    weights = np.random.default_rng(0).choice(
        [1.0, 3.0, 500.0], len(y), p=[0.9, 0.09, 0.01]
    )
    block = Block(splitter.encode(x.T), y, weights, np.arange(len(y), dtype="u8"))
    config = subtrees.GrowthConfig(splitter, 2, True, 1)
    root_runs, (step,) = (
        rules.Runs(block.features, rules.amounts_of(block), np.array([len(y)])),
        splitter.steps(),
    )
    tree = nodes.Tree.of(subtrees.grow_subtrees(config, 0, nodes.ROOT, root_runs))
    node_batch = rules.NodeBatch(1, 0, tree.node[-2:])
    expected = step.measure(
        subtrees.route_to_leaves(
            bootstrap_sample(block, 1, 0), tree, node_batch.numbers
        )[1],
        None,
    )
    blocks = SimpleNamespace(
        total_by_key=lambda compute_stats, *_: dict(compute_stats([block]))
    )
    monkeypatch.setattr(
        "domuscope.ml.trees.chance.uniform",
        lambda *keys: sampled_keys.extend(keys[2]) or uniform(*keys),
    )
    np.testing.assert_allclose(
        growth._run_step(blocks, config, step, {0: tree}, {0: node_batch})[0],
        expected,
        rtol=1e-12,
    )
    assert set(sampled_keys) == set(
        block.keys[tree.route(block.features, node_batch.numbers) < 2]
    )


@pytest.mark.parametrize(
    "task_bytes", [1, 8_000], ids=["never_handed_over", "handed_over_when_small"]
)
def test_extra_trees_match_for_two_byte_ranks_and_raw_values(
    spark, monkeypatch, task_bytes
):
    def grow_trees_spy(blocks, *args):
        item_sizes.append(blocks.total(lambda block: block.features.itemsize, max))
        return growth.grow_trees(blocks, *args)

    (x, y), item_sizes = make_examples(900), []
    x[:, 1], x[:, 2] = -(x[:, 1] - 12) / 7, np.random.default_rng(1).normal(
        0, 1e6, len(y)
    )
    train_df = make_examples_df(spark, x, y)
    test_df = make_examples_df(spark, x * 1.01 + 0.3, y)
    forest = ExtraTrees(FEATURES, trees=3, max_depth=5, task_bytes=task_bytes)
    monkeypatch.setattr("domuscope.ml.trees.forest.grow_trees", grow_trees_spy)
    rank_predictions = collect_predictions(forest.fit(train_df), test_df)
    assert item_sizes == [2]
    monkeypatch.setattr("domuscope.ml.trees.ranks._MOST_VALUES", 100)
    np.testing.assert_allclose(
        collect_predictions(forest.fit(train_df), test_df), rank_predictions, rtol=1e-12
    )
    assert item_sizes == [2, 4]


def test_histograms_match_bincount_on_large_input():
    rng = np.random.default_rng(0)
    bin_counts = (256, 1, 7, 30, 2)
    bins = np.array(
        [rng.integers(0, num_bins, 50_000) for num_bins in bin_counts], np.uint8
    )
    node_ids = rng.integers(0, 3, 50_000).astype(np.uint8)
    labels = rng.random(50_000)
    splitter = rules.BestSplitter(
        tuple(np.arange(num_bins - 1.0) for num_bins in bin_counts)
    )
    for node_id, histogram in enumerate(
        splitter.histograms(bins, 1 + 1j * labels, node_ids, 3)
    ):
        mask = node_ids == node_id
        assert np.array_equal(
            histogram.real,
            np.concatenate([np.bincount(column[mask]) for column in bins]),
        )
        np.testing.assert_allclose(
            histogram.imag,
            np.concatenate(
                [np.bincount(column[mask], labels[mask]) for column in bins]
            ),
        )


def test_distributed_growth_handles_empty_bootstrap_sample(spark):
    x, y = make_examples(1)
    df = make_examples_df(spark, x, y)
    assert (
        collect_predictions(RandomForest(FEATURES, trees=8, task_bytes=1).fit(df), df)
        == y
    )


def test_extra_trees_draw_thresholds_uniformly(spark):
    x = np.zeros((11, 4))
    x[:, 0] = np.linspace(10, 20, 11)
    stumps = ExtraTrees(FEATURES, trees=400, max_depth=1).fit(
        make_examples_df(spark, x, x[:, 0])
    )
    thresholds = np.sort(
        [piece.threshold[0] for piece in Piece.all_in(stumps.pieces.toArrow())]
    )
    np.testing.assert_allclose(thresholds, np.linspace(10, 20, 400), atol=0.8)


@pytest.mark.parametrize("copies", [1, 5, 64, 10_000])
def test_bootstrap_weights_have_poisson_mean_and_variance(copies):
    num_rows = 40_000
    block = Block(
        np.zeros((1, num_rows)),
        np.zeros(num_rows),
        np.full(num_rows, float(copies)),
        np.arange(num_rows, dtype="u8"),
    )
    weights = bootstrap_sample(block, seed=42, tree=0).weights
    weights = np.append(weights, np.zeros(num_rows - len(weights)))
    assert (weights.mean(), weights.var()) == pytest.approx((copies, copies), rel=0.03)


def test_forest_predictions_match_after_reload_or_sharding(spark, tmp_path):
    df = make_examples_df(spark, *make_examples(500))
    model = ExtraTrees(FEATURES, trees=6, max_depth=5).fit(df)
    model.save(tmp_path)
    assert np.array_equal(
        collect_predictions(ForestModel.load(tmp_path), df),
        collect_predictions(model, df),
    )
    assert np.array_equal(
        collect_predictions(replace(model, shard_splits=50), df),
        collect_predictions(model, df),
    )


@pytest.mark.parametrize("kind", [RandomForest, ExtraTrees])
def test_small_forest_is_broadcast_as_full_trees_with_same_predictions(spark, kind):
    model, (x_test, _) = kind(FEATURES, trees=3).fit(
        make_examples_df(spark, *make_examples(300))
    ), make_examples(500, seed=1)
    full_trees = model._broadcast.value
    pieces = Piece.all_in(model.pieces.toArrow())
    assert len(full_trees) == 3 < len(pieces)
    assert np.array_equal(
        sum_piece_predictions(full_trees, x_test, 40),
        sum_piece_predictions(pieces, x_test, 40),
    )


def test_large_forest_is_not_shuffled_to_score_small_input(spark, monkeypatch):
    model = ExtraTrees(FEATURES, trees=4).fit(
        make_examples_df(spark, *make_examples(500))
    )
    input_df = make_examples_df(spark, *make_examples(200, seed=1)).withColumn(
        "a", F.when(F.col("id") != 99, F.col("a"))
    )
    expected = collect_predictions(model, input_df)
    sharded_model = replace(model, shard_splits=100)
    for strategy in (
        "ForestModel._broadcast",
        "ForestModel._sum_in_tiles",
        "sum_by_visits",
    ):
        monkeypatch.delattr(f"domuscope.ml.trees.forest.{strategy}")
    assert np.array_equal(
        collect_predictions(sharded_model, input_df), expected, equal_nan=True
    )
    assert np.isnan(
        collect_predictions(sharded_model, input_df.where(F.col("id") == 99))
    ).tolist() == [True]


def test_sharded_forest_is_not_collected_and_input_is_written_once(spark, monkeypatch):
    train_df = make_examples_df(spark, *make_examples(500))
    model = ExtraTrees(FEATURES, trees=4).fit(train_df)
    input_df = train_df.withColumn("a", F.when(F.col("id") != 99, F.col("a")))
    expected = collect_predictions(model, input_df)
    actual = []
    monkeypatch.delattr(ForestModel, "_broadcast")
    monkeypatch.setattr("domuscope.ml.trees.forest._LANE_ROWS", 200)
    _, rows_written = measure_stage_io(
        spark,
        lambda: actual.extend(
            collect_predictions(replace(model, shard_splits=100), input_df)
        ),
    )
    assert np.array_equal(actual, expected, equal_nan=True) and rows_written == [500]


@pytest.mark.parametrize("kind", [RandomForest, ExtraTrees])
def test_large_input_is_routed_to_matching_subtrees_instead_of_every_shard(
    spark, monkeypatch, kind
):
    model = kind(FEATURES, trees=5).fit(make_examples_df(spark, *make_examples(500)))
    input_df = make_examples_df(spark, *make_examples(400, seed=1)).withColumn(
        "a", F.when(F.col("id") != 99, F.col("a"))
    )
    expected = collect_predictions(model, input_df)
    sharded_model = replace(model, shard_splits=100)
    monkeypatch.delattr(ForestModel, "_broadcast")
    monkeypatch.setattr(
        "domuscope.ml.trees.forest._SHUFFLE_BYTES",
        64_000 // spark.sparkContext.defaultParallelism,
    )
    model_without_routes = replace(
        sharded_model,
        pieces=sharded_model.pieces.withColumn(
            "onward", F.lit(None).cast("array<int>")
        ),
    )
    assert np.array_equal(
        collect_predictions(model_without_routes, input_df), expected, equal_nan=True
    )
    monkeypatch.delattr(ForestModel, "_sum_in_tiles")
    assert np.array_equal(
        collect_predictions(sharded_model, input_df), expected, equal_nan=True
    )
    monkeypatch.setattr("domuscope.ml.trees.forest._SHUFFLE_BYTES", 1)
    assert sharded_model.transform(input_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("most_values", "feature_bytes"),
    [(100, 2), (10, 4)],
    ids=["ranks", "too_many_values"],
)
def test_routed_rows_are_packed_once_for_all_joins(
    spark, monkeypatch, most_values, feature_bytes
):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def count_bytes(*args):
        for batch in original_visits(*args):
            bytes_sent.add(batch.nbytes)
            yield batch

    model, (x, y) = ExtraTrees(FEATURES, trees=3).fit(
        make_examples_df(spark, *make_examples(300))
    ), make_examples(3_000, seed=1)
    pieces = Piece.all_in(model.pieces.toArrow())
    original_visits = visits._visits
    threshold = pieces[0].threshold[0]
    x[:6, pieces[0].feature[0]] = (
        threshold,
        np.nextafter(threshold, np.inf),
        -0.0,
        1e-300,
        1e300,
        -1e300,
    )
    rows_read = spark.sparkContext.accumulator(0)
    bytes_sent = spark.sparkContext.accumulator(0)
    df = make_examples_df(spark, x, y).select(
        F.col("id").alias("_serial"), to_vector(FEATURES).alias("at")
    )
    monkeypatch.setattr("domuscope.ml.trees.ranks._MOST_VALUES", most_values)
    monkeypatch.setattr(visits, "_visits", count_bytes)
    # The budget fits the top levels of only one tree, so each tree needs a separate join.
    totals_df = visits.sum_by_visits(
        df.mapInArrow(count_rows, df.schema),
        len(FEATURES),
        model.pieces,
        40,
        1 << 20,
        1,
    )
    assert np.array_equal(
        to_pandas(totals_df).sort_values("_serial").total,
        sum_piece_predictions(pieces, x, 40),
    )
    bytes_per_routed_row = bytes_sent.value // (len(x) * model.trees)
    assert (rows_read.value, bytes_per_routed_row) == (
        2 * len(x),
        8 + feature_bytes * len(FEATURES),
    )


def test_subtree_routes_large_batch_to_correct_leaves():
    piece = Piece(
        np.int16([2, -1, 1, -1, -1]), np.float32([10, 20]), np.array([1.0, 2.0, 3.0])
    )
    x, _ = make_examples(40_000)
    assert np.array_equal(
        sum_piece_predictions([piece], x, 0),
        np.select([x[:, 2] <= 10, x[:, 1] <= 20], [1, 2], 3),
    )


@pytest.mark.parametrize("kind", [DecisionTree, RandomForest, ExtraTrees])
def test_tasks_get_at_most_half_the_rows_and_shuffles_stay_within_budget(
    spark, monkeypatch, kind
):
    task_rows_by_wave = []
    run_tasks = growth._run_errands

    def run_tasks_spy(blocks, config, partial_trees, tasks):
        task_rows_by_wave.append([task.rows for task in tasks])
        assert (
            blocks.partitions > 1
            and sum(task_rows_by_wave[-1]) * config.rule.row_bytes
            <= blocks.cores * 9_000
        )
        return run_tasks(blocks, config, partial_trees, tasks)

    monkeypatch.setattr(growth, "_run_errands", run_tasks_spy)
    monkeypatch.setattr(growth, "_BUDGETS_PER_WAVE", 1)
    forest = kind(
        FEATURES, trees=4 * spark.sparkContext.defaultParallelism, task_bytes=9_000
    )
    forest.fit(make_examples_df(spark, *make_examples(200)))
    assert len(task_rows_by_wave) > 1 and max(map(max, task_rows_by_wave)) <= 100


@pytest.mark.parametrize(
    "rule",
    [rules.RandomSplitter(17), rules.BestSplitter((np.arange(63.0),) * 17)],
    ids=["random", "best"],
)
def test_largest_subtree_task_uses_under_64mb(rule):
    rng = np.random.default_rng(0)
    num_rows = growth.TASK_BYTES // rule.row_bytes // 16
    payload = (
        rule.encode(rng.integers(0, 64, (17, num_rows))),
        1 + 1j * rng.random(num_rows),
        np.array([num_rows]),
    )
    tracemalloc.start()
    try:
        runs = growth._merge_rows_by_leaf(
            pickle.loads(pickle.dumps(payload)) for _ in range(16)
        )
        splits = subtrees.grow_subtrees(
            subtrees.GrowthConfig(rule, 3, False, 1), 0, nodes.ROOT, runs
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert splits.child_weights()[:2].sum() == 16 * num_rows and peak_bytes < 64 << 20


def test_thresholds_separate_dominant_value_from_rare_neighbors(spark):
    df = spark.range(50_000).select(
        F.when(F.col("id") < 40, F.col("id") - 20).otherwise(0).alias("a")
    )
    assert {-0.5, 0.5} <= set(compute_candidate_thresholds(df, ["a"], 8)[0])


def test_hyperparameters_can_be_tuned_with_param_grid(spark):
    tree = DecisionTree(FEATURES, max_depth=2)
    grid = ParamGridBuilder().addGrid(tree.getParam("max_depth"), [1, 3]).build()
    evaluator = RegressionEvaluator(labelCol=C.PRICE)
    search = TrainValidationSplit(
        estimator=tree, estimatorParamMaps=grid, evaluator=evaluator
    )
    assert (
        search.fit(make_examples_df(spark, *make_examples(300))).bestModel.max_depth
        == 3
    )
    assert tree.getOrDefault("max_depth") == 2 and "max_depth" in tree.explainParams()


@pytest.mark.parametrize("kind", [RandomForest, ExtraTrees])
def test_fit_depths_matches_separate_fits(spark, kind):
    train_df = make_examples_df(spark, *make_examples(600))
    test_df = make_examples_df(spark, *make_examples(200, seed=1))
    forest = kind(FEATURES, trees=4)
    depths = [5, 1, None, 2]

    def check(depth, joint_model):
        separate_model = replace(forest, max_depth=depth).fit(train_df)
        assert (
            joint_model.max_depth == depth
            and joint_model.importances() == pytest.approx(separate_model.importances())
        )
        np.testing.assert_allclose(
            collect_predictions(joint_model, test_df),
            collect_predictions(separate_model, test_df),
            rtol=1e-12,
        )

    joint_fits = zip(depths, forest.fit_depths(train_df, depths))
    run_concurrently(
        spark, {depth: partial(check, depth, model) for depth, model in joint_fits}
    )


def test_importances_are_normalized_impurity_decrease(spark):
    x, y = make_examples(500)
    df = make_examples_df(spark, x, y)
    model = DecisionTree(FEATURES, max_depth=5).fit(df)
    importances = model.importances()
    r2 = r_squared(to_pandas(df)[C.PRICE], collect_predictions(model, df))
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["a"]
        > importances["b"]
        > importances["c"]
        >= importances["flat"]
        == 0
    )
    assert to_pandas(model.pieces).gains.sum().sum() == pytest.approx(
        r2 * y.var() * len(y)
    )


@pytest.mark.parametrize(
    "rule",
    [rules.RandomSplitter(4), rules.BestSplitter((np.arange(29.0),) * 4)],
    ids=["random", "best"],
)
def test_small_tree_routing_is_independent_of_batch_size(rule):
    x, y = make_examples(20_000)
    features = rule.encode(np.ascontiguousarray(x.T))
    runs = rules.Runs(features, 1 + 1j * y, np.array([len(y)]))
    tree = nodes.Tree.of(
        subtrees.grow_subtrees(
            subtrees.GrowthConfig(rule, 7, False, 1), 0, nodes.ROOT, runs
        )
    )
    small_batches = np.array_split(features, 100, axis=1)
    assert tree._is_small_for(features) and not tree._is_small_for(small_batches[0])
    for traverse in (tree.predict, partial(tree.route, leaves=tree.node[:-9:-1])):
        assert np.array_equal(
            traverse(features), np.concatenate(list(map(traverse, small_batches)))
        )


def test_fits_ignore_row_order_and_partitioning(spark):
    df = make_examples_df(spark, *make_examples(400))
    shuffled_df = df.repartition(7).sortWithinPartitions(F.desc("id"))

    def check(name, regressor):
        first, second = (
            collect_predictions(regressor.fit(train_df), df)
            for train_df in (df, shuffled_df)
        )
        np.testing.assert_allclose(first, second, rtol=1e-12, err_msg=name)
        assert len(set(first[:40])) == 1, name

    check_all_regressors(spark, check)


@pytest.mark.parametrize(("count", "expected"), [(0, np.nan), (1, 0.3), (20, 0.3)])
def test_fit_handles_empty_input_single_row_and_constant_labels(spark, count, expected):
    x, y = make_examples(20)
    input_df = make_examples_df(spark, x, y)
    train_df = make_examples_df(spark, x, np.full(20, 0.3)).where(F.col("id") < count)

    def check(name, regressor):
        np.testing.assert_allclose(
            collect_predictions(regressor.fit(train_df), input_df),
            expected,
            err_msg=name,
        )

    check_all_regressors(spark, check)


def test_pipeline_predictions_match_after_reload(spark, tmp_path):
    df = make_examples_df(spark, *make_examples(100))

    def check(name, regressor):
        model = Pipeline(stages=[MeanImputer(FEATURES), regressor]).fit(df)
        model.save(f"{tmp_path}/{name}")
        reloaded = PipelineModel.load(f"{tmp_path}/{name}")
        assert np.array_equal(
            collect_predictions(reloaded, df), collect_predictions(model, df)
        ), name

    check_all_regressors(spark, check)


def test_fit_rejects_nulls_unless_pipeline_imputes_them(spark):
    df = make_examples_df(spark, *make_examples(50)).withColumn(
        "a", F.when(F.col("id") != 9, F.col("a"))
    )
    null_mask = to_pandas(df).a.isna().to_numpy()
    for regressor in (LinearRegression(FEATURES), DecisionTree(FEATURES)):
        with pytest.raises(ValueError, match="fill them first"):
            regressor.fit(df)
        model = Pipeline(stages=[MeanImputer(FEATURES), regressor]).fit(df)
        assert np.isfinite(collect_predictions(model, df)).all()
        assert np.array_equal(
            np.isnan(collect_predictions(model.stages[-1], df)), null_mask
        )


def test_aggregation_over_many_partitions_recovers_from_task_failure(spark):
    def flaky_weighted_sum(block: Block) -> float:
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() == 1:
            raise RuntimeError("made-up loss of an executor")
        return block.weights @ block.labels

    x, y = make_examples(3_000)
    with TrainingSet(make_examples_df(spark, x, y), FEATURES, C.PRICE).blocks(
        np.asarray, block_rows=1
    ) as blocks:
        assert blocks.partitions > 32
        assert blocks.total(flaky_weighted_sum) == pytest.approx(y.sum())


def test_updated_blocks_survive_cache_eviction(spark):
    x, y = make_examples(300)
    with TrainingSet(make_examples_df(spark, x, y), FEATURES, C.PRICE).blocks(
        np.asarray, block_rows=50
    ) as blocks:
        for _ in range(13):
            blocks.change(lambda block: replace(block, labels=block.labels + 1))
        for _ in range(2):
            assert blocks.total(
                lambda block: block.weights @ block.labels
            ) == pytest.approx((y + 13).sum())
            spark.catalog.clearCache()
