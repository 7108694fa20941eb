"""Modelling for the market study: a comparison of nine regressors and diagnostics for two large forests."""

import functools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.ml.base import Model, Regressor
from domuscope.ml.kmeans import KMeans
from domuscope.ml.knn import NearestNeighbours
from domuscope.ml.linear import LinearRegression
from domuscope.ml.svr import KernelSVR
from domuscope.ml.trees.boosting import AdaBoost, GradientBoosting
from domuscope.ml.trees.forest import (
    Bagging,
    DecisionTree,
    ExtraTrees,
    ForestModel,
    RandomForest,
)
from domuscope.operators import evaluation
from domuscope.operators.dwellings import dwellings_with_land
from domuscope.operators.reshaping import create_local_df
from domuscope.operators.splits import get_test_rows, get_training_rows
from domuscope.plans.exploration import explore
from domuscope.plans.features import build_feature_table
from domuscope.plans.preparation import prepare_dwellings
from domuscope.plans.zoning import map_zones
from domuscope.profiles import STUDY_PROFILE, PreparationProfile
from domuscope.runtime import (
    materialize,
    run_concurrently,
    repartition_if_needed,
    workspace,
)
from domuscope.sources.tables import overwrite_table


def build_candidate_regressors(
    features: Sequence[str] = STUDY_PROFILE.features, max_depth: int | None = None
) -> dict[str, Regressor]:
    """Build the nine regressors that the study compares, with their default hyperparameters."""
    return {
        "linear_regression": LinearRegression(features),
        "decision_tree": DecisionTree(features, max_depth=max_depth),
        "gradient_boosting": GradientBoosting(features),
        "adaboost": AdaBoost(features),
        "bagging": Bagging(features, max_depth=max_depth),
        "extra_trees": ExtraTrees(features, max_depth=max_depth),
        "random_forest": RandomForest(features, max_depth=max_depth),
        "kernel_svr": KernelSVR(features),
        "knn_regression": NearestNeighbours(features),
    }


def build_large_forests(
    features: Sequence[str] = STUDY_PROFILE.features, max_depth: int | None = None
) -> dict[str, Regressor]:
    """Build the two large forests used for the study's detailed diagnostics."""
    return {
        "random_forest": RandomForest(features, trees=950, max_depth=max_depth),
        "extra_trees": ExtraTrees(features, trees=1_000, max_depth=max_depth),
    }


def predict_held_out(model: Model, examples: DataFrame) -> DataFrame:
    """Score the test rows and return the sale ID, the price and the model's output columns."""
    scored = model.transform(repartition_if_needed(get_test_rows(examples)))
    output_cols = [name for name in scored.columns if name not in examples.columns]
    return scored.select(C.SALE, C.PRICE, *output_cols)


def compare_regressors(
    examples: DataFrame, regressors: Mapping[str, Regressor], output_dir: str
) -> DataFrame:
    """Fit all regressors on the same split, and rank them by test error.

    Each regressor's test predictions are written under its name in ``output_dir``.
    """
    training_df = get_training_rows(examples)

    def fit_and_predict(name: str) -> DataFrame:
        model = regressors[name].fit(training_df)
        predictions = overwrite_table(
            predict_held_out(model, examples), f"{output_dir}/{name}"
        )
        return predictions.select(F.lit(name).alias("model"), C.PRICE, C.PREDICTION)

    spark = examples.sparkSession
    with workspace(spark):
        predictions_by_model = run_concurrently(
            spark,
            {name: functools.partial(fit_and_predict, name) for name in regressors},
        )
    metrics = evaluation.score(
        functools.reduce(DataFrame.unionByName, predictions_by_model.values()),
        ["model"],
    )
    comparison = (
        create_local_df(spark, model=list(regressors))
        .join(metrics, "model", "left")
        .select(
            "model",
            F.lit(training_df.count()).cast("long").alias("n_train"),
            F.coalesce("n_test", F.lit(0)).alias("n_test"),
            "mse",
            "r2",
            F.round(100 * F.col("r2"), 2).alias("accuracy_pct"),
        )
    )
    return evaluation.rank_models(comparison, len(regressors))


def diagnose_forests(
    examples: DataFrame, forests: Mapping[str, Regressor], output_dir: str
) -> DataFrame:
    """Fit each forest, and return its feature importances with its test metrics.

    Each forest's test ``predictions``, ``price_bands`` and ``residuals`` histogram are written under
    its name in ``output_dir``. Importances are ranked in ascending order.
    """
    spark = examples.sparkSession

    def diagnose_forest(name: str) -> DataFrame:
        model = forests[name].fit(get_training_rows(examples))
        predictions = overwrite_table(
            predict_held_out(model, examples), f"{output_dir}/{name}/predictions"
        )
        overwrite_table(
            evaluation.band_table(predictions), f"{output_dir}/{name}/price_bands"
        )
        overwrite_table(
            evaluation.residual_histogram(predictions), f"{output_dir}/{name}/residuals"
        )
        importances = model.importances() if isinstance(model, ForestModel) else {}
        ranked_features = sorted(
            importances, key=lambda feature: (importances[feature], feature)
        )
        importances_df = create_local_df(
            spark,
            model=pa.array([name] * len(ranked_features), pa.string()),
            feature=pa.array(ranked_features, pa.string()),
            importance=pa.array(
                [importances[feature] for feature in ranked_features], pa.float64()
            ),
            importance_rank=pa.array(range(1, len(ranked_features) + 1), pa.int32()),
        )
        metrics = evaluation.score(predictions).select("n_test", "mse", "r2")
        metric_values = zip(metrics.schema, metrics.first())
        return importances_df.withColumns(
            {
                field.name: F.lit(value).cast(field.dataType)
                for field, value in metric_values
            }
        )

    with workspace(spark):
        diagnostics = run_concurrently(
            spark, {name: functools.partial(diagnose_forest, name) for name in forests}
        )
    return functools.reduce(DataFrame.unionByName, diagnostics.values())


def run_study(
    lines: DataFrame,
    indicators: DataFrame,
    output_dir: str,
    profile: PreparationProfile = STUDY_PROFILE,
    regressors: Mapping[str, Regressor] | None = None,
    forests: Mapping[str, Regressor] | None = None,
) -> DataFrame:
    """Run the full study: preparation, exploration, clustering, regressor comparison and forest diagnostics.

    All tables and models produced by these stages are written under ``output_dir``.

    Returns:
        The ``scoreboard`` table: each fitted model with its ``stage`` and its test metrics.
    """
    spark = lines.sparkSession
    regressors, forests = regressors or build_candidate_regressors(
        profile.features
    ), forests or build_large_forests(profile.features)
    with workspace(spark):
        dwellings = materialize(dwellings_with_land(lines, profile))
        table = overwrite_table(
            prepare_dwellings(dwellings, indicators, profile),
            f"{output_dir}/{profile.name}_table",
        )
        zones = KMeans(profile.zones).fit(table)
        zones.save(f"{output_dir}/zones")
        examples = build_feature_table(
            table, zones, profile.features, f"{output_dir}/fill_values"
        )
        stages = {
            "exploration": lambda: explore(
                dwellings, indicators, f"{output_dir}/reports", profile.limits
            ),
            "zone_map": lambda: overwrite_table(
                map_zones(table, zones), f"{output_dir}/reports/zone_map"
            ),
            "comparison": lambda: overwrite_table(
                compare_regressors(examples, regressors, f"{output_dir}/predictions"),
                f"{output_dir}/comparison",
            ),
            "diagnosis": lambda: overwrite_table(
                diagnose_forests(examples, forests, f"{output_dir}/forests"),
                f"{output_dir}/importances",
            ),
        }
        results = run_concurrently(spark, stages)
    comparison_metrics, diagnosis_metrics = (
        results[stage]
        .select(F.lit(stage).alias("stage"), "model", "n_test", "mse", "r2")
        .distinct()
        for stage in ("comparison", "diagnosis")
    )
    return overwrite_table(
        comparison_metrics.unionByName(diagnosis_metrics), f"{output_dir}/scoreboard"
    )
