"""Market study regressors, all trained and evaluated on the same train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.ml.base import Regressor, Persistable
from domuscope.ml.kmeans import KMeans
from domuscope.ml.knn import NearestNeighbours
from domuscope.ml.zones import Zones
from domuscope.operators import evaluation
from domuscope.operators.splits import get_test_rows, get_training_rows
from domuscope.plans import study
from domuscope.plans.features import build_feature_table
from domuscope.plans.preparation import prepare_modelling_table
from domuscope.plans.validation import tune_depth
from domuscope.profiles import STUDY_PROFILE
from domuscope.runtime import scratch_path
from domuscope.sources.datasets import DataFolder

# Maximum depth for these queries. Caps each tree at 4,096 leaves regardless of the data; jobs have no limit.
TREE_DEPTH = 12


def _build_candidate_regressors() -> dict[str, Regressor]:
    return study.build_candidate_regressors(max_depth=TREE_DEPTH)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: price, 17 imputed features including the stored zone, and the test flag."""
    data = DataFolder(spark, data_dir)
    modelling_table = prepare_modelling_table(
        data.lines(), data.indicators(), STUDY_PROFILE
    )
    zones = Zones.from_table(data.zone_centres())
    return build_feature_table(
        modelling_table, zones, STUDY_PROFILE.features, scratch_path(spark, "fill")
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, regressor: Regressor, keep: bool = False
) -> DataFrame:
    """Fit ``regressor`` and predict test prices. With ``keep``, save and reload persistable models before predicting."""
    examples = model_features(spark, data_dir)
    model = regressor.fit(get_training_rows(examples))
    if keep and isinstance(model, Persistable):
        model_path = scratch_path(spark, "model")
        model.save(model_path)
        model = model.load(model_path)
    return study.predict_held_out(model, examples)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with ordinary least squares. The coefficients are saved by feature name."""
    return _fit_and_predict(
        spark, data_dir, _build_candidate_regressors()["linear_regression"], keep=True
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with a single regression tree."""
    return _fit_and_predict(
        spark, data_dir, _build_candidate_regressors()["decision_tree"]
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with 100 gradient-boosted trees of depth 3."""
    return _fit_and_predict(
        spark, data_dir, _build_candidate_regressors()["gradient_boosting"]
    )


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices as the weighted median of up to 50 AdaBoost trees."""
    return _fit_and_predict(spark, data_dir, _build_candidate_regressors()["adaboost"])


def bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices as the mean of ten trees fitted on bootstrap samples."""
    return _fit_and_predict(spark, data_dir, _build_candidate_regressors()["bagging"])


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with a random forest of 100 trees."""
    return _fit_and_predict(
        spark, data_dir, _build_candidate_regressors()["random_forest"]
    )


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with 100 extremely randomised trees, after saving and reloading the model."""
    return _fit_and_predict(
        spark, data_dir, _build_candidate_regressors()["extra_trees"], keep=True
    )


def kernel_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with support vector regression using a Gaussian (RBF) kernel."""
    return _fit_and_predict(
        spark, data_dir, _build_candidate_regressors()["kernel_svr"]
    )


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices as the mean of the five nearest training rows, using exact k-NN search."""
    return _fit_and_predict(
        spark, data_dir, _build_candidate_regressors()["knn_regression"]
    )


def approx_knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with approximate 5-NN; distances are within 10% of exact for over 90% of rows."""
    return _fit_and_predict(
        spark,
        data_dir,
        NearestNeighbours(STUDY_PROFILE.features, slack=0.099, recall=0.91),
    )


def error_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's bias and error per commune on the test set."""
    examples = model_features(spark, data_dir)
    model = _build_candidate_regressors()["linear_regression"].fit(
        get_training_rows(examples)
    )
    predictions = model.transform(get_test_rows(examples)).dropna(subset=[C.PREDICTION])
    with_commune_code = predictions.withColumn(C.COMMUNE, F.col(C.COMMUNE).cast("long"))
    return evaluation.score(with_commune_code, [C.COMMUNE])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank nine regressors by test error, using the k-means cluster (k=500) as a feature."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "comparison")
    modelling_table = prepare_modelling_table(
        data.lines(), data.indicators(), STUDY_PROFILE
    )
    zones = KMeans(STUDY_PROFILE.zones).fit(modelling_table)
    examples = build_feature_table(
        modelling_table, zones, STUDY_PROFILE.features, f"{output_dir}/fill_values"
    )
    return study.compare_regressors(examples, _build_candidate_regressors(), output_dir)


def forest_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances and test metrics for the study's two large forests."""
    examples = model_features(spark, data_dir)
    return study.diagnose_forests(
        examples,
        study.build_large_forests(max_depth=TREE_DEPTH),
        scratch_path(spark, "forests"),
    )


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate extra trees (3 folds) at depths 4, 8, 16 and unlimited, and report the best model's test R-squared."""
    examples = model_features(spark, data_dir)
    forest = _build_candidate_regressors()["extra_trees"]
    return tune_depth(examples, forest, (4, 8, 16, 0), 3, scratch_path(spark, "tuning"))


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full market study and return test metrics for its eleven models."""
    data = DataFolder(spark, data_dir)
    models = _build_candidate_regressors(), study.build_large_forests(
        max_depth=TREE_DEPTH
    )
    return study.run_study(
        data.lines(),
        data.indicators(),
        scratch_path(spark, "study"),
        STUDY_PROFILE,
        *models,
    )
