"""Location queries for residential sales: coordinate scaling, zones, regions and comparables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.registry import in_price_range
from domuscope.ml.base import Estimator
from domuscope.ml.kmeans import KMeans
from domuscope.ml.preprocessing import Scaler
from domuscope.ml.ward import Ward, merge_groups
from domuscope.ml.zones import Zones
from domuscope.plans import zoning
from domuscope.plans.preparation import prepare_modelling_table
from domuscope.profiles import STUDY_PROFILE, TRAINING_PROFILE
from domuscope.runtime import materialize, scratch_path
from domuscope.sources.datasets import DataFolder

NUM_REGIONS = 15


def _load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        DataFolder(spark, data_dir).residential_lines().select(C.SALE, *C.COORDINATES)
    )


def _fit_and_reload(estimator: Estimator, locations: DataFrame) -> Zones:
    model_path = scratch_path(locations.sparkSession, "zones")
    estimator.fit(locations).save(model_path)
    return Zones.load(model_path)


def standardize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line's coordinates to z-scores and save the fitted scaler for reuse."""
    locations = _load_locations(spark, data_dir)
    scaler = Scaler(C.COORDINATES).fit(locations)
    scaler.save(scratch_path(spark, "scaler"))
    return scaler.transform(locations)


def kmeans_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to one of 400 k-means location clusters and add the cluster's centroid."""
    locations = materialize(_load_locations(spark, data_dir))
    zones = _fit_and_reload(KMeans(TRAINING_PROFILE.zones), locations)
    centre_columns = [F.col(name).alias(f"centre_{name}") for name in C.COORDINATES]
    centres = zones.to_table(spark).select(
        F.col(C.ZONE).cast("int").alias(C.CLUSTER), *centre_columns
    )
    labelled = locations.withColumn(C.CLUSTER, zones.label().cast("int"))
    with_centres = labelled.join(F.broadcast(centres), C.CLUSTER, "left")
    return with_centres.select(*locations.columns, *centres.columns)


def ward_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to one of 15 regions using agglomerative clustering with Ward linkage."""
    locations = materialize(_load_locations(spark, data_dir))
    regions = _fit_and_reload(Ward(NUM_REGIONS), locations)
    return locations.withColumn(C.CLUSTER, regions.label().cast("int"))


def ward_commune_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster whole communes into 15 market regions using exact Ward linkage."""
    return merge_groups(
        DataFolder(spark, data_dir).residential_lines(), C.COMMUNE, NUM_REGIONS
    )


def zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count, bounding box and mean price of each stored zone."""
    data = DataFolder(spark, data_dir)
    return zoning.map_zones(
        data.residential_lines(), Zones.from_table(data.zone_centres())
    )


def study_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the market study's 500 clusters and compute the point count, bounding box and mean price of each."""
    data = DataFolder(spark, data_dir)
    modelling_table = prepare_modelling_table(
        data.lines(), data.indicators(), STUDY_PROFILE
    )
    return zoning.map_zones(
        modelling_table, KMeans(STUDY_PROFILE.zones).fit(modelling_table)
    )


def refine_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored zone centres with ten k-means iterations on current sale locations."""
    data = DataFolder(spark, data_dir)
    initial_zones = Zones.from_table(data.zone_centres())
    refined_centres = zoning.refine_zones(
        data.residential_lines(), initial_zones, scratch_path(spark, "zones")
    )
    return refined_centres.select(C.ZONE, *C.COORDINATES, "n_points")


def zone_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 15, 400 and 500 clusters by compactness and explained price variance."""
    lines = DataFolder(spark, data_dir).residential_lines().filter(in_price_range())
    return zoning.compare_zone_counts(
        lines, (NUM_REGIONS, TRAINING_PROFILE.zones, STUDY_PROFILE.zones)
    )


def nearby_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest sold dwellings for each request with valid coordinates."""
    data = DataFolder(spark, data_dir)
    return zoning.find_comparables(data.requests(), data.lines())
