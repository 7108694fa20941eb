"""Tests for dwelling extraction and cleaning, covering hand-computed examples and physical plans."""

import hashlib
import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.operators.conversion import cast_lines
from domuscope.operators.dwellings import dwellings_with_land
from domuscope.operators.reshaping import create_local_df
from domuscope.operators.sales import join_dwellings_to_outbuildings
from domuscope.operators.splits import exact_holdout_predicate
from domuscope.plans.preparation import hold_out_sales, prepare_modelling_table
from domuscope.profiles import STUDY_PROFILE, TRAINING_PROFILE
from domuscope.queries import market, preparation, preparation_sql
from domuscope.schemas import SchemaError
from domuscope.sources.datasets import DataFolder
from domuscope.sources.tables import read_table
from tests import made_up
from tests.support import assert_same_rows, get_final_plan, to_pandas, run_duckdb_query

# Maps each sale ID to (nature, lines), where a line is (type, land use, built area, land area).
SALES = {
    "A": (
        "Vente",
        [(1, "S", 100, 500)] * 2
        + [(3, "J", "", 30), (3, "J", "", 70), (3, None, "", 9)],
    ),
    "B": ("Vente", [(1, "S", 80, 200), (2, "S", 40, 200)]),
    "C": (
        "Echange",
        [(1, "S", 90, 300), (1, "S", 60, 100), (3, "T", "", 1000), (3, "S", "", 50)],
    ),
    "D": ("Expropriation", [(1, "S", 70, 250)]),
    "E": ("Vente", [(2, None, 45, "")]),
    "F": ("Adjudication", [(1, "S", 120, ""), (3, "AG", "", 800)]),
    "G": ("Vente", [(3, "J", "", 20)]),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        made_up.make_raw_line(
            sale=sale_id,
            nature=nature,
            type=str(type_code),
            land_use=land_use,
            built_area=str(built_area),
            land_area=str(land_area),
        )
        for sale_id, (nature, sale_lines) in SALES.items()
        for type_code, land_use, built_area, land_area in sale_lines
    ]
    rows += [
        made_up.make_raw_line(sale="H", street=street) for street in ("0001", "0002")
    ]
    return cast_lines(
        made_up.raw_lines(spark, [*rows, made_up.make_raw_line(sale=None)])
    )


@pytest.mark.parametrize(
    ("profile", "sales"),
    [
        (TRAINING_PROFILE, "ABBCCDFH"),
        (STUDY_PROFILE, "ACCFHH"),
        (replace(TRAINING_PROFILE, keep_landless=True), "ABBCCDEFH"),
        (replace(STUDY_PROFILE, single_dwelling=True), "AF"),
    ],
)
def test_filters_dwellings_by_profile(lines, profile, sales):
    assert (
        "".join(
            sorted(row[C.SALE] for row in dwellings_with_land(lines, profile).collect())
        )
        == sales
    )


@pytest.mark.parametrize(
    ("parcel_area", "expected"),
    [
        (
            False,
            {("A", C.GARDEN, 1000), ("C", C.FARMLAND, 400), ("C", C.OTHER_LAND, 400)},
        ),
        (
            True,
            {
                ("A", C.GARDEN, 100),
                ("C", C.FARMLAND, 1000),
                ("C", C.OTHER_LAND, 50),
                ("F", C.AMENITY_LAND, 800),
            },
        ),
    ],
)
def test_sums_area_by_land_use(lines, parcel_area, expected):
    rows = dwellings_with_land(
        lines, replace(TRAINING_PROFILE, parcel_area=parcel_area)
    ).collect()
    sums = {
        (row[C.SALE], name, row[name])
        for row in rows
        for name in C.LAND_SUMS
        if row[name] is not None
    }
    assert sums == expected


def test_coordinate_imputation_includes_outlier_prices_and_excludes_null_prices(spark):
    inputs = [(None, "9"), ("500", "1"), ("2000", "3"), ("2000", None)]
    rows = [
        made_up.make_raw_line(sale=str(i), price=price, longitude=lon, land_area="9000")
        for i, (price, lon) in enumerate(inputs)
    ]
    df = prepare_modelling_table(
        cast_lines(made_up.raw_lines(spark, rows)),
        made_up.indicators(spark, 1),
        TRAINING_PROFILE,
    )
    assert dict(df.select(C.SALE, C.LONGITUDE).collect()) == {"2": 3.0, "3": 2.0}
    assert df.first()[C.LAND_AREA] == pytest.approx(math.log(6001))


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(SchemaError, match=f"{C.PRICE}, {C.ROOMS}"):
        cast_lines(made_up.raw_lines(spark, []).drop(C.PRICE, C.ROOMS))


def test_rejects_unsupported_column_type(spark):
    with pytest.raises(SchemaError, match=C.PRICE):
        cast_lines(made_up.raw_lines(spark, []).withColumn(C.PRICE, F.lit(True)))


def test_numeric_columns_are_cast_like_string_columns(lines):
    numeric_df = lines.withColumns(
        {C.PRICE: F.lit(math.nan), C.ROOMS: F.lit(3.5), C.TYPE: F.lit(2.0)}
    )
    assert tuple(cast_lines(numeric_df).select(C.PRICE, C.ROOMS, C.TYPE).first()) == (
        None,
        None,
        2,
    )
    assert_same_rows(cast_lines(lines), lines)


@pytest.mark.parametrize(
    "query", [market.monthly_price_trend, preparation.build_eligible_dwellings]
)
def test_dwellings_plan_uses_single_pruned_scan_without_python_udfs(
    spark, small_dir, query
):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("FileScan parquet [id_mutation") == 1
    assert not any(
        term in plan
        for term in ("Python", "Cartesian", "NestedLoop", "Window", "adresse_nom_voie")
    )


def make_large_sale(spark, n_houses: int):
    """Build a single sale with ``n_houses`` distinct houses and the same number of outbuildings."""
    base_df = cast_lines(
        made_up.raw_lines(
            spark, [made_up.make_raw_line(), made_up.make_raw_line(type="3")]
        )
    )
    return base_df.withColumn(
        C.BUILT_AREA, F.explode(F.sequence(F.lit(1), F.lit(n_houses)))
    )


def test_skewed_sale_is_distributed_across_partitions(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    partition_counts = (
        dwellings_with_land(make_large_sale(spark, 3_000), STUDY_PROFILE)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 3_000
    assert max(count for _, count in partition_counts) < 1_000


def test_aqe_splits_skewed_partitions_in_salted_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "160",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    assert "skew=true" in get_final_plan(
        dwellings_with_land(make_large_sale(spark, 10_000), STUDY_PROFILE)
    )


def test_tiled_outbuilding_join_matches_reference_sql(spark, odd_dir):
    tiled_df = join_dwellings_to_outbuildings(
        DataFolder(spark, odd_dir).lines(), tile_side=2
    )
    assert_same_rows(
        tiled_df, run_duckdb_query(preparation_sql.OUTBUILDING_PAIRS, odd_dir)
    )


@pytest.mark.parametrize("count", [1, 5, 15, 20_001])
def test_exact_holdout_selects_first_20_percent_by_hash(spark, count):
    keys = [f"k{i}" for i in range(count)]
    df = create_local_df(spark, key=keys)
    holdout_keys = {
        row.key
        for row in df.where(exact_holdout_predicate(df, "key", max_sorted=2)).collect()
    }
    keys_by_hash = sorted(
        keys, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    assert holdout_keys == set(keys_by_hash[: -(-count // 5)])


def test_training_and_test_lines_are_written_separately(spark, odd_dir, tmp_path):
    sales = hold_out_sales(DataFolder(spark, odd_dir).lines(), str(tmp_path)).collect()
    for split_dir, is_test in (("training_lines", False), ("test_lines", True)):
        written_counts = Counter(
            row[C.SALE]
            for row in read_table(spark, f"{tmp_path}/{split_dir}").collect()
        )
        assert written_counts == {
            row[C.SALE]: row.n_lines for row in sales if row.is_test == is_test
        }


def test_table_shape_describes_the_study_table(spark, odd_dir):
    table = to_pandas(run_duckdb_query(preparation_sql.STUDY_TABLE, odd_dir))
    shape = to_pandas(preparation.study_table_shape(spark, odd_dir)).sort_values(
        "position"
    )
    assert list(shape.column_name) == list(table.columns)
    assert list(shape.n_missing) == list(table.isna().sum())
    assert set(shape.n_rows) == {len(table)}
