"""Test CSV ingestion and table storage, including interrupted jobs and reruns. All files are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.operators.reshaping import create_local_df
from domuscope.plans import ingestion, maintenance
from domuscope.plans.preparation import prepare_from_files
from domuscope.queries import maintenance_sql, preparation, preparation_sql
from domuscope.sources.datasets import DataFolder
from domuscope.sources.indicator_csv import parse_indicators
from domuscope.sources.tables import VersionedTable, read_table, overwrite_table
from tests import made_up
from tests.made_up import HEADER, make_csv_line, make_raw_line, moment
from tests.support import (
    assert_same_rows,
    get_final_plan,
    measure_stage_io,
    run_duckdb_query,
)

INDICATOR_HEADER = (
    "\ufeffCode;Libellé du lieu;Revenu;Actifs;Bus;Habitants;Études;Écoles;Médecins"
)


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return str(path)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def list_version_dirs(table_dir: Path) -> list[Path]:
    return sorted(table_dir.glob("0*"))


def test_registry_lines_are_loaded_or_rejected_with_a_reason(spark, tmp_path):
    label = 'a "b", c\\'
    invalid_lines = {
        make_csv_line() + ",x": "wrong_field_count",
        'A,"cut': "broken_quoting",
        'A,b"c': "broken_quoting",
    }
    valid_lines = [
        make_csv_line(land_use_label=label, commune="01") + "\r",
        make_csv_line(price="junk", street="", commune="2A"),
    ]
    write(
        tmp_path / "in" / "a b+c.csv",
        "\ufeff" + HEADER + "\r",
        *valid_lines,
        "",
        HEADER,
        *invalid_lines,
    )
    write(
        tmp_path / "in" / "short.csv",
        HEADER.replace(C.PRICE, "prix"),
        make_csv_line(sale="B"),
    )

    loaded_df = ingestion.ingest_registry(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    actual_df = loaded_df.select(
        C.LAND_USE_LABEL, "file_name", C.PRICE, C.STREET, C.COMMUNE, C.LONGITUDE
    )
    assert rows(actual_df) == [
        (label, "a b+c.csv", 150_000, "0001", 1, 2.5),
        ("sol", "a b+c.csv", None, None, None, 2.5),
    ]
    rejects = [("a b+c.csv", *reject) for reject in invalid_lines.items()] + [
        ("short.csv", make_csv_line(sale="B"), "bad_header")
    ]
    assert rows(read_table(spark, f"{tmp_path}/out/rejected_lines")) == sorted(rejects)


def test_header_applies_to_all_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write(
        tmp_path / "in" / "large.csv",
        HEADER,
        *[make_csv_line(sale=f"{n:03d}") for n in range(300)],
    )
    loaded_df = ingestion.ingest_registry(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows(loaded_df.select(C.SALE)) == [(f"{n:03d}",) for n in range(300)]


def test_lines_are_read_once_and_written_once(spark, tmp_path):
    write(tmp_path / "in" / "large.csv", HEADER, *[make_csv_line()] * 20_000, "cut")
    rows_read, rows_written = measure_stage_io(
        spark,
        lambda: ingestion.ingest_registry(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
    )
    # The other stages read only the single-file listing and the single rejected line.
    assert [count for count in rows_read if count > 1] == [20_002]
    assert rows_written == [20_001, 1]


def test_loads_compressed_files_and_names_with_special_characters(spark, tmp_path):
    names = ["[a]{1,2}*.csv", "100% é.csv", "a%20b.csv"]
    for name in names:
        write(tmp_path / "in" / name, HEADER, make_csv_line())
    (tmp_path / "in" / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_csv_line()}".encode())
    )
    loaded_df = ingestion.ingest_registry(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows(loaded_df.select("file_name")) == [
        (name,) for name in sorted([*names, "packed.csv.gz"])
    ]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    label = 'x"", ' * 50_000
    write(tmp_path / "in" / "long.csv", HEADER, make_csv_line(land_use_label=label))
    assert (
        ingestion.ingest_registry(spark, f"{tmp_path}/in", f"{tmp_path}/out").first()[
            C.LAND_USE_LABEL
        ]
        == label
    )


def test_indicators_keep_last_line_per_commune_and_fill_nulls_with_zero(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    earlier_lines = [f"7;Version {version};1;1;1;1;1;1;1" for version in range(60)]
    later_lines = ["007;Évry;;71,5;s;9;1.5;2;0\r", "", "2A;x;1;1;1;1;1;1;1", "Fin"]
    source_path = write(
        tmp_path / "i.csv", INDICATOR_HEADER, *earlier_lines, *later_lines
    )
    indicators_df = ingestion.ingest_indicators(spark, source_path, f"{tmp_path}/out")
    assert rows(indicators_df) == [(7, "Évry", 0, 71.5, 0, 9, 1.5, 2, 0)]
    rejects = [("2A;x;1;1;1;1;1;1;1", "bad_commune_code"), ("Fin", "wrong_field_count")]
    assert rows(read_table(spark, f"{tmp_path}/out/rejected_indicators")) == rejects


def test_prepare_from_files_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    write(tmp_path / "in" / "a.csv", HEADER, make_csv_line(), make_csv_line(sale=""))
    indicators_path = write(
        tmp_path / "i.csv", INDICATOR_HEADER, "01;Ville;1;2;3;4;5;6;7"
    )
    output_dir = tmp_path / "out"

    def run_preparation() -> tuple[list, list[int]]:
        df = prepare_from_files(
            spark, f"{tmp_path}/in", indicators_path, str(output_dir)
        )
        version_counts = [
            len(list_version_dirs(output_dir / stage))
            for stage in ("lines", "indicators", "training_table")
        ]
        return rows(df.select(C.SALE, C.GARDEN)), version_counts

    assert run_preparation() == ([("A", None)], [1, 1, 1])
    assert run_preparation() == ([("A", None)], [1, 1, 1])
    (list_version_dirs(output_dir / "training_table")[-1] / "_SUCCESS").unlink()
    assert run_preparation() == ([("A", None)], [1, 1, 2])
    write(
        tmp_path / "in" / "b.csv",
        HEADER,
        make_csv_line(),
        make_csv_line(type="3", land_use="J"),
    )
    assert run_preparation() == ([("A", 500)], [2, 1, 3])


def test_conversion_quarantines_invalid_values_and_raises_in_strict_mode(
    spark, tmp_path
):
    raw_df = made_up.raw_lines(
        spark,
        [
            make_raw_line(price=" "),
            make_raw_line(sale="B", rooms="T4", date="2023-02-29"),
        ],
    )
    assert ingestion.convert_registry(raw_df, str(tmp_path)).count() == 2
    quarantined_df = read_table(spark, str(tmp_path)).select(
        C.SALE, C.ROOMS, "unreadable_columns"
    )
    assert rows(quarantined_df) == [("B", "T4", f"{C.DATE},{C.ROOMS}")]
    with pytest.raises(ingestion.UnreadableValueError, match="T4"):
        ingestion.convert_registry(raw_df, str(tmp_path), strict=True)
    assert (
        ingestion.convert_registry(
            raw_df.filter(F.col(C.SALE) == "A"), str(tmp_path), strict=True
        ).count()
        == 1
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == table.read().count() == 5


def test_upserts_replace_and_delete_by_key_and_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), max_upserts=3)
    table.replace(create_local_df(spark, key=["a", "a", "b", None], value=[1, 2, 3, 4]))
    steps = [
        ({"key": ["a", None], "value": [5, -1]}, [("a", 5), ("b", 3)]),
        ({"key": ["b", "c", "c"], "value": [-1, 6, 6]}, [("a", 5), ("c", 6), ("c", 6)]),
        ({"key": ["b"], "value": [7]}, [("a", 5), ("b", 7), ("c", 6), ("c", 6)]),
    ]
    for updates, expected in steps:
        table.upsert(
            create_local_df(spark, **updates), ["key"], delete_where=F.col("value") < 0
        )
        assert rows(table.read()) == expected
    assert list_version_dirs(tmp_path)[-1].name.endswith("full")


def test_small_upserts_merge_without_rewriting_a_large_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), max_upserts=3)
    expected = dict(
        table.replace(
            spark.range(20_000).select(F.col("id").alias("key"), F.col("id"))
        ).collect()
    )
    for step in range(6):
        table.upsert(
            create_local_df(spark, key=[step, 100], id=[-1, step]),
            ["key"],
            delete_where=F.col("id") < 0,
        )
        del expected[step]
        expected[100] = step
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert [
        path.name for path in list_version_dirs(tmp_path) if path.name.endswith("full")
    ] == ["00000001-full"]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for tag in ("0", "1", "1"):
        table.append(spark.range(2), tag)
    assert table.read().count() == 4


def test_reading_upserts_allows_skew_join_optimization(spark, tmp_path, configure):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        spark.range(60_000, numPartitions=8).withColumn(
            "key", F.greatest(F.col("id") - 50_000, F.lit(0))
        )
    )
    table.upsert(spark.range(1, 1_000).withColumn("key", F.col("id")), ["key"])
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    assert "skew=true" in get_final_plan(table.read())


@pytest.mark.parametrize("days", [(1, 2), (2, 1), (2, 2, 1, 1)])
def test_merge_release_is_order_independent(spark, tmp_path, days):
    releases = {
        1: [
            make_raw_line(price="1", published_at=moment(1)),
            make_raw_line(sale="N", price="4", published_at=moment(1)),
        ],
        2: [make_raw_line(price="2", published_at=moment(2))] * 2,
    }
    maintenance.init_line_table(
        made_up.raw_lines(
            spark, [make_raw_line()] * 3 + [make_raw_line(sale="K", price="3")]
        ),
        str(tmp_path),
    )
    for day in days:
        maintenance.merge_release(
            made_up.raw_lines(spark, releases[day]), str(tmp_path)
        )
    merged_df = read_table(spark, str(tmp_path)).select(C.SALE, C.PRICE)
    assert rows(merged_df) == [("A", "2"), ("A", "2"), ("K", "3"), ("N", "4")]


def test_release_backlog_is_merged_sequentially(spark, tmp_path):
    releases = [
        make_raw_line(sale=f"S{day % 5}", price=str(day), published_at=moment(day))
        for day in range(1, 13)
    ]
    maintenance.init_line_table(
        made_up.raw_lines(spark, [make_raw_line(sale="S0")]), str(tmp_path)
    )
    merged_df = maintenance.merge_releases(
        made_up.raw_lines(spark, releases), str(tmp_path)
    )
    assert rows(merged_df.select(C.SALE, C.PRICE)) == [
        ("S0", "10"),
        ("S1", "11"),
        ("S2", "12"),
        ("S3", "8"),
        ("S4", "9"),
    ]
    assert len(list_version_dirs(tmp_path)) == 1 + 12


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    revisions = DataFolder(spark, odd_dir).revisions()
    overwrite_table(preparation.build_dwellings(spark, odd_dir), str(tmp_path))
    assert not maintenance.refresh_dwelling_table(revisions, str(tmp_path)).isEmpty()
    assert maintenance.refresh_dwelling_table(revisions, str(tmp_path)).isEmpty()
    rebuild_sql = preparation_sql.dwellings_sql(
        f"({preparation_sql.typed_lines_sql(maintenance_sql.CURRENT_LINES)})"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path)), run_duckdb_query(rebuild_sql, odd_dir)
    )


def test_merge_indicator_edition_is_idempotent(spark, odd_dir, tmp_path):
    overwrite_table(
        spark.createDataFrame(
            run_duckdb_query(preparation_sql.FILLED_INDICATORS, odd_dir)
        ),
        str(tmp_path),
    )
    edition_df = parse_indicators(DataFolder(spark, odd_dir).table("indicator_csv"))
    first_df, second_df = (
        maintenance.merge_indicator_edition(edition_df, str(tmp_path)) for _ in range(2)
    )
    assert {row.change_kind for row in second_df.collect()} == {"kept", "unchanged"}
    assert_same_rows(read_table(spark, str(tmp_path)), first_df.drop("change_kind"))
