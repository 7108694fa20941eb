"""Synthetic test data, including deliberately corrupted text. None of it is real data."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from domuscope import columns as C
from domuscope import schemas

HEADER = ",".join(schemas.LINES.names)

_DEFAULT_HOUSE_LINE = {
    C.SALE: "A",
    C.DATE: "2021-03-17",
    C.NATURE: "Vente",
    C.PRICE: "150000",
    C.COMMUNE: 1,
    C.STREET: "0001",
    C.LONGITUDE: "2,5",
    C.LATITUDE: "44",
    C.TYPE: "1",
    C.ROOMS: "4",
    C.LAND_USE: "S",
    C.LAND_USE_LABEL: "sol",
    C.BUILT_AREA: "90",
    C.LAND_AREA: "500",
}
_BAD_NUMBERS = [
    "",
    "  ",
    "NaN",
    "1e5",
    "1,2,3",
    "5.",
    ",5",
    "7\n",
    "\t7",
    "１２",
    "1234567890123456",
]
_BAD_DATES = [
    "",
    " ",
    "2023-02-29",
    "17/03/2021",
    "2021-3-7",
    " 2021-03-17",
    "1899-12-31",
    "2100-01-01",
]


def make_raw_line(**overrides: object) -> dict:
    """Build a raw registry line for a default house. ``price="1"`` overrides the column ``columns.PRICE``."""
    return {
        **_DEFAULT_HOUSE_LINE,
        **{getattr(C, name.upper()): value for name, value in overrides.items()},
    }


def make_csv_line(**overrides: object) -> str:
    return ",".join(map(_quote_csv_field, make_raw_line(**overrides).values()))


def table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def raw_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    has_revisions = any(C.PUBLISHED_AT in row for row in rows)
    return spark.createDataFrame(
        table(rows, schemas.RAW_REVISIONS if has_revisions else schemas.RAW_LINES)
    )


def indicators(spark: SparkSession, *communes: int) -> DataFrame:
    rows = [
        {C.COMMUNE: code, C.COMMUNE_NAME: f"Ville {code}", C.INCOME: 20_000}
        for code in communes
    ]
    return spark.createDataFrame(table(rows, schemas.INDICATORS))


def moment(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2025, 1, day, hour, tzinfo=datetime.UTC)


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Build all input tables with nulls, duplicates, malformed text, ties and skew (a third of lines in one sale)."""
    rng = random.Random(seed)
    lines = _make_edge_case_lines(
        rng, [f"s{i}" for i in range(150)] + ["", "é", "Z"], 600
    )
    lines += [
        {**row, C.TYPE: rng.choice("113")}
        for row in _make_edge_case_lines(rng, ["estate"], 300)
    ]
    revised_lines = _make_edge_case_lines(rng, [f"s{i}" for i in range(130, 170)], 200)
    revisions = [
        {**row, C.PUBLISHED_AT: moment(rng.randint(1, 3))} for row in revised_lines
    ]
    communes = [
        {
            C.COMMUNE: code,
            C.COMMUNE_NAME: f"Ville {code % 5}",
            **{
                name: rng.choice([None, 0, rng.randint(1, 90)]) for name in C.INDICATORS
            },
        }
        for code in range(1, 20)
    ]
    centres = {
        C.ZONE: [9, 3, 4, 70, 8, 1],
        C.LONGITUDE: [0.5, 0.5, -1.0, 1.5, 300.0, 2.0],
        C.LATITUDE: [44.0, 44.0, 45.0, 45.5, 300.0, 43.0],
        "longitude_scale": [1.0, 1.0, 0.0, 2.0, 1.0, 0.5],
        "latitude_scale": [0.5, 0.5, 0.0, 0.25, 1.0, -1.0],
    }
    return {
        "mutation_lines": table(lines, schemas.RAW_LINES),
        "mutation_revisions": table(revisions, schemas.RAW_REVISIONS),
        "commune_indicators": table(communes, schemas.INDICATORS),
        "price_requests": table(_make_edge_case_requests(rng), schemas.TIMED_REQUESTS),
        "zone_centres": pa.table(centres),
        "indicator_csv": _make_indicator_file(communes),
        "registry_csv": _make_registry_files(rng, lines),
    }


def _make_edge_case_lines(
    rng: random.Random, sale_ids: list[str], count: int
) -> list[dict]:
    def maybe_corrupt(value: object, *bad_values: object) -> object:
        return rng.choice([None, *bad_values]) if rng.random() < 0.08 else value

    def make_raw_number(value: float) -> str | None:
        variants = [f"{value}", f" {value:+} ", f"{value:.6f}".replace(".", ",")]
        return maybe_corrupt(rng.choice(variants), *_BAD_NUMBERS)

    rows = []
    for _ in range(count):
        sale_id = rng.choice(sale_ids)
        sale_rng = random.Random(sale_id)
        row = make_raw_line(
            sale=sale_id,
            date=maybe_corrupt(
                f"{sale_rng.randint(2020, 2021)}-{sale_rng.randint(1, 11):02d}-15",
                *_BAD_DATES,
            ),
            nature=maybe_corrupt(
                sale_rng.choice(C.ORDINARY_NATURES), "vente", "Vente ", "Expropriation"
            ),
            price=make_raw_number(
                sale_rng.choice(
                    [1000, 1_300_000, -5, *sale_rng.sample(range(9_000, 900_000), 12)]
                )
            ),
            commune=maybe_corrupt(sale_rng.choice([1, sale_rng.randint(1, 21)])),
            street=maybe_corrupt("0001", "", "B002"),
            longitude=make_raw_number(
                sale_rng.choice([0.5, round(sale_rng.uniform(-2, 3), 5)])
            ),
            latitude=make_raw_number(
                sale_rng.choice([44, round(sale_rng.uniform(43, 46), 5)])
            ),
            type=make_raw_number(
                rng.choice([sale_rng.randint(1, 2)] * 12 + [3] * 6 + [1, 4, 1.5])
            ),
            rooms=make_raw_number(sale_rng.choice([-1, 0, 3, 3, 4, 10, 14, 2**31])),
            land_use=rng.choice(["S"] * 8 + ["", None, "T", "J", "AG", "J "]),
            land_use_label=maybe_corrupt("sol", "sols"),
            built_area=make_raw_number(
                sale_rng.choice([-1, 0, 60, 60, sale_rng.randint(20, 300)])
            ),
            land_area=make_raw_number(
                sale_rng.choice([-1, -0.5, 6000, 9000, sale_rng.randint(0, 2000) / 4])
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, math.nan, math.inf, -math.inf, -1.0])
            if rng.random() < 0.15
            else value
        )

    rows = [
        {
            C.REQUEST: request_id,
            C.TYPE: rng.choice([1, 1, 2, 3, None]),
            C.COMMUNE: rng.choice([None, 99, *range(1, 12)]),
            C.BUILT_AREA: maybe_corrupt(rng.uniform(20, 300)),
            C.ROOMS: rng.choice([None, -1, 0, 4, 14]),
            C.LONGITUDE: maybe_corrupt(rng.choice([0.5, 900.0, rng.uniform(-2, 3)])),
            C.LATITUDE: maybe_corrupt(rng.choice([44.0, rng.uniform(43, 46)])),
            C.DATE: rng.choice(["2025-02-03"] * 8 + [None, *_BAD_DATES]),
            C.LAND_AREA: maybe_corrupt(rng.uniform(0, 9000)),
            **{name: maybe_corrupt(0.0) for name in C.LAND_SUMS},
            C.RECEIVED_AT: moment(rng.randint(1, 3), rng.choice([0, 23])),
        }
        for request_id in range(80)
    ]
    return rows + rng.sample(rows, 20)


def _quote_csv_field(value: object) -> str:
    text = "" if value is None else str(value).replace("\n", " m")
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def _make_indicator_file(communes: list[dict]) -> pa.Table:
    unchanged_lines = [
        ";".join(_quote_csv_field(value) for value in row.values())
        for row in communes[:9]
    ]
    csv_lines = [
        "\ufeffCode;Nom;Revenu médian;Actifs;Bus, en %;Habitants;Études;Écoles;Médecins",
        *unchanged_lines,
        "0003;Changed;21000;71,5;s;120;;2.0;1,5\r",
        "30;;1;2;3;4;5;6;7",
        "31;First;1;2;3;4;5;6;7",
        ' 031 ;"Second";7;6;5;4;3;2;1',
        "2A004;Letters;1;2;3;4;5;6;7",
        "32;Too; many;1;2;3;4;5;6;7",
        "33;Too few;1",
        "",
        "Footer",
    ]
    return pa.table(
        {"line_no": range(len(csv_lines), 0, -1), "raw_line": csv_lines[::-1]}
    )


def _make_registry_files(rng: random.Random, lines: list[dict]) -> pa.Table:
    def make_csv_content(
        columns: list[str], count: int, line_ending: str = ""
    ) -> list[str]:
        rows = [{**row, "note": 'say "hi", \\'} for row in rng.sample(lines, count)]
        csv_lines = [",".join(columns)] + [
            ",".join(_quote_csv_field(row[name]) for name in columns) for row in rows
        ]
        return [line + line_ending for line in csv_lines]

    columns = schemas.LINES.names
    malformed_lines = [
        "",
        HEADER,
        "\ufeff" + HEADER,
        make_csv_line() + ",x",
        make_csv_line()[:20],
        make_csv_line() + '"',
        " ",
    ]
    files = {
        "plain.csv": make_csv_content(columns, 250) + malformed_lines,
        "_2024/a b+c%.gz": make_csv_content(["note", *reversed(columns)], 250, "\r"),
        "marked.csv": [
            "\ufeff" + ",".join(f'"{name}"' for name in columns),
            ",".join(['""'] * len(columns)),
        ],
        "no_price.csv": make_csv_content(
            [name for name in columns if name != C.PRICE], 5
        ),
        "twice.csv": make_csv_content([*columns, C.PRICE], 5),
        "header_only.csv": [HEADER],
        "late_header.csv": ["", *make_csv_content(columns, 3)],
    }
    rows = [
        {"file_name": name, "line_no": 2 * i + 5, "raw_line": line}
        for name, csv_lines in files.items()
        for i, line in enumerate(csv_lines)
    ]
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows)
