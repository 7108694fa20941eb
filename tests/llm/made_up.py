"""Synthetic documents and shared test helpers."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "record",
    "id",
    "node",
    "words",
    "times",
    "twin",
    "offset",
    "slice",
    "size",
    "a.b",
    "x y",
)


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words. Lists from different seeds are not expected to share any phrase."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def text(seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    return " ".join(random_words(seed, count, alphabet))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create one document per text, using its list index as ``doc_id``."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"tags": F.create_map(F.lit(1), F.lit(2))}
    )


def has_conflicting_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, blank and very long texts, duplicate texts and rows, and conflicting columns."""
    multiline_text = "\n".join(text(seed, 30) for seed in range(5))
    rows = [
        (1, multiline_text, "en", "web"),
        (2, multiline_text, "en", None),
        (3, None, None, None),
        (4, "", "en", "web"),
        (5, " \n\t ", None, "web"),
        (6, text(6, 80), "en", "books"),
        (6, text(6, 80), "en", "books"),
        (None, multiline_text, "en", "books"),
        (7, "\n".join(text(seed, 10) for seed in range(100, 10_100)), "en", "web"),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its component by running label propagation to convergence."""
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
