"""Tests for the predefined queries on the sample tables."""

import hashlib
import html
import re
import zlib

import pandas as pd
import pytest

from domuscope.llm import queries, queries_sql
from tests.llm.made_up import collect_sorted_by_id
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_pii import find_pii_with_regex
from tests.support import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module")
def documents(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["near duplicates", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_duckdb_query(statement, sample_dir))


def test_passage_dedup_empties_duplicate_documents(spark, sample_dir, documents):
    deduped = pd.Series(
        [
            row.text
            for row in collect_sorted_by_id(
                queries.deduplicated_passages(spark, sample_dir)
            )
        ],
        documents.index,
    )
    is_duplicate = documents.text.duplicated() & (documents.text.str.len() >= 128)
    assert is_duplicate.any() and (deduped[is_duplicate] == "").all()
    assert (deduped == documents.text).mean() > 0.7


def test_line_dedup_matches_brute_force(spark, sample_dir, documents):
    rows = collect_sorted_by_id(queries.deduplicated_lines(spark, sample_dir))
    assert [row.text for row in rows] == brute_force_line_dedup(list(documents.text), 3)


def test_page_texts_extracts_article_content(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").sort_values("page_id")
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages.html
    ]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    rows = collect_sorted_by_id(queries.page_texts(spark, sample_dir))
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_language_id_is_accurate_on_holdout_set(spark, sample_dir, documents):
    rows = collect_sorted_by_id(queries.document_languages(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows
    ]
    is_correct = [
        row.lang_pred == lang
        for row, lang in zip(rows, documents.lang, strict=True)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_document_shards_include_size_and_checksum(spark, sample_dir, documents):
    rows = collect_sorted_by_id(queries.document_shards(spark, sample_dir))
    encoded = documents.text.str.encode("utf-8")
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
    assert {row.shard for row in rows} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )


def test_source_mix_matches_tiered_weights(spark, sample_dir, documents):
    usage = queries.source_mix(spark, sample_dir).toPandas()
    token_counts = usage.groupby("source").taken.sum()
    weights = pd.Series(
        [(5, 2, 1)[i % 3] for i in range(len(token_counts))], token_counts.index
    )
    assert (
        abs(
            token_counts
            - documents.text.str.split().str.len().sum() * weights / weights.sum()
        )
        <= 0.5
    ).all()


def test_pii_detection_matches_regex_reference(spark, sample_dir, documents):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, sample_dir)),
        documents.text,
        strict=True,
    ):
        expected = [":".join(map(str, span)) for span in find_pii_with_regex(text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(","))


def test_near_duplicate_embeddings_returns_one_row_per_vector(spark, sample_dir):
    rows = collect_sorted_by_id(queries.near_duplicate_embeddings(spark, sample_dir))
    assert [row.vec_id for row in rows] == sorted(
        pd.read_parquet(f"{sample_dir}/embeddings.parquet").vec_id
    )
