from collections import Counter

import pytest

import corpus_pipeline
from domuscope.runtime import materialize
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    has_conflicting_columns,
    make_edge_case_documents,
    text,
    with_conflicting_columns,
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = spark.createDataFrame([(1, text(900, 20))], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    injected_rows = [
        (10, "12345 !!!", "en", "web"),
        (11, text(6, 80) + " extra", None, "web"),
        (12, f"{text(50, 30)} {text(900, 12).upper()} {text(51, 30)}", "en", "books"),
        (13, text(52, 10), "en", "almanac"),
    ]
    docs = make_edge_case_documents(spark).union(
        with_conflicting_columns(spark.createDataFrame(injected_rows, DOCUMENT_SCHEMA))
    )
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert id_counts["language_id"] == Counter([1, 2, 6, 6, 7, None, 11, 12, 13])
    assert id_counts["near_dedup"] == Counter([1, 6, 7, None, 12, 13])
    assert id_counts["decontamination"] == Counter([1, 6, None, 13])
    assert id_counts["sharding"] == id_counts["mixing"] and id_counts["mixing"][13] == 3
    assert docs.columns == [*columns, "shard", "slot"] and has_conflicting_columns(
        docs.collect()
    )


def test_empty_input_produces_empty_output(spark, folder):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_sample_corpus_shards_have_contiguous_slots(spark, small_dir):
    shards = corpus_pipeline.run(spark, small_dir).toPandas()
    assert len(shards) > 100 and shards.doc_id.value_counts().max() <= 3
    assert shards.text.nunique() == shards.doc_id.nunique()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards.groupby("shard").slot
    )
