import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from domuscope.llm import ppm
from domuscope.llm.language_id import train_language_model
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    make_documents,
    make_edge_case_documents,
    text,
    with_conflicting_columns,
)

ALPHABETS = {"north": "aeiklmnst", "south": "aeiobdgrsé"}
LABELLED_TEXTS = [
    (text(seed, 60, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*LABELLED_TEXTS, (None, "north"), ("", "west"), ("unlabelled", None)]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"))


def reference_ppm_bits(training_texts: list[str], message: str, order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for length in range(min(order, i) + 1):
                context_counts[data[i - length : i]][byte] += 1
    bits, data = 0.0, message.encode()
    for i, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, i), -1, -1):
            if counts := context_counts.get(data[i - length : i]):
                total = len(counts) + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model, monkeypatch):
    monkeypatch.setattr(ppm, "_SLAB_BYTES", 37)
    messages = [
        text(50, 30, ALPHABETS["north"]),
        "",
        "a",
        "漢字 xyz",
        text(51, 30, ALPHABETS["south"]),
        "\0a\0",
    ]
    training_texts = {
        lang: [content for content, label in LABELLED_TEXTS if label == lang]
        for lang in ALPHABETS
    }
    expected = [
        [reference_ppm_bits(training_texts[lang], message, 3) for lang in ALPHABETS]
        for message in messages
    ]
    np.testing.assert_allclose(
        model.code_lengths(pa.array(["skipped", *messages])[1:]), expected
    )


@pytest.mark.parametrize("context", [b"", b"a", b"kin", b"zzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    bits = model.code_lengths(
        pa.array([context] + [context + bytes([byte]) for byte in range(256)])
    )
    np.testing.assert_allclose(np.exp2(bits[0] - bits[1:]).sum(axis=0), 1)


def test_classifies_unseen_documents_using_full_text(spark, model):
    mixed_language_text = (
        text(60, 500, ALPHABETS["north"]) + " " + text(61, 5_000, ALPHABETS["south"])
    )
    docs = make_documents(
        spark,
        [
            text(62, 9, ALPHABETS["north"]),
            mixed_language_text,
            None,
            "",
            "12 + 3!",
            "漢字仮名" * 9,
        ],
    )
    rows = collect_sorted_by_id(model.identify(docs))
    assert [row.lang_pred for row in rows[:5]] == [
        "north",
        "south",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score, 3) for row in rows] == [1, 1, 0, 0, 0, 0]
    assert [
        row.doc_id for row in collect_sorted_by_id(model.keep_identified(docs))
    ] == [0, 1]


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    pruned_model = train_language_model(
        spark.createDataFrame(LABELLED_TEXTS, "text string, lang string"), max_grams=200
    )
    assert list(pruned_model.trees) == list(ALPHABETS)
    assert all(10 < len(tree) <= 100 for tree in pruned_model.trees.values())
    bits = pruned_model.code_lengths(
        pa.array([b"ae"] + [b"ae" + bytes([byte]) for byte in range(256)])
    )
    np.testing.assert_allclose(np.exp2(bits[0] - bits[1:]).sum(axis=0), 1)


def test_out_of_core_model_matches_in_memory_predictions(spark, model):
    out_of_core_model = train_language_model(
        spark.createDataFrame(LABELLED_TEXTS, "text string, lang string"),
        max_grams=2_000,
    )
    texts = [
        text(seed, seed % 9 + 1, alphabet)
        for seed in range(70, 80)
        for alphabet in [*ALPHABETS.values(), "aeis"]
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, texts[0], None, "", "12 + 3!", "漢字仮名"])
    )
    rows = collect_sorted_by_id(out_of_core_model.identify(docs))
    expected = collect_sorted_by_id(model.identify(docs))
    for column in ("bits_per_byte", "score", "lang_pred"):
        assert [row[column] for row in rows] == pytest.approx(
            [row[column] for row in expected], abs=1e-6
        )
    assert has_conflicting_columns(rows) and out_of_core_model.table.blocks > 1
    assert collect_sorted_by_id(
        out_of_core_model.keep_identified(docs)
    ) == collect_sorted_by_id(model.keep_identified(docs))
    assert out_of_core_model.identify(docs.limit(0)).count() == 0


def test_breaks_ties_alphabetically(spark):
    tied_docs = spark.createDataFrame(
        [(text(1, 50), "b"), (text(1, 50), "a")], "text string, lang string"
    )
    assert (
        train_language_model(tied_docs)
        .identify(tied_docs)
        .select("lang_pred", "score")
        .collect()
        == [("a", 0.5)] * 2
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_sorted_by_id(
        train_language_model(docs).identify(docs.withColumn("score", docs.lang))
    )
    assert [row.lang_pred for row in rows] == [
        "en",
        "en",
        "und",
        "und",
        "und",
        "en",
        "en",
        "en",
        "en",
    ]
    assert has_conflicting_columns(rows)
    empty_model = train_language_model(docs.limit(0))
    assert {
        (row.lang_pred, row.score) for row in empty_model.identify(docs).collect()
    } == {("und", 0.0)}
    assert empty_model.keep_identified(docs).count() == 6
