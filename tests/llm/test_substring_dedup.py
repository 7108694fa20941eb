import random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from domuscope.llm.substring_dedup import Chunker, gear_hashes, remove_repeated_passages
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    make_documents,
    make_edge_case_documents,
    text,
)


@given(st.binary(max_size=80))
def test_gear_hash_matches_rolling_hash_definition(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(bytes([byte]))[0])
        ) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@pytest.mark.parametrize(
    "data", [b"", b"ab", b"a" * 5_000, b"abc" * 999, text(1, 2_000).encode()]
)
def test_chunks_cover_input_and_have_bounded_size(data):
    boundaries = Chunker().cuts(data)
    assert boundaries[0] == 0 and boundaries[-1] == len(data)
    assert 0 <= np.diff(boundaries).min() and np.diff(boundaries).max() <= 128


def test_insertion_affects_only_nearby_chunk_boundaries():
    original = text(2, 1_000).encode()
    before = Chunker().cuts(original)
    after = Chunker().cuts(original[:3_000] + b"seven b" + original[3_000:])
    assert before[before < 2_950].tolist() == after[after < 2_950].tolist()
    assert (before[before > 3_050] + 7).tolist() == after[after > 3_057].tolist()


def test_periodic_text_yields_common_chunk_regardless_of_prefix():
    chunks_per_text = [
        Chunker().digests(f"{text(seed, 9)} {'again ' * 51}".encode())
        for seed in range(20)
    ]
    assert set.intersection(
        *[{digest for *_, digest in chunks} for chunks in chunks_per_text]
    )


def test_removes_only_later_occurrences_of_duplicate_passages(spark, many_partitions):
    passages = [text(seed, 51) for seed in range(60)]
    passages += [
        text(60, 51, "éàß漢字😀ñ"),
        text(61, 60, "漢字仮名文").replace(" ", ""),
    ]
    first_texts = [
        f"{text(100 + i, 20)} {passage} {text(200 + i, 9)}"
        for i, passage in enumerate(passages)
    ]
    duplicate_texts = [
        f"{text(300 + i, i + 1)} {passage}\n{text(400 + i, 30)}"
        for i, passage in enumerate(passages)
    ]
    clean_texts = [
        f"{text(500 + i, 40)} {text(999, 15)} {text(600 + i, 40)}" for i in range(20)
    ]
    texts = [
        *first_texts,
        *duplicate_texts,
        *clean_texts,
        f"{text(700, 70)} and again {text(700, 70)}",
    ]
    rows = collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts)))

    changed_ids = [row.doc_id for row in rows if row.n_removed_chars]
    assert changed_ids == [
        *range(len(first_texts), 2 * len(first_texts)),
        len(texts) - 1,
    ]
    for row, original in zip(rows, texts):
        removed_offsets = {i for start, end in row.removed for i in range(start, end)}
        assert row.text == "".join(
            character
            for i, character in enumerate(original)
            if i not in removed_offsets
        )
        assert row.n_removed_chars == len(removed_offsets)
        for start, end in row.removed:
            assert original[start:end] in "\0".join(
                [*texts[: row.doc_id], original[:start]]
            )


def test_detects_fifty_word_duplicates_regardless_of_word_length(spark):
    rng = random.Random(0)
    word_lengths = [1, 2, 3] * 30
    passages = [
        " ".join("".join(rng.choices(ascii_lowercase, k=length)) for _ in range(50))
        for length in word_lengths
    ]
    texts = [
        f"{text(i, 20)} {passage} {text(500 + i, 20)}"
        for i, passage in enumerate(passages * 2)
    ]
    rows = collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [row.text for row in rows[: len(word_lengths)]] == texts[: len(word_lengths)]
    for row in rows[len(word_lengths) :]:
        assert row.text.startswith(text(row.doc_id, 20)) and row.text.endswith(
            text(500 + row.doc_id, 20)
        )
        assert len(row.text.split()) <= 90 - 32


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    input_rows = collect_sorted_by_id(docs)
    rows = collect_sorted_by_id(
        remove_repeated_passages(docs.withColumn("removed", docs.lang))
    )
    assert [row.text for row in rows] == [
        "" if row.doc_id == 2 else row.text for row in input_rows
    ]
    assert has_conflicting_columns(rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
