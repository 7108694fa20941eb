import random

import pytest

from domuscope.llm.line_dedup import remove_repeated_lines
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    make_documents,
    make_edge_case_documents,
    random_words,
)


def brute_force_line_dedup(texts: list[str], min_lines: int) -> list[str]:
    """Deduplicate spans of consecutive lines by scanning in document order and keeping the first occurrence."""
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for length in range(1, min_lines + 1):
            for start in range(len(nonblank_lines) - length + 1):
                indices, span = zip(*nonblank_lines[start : start + length])
                if (
                    length in (min_lines, len(nonblank_lines))
                    or len(" ".join(span).split()) >= 50
                ):
                    if span in seen:
                        removed_indices.update(range(indices[0], indices[-1] + 1))
                    seen.add(span)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_winnowing_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "é", " a\r", "", " ", *map(str, range(60 // min_lines**3))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(60)]
    rows = collect_sorted_by_id(
        remove_repeated_lines(make_documents(spark, texts), min_lines)
    )
    assert [row.text for row in rows] == brute_force_line_dedup(texts, min_lines)


def test_removes_entire_duplicate_span_but_keeps_isolated_duplicate_lines(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\n\nc\nd\ne\ny\na", "a\nb\nz\nc\nd"]
    rows = collect_sorted_by_id(remove_repeated_lines(make_documents(spark, texts)))
    assert [row.text for row in rows] == [texts[0], "x\ny\na", texts[2]]
    assert [(row.removed, row.n_removed_lines) for row in rows] == [
        ([], 0),
        ([(1, 6)], 5),
        ([], 0),
    ]


def test_removes_one_or_two_line_duplicates_that_meet_word_threshold(spark):
    long_line, short_line, first_half, second_half = (
        " ".join(random_words(seed, count))
        for seed, count in enumerate([50, 49, 25, 25])
    )
    cjk_line = "漢字仮名文" * 10
    texts = [
        f"a\n{long_line}\nb\n{short_line}\nc\n{first_half}\n{second_half}\n{cjk_line}",
        f"d\n {long_line}\r\ne\n{short_line}\nf",
        f"g\n{first_half}\n\n{second_half}\nh\n{first_half}",
        f"{cjk_line}\ni",
        long_line,
    ]
    rows = collect_sorted_by_id(remove_repeated_lines(make_documents(spark, texts)))
    assert [row.text for row in rows] == [
        texts[0],
        f"d\ne\n{short_line}\nf",
        f"g\nh\n{first_half}",
        "i",
        "",
    ]


def test_deduplicates_texts_shorter_than_the_window(spark):
    rows = collect_sorted_by_id(
        remove_repeated_lines(
            make_documents(spark, ["a", "b\nc", "a", "b\n\nc", "b\nd"])
        )
    )
    assert [row.text for row in rows] == ["a", "b\nc", "", "", "b\nd"]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    input_rows = collect_sorted_by_id(docs)
    rows = collect_sorted_by_id(
        remove_repeated_lines(docs.withColumn("removed", docs.lang))
    )
    assert [row.text for row in rows] == [
        "" if row.doc_id == 2 else row.text for row in input_rows
    ]
    assert has_conflicting_columns(rows)
    assert remove_repeated_lines(docs.limit(0)).count() == 0
