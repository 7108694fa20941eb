import math
import random
import re

import pytest

from domuscope.llm import decontamination
from domuscope.llm.decontamination import (
    ContaminationConfig,
    detect_contamination,
    drop_contaminated,
)
from domuscope.llm.execution import stored
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    make_documents,
    make_edge_case_documents,
    random_words,
    text,
)


def words(content: str | None) -> list[str]:
    return re.findall(
        r"[a-z0-9\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), content or ""),
    )


def brute_force_overlap(
    content: str, items: list[str | None], rule: ContaminationConfig
) -> tuple:
    """Compare every window of every benchmark item against every position in the document."""
    doc_words = words(content)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words, items)):
        for window_start in range(
            max(len(item_words) - rule.window_words + 1, 1) if item_words else 0
        ):
            window = item_words[window_start : window_start + rule.window_words]
            shingle_size = min(rule.shingle_words, len(window))
            offsets = range(len(window) - shingle_size + 1)
            for start in range(len(doc_words) - len(window) + 1):
                n_matches = sum(
                    doc_words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(rule.threshold * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions),
    )


def make_benchmark(spark, items: list[str | None]):
    return make_documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(6, 2, 0.75, block_rows=60)]
)
def test_detected_contamination_matches_brute_force(spark, rule):
    rng = random.Random(1)

    def make_repetitive_text(count: int) -> str:
        return "".join(rng.choice("aAb") + rng.choice(" ,\n_\0-") for _ in range(count))

    items = [
        make_repetitive_text(14),
        make_repetitive_text(12),
        make_repetitive_text(10),
        "É x",
        "solo",
        "",
        None,
        "?!",
        text(1, 25),
        text(1, 11),
    ]
    texts = [make_repetitive_text(rng.randint(0, 150)) for _ in range(30)]
    texts += [
        "É, X!",
        "é x",
        "x É",
        "Solo",
        "solos",
        text(1, 9),
        text(1, 10).upper(),
        "-".join(random_words(1, 40)[13:]),
    ]
    rows = collect_sorted_by_id(
        detect_contamination(
            make_documents(spark, texts), make_benchmark(spark, items), rule
        )
    )
    for row, content in zip(rows, texts, strict=True):
        hit_positions = [i for start, end in row.spans for i in range(start, end)]
        assert (
            row.n_words,
            hit_positions,
            row.n_hit,
            row.items,
            row.contaminated,
        ) == brute_force_overlap(content, items, rule)


def test_large_benchmark_is_broadcast_one_block_per_job(spark, monkeypatch):
    broadcast_counts = []

    def spy(df):
        broadcast_counts.append(
            df._jdf.queryExecution().analyzed().toString().count("strategy=broadcast")
        )
        return stored(df)

    monkeypatch.setattr(decontamination, "stored", spy)
    texts = [text(seed, 12) for seed in range(6)]
    rows = collect_sorted_by_id(
        detect_contamination(
            make_documents(spark, texts),
            make_benchmark(spark, texts),
            ContaminationConfig(block_rows=15),
        )
    )
    assert [(row.n_hit, row.items) for row in rows] == [(12, [i]) for i in range(6)]
    assert max(broadcast_counts) == 1 and sum(broadcast_counts) == 6


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    items = [
        (1, text(0, 12)),
        (1, text(0, 12)),
        (None, text(6, 10)),
        (2, text(10_099, 10)),
        (3, None),
    ]
    items = spark.createDataFrame(items, "item_id long, text string")
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.items)
        for row in collect_sorted_by_id(detect_contamination(docs, items))
    ]
    assert actual == [
        (1, 150, 12, [1]),
        (2, 150, 12, [1]),
        (3, 0, 0, []),
        (4, 0, 0, []),
        (5, 0, 0, []),
        (6, 80, 10, []),
        (6, 80, 10, []),
        (7, 100_000, 10, [2]),
        (None, 150, 12, [1]),
    ]
    clean_rows = collect_sorted_by_id(drop_contaminated(docs, items))
    assert [row.doc_id for row in clean_rows] == [3, 4, 5] and has_conflicting_columns(
        clean_rows
    )
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert detect_contamination(docs.limit(0), items).count() == 0
