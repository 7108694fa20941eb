import random
import re
from itertools import combinations

import pytest

from domuscope.llm import minhash as minhash_module
from domuscope.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    make_documents,
    make_edge_case_documents,
    random_words,
    reference_connected_components,
    text,
)


def brute_force_near_duplicates(
    texts: list[str], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for content in texts:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), content)
        )
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), roots[i], roots[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicates(seed: int, count: int, max_edits: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = random_words(seed, 120)
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block_rows", [256, 3])
def test_components_match_brute_force(spark, block_rows):
    sliding_windows = [
        " ".join(random_words(9, 300)[start : start + 100])
        for start in range(0, 200, 7)
    ]
    short_texts = [
        "One",
        "one",
        "one two",
        "ONE\ttwo\x0b",
        "É b c",
        "é b c",
        "a b",
        "a b",
        "",
        " ",
    ]
    texts = (
        make_near_duplicates(1, 90, 7)
        + make_near_duplicates(2, 20, 3)
        + sliding_windows
        + short_texts
        + [text(seed, 50) for seed in range(10, 30)]
    )
    random.Random(3).shuffle(texts)
    actual = find_near_duplicates(
        make_documents(spark, texts), MinHash(3, 0.85, block_rows=block_rows)
    )
    assert list(
        map(tuple, collect_sorted_by_id(actual))
    ) == brute_force_near_duplicates(texts, 3, 85)


def test_pages_that_share_only_a_template_are_not_compared_across_blocks(
    spark, monkeypatch
):
    row_counts = []
    original_stray_tiles = minhash_module._stray_tiles
    monkeypatch.setattr(
        minhash_module,
        "_stray_tiles",
        lambda df: row_counts.append(df.count()) or original_stray_tiles(df),
    )
    pages = make_documents(
        spark, [f"{text(0, 150)} {text(seed, 50)}" for seed in range(1, 300)]
    )
    assert all(
        row.kept for row in find_near_duplicates(pages, MinHash(block_rows=8)).collect()
    )
    assert row_counts == [0]


def test_pairs_match_at_jaccard_threshold_but_not_below(spark):
    texts = [text(seed, count) for seed in range(120) for count in (104, 84 - seed % 2)]
    kept_flags = [
        row.kept
        for row in collect_sorted_by_id(
            find_near_duplicates(make_documents(spark, texts))
        )
    ]
    assert kept_flags == [True, False, True, True] * 60


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(1)
    signature_pairs = [
        [
            minhash.signature(minhash.shingles(text(seed, n).encode()))
            for n in (600, 300)
        ]
        for seed in range(40)
    ]
    assert sum((left == right).mean() for left, right in signature_pairs) / len(
        signature_pairs
    ) == pytest.approx(0.5, abs=0.02)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert list(map(tuple, collect_sorted_by_id(find_near_duplicates(docs)))) == [
        (1, 146, 1, True),
        (2, 146, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (6, 76, 6, True),
        (6, 76, 6, True),
        (7, 99_996, 7, True),
        (None, 146, None, True),
    ]
    deduplicated_rows = collect_sorted_by_id(drop_near_duplicates(docs))
    assert [row.doc_id for row in deduplicated_rows] == [1, 3, 4, 5, 6, 7, None]
    assert has_conflicting_columns(deduplicated_rows)
    assert find_near_duplicates(docs.limit(0)).count() == 0
