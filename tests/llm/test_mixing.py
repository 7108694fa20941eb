from collections import Counter
from itertools import accumulate

import pytest

from domuscope.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    build_interleave_schedule,
)
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    make_edge_case_documents,
    text,
)

WEIGHTS = {"web": 1, "books": 2, "rare": 2}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 150 + ["books"] * 40 + ["rare"] * 2 + ["unwanted"] * 8
    rows = [(i, text(i, 1 + i * 7 % 90), source) for i, source in enumerate(sources)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert compute_capped_targets([1, 10, 100, 0, 9], [5, 2, 1, 5, 0], 120, 3) == [
        3,
        30,
        87,
        0,
        0,
    ]
    assert compute_capped_targets([1, 2], [1, 1], 100, 3) == [3, 6]


@pytest.mark.parametrize("quotas", [[], [1], [3, 0, 5], [5_000, 1, 2_000, 1_234]])
def test_schedule_matches_van_der_corput_sequence(spark, quotas):
    n_bits = max(sum(quotas) - 1, 1).bit_length()
    bounds = list(accumulate(quotas))
    expected, slot_counts = [], Counter()
    for i in range(1 << n_bits):
        if (point := int(f"{i:0{n_bits}b}"[::-1], 2)) < sum(quotas):
            source = sum(point >= bound for bound in bounds)
            expected.append((len(expected), source, slot_counts[source]))
            slot_counts[source] += 1
            assert (
                abs(slot_counts[source] - len(expected) * quotas[source] / sum(quotas))
                < 6
            )
    assert (
        list(map(tuple, collect_sorted_by_id(build_interleave_schedule(spark, quotas))))
        == expected
    )


def test_sources_meet_their_targets_in_full_blocks(docs):
    mix = mix_sources(docs, WEIGHTS, block_words=50)
    usage = mix.usage().toPandas()
    chunks = mix.pieces().toPandas()
    source_stats = usage.groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"}
    )
    assert (source_stats["size"] == source_stats.source_size).all() and (
        abs(source_stats.taken - source_stats.target) <= 0.5
    ).all()
    assert source_stats.target.sum() == pytest.approx(usage["size"].sum())
    assert (
        source_stats.target["rare"] == 3 * source_stats.source_size["rare"]
        and source_stats.target["unwanted"] == 0
    )
    assert (usage.taken <= 3 * usage["size"]).all()

    slots = chunks.sort_values("position").groupby("slot")
    assert (
        list(slots.groups) == list(range(len(slots)))
        and (slots.source.nunique() == 1).all()
    )
    assert (slots.n_words.sum() != 50).sum() <= len(WEIGHTS)
    assert (
        (slots.n_words.cumsum() - chunks.n_words).sort_index() == chunks.position
    ).all()
    assert not chunks.duplicated(["doc_id", "pass_no", "first_word"]).any()

    doc_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert doc_counts == Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in usage.itertuples()}
    )


def test_mix_depends_on_seed_but_not_on_partitioning(docs):
    baseline = collect_sorted_by_id(mix_sources(docs, WEIGHTS).usage())
    assert (
        collect_sorted_by_id(mix_sources(docs.repartition(5), WEIGHTS).usage())
        == baseline
    )
    assert collect_sorted_by_id(mix_sources(docs, WEIGHTS, seed=1).usage()) != baseline


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mix = mix_sources(docs, {"web": 1, "books": 1, None: 1})
    usage = [
        (row.doc_id, row.size, row.taken)
        for row in collect_sorted_by_id(mix.usage())
        if row.doc_id not in (1, 7)
    ]
    assert usage == [
        (2, 150, 450),
        (3, 0, 0),
        (4, 0, 0),
        (5, 0, 0),
        (6, 80, 240),
        (6, 80, 240),
        (None, 150, 450),
    ]
    rows = collect_sorted_by_id(mix.documents())
    assert Counter(row.doc_id for row in rows if row.doc_id != 1) == {
        2: 3,
        6: 6,
        7: 1,
        None: 3,
    }
    assert has_conflicting_columns(rows)
    empty_mix = mix_sources(docs.limit(0), {})
    assert empty_mix.usage().count() == empty_mix.documents().count() == 0
