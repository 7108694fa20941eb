import math

import numpy as np
import pytest

from domuscope.llm import embedding_dedup
from domuscope.llm.embedding_dedup import (
    CrossPolytopeLSH,
    hadamard_transform,
    near_duplicate_vectors,
)
from tests.llm.made_up import (
    collect_sorted_by_id,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    np.testing.assert_allclose(hadamard_transform(columns), matrix @ columns)


@pytest.mark.parametrize("length", [3, 64, 300])
def test_pairs_at_threshold_collide_and_multiprobe_improves_recall(length):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeLSH()
    left, noise = l2_normalize(rng.normal(size=(2, 500, length)))
    right = 0.98 * left + math.sqrt(1 - 0.98**2) * l2_normalize(
        noise - left * (left * noise).sum(axis=1, keepdims=True)
    )
    left_buckets, right_buckets = (
        lsh.buckets(vectors).reshape(500, lsh.tables, lsh.probes)
        for vectors in (left, right)
    )
    collisions = (
        (left_buckets[..., :1] == right_buckets)
        | (right_buckets[..., :1] == left_buckets)
    ).any(axis=2)
    assert collisions.any(axis=1).all()
    assert (
        collisions.mean() > 1.3 * (left_buckets[..., 0] == right_buckets[..., 0]).mean()
    )


@pytest.mark.parametrize("block_rows", [512, 16])
def test_edge_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.normal(size=(40, 24)))
    vectors = centroids[
        np.append(np.zeros(120, int), rng.integers(0, 40, 160))
    ] + 0.03 * rng.normal(size=(280, 24))
    # Two overlapping clusters, each ranging from a dense clique to outliers below the similarity threshold.
    clusters = vectors[:2].repeat(90, axis=0) + rng.uniform(
        0, 0.045, (180, 1)
    ) * rng.normal(size=(180, 24))
    vectors = np.vstack(
        [vectors, vectors[:30], 5 * vectors[100:130], clusters, clusters[::9]]
    )
    labels = rng.integers(0, 2, len(vectors))
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    vectors_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual = near_duplicate_vectors(
        vectors_df, CrossPolytopeLSH(block_rows=block_rows), within="label"
    )
    assert collect_sorted_by_id(actual) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(len(vectors))
    ]


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_verified = embedding_dedup._verified
    verified_counts = []

    def spy(*args):
        verified_df = original_verified(*args)
        verified_counts.append(verified_df.count())
        return verified_df

    monkeypatch.setattr(embedding_dedup, "_verified", spy)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=32) + 0.01 * rng.normal(size=(3_000, 32))
    vectors_df = spark.createDataFrame(
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    assert collect_sorted_by_id(near_duplicate_vectors(vectors_df)) == [
        (i, 2_999, 0, i == 0) for i in range(3_000)
    ]
    assert verified_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (1, [3e200, 4e200], 0),
        (2, [3e-200, 4e-200], 0),
        (2, [3e-200, 4e-200], 0),
        (3, [1.0, 0.0, 0.0, 0.0], 0),
        (4, [49.0, 9.0, 3.0, 3.0], 0),
        (5, [3.0, 4.0, 0.0], 0),
        (6, [3.0, 4.0], 1),
        (7, [3.0, 4.0], None),
        (8, [3.0, 4.0], None),
        *[(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)],
        (None, [3.0, 4.0], 0),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = collect_sorted_by_id(near_duplicate_vectors(vectors_df, within="label"))
    assert actual[:5] == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert actual[5:] == [(row[0], 0, row[0], True) for row in rows[5:]]
    assert near_duplicate_vectors(vectors_df.limit(0)).count() == 0
