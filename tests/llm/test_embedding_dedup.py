"""Test that the pivot index has high recall against brute force and no false positives."""

import math

import numpy as np
import pytest

from shiplens.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from tests.llm.corpora import expected_component_ids

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compare(spark, vectors, labels, index=PivotIndex()):
    """Return the operator's output sorted by vec_id and the brute-force adjacency matrix."""
    records = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    vectors_df = spark.createDataFrame(records, SCHEMA)
    rows = (
        find_near_duplicate_vectors(vectors_df, index=index, within="label")
        .orderBy("vec_id")
        .collect()
    )
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return rows, adjacency


@pytest.mark.parametrize("dimensions", [8, 64])
def test_recall_just_above_the_threshold(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    originals = normalize(rng.normal(size=(1500, dimensions)))
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals, 0.9301),
            rotate_to_cosine(rng, originals, 0.9299),
        ]
    )

    rows, adjacency = compare(spark, vectors, np.arange(len(vectors)) % 2)

    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.99 * adjacency.sum() >= 2970


def test_dense_cluster_link_counts_are_exact_across_blocks(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(300, 32)))
    cluster = rotate_to_cosine(rng, base_vectors[[0] * 200], 0.967)
    vectors = np.vstack([base_vectors, cluster, cluster[[5] * 100]])

    rows, adjacency = compare(
        spark, vectors, rng.integers(0, 2, 600), PivotIndex(block_rows=30)
    )

    component_ids = expected_component_ids(range(600), np.argwhere(adjacency).tolist())
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [(row.component_id, row.kept) for row in rows] == [
        (component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id in range(600)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    duplicates = [
        (30, [1.0, 0.0], 1),
        (31, [1e300, 1e299], 1),
        *[(32, [1e-300, 0.0], 1)] * 2,
    ]
    vectors_df = spark.createDataFrame(rows + duplicates, SCHEMA).selectExpr(
        "*", "0 AS id", "1 AS copy"
    )

    result = find_near_duplicate_vectors(vectors_df, within="label").collect()

    assert sorted(map(tuple, result), key=str) == sorted(
        [(row[0], 0, row[0], True) for row in rows]
        + [(row[0], 3, 30, row[0] == 30) for row in duplicates],
        key=str,
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0), within="label").isEmpty()
