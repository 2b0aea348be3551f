"""Test tensored MinHash clusters against a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import pytest

from shiplens.llm import minhash
from shiplens.llm.components import components
from shiplens.llm.frames import Workspace
from shiplens.llm.minhash import Banding, find_near_duplicates
from tests.llm.corpora import (
    index_by_id,
    create_documents_df,
    apply_random_edits,
    random_words,
    expected_component_ids,
    split_words,
)


def shingles(text, width):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(minhash, "_BUCKET_PART", 10)
    rng = random.Random(width)
    texts = [random_words(rng, rng.randint(1, 40)) for _ in range(60)]
    for size in (3, 12, 44, 90, 350):
        variants = [random_words(rng, size)]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // (4 * width))
                )
            )
        texts += variants
    rng.shuffle(texts)
    rows = [(i - 50, " ".join(words)) for i, words in enumerate(texts)]
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    cluster_ids = expected_component_ids(shingle_sets, edges)

    result = index_by_id(find_near_duplicates(create_documents_df(spark, rows), width))

    assert {doc_id: tuple(row[1:]) for doc_id, row in result.items()} == {
        doc_id: (len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "\tone\r\n"),
        (6, "É"),
        (7, "é"),
        (None, "one"),
        (8, "a b c d e"),
        (9, "a b c d e f"),
        (9, "a b c d e f"),
        (10, long_text),
        (11, long_text + " end"),
        (12, long_text[: len(long_text) // 2]),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "0 AS id", "'x' AS size", "1 AS kept"
    )

    result = find_near_duplicates(docs_df, shingle_words=2).orderBy("doc_id").collect()

    assert [tuple(row) for row in result] == [
        (None, 1, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 4, 8, True),
        (9, 5, 8, False),
        (9, 5, 8, False),
        (10, 149_999, 10, True),
        (11, 150_000, 10, False),
        (12, len(shingles(rows[-1][1], 2)), 12, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_default_banding_meets_documented_false_negative_rates():
    assert 1 - Banding().recall(0.8) < 1 / 20_000
    assert 1 - Banding().recall(0.9) < 1 / 300_000_000


def test_components_match_reference_when_edges_span_many_tasks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(40)]
    edges += [(100, rng.randrange(101, 400)) for _ in range(80)] + [
        (500, 501),
        (502, 502),
    ]
    with Workspace(spark) as workspace:
        edges_df = spark.createDataFrame(edges, "left long, right long")
        actual = dict(components(edges_df, workspace, links_per_task=30).collect())
    assert actual == expected_component_ids(
        {node for edge in edges for node in edge}, edges
    )
