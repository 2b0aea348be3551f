"""Test that greedy string tiling detects benchmark items, even with their parts reordered."""

import random

import numpy as np

from shiplens.llm import decontamination
from shiplens.llm.decontamination import (
    find_benchmark_contamination,
    greedy_string_tiling,
)
from tests.llm.corpora import create_documents_df, apply_random_edits, random_words


def tiles_by_brute_force(item, text, min_tile):
    item, text, tiles = list(item), list(text), []
    while True:
        matches = [(0, 0, 0)]
        for item_pos in range(len(item)):
            for text_pos in range(len(text)):
                length = 0
                while (
                    item_pos + length < len(item)
                    and text_pos + length < len(text)
                    and item[item_pos + length] == text[text_pos + length]
                ):
                    length += 1
                matches.append((-length, item_pos, text_pos))
        neg_length, item_pos, text_pos = min(matches)
        if -neg_length < min_tile:
            return sorted(tiles)
        tiles.append((text_pos, item_pos, -neg_length))
        item[item_pos : item_pos - neg_length] = ["tiled item"] * -neg_length
        text[text_pos : text_pos - neg_length] = ["tiled text"] * -neg_length


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_tiling_matches_brute_force_on_repetitive_sequences():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, text = (
            rng.integers(1, rng.integers(2, 5), rng.integers(0, 30)) for _ in range(2)
        )
        min_tile = int(rng.integers(1, 5))
        assert greedy_string_tiling(item, text, min_tile) == tiles_by_brute_force(
            item, text, min_tile
        )


def test_contaminated_pairs_match_brute_force(spark, monkeypatch):
    # A tiny sieve passes many false-positive seeds, simulating a very large benchmark.
    monkeypatch.setattr(decontamination, "MAX_SIEVE_CELLS", 8)
    rng = random.Random(4)
    prefix = random_words(rng, 8)
    items = [
        prefix * (i % 2) + random_words(rng, rng.randint(3, 24)) for i in range(12)
    ]
    texts = []
    for _ in range(60):
        item = apply_random_edits(rng, rng.choice(items), rng.randint(0, 5))
        split_pos = rng.randrange(len(item) + 1)
        texts.append(
            random_words(rng, 5)
            + item[split_pos:]
            + random_words(rng, rng.randint(0, 9))
            + item[:split_pos]
        )
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = tiles_by_brute_force(item, text, 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected[doc_id, item_id] = coverage, tiles

    actual = find_benchmark_contamination(
        create_documents_df(spark, enumerate(map(" ".join, texts))),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
    ).collect()

    assert {
        row[:2]: (row.coverage, list(map(tuple, row.tiles))) for row in actual
    } == expected
    assert len(actual) == len(expected) > 30


def test_handles_edge_case_rows(spark):
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, "Où est la clé? Sous le tapis rouge."),
            (2, None),
            (3, "le"),
            (None, "w x y z"),
        ],
    )
    rows = [
        (1, "sous le TAPIS rouge\n— OÙ est la «clé»"),
        (2, None),
        (3, ""),
        (None, "w x y z"),
        *[(4, "sous le tapis rouge")] * 2,
        (5, "le " * 400_000 + "où est la clé sous le"),
        (6, "où est la"),
        (7, "clé sous le"),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "9 AS item_id", "'x' AS words"
    )

    actual = (
        find_benchmark_contamination(docs_df, benchmark_df)
        .drop("tiles")
        .orderBy("doc_id")
        .collect()
    )

    assert list(map(tuple, actual)) == [
        (None, None, 1.0),
        (1, 1, 1.0),
        (4, 1, 0.5),
        (4, 1, 0.5),
        (5, 1, 0.75),
    ]
    assert find_benchmark_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_benchmark_contamination(docs_df, benchmark_df.limit(0)).isEmpty()
