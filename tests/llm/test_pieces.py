"""Test token counts and sampled segmentations against exhaustive enumeration."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, crc32, lit

from shiplens.llm.jobs import read_table, sentencepiece_samples
from shiplens.llm.pieces import Vocabulary, load_vocabulary
from shiplens.llm.segmentations import decode, sample_segmentations
from shiplens.llm.token_counts import count_tokens
from tests.llm.corpora import index_by_id, create_documents_df

SCORES = {
    " ": -2,
    "a": -2,
    "b": -3,
    "é": -4,
    "ab": -4,
    " a": -3,
    "ba": -5,
    "aba": -6,
    "b é": -5,
}
PIECES = [None, *range(256), *SCORES]
TINY_VOCABULARY = Vocabulary.of(PIECES, [0, *[-9] * 256, *SCORES.values()])

# Synthetic texts that exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "  two  spaces ",
    "tab\tline\r\nend\x00",
    "▁ mark <s>",
    "🦜 日本語 \ufeff",
    "x" * 20_000,
]


def all_segmentations(text):
    """Map the piece ids of every possible segmentation to its total score."""
    if not text:
        return {(): 0.0}
    heads = {
        (PIECES.index(p),): (len(p), s) for p, s in SCORES.items() if text.startswith(p)
    }
    char_bytes = text[0].encode()
    heads = heads or {tuple(1 + byte for byte in char_bytes): (1, -9 * len(char_bytes))}
    return {
        head + tail: head_score + tail_score
        for head, (length, head_score) in heads.items()
        for tail, tail_score in all_segmentations(text[length:]).items()
    }


def segmentation_probabilities(text, alpha):
    weights = {
        ids: math.exp(alpha * score)
        for ids, score in all_segmentations(" " + text).items()
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_token_counts_and_scores_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaabb é€è", k=rng.randint(1, 12))) for _ in range(300)
    ]
    for doc_id, row in index_by_id(
        count_tokens(create_documents_df(spark, enumerate(texts)), TINY_VOCABULARY)
    ).items():
        scores = all_segmentations(" " + texts[doc_id])
        best_score = max(scores.values())
        min_tokens = min(
            len(ids) for ids, score in scores.items() if score == best_score
        )
        log_marginal = math.log(sum(map(math.exp, scores.values())))
        assert row[1:] == pytest.approx((min_tokens, best_score, log_marginal))


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "a"), (3, "b"), (3, "b"), (4, "a " * 300_000)]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "0 AS id", "'x' AS n_tokens"
    )
    actual = (
        count_tokens(docs_df, TINY_VOCABULARY)
        .select("doc_id", "n_tokens")
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 300_001),
    ]
    assert count_tokens(docs_df.limit(0), TINY_VOCABULARY).count() == 0


def test_oversized_sample_request_returns_each_segmentation_once(spark):
    text = "abab é€ aba"
    rows = sample_segmentations(
        create_documents_df(spark, [(1, text)]), TINY_VOCABULARY, samples=500
    ).collect()
    assert len(rows) == len(segmentation_probabilities(text, 0.5))
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in rows
    } == pytest.approx(segmentation_probabilities(text, 0.5))
    assert {row.log_inclusion for row in rows} == {0.0}


def test_samples_without_replacement_with_unbiased_weights(spark):
    text, num_docs = "aba ab", 6000
    docs_df = spark.range(num_docs).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    frequencies = defaultdict(Counter)
    weights = Counter()
    for row in sample_segmentations(
        docs_df, TINY_VOCABULARY, samples=3, alpha=1.0
    ).collect():
        frequencies[row.sample][tuple(row.piece_ids)] += 1 / num_docs
        weights[tuple(row.piece_ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_docs
        )

    exact_probs = segmentation_probabilities(text, 1.0)
    for ids, prob in exact_probs.items():
        second_draw_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in exact_probs.items()
            if other_ids != ids
        )
        assert frequencies[0][ids] == pytest.approx(prob, abs=0.02)
        assert frequencies[1][ids] == pytest.approx(second_draw_prob, abs=0.02)
        assert weights[ids] == pytest.approx(prob, abs=0.015)


def test_samples_depend_on_row_and_seed_but_not_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, "aba ab " * (doc_id + 5)) for doc_id in range(20)]
    )
    samples = [
        sorted(
            sample_segmentations(df, TINY_VOCABULARY, seed=seed)
            .select("doc_id", "piece_ids")
            .collect()
        )
        for df, seed in [
            (docs_df.coalesce(1), 0),
            (docs_df.repartition(7), 0),
            (docs_df, 1),
        ]
    ]
    assert samples[0] == samples[1] != samples[2]


def test_edge_case_rows_decode_to_original_text(spark):
    vocabulary = load_vocabulary()
    texts = {**dict(enumerate([None, "", *EDGE_CASE_TEXTS])), None: "no id"}
    docs_df = create_documents_df(spark, [*texts.items(), (2, texts[2])]).selectExpr(
        "*", "1 AS seed"
    )

    encoded_df = sample_segmentations(docs_df, vocabulary, samples=3)
    rows = encoded_df.withColumn("text", decode("piece_ids", vocabulary)).collect()

    assert all(row.text == texts[row.doc_id] for row in rows)
    counts = Counter(row.doc_id for row in rows)
    assert [counts[doc_id] for doc_id in (0, 1, 2, 3, None)] == [1, 1, 6, 3, 3]
    assert len({tuple(row.piece_ids) for row in rows if row.doc_id == 2}) == 3
    assert sample_segmentations(docs_df.limit(0), vocabulary).count() == 0


def test_decode_handles_invalid_ids_and_incomplete_utf8(spark):
    letter_id = PIECES.index("a")
    ids_df = spark.createDataFrame(
        [([0, letter_id, None, -1, 9999, 1 + 0xC3],)], "ids array<int>"
    )
    assert ids_df.select(decode("ids", TINY_VOCABULARY)).first()[0] == "a\ufffd"


def test_all_sample_documents_round_trip(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    joined_df = docs_df.join(sentencepiece_samples(spark, sample), "doc_id", "left")
    assert joined_df.filter(~crc32("text").eqNullSafe(col("decoded_crc32"))).isEmpty()
