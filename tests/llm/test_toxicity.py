"""Test that the toxicity classifier learns from a few labelled positives and unlabelled texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from shiplens.llm import toxicity
from shiplens.llm.jobs import read_table, toxicity_scores
from shiplens.llm.toxicity import minimise_risk, train_toxicity
from tests.llm.corpora import SYLLABLES, create_documents_df, random_words


def score_texts(spark, model, texts):
    docs_df = create_documents_df(spark, enumerate(texts))
    return [row[1] for row in sorted(docs_df.select("doc_id", model.score()).collect())]


def test_unlabelled_toxic_texts_are_not_treated_as_negatives(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_SHARD_ROWS", 700)
    rng = random.Random(1)

    # "zorkal" is a synthetic word stem that stands in for toxic terms.
    def generate_text(is_toxic):
        insults = [f"zorkal{suffix}" for suffix in rng.sample(SYLLABLES, 3 * is_toxic)]
        return " ".join(random_words(rng, 40) + insults)

    rows = [(doc_id, generate_text(doc_id % 5 == 0)) for doc_id in range(1000)]
    rows += [(None, generate_text(False)), (1000, None), (1001, ""), *[rows[0]] * 500]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS id", "'x' AS family"
    )
    positives_df = docs_df.filter("doc_id % 20 = 0 OR doc_id IS NULL")

    model = train_toxicity(docs_df, positives_df, prior=0.2)

    assert (
        min(score_texts(spark, model, [generate_text(True) for _ in range(50)])) > 0.8
    )
    assert (
        max(score_texts(spark, model, [generate_text(False) for _ in range(50)])) < 0.21
    )
    null_score, empty_score, uppercase_score, long_text_score = score_texts(
        spark,
        model,
        [None, "", "«ZORKALXY», Zorkalqq!", "ba " * 500_000 + generate_text(True)],
    )
    assert 0 < null_score == empty_score < 0.2
    assert uppercase_score > 0.5 and long_text_score > 0.8


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "only one example")]])
def test_falls_back_to_prior_with_too_few_examples(spark, rows):
    docs_df = create_documents_df(spark, rows)
    model = train_toxicity(docs_df, docs_df, prior=0.25)
    assert score_texts(spark, model, ["only one example", None]) == pytest.approx(
        [0.25, 0.25]
    )


def test_estimated_negative_class_risk_is_clamped_at_zero():
    # Feature 0 is set only for the 50 labelled positives among 1,000 texts; the class prior is 0.5.
    positive = np.zeros(50, int), np.arange(51)
    unlabelled = np.zeros(50, int), np.minimum(np.arange(1001), 50)
    weight, bias = minimise_risk(positive, unlabelled, size=1, prior=0.5)
    positive_score, other_score = 1 / (1 + np.exp([-weight - bias, -bias]))
    assert (
        0.05 * positive_score**2 + 0.95 * other_score**2 - 0.5 * positive_score**2
        == pytest.approx(0, abs=0.01)
    )


def test_accuracy_on_held_out_sample_documents(spark, large_sample):
    labels_df = read_table(spark, large_sample, "labels")
    held_out_df = (
        toxicity_scores(spark, large_sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
