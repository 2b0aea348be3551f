import random
import unicodedata
from datetime import date

import numpy as np
import pytest

from shiplens.models import reviews as review_models
from shiplens.models.reviews import (
    review_complaint_topics,
    review_score_drivers,
    review_text_model,
)
from tests.support.compare import assert_rows_equal, query_duckdb, rows
from tests.support.scoring import area_under_roc
from tests.support.tables import review

BEFORE = "2018-06-30 23:59:59"
AFTER = "2018-07-01 00:00:00"


@pytest.mark.parametrize("tables", ["sample", "untidy"])
def test_score_coefficients_match_numpy(spark, request, tables):
    source = request.getfixturevalue(tables)
    sql = """
        SELECT score, 1 AS one, delivery_days, greatest(latency_days, 0), latency_days > 0,
               sum(freight) / sum(amount), count(*)
        FROM deliveries JOIN scores USING (order_id) JOIN items USING (order_id)
        WHERE recorded_ts IS NOT NULL AND delivery_days + latency_days IS NOT NULL
        GROUP BY order_id, score, delivery_days, latency_days
    """
    views = {
        "deliveries": "deliveries",
        "scores": "order_scores",
        "items": "billable_items",
    }
    orders = query_duckdb(source, sql, **views)
    data = np.array(rows(orders), dtype=float)
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(data[:, 1:], data[:, 0])
    r_squared = float(1 - residual_ss / data[:, 0].var() / len(data))
    terms = [
        "intercept",
        "delivery_days",
        "days_late",
        "is_late",
        "freight_ratio",
        "item_count",
    ]
    expected = [
        (*pair, len(data), r_squared) for pair in zip(terms, coefficients.tolist())
    ]
    assert_rows_equal(review_score_drivers(spark, source), expected)


def test_empty_input_returns_null_coefficients_and_no_predictions(spark, empty):
    assert_rows_equal(
        review_score_drivers(spark, empty).drop("term"), [(None, 0, None)] * 6
    )
    assert rows(review_text_model(spark, empty)) == []
    assert rows(review_complaint_topics(spark, empty)) == []


def test_text_model_detects_negative_reviews(spark, large_sample):
    scored = review_text_model(spark, large_sample).toPandas()
    assert area_under_roc(scored.is_low, scored.low_probability) >= 0.82


def test_text_score_depends_only_on_distinct_normalized_tokens(spark, shop):
    # All review comments are synthetic.
    examples = [("1", "péssimo serviço"), ("5", "ótimo serviço")] * 20
    messages = {
        "plain": "péssimo serviço",
        "restyled": unicodedata.normalize("NFD", "  PÉSSIMO \n\t Serviço"),
        "long": "serviço " * 20_000 + "péssimo",
        "unseen": "qwerty ???",
        "blank": " \r\n\t",
    }
    training = [
        review("a", score, f"r{n}", text, BEFORE)
        for n, (score, text) in enumerate(examples)
    ]
    holdout = [
        review(None, "3", review_id, text, AFTER)
        for review_id, text in messages.items()
    ]
    scored_df = review_text_model(
        spark, shop(raw_order_reviews=training + holdout + holdout)
    )
    actual = rows(scored_df.select("review_id", "low_probability"))
    assert sorted(review_id for review_id, _ in actual) == [
        "long",
        "plain",
        "restyled",
        "unseen",
    ]
    probability = dict(actual)
    assert probability["plain"] == probability["restyled"] == probability["long"] > 0.9
    assert probability["unseen"] == pytest.approx(0.5, abs=0.1)


def test_synthetic_topics_are_recovered_and_counted_by_month(spark, shop):
    # Synthetic reviews: June complaints are about delays, July complaints about damage.
    sample_words = random.Random(9).sample
    delay_words = "atraso demora espera sumiu".split()
    damage_words = "amassado quebrado rasgado sujo".split()
    positive = ("5", ["bom", "lindo", "ótimo"], AFTER)
    templates = [
        ("1", delay_words, BEFORE),
        ("2", damage_words, AFTER),
        positive,
        positive,
        positive,
    ]
    reviews = [
        review(
            "a",
            score,
            f"r{n}",
            "o pedido " + " ".join(sample_words(vocabulary, 3)),
            created,
        )
        for n, (score, vocabulary, created) in enumerate(templates * 80)
    ]
    no_topic_review = review("a", "1", "vague", "o pedido", AFTER)
    source = shop(raw_order_reviews=[*reviews, no_topic_review])
    actual = rows(review_complaint_topics(spark, source, topics=2))
    topic_counts = {
        (month, *sorted((label or "").split())): count
        for month, _, label, count, _ in actual
    }
    june, july = date(2018, 6, 1), date(2018, 7, 1)
    assert topic_counts == {
        (june, *delay_words): 80,
        (july, *damage_words): 80,
        (july,): 1,
    }


def test_topics_are_assigned_when_vocabulary_exceeds_bucket_count(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(review_models, "_WORD_BUCKETS", 2)
    # Synthetic data: two common complaints, one rare complaint and many positive reviews.
    comments = [("1", "atraso"), ("1", "quebrado")] * 20 + [("1", "mofo")] * 8
    comments += [("5", "bom")] * 200
    reviews = [
        review("a", score, f"r{n}", text, AFTER)
        for n, (score, text) in enumerate(comments)
    ]
    topics = review_complaint_topics(
        spark, shop(raw_order_reviews=reviews), topics=2
    ).collect()
    assert sum(row.review_count for row in topics if row.topic) == 48
