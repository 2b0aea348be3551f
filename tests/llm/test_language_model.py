"""Test that the Katz model matches an in-memory reference and its probabilities sum to one."""

import math
import random
from collections import Counter, defaultdict

import pytest

from shiplens.llm import language_model
from shiplens.llm.jobs import language_model_scores
from shiplens.llm.language_model import (
    good_turing_counts,
    load_katz,
    score_texts,
    train_katz,
)
from tests.llm.corpora import (
    index_by_id,
    create_documents_df,
    random_words,
    split_words,
)


class ReferenceKatzModel:
    """Textbook recursive Katz backoff model using in-memory n-gram counts."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.ngrams(text):
                for start in range(order):
                    self.following[context[start:]][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, counts in self.following.items()
            for count in counts.values()
        )
        self.discounted = [
            dict(
                enumerate(
                    good_turing_counts(
                        [count_of_counts[length, count] for count in range(1, 7)]
                    )
                )
            )
            for length in range(order)
        ]

    def ngrams(self, text):
        tokens = ["begin"] * (self.order - 1) + split_words(text) + ["end"]
        for pos in range(self.order - 1, len(tokens)):
            yield tuple(tokens[pos - self.order + 1 : pos]), tokens[pos]

    def probability(self, context, word):
        counts = self.following.get(context)
        if not counts:
            return self.probability(context[1:], word)
        discounted_counts = {
            w: self.discounted[len(context)].get(count, count)
            for w, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        if word in discounted_counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass / (len(counts) + 1)
        lower_order_mass = sum(
            self.probability(context[1:], seen_word) for seen_word in counts
        )
        return (
            backoff_mass / (1 - lower_order_mass) * self.probability(context[1:], word)
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, monkeypatch, target, order):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 500)
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 300)
    monkeypatch.setattr(language_model, "_MERGE_EVERY", 1)
    rng = random.Random(order)
    texts = [
        " ".join(random_words(rng, rng.randint(0, 12), longest=1)) for _ in range(150)
    ]
    train_texts = (
        texts[:120] + ["always THIS way"] * 9 + ["rare words here", None, "</s> end\tÉ"]
    )
    eval_texts = texts[110:] + [
        "always that way",
        "never seen",
        None,
        "é É\nEND",
        "always this way",
    ]
    reference = ReferenceKatzModel(train_texts, order)
    unigrams = reference.following[()]

    train_katz(create_documents_df(spark, enumerate(train_texts)), order, target)
    model = load_katz(spark, target)
    rows = index_by_id(
        score_texts(create_documents_df(spark, enumerate(eval_texts)), model, turns=2)
    )

    for doc_id, text in enumerate(eval_texts):
        counts = [unigrams[word] for _, word in reference.ngrams(text)]
        smoothed_total = unigrams.total() + 0.5 * (len(unigrams) + 1)
        assert rows[doc_id][1:] == pytest.approx(
            (
                len(counts),
                sum(map(bool, counts)),
                sum(math.log10((count + 0.5) / smoothed_total) for count in counts),
                sum(
                    math.log10(reference.probability(*ngram))
                    for ngram in reference.ngrams(text)
                ),
            )
        )
    assert (
        rows[eval_texts.index("never seen")].score
        < rows[eval_texts.index("always this way")].score
    )
    for context, _ in reference.ngrams("always this ba ce unseen"):
        outcomes = [*unigrams, *["unknown"] * (len(unigrams) + 1)]
        assert sum(
            reference.probability(context, word) for word in outcomes
        ) == pytest.approx(1)


def test_good_turing_total_discount_equals_singleton_count():
    frequencies = [1000, 300, 140, 80, 52, 36]
    discounted = good_turing_counts(frequencies)
    assert discounted[1] == pytest.approx((2 * 300 / 1000 - 0.216) / (1 - 0.216))
    total_discount = sum(
        frequencies[count - 1] * (count - discounted[count]) for count in range(1, 6)
    )
    assert total_discount == pytest.approx(1000)
    assert good_turing_counts([0] * 6) == [0, 0.5, 1.5, 2.5, 3.5, 4.5]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, "a b"), (1, ""), (2, "a"), (2, "a"), (3, "a b " * 200_000)]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "0 AS block", "'x' AS count"
    )
    empty_model = train_katz(docs_df.limit(0))

    scored_rows = score_texts(docs_df, empty_model).orderBy("doc_id").collect()

    assert list(map(tuple, scored_rows)) == [
        (doc_id, len(text.split()) + 1, 0, 0.0, 0.0) for doc_id, text in rows
    ]
    assert score_texts(docs_df.limit(0), empty_model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    rows = language_model_scores(spark, sample).collect()
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert rows[0].train_tokens == sum(row.n_known for row in rows if not row.held_out)
