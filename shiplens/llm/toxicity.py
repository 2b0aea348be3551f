"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

Moderation provides positive (toxic) labels but rarely negative ones. Given the class prior, the
negative risk is the loss on all texts minus the prior-weighted loss on positives. A flexible model
drives this estimate below zero by overfitting, so it is constrained to be non-negative:
non-negative positive-unlabelled (nnPU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, pmod, xxhash64

from shiplens.llm.arrays import (
    sizes_to_offsets,
    distinct,
    from_list_array,
    factorize,
    parent_indices,
    concat_ranges,
    sums,
    to_list_array,
)
from shiplens.llm.frames import Workspace, column, select_id_and_text, to_valid_utf8
from shiplens.llm.words import (
    CHUNK_BYTES,
    WordSpans,
    chunk_slices,
    iter_chunks,
    hash_spans,
    tokenize_alphanumeric,
    window_hashes,
)

# A word's features are the word itself and its prefixes of these byte lengths (approximate stems).
_STEM_BYTES = (4, 5, 6, 7, 8, 10, 12)

# A feature is selected if it occurs in at least two examples, its overrepresentation in toxic texts
# reaches this G statistic (p is about 0.0005), and toxic texts exceed this share of its occurrences.
_SIGNIFICANCE_THRESHOLD = 12.0
_INFORMATIVE_SHARE = 0.45

_SHARD_ROWS = 100_000
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1

# Feature indices (one entry per distinct word with the feature) and their per-text offsets.
Sample = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed features, each counted once per distinct word in a text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that each text is toxic. Null texts are scored as empty."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                margins = np.full(len(texts), self.bias)
                for rows in chunk_slices(texts):
                    indices, offsets = _match_features(
                        tokenize_alphanumeric(texts[rows]), self.features
                    )
                    margins[rows] += sums(self.weights[indices], offsets)
                yield pa.array(_sigmoid(margins))

        return arrow_udf(score_batches, "double")(to_valid_utf8(text_column))


def train_toxicity(
    unlabelled: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 20_000,
    max_features: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on the texts in ``unlabelled``, treating those with an id in ``confirmed`` as toxic.

    ``prior`` is the fraction of all texts that are toxic, confirmed or not. Up to ``max_confirmed``
    positives are sampled by id hash, and the ``max_features`` words and stems with the highest
    document frequency among them become candidate features. Unlabelled texts are not sampled: they
    are split into shards, a classifier is fitted per shard, and the classifiers are averaged.

    Repeated rows, duplicate texts and near-duplicates count once in the fit. Texts without words
    and other columns are ignored, and a null id is never confirmed. With too few positives, or
    none, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share from 0 to 1, not {prior}")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    texts = select_id_and_text(unlabelled, id_column, text_column)
    sampled_ids = confirmed.select(column(id_column).alias("id")).dropna().distinct()
    sampled_ids = sampled_ids.orderBy(xxhash64("id"), "id").limit(max_confirmed)
    with Workspace(unlabelled.sparkSession) as workspace:
        toxic_texts = texts.join(broadcast(sampled_ids), "id", "left_semi")
        positives = workspace.store(
            _map_cluster_representatives(
                toxic_texts, "text", "string", lambda text, _: text
            )
        )
        features = _select_features(positives, texts, prior, max_features)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), _logit(prior))
        weights = _fit_shards(positives, texts, features, prior)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], weights[nonzero], float(weights[-1]))


def _map_cluster_representatives(
    texts: DataFrame,
    name: str,
    kind: str,
    transform: Callable[[pa.Array, WordSpans], pa.Array],
) -> DataFrame:
    """Return one ``transform`` result per near-duplicate cluster, in the column ``name``.

    The cluster key, ``family``, is the minimum 3-word shingle hash. Texts without words are dropped.
    """

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = tokenize_alphanumeric(chunk["text"])
            transformed = transform(chunk["text"], words).filter(
                np.diff(words.bounds) > 0
            )
            yield pa.record_batch(
                {"family": _min_shingle_hash(words), name: transformed}
            )

    clustered = texts.select("text").mapInArrow(
        assign_clusters, f"family long, {name} {kind}"
    )
    return clustered.groupBy("family").agg(F.min(name).alias(name))


def _min_shingle_hash(words: WordSpans) -> np.ndarray:
    hashes = words.hashes()
    sizes = np.diff(words.bounds)
    starts = words.bounds[:-1][sizes > 0]
    ends = words.bounds[1:][sizes > 0]
    shingles = window_hashes(hashes, 3) >> 1
    # Shingles that cross a text boundary fall back to their first word's hash and sort last.
    truncated = np.concatenate([ends - 1, np.maximum(ends - 2, starts)])
    shingles[truncated] = hashes[truncated] | np.uint64(1 << 63)
    return np.minimum.reduceat(shingles, starts).view(np.int64)


def _select_features(
    positives: DataFrame, texts: DataFrame, prior: float, max_features: int
) -> np.ndarray:
    """Select features that are significantly more frequent in the positives than in all texts."""
    candidates = (
        positives.select("text")
        .mapInArrow(_count_document_frequencies, "feature long, holders long")
        .groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .filter(col("holders") > 1)
        .orderBy(desc("holders"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )
    if not len(candidates):
        return candidates
    observed, toxic_word_count = _count_feature_occurrences(positives, candidates)
    corpus_counts, total_word_count = _count_feature_occurrences(texts, candidates)
    expected = np.maximum(corpus_counts, observed) * toxic_word_count / total_word_count
    g_statistic = 2 * (observed * np.log(observed / expected) - observed + expected)
    is_informative = (observed > expected) & (
        prior * observed > _INFORMATIVE_SHARE * expected
    )
    return np.sort(
        candidates[is_informative & (g_statistic >= _SIGNIFICANCE_THRESHOLD)]
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
        words = tokenize_alphanumeric(chunk["text"])
        features = distinct(_word_features(words)[1])
        indices, offsets = _match_features(words, features)
        deduped = (
            distinct(parent_indices(np.diff(offsets)) << 32 | indices) & 0xFFFFFFFF
        )
        yield pa.record_batch(
            {"feature": features.view(np.int64), "holders": np.bincount(deduped)}
        )


def _count_feature_occurrences(
    texts: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the number of words with each feature, and the total word count.

    Each word counts once per text, and each near-duplicate cluster once per chunk, so that heavily
    duplicated texts can't dominate.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(features) + 1)
        for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
            words = tokenize_alphanumeric(chunk["text"])
            word_ids, hashes, feature_word_ids = _word_features(words)
            sizes = np.diff(words.bounds)
            representatives = np.flatnonzero(sizes)[
                factorize(_min_shingle_hash(words))[1]
            ]
            word_ids = word_ids[
                concat_ranges(words.bounds[representatives], sizes[representatives])
            ]
            deduped = (
                distinct(parent_indices(sizes[representatives]) << 32 | word_ids)
                & 0xFFFFFFFF
            )
            doc_freqs = np.bincount(deduped, minlength=len(feature_word_ids))
            slots = _feature_indices(hashes, features)
            counts[:-1] += np.bincount(
                slots[slots >= 0],
                doc_freqs[feature_word_ids[slots >= 0]],
                len(features),
            )
            counts[-1] += doc_freqs.sum()
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero, "value": counts[nonzero]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "slot long, value double"
    )
    counts = _sum_by_slot(partial_counts, len(features) + 1)
    return counts[:-1], counts[-1]


def _sum_by_slot(parts: DataFrame, size: int) -> np.ndarray:
    totals = parts.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["slot"].to_numpy(), totals["value"].to_numpy(), size)


def _fit_shards(
    positives: DataFrame, texts: DataFrame, features: np.ndarray, prior: float
) -> np.ndarray:
    """Fit one classifier per shard and return the mean weights, followed by the mean bias."""

    def featurize(rows: DataFrame) -> DataFrame:
        return _map_cluster_representatives(
            rows,
            "features",
            "array<long>",
            lambda _, words: to_list_array(*_match_features(words, features)),
        )

    broadcast_positives = texts.sparkSession.sparkContext.broadcast(
        _to_sample(featurize(positives).toArrow())
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = minimise_risk(
            broadcast_positives.value, _to_sample(shard), len(features), prior
        )
        # The last slot counts the shards.
        return pa.table(
            {"slot": np.arange(len(weights) + 1), "value": np.append(weights, 1.0)}
        )

    shard_count = texts.count() // _SHARD_ROWS + 1
    shard_weights = (
        featurize(texts)
        .withColumn("shard", pmod(xxhash64("family"), lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot long, value double")
    )
    totals = _sum_by_slot(shard_weights, len(features) + 2)
    return totals[:-1] / totals[-1]


def _to_sample(rows: pa.Table) -> Sample:
    """Convert rows to a ``Sample``, sorted by cluster key so that the order is deterministic."""
    return from_list_array(rows.sort_by("family")["features"])


def minimise_risk(
    positive: Sample, unlabelled: Sample, size: int, prior: float
) -> np.ndarray:
    """Return the ``size`` weights, followed by the bias, that minimise the non-negative PU risk.

    The loss is the squared error of the probability. It is bounded, so memorising one example
    gains little, and it favours calibrated probabilities. Weights are non-negative, so that benign
    words can't outweigh toxic ones, and a text without any feature scores at most the prior.
    """
    weights = np.append(np.zeros(size), _logit(prior))
    lower_bounds = np.append(np.zeros(size), _logit(prior / 4))
    upper_bounds = np.append(np.full(size, np.inf), _logit(prior))
    # L2 penalty: a weight of one costs half as much as misclassifying one positive example.
    weight_decay = np.append(np.full(size, prior / (len(positive[1]) - 1)), 0)

    def loss_and_grad(sample: Sample, label: int) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient, using ``label`` as the target for every text."""
        features, offsets = sample
        probs = _sigmoid(sums(weights[features], offsets) + weights[-1])
        margin_grads = 2 * (probs - label) * probs * (1 - probs) / len(probs)
        weight_grads = np.bincount(
            features, margin_grads.repeat(np.diff(offsets)), size
        )
        return np.mean((probs - label) ** 2), np.append(
            weight_grads, margin_grads.sum()
        )

    first_moment = np.zeros(size + 1)
    second_moment = np.zeros(size + 1)
    for step in range(1, _TRAINING_STEPS + 1):
        (all_loss, all_grad), (toxic_loss, toxic_grad) = loss_and_grad(
            unlabelled, 0
        ), loss_and_grad(positive, 0)
        benign_grad = all_grad - prior * toxic_grad
        if all_loss - prior * toxic_loss >= 0:
            grad = (
                weight_decay * weights
                + prior * loss_and_grad(positive, 1)[1]
                + benign_grad
            )
        else:
            grad = weight_decay * weights - benign_grad
        # Adam update, with the learning rate decaying linearly to zero.
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-30)
        )
        weights = np.clip(
            weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction,
            lower_bounds,
            upper_bounds,
        )
    return weights


def _word_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's id, the feature hashes of the distinct words, and each feature's word id."""
    hashes = words.hashes()
    word_ids, representatives = factorize(hashes)
    starts = words.starts[representatives]
    lengths = words.lengths[representatives]
    counts = 1 + np.searchsorted(_STEM_BYTES, lengths, "right")
    feature_word_ids = parent_indices(counts)
    feature_types = concat_ranges(0, counts)
    # Invert stem hashes so that a stem doesn't collide with a whole word of the same spelling.
    features = ~hash_spans(
        words.data, starts[feature_word_ids], np.array([0, *_STEM_BYTES])[feature_types]
    )
    features[feature_types == 0] = hashes[representatives]
    return word_ids, features, feature_word_ids


def _match_features(words: WordSpans, features: np.ndarray) -> Sample:
    """Return the indices of the ``features`` matched by each text's distinct words, with offsets."""
    word_ids, hashes, feature_word_ids = _word_features(words)
    slots = _feature_indices(hashes, features)
    counts = np.bincount(
        feature_word_ids[slots >= 0], minlength=word_ids.max(initial=0) + 1
    )
    matched = np.flatnonzero(counts[word_ids])
    pairs = distinct(
        parent_indices(np.diff(words.bounds))[matched] << 32 | word_ids[matched]
    )
    word_ids = pairs & 0xFFFFFFFF
    text_offsets = np.searchsorted(pairs >> 32, np.arange(len(words.bounds)))
    indices = slots[slots >= 0][
        concat_ranges(sizes_to_offsets(counts)[word_ids], counts[word_ids])
    ]
    return indices, sizes_to_offsets(counts[word_ids])[text_offsets]


def _feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``features``, or -1 if it is absent."""
    indices = pc.index_in(hashes.view(np.uint64), pa.array(features, pa.uint64()))
    return indices.fill_null(-1).to_numpy().astype(np.int64)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
