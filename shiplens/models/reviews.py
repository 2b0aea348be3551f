"""Review score drivers, comment classification and complaint topic modelling."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    sqrt,
    trunc,
    when,
)

from shiplens.functions.dates import utc_date
from shiplens.functions.measures import clamp_min, freight_ratio
from shiplens.functions.text import words
from shiplens.models.classifier import (
    evaluate_classifier,
    train_classifier,
    with_probability,
)
from shiplens.models.store import ModelStore
from shiplens.operators.frames import create_literal_df
from shiplens.operators.joins import lookup_join
from shiplens.operators.ordered import row_number, scan
from shiplens.operators.regression import fit_least_squares
from shiplens.sources.scratch import spill
from shiplens.staging.items import order_totals
from shiplens.staging.marketplace import Marketplace
from shiplens.staging.reviews import MAX_NEGATIVE_REVIEW_SCORE

CUTOFF = date(2018, 7, 1)

_WORD_BUCKETS = 2**16
_TOPIC_STEPS = 30
_WORDS_PER_LABEL = 4

# Thresholds for a complaint word: its frequency in negative comments relative to the others (lift),
# and how many standard deviations its count exceeds that expected by chance (z-score).
_MIN_COMPLAINT_LIFT = 1.5
_MIN_COMPLAINT_Z_SCORE = 3.0


def review_score_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the effect, in stars, of five order features on the review score.

    The coefficients come from an ordinary least squares fit, so each controls for the others.
    Orders with an imputed delivery time are excluded, since imputation makes them appear on time.
    """
    market = Marketplace(spark, source)
    terms = {
        "delivery_days": col("delivery_days"),
        "days_late": clamp_min("latency_days", 0),
        "is_late": col("is_late").cast("int"),
        "freight_ratio": freight_ratio("freight_total", "items_price_total"),
        "item_count": col("item_count"),
    }
    orders = (
        market.deliveries("purchase_ts", "estimated_ts", "recorded_delivery_ts")
        .join(market.order_scores(), "order_id")
        .join(order_totals(market.items()), "order_id")
    )
    fit = fit_least_squares(orders.withColumns(terms), list(terms), "score")
    return create_literal_df(
        spark,
        [(*term, fit.row_count, fit.r_squared) for term in fit.coefficients.items()],
        "term string, coefficient double, order_count bigint, r_squared double",
    )


def review_text_model(
    spark: SparkSession, source: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a low score for each comment created on or after ``cutoff``.

    The model is a logistic regression on bag-of-words presence features. Feature hashing keeps its
    size independent of the vocabulary and handles unseen words without a special case.
    """
    store = ModelStore(spark, target, "review_text")
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
    )
    comments = hashing_tf.transform(_load_tokenized_comments(spark, source))
    train_comments = comments.filter(col("created") < cutoff)
    # Standardising would give a word seen only once as much weight as a common one.
    hyperparams = {"standardization": False, "regParam": 1e-3, "maxIter": 30}
    store.save(train_classifier(train_comments, "is_low", _WORD_BUCKETS, **hyperparams))

    model, _ = store.load(LogisticRegressionModel)
    test_comments = comments.filter(col("created") >= cutoff).drop("created", "words")
    scored = store.table("scores").replace(
        with_probability(test_comments, model, "low_probability")
    )
    store.report(evaluate_classifier(scored, "is_low", "low_probability"))
    return scored


def review_complaint_topics(
    spark: SparkSession, source: str, topics: int = 4
) -> DataFrame:
    """Extract topics from low-score comments, and count the comments per topic and month.

    The vocabulary is limited to words significantly overrepresented in negative comments, which
    needs no stop-word list and works in any language. Latent Dirichlet allocation groups them into
    topics, labelled by their ``top_words``. Each comment is assigned its dominant topic, or a null
    topic if it contains no vocabulary words.
    """
    comments = _load_tokenized_comments(spark, source)
    complaints = comments.filter("is_low")
    vocabulary = spill(_build_complaint_vocabulary(comments))
    if vocabulary.isEmpty():
        assignments = complaints.withColumn("topic", lit(None).cast("bigint"))
        labels = []
    else:
        assignments, labels = _assign_topics(complaints, vocabulary, topics)
    monthly_total = F.sum("review_count").over(Window.partitionBy("review_month"))
    return (
        assignments.withColumn(
            "top_words", lit(labels).cast("array<string>")[col("topic") - 1]
        )
        .groupBy(trunc("created", "month").alias("review_month"), "topic", "top_words")
        .agg(count("*").alias("review_count"))
        .withColumn("month_share", col("review_count") / monthly_total)
    )


def _load_tokenized_comments(spark: SparkSession, source: str) -> DataFrame:
    """Load dated comments as distinct ``words``, materialised so each text is read only once."""
    comments = Marketplace(spark, source).comments().dropna(subset="created_ts")
    return spill(
        comments.select(
            "review_id",
            "order_id",
            (col("score") <= MAX_NEGATIVE_REVIEW_SCORE).alias("is_low"),
            utc_date("created_ts").alias("created"),
            array_distinct(words("review_comment_message")).alias("words"),
        )
    )


def _build_complaint_vocabulary(comments: DataFrame) -> DataFrame:
    """Return each ``word`` overrepresented in complaints, with its 0-based frequency ``rank``."""
    tokens = comments.select("is_low", explode("words").alias("word"))
    low_share = tokens.agg(avg(col("is_low").cast("int"))).scalar()
    low_count = col("low")
    total_count = col("total")
    has_min_lift = (
        low_count * (1 - low_share)
        >= _MIN_COMPLAINT_LIFT * (total_count - low_count) * low_share
    )
    stddev = sqrt(total_count * low_share * (1 - low_share))
    is_significant = (
        low_count - 1 - total_count * low_share > _MIN_COMPLAINT_Z_SCORE * stddev
    )
    complaint_words = (
        tokens.groupBy("word")
        .agg(count_if("is_low").alias("low"), count("*").alias("total"))
        .filter(has_min_lift & is_significant)
    )
    ranked = scan(
        complaint_words, [], [low_count.desc(), "word"], position=row_number()
    )
    return ranked.select("word", (col("position") - 1).alias("rank"))


def _assign_topics(
    complaints: DataFrame, vocabulary: DataFrame, topics: int
) -> tuple[DataFrame, list[str]]:
    """Return each complaint's date and 1-based ``topic``, along with the topic labels.

    Words are assigned round-robin by rank to a bounded number of buckets, so rare words share one
    with a common word instead of being dropped. Every LDA iteration reads all complaints.
    """
    num_buckets = min(vocabulary.count(), _WORD_BUCKETS)
    document_id = monotonically_increasing_id().alias("id")
    documents = spill(complaints.select(document_id, "created", "words"))
    tokens = documents.select("id", "created", explode_outer("words").alias("word"))
    bucketed = (
        lookup_join(tokens, vocabulary, "word", "left")
        .groupBy("id", "created")
        .agg(collect_list((col("rank") % num_buckets).cast("string")).alias("buckets"))
    )
    bucket_names = [str(bucket) for bucket in range(num_buckets)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        bucket_names, "buckets", "features"
    )
    term_counts = vectorizer.transform(spill(bucketed))
    estimator = LDA(
        k=topics, seed=0, maxIter=_TOPIC_STEPS, subsamplingRate=1.0, learningOffset=1.0
    )
    model = estimator.fit(term_counts)

    # Label each bucket with its most frequent word, whose rank equals the bucket index.
    top_term_ranks = [
        row.termIndices
        for row in sorted(model.describeTopics(_WORDS_PER_LABEL).collect())
    ]
    label_words = vocabulary.filter(
        col("rank").isin([rank for ranks in top_term_ranks for rank in ranks])
    )
    word_by_rank = {row.rank: row.word for row in label_words.collect()}
    labels = [" ".join(map(word_by_rank.get, ranks)) for ranks in top_term_ranks]
    weights = vector_to_array("topicDistribution")
    dominant_topic = when(
        array_max(weights) > 0, array_position(weights, array_max(weights))
    )
    return model.transform(term_counts).withColumn("topic", dominant_topic), labels
