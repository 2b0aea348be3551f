"""Repeat purchase propensity and customer segmentation models."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    count_if,
    datediff,
    expm1,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from shiplens.customers.value import customer_lifetime_value
from shiplens.models.classifier import (
    evaluate_classifier,
    feature_vector,
    train_classifier,
    with_probability,
)
from shiplens.models.store import ModelStore
from shiplens.operators.clustering import fit_k_means, nearest_centroid
from shiplens.operators.frames import create_literal_df
from shiplens.sources.scratch import spill
from shiplens.staging.marketplace import PERSON_KEY, Marketplace

CUTOFF = date(2018, 10, 1)
SEGMENT_MEASURES = ("recency_days", "purchase_count", "lifetime_value")

_GRID_STEP_STDDEVS = 0.1


def repeat_purchase_propensity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each pre-``cutoff`` buyer's probability of buying again within the horizon.

    The model is trained on a snapshot taken one horizon earlier, so all training labels are
    known by the cutoff.
    """
    store = ModelStore(spark, target, "repeat_purchase")
    late_arrival = when(F.col("is_late"), F.col("delivery_date")).alias("late_arrival")
    purchases = spill(
        Marketplace(spark, source)
        .purchases()
        .select(PERSON_KEY, "purchase_date", late_arrival)
    )
    examples = _build_customer_features_as_of(
        purchases, cutoff - timedelta(horizon_days), horizon_days
    )
    store.save(train_classifier(examples, "bought_again", len(_behavior_features())))

    model, _ = store.load(LogisticRegressionModel)
    customers = _build_customer_features_as_of(purchases, cutoff, horizon_days)
    scored = store.table("scores").replace(
        with_probability(customers, model, "repeat_probability")
    )
    store.report(evaluate_classifier(scored, "bought_again", "repeat_probability"))
    return scored


def _build_customer_features_as_of(
    purchases: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build each past buyer's ``features`` at the start of ``as_of``, with a repeat purchase label."""
    purchase_age = datediff(lit(as_of), "purchase_date")
    late_arrival_age = datediff(lit(as_of), "late_arrival")
    is_past = purchase_age > 0
    return (
        purchases.groupBy(PERSON_KEY)
        .agg(
            count_if(is_past).alias("past_purchases"),
            F.min(when(is_past, purchase_age)).alias("recency"),
            count_if(is_past & (late_arrival_age > 0)).alias("late_deliveries"),
            bool_or(purchase_age.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(F.col("past_purchases") > 0)
        .select(
            PERSON_KEY,
            "past_purchases",
            "bought_again",
            feature_vector(_behavior_features()).alias("features"),
        )
    )


def _behavior_features() -> list[Column]:
    """Return features that don't grow with purchase count, so that resellers can't skew the fit."""
    purchase_count = F.col("past_purchases")
    return [
        log1p("recency"),
        sqrt("recency"),
        1 / purchase_count,
        purchase_count > 1,
        F.col("late_deliveries") / purchase_count,
    ]


def customer_segments(
    spark: SparkSession, source: str, target: str | None = None, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM).

    The three measures have long tails and different units, so k-means runs on their standardised
    logarithms. Segment 1 bought most recently. The ``centres`` table stores each segment's centroid
    in both standardised and original units.
    """
    customers = customer_lifetime_value(spark, source).select(
        PERSON_KEY, *SEGMENT_MEASURES
    )
    log_measures = {name: log1p(name) for name in SEGMENT_MEASURES}
    log_stats = customers.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_measures.values()]
    ).first()
    scaled_features = {
        f"standard_{name}": (log_measures[name] - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(SEGMENT_MEASURES, log_stats)
    }
    scaled_df = customers.withColumns(scaled_features)
    centroids = fit_k_means(
        scaled_df, list(scaled_features), lit(1.0), segments, _GRID_STEP_STDDEVS
    )

    centroids_df = create_literal_df(
        spark,
        (
            (segment_id, name, position, *stats)
            for segment_id, centroid in enumerate(centroids, start=1)
            for name, position, stats in zip(SEGMENT_MEASURES, centroid, log_stats)
        ),
        "segment bigint, measure string, position double, log_mean double, log_stddev double",
    )
    typical_value = expm1(F.col("log_mean") + F.col("position") * F.col("log_stddev"))
    store = ModelStore(spark, target, "customer_segments")
    store.table("centres").replace(
        centroids_df.withColumn("typical_value", typical_value)
    )
    return scaled_df.select(
        *customers.columns,
        nearest_centroid(list(scaled_features), centroids)["cluster"].alias("segment"),
    )
