"""Impact of delivery delays on review scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from shiplens.functions.measures import clamp, fraction_where
from shiplens.operators.frames import explode_records
from shiplens.operators.statistics import correlations
from shiplens.staging.marketplace import Marketplace
from shiplens.staging.reviews import MAX_SCORE, MAX_NEGATIVE_REVIEW_SCORE


def review_by_delay(spark: SparkSession, source: str, max_days: int = 15) -> DataFrame:
    """Aggregate review scores by delivery delay, clamped to ``max_days`` early or late."""
    marketplace = Marketplace(spark, source)
    return (
        marketplace.deliveries("latency_days")
        .join(marketplace.order_scores(), "order_id", "left")
        .groupBy(clamp("latency_days", -max_days, max_days).alias("latency_days"))
        .agg(
            count("*").alias("delivered_orders"),
            count("score").alias("reviewed_orders"),
            avg("score").alias("avg_review_score"),
            fraction_where(col("score") == MAX_SCORE).alias("top_share"),
            fraction_where(col("score") <= MAX_NEGATIVE_REVIEW_SCORE).alias(
                "low_share"
            ),
        )
    )


def delay_review_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate delivery delay with review score (Pearson and Spearman), per state and overall."""
    marketplace = Marketplace(spark, source)
    reviewed_orders = marketplace.deliveries("latency_days").join(
        marketplace.order_scores(), "order_id"
    )
    scopes = explode_records(
        [
            {"scope": "state", "customer_state": col("customer_state")},
            {"scope": "all", "customer_state": lit(None).cast("string")},
        ]
    )
    observations = marketplace.with_customer(reviewed_orders, "left").select(
        scopes, "latency_days", "score"
    )
    return correlations(
        observations, ["scope", "customer_state"], "latency_days", "score"
    ).select(
        "scope",
        "customer_state",
        col("row_count").alias("order_count"),
        F.round("pearson", 9).alias("pearson"),
        F.round("spearman", 9).alias("spearman"),
    )
