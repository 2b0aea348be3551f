"""Duration, lateness, freight ratio and review score for each delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, collect_set, explode

from shiplens.functions.dates import DayMode, day_diff
from shiplens.functions.measures import freight_ratio, latency_score
from shiplens.functions.parsing import parse_decimal
from shiplens.operators.joins import salted_lookup_join
from shiplens.operators.outliers import drop_high_outliers
from shiplens.staging.items import order_totals
from shiplens.staging.orders import (
    DELIVERED_TS,
    ESTIMATED_TS,
    PURCHASE_TS,
    is_delivered,
)


def compute_delivery_durations(
    orders: DataFrame, mode: DayMode = "calendar"
) -> DataFrame:
    """Compute the actual duration, estimated duration and delay in days per delivered order row."""
    return orders.filter(is_delivered()).select(
        "order_id",
        "customer_id",
        PURCHASE_TS,
        DELIVERED_TS,
        ESTIMATED_TS,
        day_diff(DELIVERED_TS, PURCHASE_TS, mode)
        .cast("double")
        .alias("delivery_days_actual"),
        day_diff(ESTIMATED_TS, PURCHASE_TS, mode)
        .cast("double")
        .alias("delivery_days_estimated"),
        day_diff(DELIVERED_TS, ESTIMATED_TS, mode).cast("double").alias("latency_days"),
    )


def score_deliveries(
    orders: DataFrame, items: DataFrame, mode: DayMode = "calendar"
) -> DataFrame:
    """Return delivery durations with a latency score and freight ratio, excluding slow outliers.

    A few parcels that took months would dominate every average downstream, so deliveries more than
    three standard deviations slower than the mean are dropped. The threshold depends only on the
    orders, so they are filtered before the join with items.
    """
    inliers = drop_high_outliers(
        compute_delivery_durations(orders, mode), "delivery_days_actual"
    )
    return salted_lookup_join(inliers, order_totals(items), "order_id").select(
        *inliers.columns,
        latency_score("latency_days", "delivery_days_estimated").alias("latency_score"),
        freight_ratio("freight_total", "items_price_total").alias("freight_ratio"),
        "items_price_total",
        "freight_total",
    )


def scores_beside_latency(logistics: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Join each scored delivery's latency to its mean review score, or null if it has none."""
    latencies = logistics.select("order_id", "latency_days").dropna(
        subset="latency_days"
    )
    scores = raw_reviews.groupBy("order_id").agg(
        avg(parse_decimal("review_score")).alias("review_score")
    )
    return (
        # Group by the join key alone so that the join reuses the partitioning.
        latencies.groupBy("order_id")
        .agg(collect_set("latency_days").alias("latencies"))
        .join(scores, "order_id", "left")
        .select("order_id", "review_score", explode("latencies").alias("latency_days"))
    )
