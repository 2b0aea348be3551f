"""Audits of order timestamps."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from shiplens.functions.dates import seconds_between
from shiplens.functions.measures import fraction_where
from shiplens.operators.frames import explode_records
from shiplens.sources.raw import RawTables
from shiplens.staging.marketplace import Marketplace
from shiplens.staging.orders import order_timeline

STEP_TIMES = {
    "purchased": "purchase_ts",
    "approved": "approved_ts",
    "carrier": "carrier_ts",
    "delivered": "recorded_delivery_ts",
    "estimated": "estimated_ts",
}

# Step pairs that must be in chronological order. The estimate only has to follow the purchase.
ORDERED_STEPS = (
    *combinations(("purchased", "approved", "carrier", "delivered"), 2),
    ("purchased", "estimated"),
)


def dq_time_travel(spark: SparkSession, source: str) -> DataFrame:
    """List each pair of steps in an order whose timestamps are out of sequence."""
    step_intervals = explode_records(
        {
            "earlier_step": earlier,
            "later_step": later,
            "seconds_backward": seconds_between(STEP_TIMES[earlier], STEP_TIMES[later]),
        }
        for earlier, later in ORDERED_STEPS
    )
    timeline_df = order_timeline(RawTables(spark, source).read("raw_orders"))
    # Deduplicate after filtering so only the few violations are shuffled.
    return (
        timeline_df.select("order_id", step_intervals)
        .filter(col("seconds_backward") > 0)
        .distinct()
    )


def imputed_delivery_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare monthly delay metrics with and without imputed delivery timestamps.

    Staging imputes a delivered order's missing delivery timestamp from its estimate, which makes it
    look exactly on time. This shows how much that biases the mean delay and the late share.
    """
    is_recorded = ~col("is_imputed")
    return (
        Marketplace(spark, source)
        .deliveries("purchase_month", "latency_days")
        .groupBy("purchase_month")
        .agg(
            count("*").alias("delivered_orders"),
            count_if("is_imputed").alias("imputed_orders"),
            avg("latency_days").alias("avg_latency_all"),
            fraction_where("is_late").alias("late_share_all"),
            avg(when(is_recorded, col("latency_days"))).alias("avg_latency_recorded"),
            fraction_where(when(is_recorded, col("is_late"))).alias(
                "late_share_recorded"
            ),
        )
    )
