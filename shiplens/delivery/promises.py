"""Delivery estimate calibration and root cause analysis of late deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit, struct

from shiplens.delivery.timing import STAGES
from shiplens.functions.dates import SECONDS_PER_HOUR, seconds_between
from shiplens.functions.measures import fraction_where
from shiplens.operators.joins import lookup_join
from shiplens.sources.scratch import spill
from shiplens.staging.marketplace import Marketplace


def promise_calibration(
    spark: SparkSession, source: str, on_time_percent: int = 95
) -> DataFrame:
    """Compute the shift in each state's delivery estimates needed to meet the on-time target.

    ``shift_days`` is the smallest shift at which ``on_time_percent`` of the state's orders would
    have been on time. A negative value means the estimates are more conservative than necessary.
    Only recorded delivery timestamps are used.
    """
    marketplace = Marketplace(spark, source)
    orders = marketplace.with_customer(
        marketplace.deliveries("recorded_delivery_ts", "latency_days")
    )
    # Spark keeps one counter per distinct day count, so memory is bounded by the date range.
    shift_days = expr(
        f"percentile_disc({on_time_percent / 100}) WITHIN GROUP (ORDER BY latency_days)"
    )
    return orders.groupBy("customer_state").agg(
        count("*").alias("delivered_orders"),
        fraction_where(~col("is_late")).alias("on_time_share"),
        shift_days.cast("bigint").alias("shift_days"),
    )


def late_delivery_causes(spark: SparkSession, source: str) -> DataFrame:
    """Count each state's late orders by the fulfilment stage with the largest overrun.

    Overrun is measured against the stage's mean duration for the state's on-time orders, and
    attributes the delay to the payment provider, the seller or the carrier. Only includes orders
    with all four timestamps recorded in chronological order, in states with an on-time order.
    """
    marketplace = Marketplace(spark, source)
    durations = [
        seconds_between(end, start).alias(name) for name, (start, end) in STAGES.items()
    ]
    orders = spill(
        marketplace.with_customer(marketplace.deliveries())
        .select("customer_state", "is_late", "latency_days", *durations)
        .dropna(subset=["is_late", *STAGES])
        .filter(least(*STAGES) >= 0)
    )
    baselines = spill(
        orders.filter(~col("is_late"))
        .groupBy("customer_state")
        .agg(*[avg(name).alias(f"usual_{name}") for name in STAGES])
    )
    overruns = [
        struct(
            (col(name) - col(f"usual_{name}")).alias("excess"), lit(name).alias("stage")
        )
        for name in STAGES
    ]
    state_total = F.sum("late_orders").over(Window.partitionBy("customer_state"))
    return (
        lookup_join(
            orders.filter("is_late"), baselines, "customer_state", nulls_match=True
        )
        .withColumn("worst", greatest(*overruns))
        .groupBy("customer_state", "worst.stage")
        .agg(
            count("*").alias("late_orders"),
            avg("latency_days").alias("avg_days_late"),
            (avg("worst.excess") / SECONDS_PER_HOUR).alias("avg_excess_hours"),
        )
        .withColumn("state_share", col("late_orders") / state_total)
    )
