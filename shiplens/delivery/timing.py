"""Order fulfilment timestamps and durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx, when

from shiplens.functions.dates import day_diff, hours_between, to_local_timestamp
from shiplens.operators.frames import explode_records
from shiplens.operators.statistics import exact_quantiles
from shiplens.sources.scratch import spill
from shiplens.staging.marketplace import Marketplace

SHOP_TIMEZONE = "America/Sao_Paulo"

# Maps each fulfilment stage to its start and end timestamp columns.
STAGES = {
    "approval": ("purchase_ts", "approved_ts"),
    "handling": ("approved_ts", "carrier_ts"),
    "transit": ("carrier_ts", "recorded_delivery_ts"),
}


def order_local_times(
    spark: SparkSession, source: str, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Convert each order's five recorded timestamps to the shop's local time zone."""
    column_mapping = {
        "order_purchase_lt": "purchase_ts",
        "order_approved_lt": "approved_ts",
        "order_delivered_carrier_lt": "carrier_ts",
        "order_delivered_customer_lt": "recorded_delivery_ts",
        "order_estimated_delivery_lt": "estimated_ts",
    }
    local_timestamps = [
        to_local_timestamp(column, zone).alias(name)
        for name, column in column_mapping.items()
    ]
    return Marketplace(spark, source).orders().select("order_id", *local_timestamps)


def day_diff_modes(spark: SparkSession, source: str) -> DataFrame:
    """Compute each delivery's duration and delay in calendar days and elapsed 24-hour periods."""
    day_diffs = [
        day_diff("delivered_ts", start, mode).alias(f"{measure}_days_{mode}")
        for measure, start in (("delivery", "purchase_ts"), ("latency", "estimated_ts"))
        for mode in ("calendar", "elapsed")
    ]
    return Marketplace(spark, source).deliveries().select("order_id", *day_diffs)


def stage_durations(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the hours orders spend in approval, handling and transit, by purchase month.

    Negative durations are data errors. They are counted but excluded from the statistics.
    """
    group_keys = ["purchase_month", "stage"]
    stages = explode_records(
        {"stage": stage, "hours": hours_between(end, start)}
        for stage, (start, end) in STAGES.items()
    )
    durations = spill(
        Marketplace(spark, source).orders().select("purchase_month", stages).dropna()
    )
    is_valid = col("hours") >= 0
    totals = durations.groupBy(*group_keys).agg(
        count_if(is_valid).alias("order_count"),
        count_if(~is_valid).alias("backward_orders"),
        avg(when(is_valid, col("hours"))).alias("avg_hours"),
    )
    quantiles = exact_quantiles(
        durations.filter(is_valid),
        group_keys,
        "hours",
        {"median_hours": 0.5, "p95_hours": 0.95},
    )
    return totals.join(quantiles, group_keys, "left")


def approx_delivery_percentiles(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 hours from purchase to delivery per state and month.

    Each estimate's rank error is at most ``rank_error`` times the group size. The sketches are
    mergeable, so groups of any size need little memory and no sort.
    """
    marketplace = Marketplace(spark, source)
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    hours = hours_between("delivered_ts", "purchase_ts")
    estimates = percentile_approx(
        hours, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        marketplace.with_customer(marketplace.deliveries("purchase_ts", "delivered_ts"))
        .groupBy("customer_state", "purchase_month")
        .agg(
            count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
