"""Outlier and weekly anomaly detection for delivery times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from shiplens.functions.measures import stddev_from_sums, sum_of_squares
from shiplens.marts.logistics import compute_delivery_durations
from shiplens.operators.outliers import (
    SIGMAS,
    clip_until_stable,
    is_high_outlier,
    is_low,
    with_baseline,
)
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import checkpoint, output_folder
from shiplens.sources.tables import Table
from shiplens.staging.marketplace import Marketplace
from shiplens.staging.orders import stage_orders


def _load_delivery_days_by_state(spark: SparkSession, source: str) -> DataFrame:
    marketplace = Marketplace(spark, source)
    return marketplace.with_customer(marketplace.deliveries("delivery_days"))


def delivery_outliers(spark: SparkSession, source: str) -> DataFrame:
    """List the order rows excluded from the logistics mart as outliers, with their baseline."""
    deliveries = compute_delivery_durations(
        stage_orders(RawTables(spark, source).read("raw_orders"))
    )
    delivery_days = col("delivery_days_actual")
    mean = col("baseline.mean")
    stddev = col("baseline.stddev")
    return (
        with_baseline(deliveries, "delivery_days_actual")
        .filter(is_high_outlier(delivery_days, "baseline"))
        .select(
            "order_id",
            delivery_days,
            mean.alias("mean_days"),
            stddev.alias("stddev_days"),
            (mean + SIGMAS * stddev).alias("cutoff_days"),
            ((delivery_days - mean) / stddev).alias("z_score"),
        )
    )


def sigma_trim_by_state(
    spark: SparkSession, source: str, target: str | None = None, sigmas: float = SIGMAS
) -> DataFrame:
    """Trim high and low outliers against each state's mean and return summary statistics.

    Baselines are per state because a typical delivery to a remote state would be an outlier
    nationally. Overwrites the ``state_trimmed_orders`` table with the remaining orders.
    """
    orders = checkpoint(
        _load_delivery_days_by_state(spark, source).select(
            "order_id", "customer_state", "delivery_days"
        )
    )
    orders_with_baseline = with_baseline(orders, "delivery_days", ["customer_state"])
    is_above_range = is_high_outlier("delivery_days", "baseline", sigmas)
    is_below_range = is_low("delivery_days", "baseline", sigmas)
    inliers = orders_with_baseline.filter(~is_above_range & ~is_below_range).drop(
        "baseline"
    )
    Table(spark, output_folder(spark, target), "state_trimmed_orders").replace(inliers)
    return orders_with_baseline.groupBy("customer_state").agg(
        count("*").alias("order_count"),
        F.max("baseline.mean").alias("mean_days"),
        F.max("baseline.stddev").alias("stddev_days"),
        count_if(is_above_range).alias("trimmed_high"),
        count_if(is_below_range).alias("trimmed_low"),
        avg(when(~is_above_range & ~is_below_range, col("delivery_days"))).alias(
            "kept_mean_days"
        ),
    )


def iterative_sigma_clip(
    spark: SparkSession, source: str, sigmas: float = SIGMAS
) -> DataFrame:
    """Iteratively sigma-clip each state's high outliers so they don't inflate its baseline."""
    orders = _load_delivery_days_by_state(spark, source)
    return clip_until_stable(
        orders, "delivery_days", ["customer_state"], sigmas
    ).select(
        "customer_state",
        "rounds",
        col("kept").alias("kept_orders"),
        col("removed").alias("removed_orders"),
        col("mean").alias("mean_days"),
        col("stddev").alias("stddev_days"),
        col("max").alias("max_days"),
    )


def weekly_delay_anomalies(
    spark: SparkSession,
    source: str,
    baseline_weeks: int = 8,
    min_baseline_orders: int = 30,
) -> DataFrame:
    """Flag weeks in which a state's deliveries were significantly slower than its rolling baseline.

    A week is anomalous if its mean delivery days exceed the mean of the preceding calendar weeks by
    more than three standard errors, and those weeks have at least ``min_baseline_orders`` orders.
    """
    weekly_totals = (
        _load_delivery_days_by_state(spark, source)
        .groupBy("customer_state", trunc("delivery_date", "week").alias("week_start"))
        .agg(
            count("*").alias("order_count"),
            F.sum("delivery_days").alias("days"),
            sum_of_squares("delivery_days").alias("squares"),
        )
    )
    baseline_window = (
        Window.partitionBy("customer_state")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline_count, baseline_sum, baseline_sum_squares = (
        F.sum(name).over(baseline_window) for name in ("order_count", "days", "squares")
    )
    standard_error = col("baseline_stddev") / sqrt("order_count")
    is_slow = col("avg_days") > col("baseline_mean") + SIGMAS * standard_error
    is_anomaly = (col("baseline_orders") >= min_baseline_orders) & is_slow
    return weekly_totals.select(
        "customer_state",
        "week_start",
        "order_count",
        (col("days") / col("order_count")).alias("avg_days"),
        zeroifnull(baseline_count).alias("baseline_orders"),
        (baseline_sum / baseline_count).alias("baseline_mean"),
        stddev_from_sums(baseline_count, baseline_sum, baseline_sum_squares).alias(
            "baseline_stddev"
        ),
    ).withColumn("is_anomaly", coalesce(is_anomaly, lit(False)))
