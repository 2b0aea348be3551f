"""Customer retention, time to repurchase, and the effect of late delivery on repeat purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    when,
)

from shiplens.functions.dates import month_number
from shiplens.functions.measures import fraction_where
from shiplens.operators.joins import lookup_join
from shiplens.operators.ranking import pivot_smallest_values, top_per_group
from shiplens.operators.statistics import kaplan_meier
from shiplens.sources.scratch import checkpoint
from shiplens.staging.marketplace import PERSON_KEY, Marketplace
from shiplens.staging.orders import is_delivered


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    purchases = Marketplace(spark, source).purchases()
    active_months = purchases.select(PERSON_KEY, "purchase_month").distinct()
    first_month = F.min("purchase_month").over(Window.partitionBy(PERSON_KEY))
    months_since = month_number("purchase_month") - month_number("cohort_month")
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_people"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_people",
            (col("active_people") / cohort_size).alias("retention_rate"),
        )
    )


def repurchase_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of customers yet to repurchase, by days since their first purchase.

    Uses the Kaplan-Meier estimator because recent customers have had less time to repurchase.
    Customers without a second purchase are right-censored at the dataset's latest purchase date.
    """
    purchases = checkpoint(
        Marketplace(spark, source).purchases().select(PERSON_KEY, "purchase_date")
    )
    observation_end = purchases.agg(F.max("purchase_date")).scalar()
    durations = pivot_smallest_values(
        purchases, [PERSON_KEY], "purchase_date", ["first", "second"]
    ).select(
        datediff(coalesce("second", observation_end), "first")
        .cast("bigint")
        .alias("days_elapsed"),
        col("second").isNotNull().alias("came_back"),
    )
    return kaplan_meier(durations, "days_elapsed", "came_back").withColumnsRenamed(
        {"events": "repurchased", "survival": "not_yet_share"}
    )


def repeat_after_late_delivery(
    spark: SparkSession, source: str, days: int = 180
) -> DataFrame:
    """Compare repeat purchase rates after late and on-time first orders, per state.

    A repeat purchase is one made within ``days`` after the first order was delivered. Only
    customers observed for that long after a recorded delivery are counted, so that recent customers
    don't bias the rate downward.
    """
    is_eligible = is_delivered() & ~col("is_imputed") & col("is_late").isNotNull()
    purchases = checkpoint(
        Marketplace(spark, source)
        .purchases()
        .select(
            PERSON_KEY,
            "order_id",
            "purchase_ts",
            "purchase_date",
            "customer_state",
            "is_late",
            when(is_eligible, col("delivery_date")).alias("arrived"),
        )
    )
    observation_end = purchases.agg(F.max("purchase_date")).scalar()
    first_orders = (
        top_per_group(purchases, [PERSON_KEY], ["purchase_ts", "order_id"], 1)
        .filter(datediff(observation_end, "arrived") >= days)
        .select(
            PERSON_KEY,
            "customer_state",
            "arrived",
            col("order_id").alias("first_order_id"),
            col("is_late").alias("first_was_late"),
        )
    )
    is_other_order = col("order_id") != col("first_order_id")
    is_repeat_purchase = is_other_order & datediff("purchase_date", "arrived").between(
        1, days
    )
    return (
        lookup_join(
            purchases.select(PERSON_KEY, "order_id", "purchase_date"),
            first_orders,
            PERSON_KEY,
        )
        .groupBy(PERSON_KEY, "customer_state", "first_was_late")
        .agg(bool_or(is_repeat_purchase).alias("returned"))
        .groupBy("customer_state", "first_was_late")
        .agg(
            count("*").alias("people"),
            count_if("returned").alias("returned_people"),
            fraction_where("returned").alias("return_rate"),
        )
    )
