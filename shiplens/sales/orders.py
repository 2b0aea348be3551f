"""Order reports: fact table, fulfillment funnel and payment reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from shiplens import statuses
from shiplens.functions.parsing import WIDE_CENTS_TYPE, parse_cents, parse_decimal
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder
from shiplens.sources.tables import Table
from shiplens.staging.geolocation import with_coordinates
from shiplens.staging.items import order_totals
from shiplens.staging.marketplace import PERSON_KEY, Marketplace


def order_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish one denormalized row per order with customer, location, item, payment and review data.

    Items, payments and reviews are each pre-aggregated by order. This prevents join fan-out and
    lets the joins to orders reuse the existing partitioning.
    """
    marketplace = Marketplace(spark, source)
    amount = parse_decimal("payment_value")
    payments_df = (
        marketplace.raw.read("raw_order_payments")
        .filter(amount > 0)
        .distinct()
        .groupBy("order_id")
        .agg(F.sum(amount).alias("paid_total"))
    )
    orders_df = (
        marketplace.orders()
        .join(order_totals(marketplace.items()), "order_id", "left")
        .join(payments_df, "order_id", "left")
        .join(marketplace.order_scores(), "order_id", "left")
    )
    geocoded_df = with_coordinates(
        marketplace.with_customer(orders_df, "left"),
        marketplace.zip_centres(),
        "customer",
    )
    fact_df = geocoded_df.select(
        "order_id",
        "order_status",
        "purchase_ts",
        PERSON_KEY,
        "customer_state",
        "customer_lat",
        "customer_lng",
        zeroifnull("item_count").alias("item_count"),
        "items_price_total",
        "freight_total",
        "paid_total",
        zeroifnull("review_count").alias("review_count"),
        col("score").alias("avg_review_score"),
        "latency_days",
    )
    return Table(spark, output_folder(spark, target), "order_fact").replace(fact_df)


def order_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly order counts per funnel step and the share of canceled or unavailable orders.

    An order reaches a step if that step or a later one has a timestamp, or if its status implies
    it. An order that was shipped and then canceled therefore still counts as paid and shipped.
    """
    status = col("order_status")
    is_delivered = isnotnull("recorded_delivery_ts") | (status == statuses.DELIVERED)
    is_shipped = is_delivered | isnotnull("carrier_ts") | status.isin(*statuses.SHIPPED)
    is_paid = is_shipped | isnotnull("approved_ts") | status.isin(*statuses.PURCHASED)
    step_conditions = {
        "paid": is_paid,
        "shipped": is_shipped,
        "delivered": is_delivered,
    }
    step_conditions |= {
        name: status == name for name in statuses.CANCELED_OR_UNAVAILABLE
    }
    count_exprs = [
        count_if(condition).alias(name) for name, condition in step_conditions.items()
    ]
    return (
        Marketplace(spark, source)
        .orders()
        .groupBy("purchase_month")
        .agg(count("*").alias("placed"), *count_exprs)
        .withColumn(
            "lost_share",
            sum(map(col, statuses.CANCELED_OR_UNAVAILABLE)) / col("placed"),
        )
    )


def payment_reconciliation(
    spark: SparkSession, source: str, tolerance_cents: int = 1
) -> DataFrame:
    """Reconcile the billed and paid amounts for each order, in exact cents.

    Non-billable item rows are included, since the customer was charged for them too. A sum that
    overflows ``bigint`` is reported as null, but the outcome is still correct.
    """
    raw = RawTables(spark, source)
    billed_df = _sum_cents(
        raw.read("raw_order_items"), ["price", "freight_value"], "billed"
    )
    paid_df = _sum_cents(raw.read("raw_order_payments"), ["payment_value"], "paid")
    billed_cents = zeroifnull("billed.cents")
    paid_cents = zeroifnull("paid.cents")
    difference = paid_cents - billed_cents
    outcome = (
        when(col("billed").isNull(), "no_items")
        .when(col("paid").isNull(), "no_payment")
        .when(col("billed.gaps") + col("paid.gaps") > 0, "unreadable")
        .when(F.abs(difference) <= tolerance_cents, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return billed_df.join(paid_df, "order_id", "full").select(
        "order_id",
        billed_cents.try_cast("bigint").alias("billed_cents"),
        paid_cents.try_cast("bigint").alias("paid_cents"),
        difference.try_cast("bigint").alias("difference_cents"),
        outcome.alias("outcome"),
    )


def _sum_cents(
    df: DataFrame, amount_columns: list[str], output_column: str
) -> DataFrame:
    """Deduplicate rows and sum the amount columns per order.

    ``output_column`` is a struct of the total (``cents``) and the number of missing or malformed
    amounts (``gaps``).
    """
    parsed_df = df.distinct().withColumns(
        {column: parse_cents(column) for column in amount_columns}
    )
    cents: Column = sum(
        zeroifnull(column).cast(WIDE_CENTS_TYPE) for column in amount_columns
    )
    null_count: Column = sum(
        count_if(col(column).isNull()) for column in amount_columns
    )
    return parsed_df.groupBy("order_id").agg(
        struct(F.sum(cents).alias("cents"), null_count.alias("gaps")).alias(
            output_column
        )
    )
