"""Streaming jobs that process new orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit

from shiplens import statuses
from shiplens.incremental.totals import IncrementalAggregate
from shiplens.marts.retention import (
    FIRST_PURCHASE,
    SECOND_PURCHASE,
    get_first_two_purchases,
)
from shiplens.sources.csv_feeds import (
    MANIFEST,
    select_valid_rows,
    parse_landed_files,
    select_rejected_rows,
    stream_folder,
)
from shiplens.sources.scratch import spill
from shiplens.staging.marketplace import PERSON_KEY, Marketplace
from shiplens.staging.orders import is_delivered, order_timeline, stage_orders
from shiplens.streaming.runtime import (
    Pace,
    ForeachBatchSink,
    StreamJob,
    deduplicate_stream,
)


def stream_ingest_orders(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest each landed order file exactly once and return all records staged so far.

    Files are read from the ``csv_drops`` table if it exists, otherwise from the source folder.
    Valid records are appended to ``landed_orders``; rejected files and records go to
    ``landed_orders_quarantine``.
    """
    job = StreamJob(spark, source, target, pace)
    feed = MANIFEST["orders"]
    if job.raw.exists("csv_drops"):
        landed_files = job.stream("csv_drops")
    else:
        landed_files = stream_folder(spark, source, feed, pace.files_per_batch)
    records = parse_landed_files(landed_files, [feed])
    orders_sink = job.file_sink(
        "landed_orders", stage_orders(select_valid_rows(records, feed, "file_id"))
    )
    job.run(
        orders_sink,
        job.file_sink("landed_orders_quarantine", select_rejected_rows(records)),
    )
    return orders_sink.read()


def stream_geo_delay(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally aggregate delivered orders, late orders and mean delay per customer state."""
    job = StreamJob(spark, source, target, pace)
    marketplace = Marketplace(spark, source)
    state_totals = IncrementalAggregate(
        job.table("geo_delay"),
        by=["customer_state"],
        sums=["delivered_orders", "late_orders", "delay_days"],
        derived={"avg_delay_days": col("delay_days") / col("delivered_orders")},
    )
    deliveries = (
        order_timeline(job.stream("raw_orders").filter(is_delivered()))
        .select(
            "order_id",
            "customer_id",
            lit(1).alias("delivered_orders"),
            col("is_late").cast("int").alias("late_orders"),
            col("latency_days").alias("delay_days"),
        )
        .filter(col("delay_days").isNotNull())
    )

    def update_state_totals(new_deliveries: DataFrame, batch: int) -> None:
        state_totals.add(marketplace.with_customer(new_deliveries), batch=batch)

    job.run(
        ForeachBatchSink(
            deduplicate_stream(deliveries, ["order_id"]),
            state_totals.table,
            update_state_totals,
        )
    )
    return state_totals.table.read().drop("delay_days")


def stream_customer_retention(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each unique customer's first two purchases, regardless of arrival order.

    The two earliest purchases can always be derived from the stored pair and the new purchases,
    so only two timestamps are stored per customer. Only customers with a new purchase are
    upserted.
    """
    job = StreamJob(spark, source, target, pace)
    marketplace = Marketplace(spark, source)
    retention = job.keyed_table("customer_retention", PERSON_KEY)
    sales = (
        order_timeline(job.stream("raw_orders"))
        .filter(
            col("order_status").isin(*statuses.PURCHASED)
            & col("purchase_ts").isNotNull()
        )
        .select("order_id", "customer_id", "purchase_ts")
    )

    def upsert_retention(new_sales: DataFrame, batch: int) -> None:
        purchases = marketplace.with_person(new_sales).select(PERSON_KEY, "purchase_ts")
        if retention.table.exists():
            purchases = spill(purchases)
            existing = retention.get(purchases)
            purchase_ts = explode(array_compact(array(FIRST_PURCHASE, SECOND_PURCHASE)))
            purchases = purchases.unionByName(
                existing.select(PERSON_KEY, purchase_ts.alias("purchase_ts"))
            )
        retention.upsert(get_first_two_purchases(purchases, "purchase_ts"), batch=batch)

    job.run(
        ForeachBatchSink(
            deduplicate_stream(sales, ["order_id"]), retention.table, upsert_retention
        )
    )
    return retention.read().drop("written_in")
