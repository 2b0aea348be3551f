"""Streaming jobs that process the order change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    when,
    window,
)

from shiplens import statuses
from shiplens.functions.dates import hours_between, utc_date
from shiplens.incremental.totals import ContributionLedger, IncrementalAggregate
from shiplens.marts.status_flow import count_steps
from shiplens.operators.ranking import latest_per_key
from shiplens.staging.orders import is_delivered, order_timeline
from shiplens.staging.updates import VERSION_COLUMNS, stage_updates
from shiplens.streaming.runtime import (
    Pace,
    ForeachBatchSink,
    StreamJob,
    deduplicate_stream,
    has_batch,
)


def stream_status_flow(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the status flow, retracting counts when an order reverts status or is deleted."""
    job = StreamJob(spark, source, target, pace)
    flow_table = job.table("order_status_flow")
    status_counts = IncrementalAggregate(
        job.table("orders_per_status"), by=["order_status"], sums=["orders"]
    )
    ledger = ContributionLedger(
        job.keyed_table("order_statuses", "order_id"), VERSION_COLUMNS, status_counts
    )
    contribution = when(
        col("order_status").isin(*statuses.ACCEPTED),
        struct("order_status", lit(1).alias("orders")),
    )
    updates = stage_updates(job.stream("order_updates"))

    def update_flow(batch_df: DataFrame, batch: int) -> None:
        ledger.post(batch_df)
        flow_table.replace(
            count_steps(status_counts.table.read(), weight="orders").fillna(0),
            batch=batch,
        )

    job.run(
        ForeachBatchSink(
            updates.select("order_id", *VERSION_COLUMNS, contribution.alias("entry")),
            flow_table,
            update_flow,
        )
    )
    return flow_table.read()


def stream_hourly_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    late_after_hours: int = 48,
) -> DataFrame:
    """Count order changes by event-time hour and status.

    Updates that took more than ``late_after_hours`` to arrive are counted separately and also
    written to ``late_updates``. Lateness is based on each row's own timestamps, so replays are
    deterministic. Each batch upserts only the counts that changed.
    """
    job = StreamJob(spark, source, target, pace)
    counts = job.keyed_table("hourly_updates", "slot")
    changes = stage_updates(job.stream("order_updates")).filter(~col("is_deleted"))
    is_late = hours_between("received_at", "changed_at") > late_after_hours
    flagged_changes = changes.select(
        "update_id", "changed_at", "order_status", is_late.alias("is_late")
    )
    hourly_counts = (
        deduplicate_stream(flagged_changes, ["update_id"])
        .groupBy(
            window("changed_at", "1 hour")["start"].alias("hour_start"), "order_status"
        )
        .agg(
            count_if(~col("is_late")).alias("update_count"),
            count_if("is_late").alias("late_count"),
        )
        # Use a struct as the upsert key so it is non-null even when the status is null.
        .withColumn("slot", struct("hour_start", "order_status"))
    )
    job.run(
        ForeachBatchSink(
            hourly_counts, counts.table, counts.upsert, output_mode="update"
        ),
        job.file_sink(
            "late_updates", deduplicate_stream(changes.filter(is_late), ["update_id"])
        ),
    )
    return counts.read().drop("slot", "written_in")


def stream_overdue_orders(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table of pending orders that are past their estimated delivery date.

    The as-of date is the date of the latest change in the feed. Streaming state holds the latest
    update per order, and ``pending_orders`` holds the small subset still open. Each batch checks
    all pending orders against the as-of date, so an order can become overdue without an update.
    """
    job = StreamJob(spark, source, target, pace)
    pending_table = job.table("pending_orders")
    overdue_table = job.table("overdue_orders")
    updates = order_timeline(stage_updates(job.stream("order_updates"))).select(
        "order_id", *VERSION_COLUMNS, "order_status", "estimate_date"
    )

    def update_pending(batch_df: DataFrame, batch: int) -> None:
        pending = batch_df.filter(col("order_status").isin(*statuses.PENDING))
        if pending_table.exists():
            pending = pending.unionByName(
                pending_table.read().join(batch_df, "order_id", "left_anti")
            )
        as_of_date = greatest(
            utc_date(F.max("changed_at")), _as_of_date(pending_table.facts())
        )
        pending_table.replace(
            pending,
            batch=batch,
            clock=batch_df.agg(as_of_date.cast("string")).first()[0],
        )

    def update_overdue(batch_df: DataFrame, batch: int) -> None:
        if not has_batch(pending_table, batch):
            update_pending(batch_df, batch)
        days_overdue = datediff(_as_of_date(pending_table.facts()), "estimate_date")
        pending = pending_table.read().select(
            "order_id",
            "order_status",
            "estimate_date",
            col("changed_at").alias("last_changed_at"),
            days_overdue.cast("bigint").alias("days_overdue"),
        )
        overdue_table.replace(pending.filter(col("days_overdue") > 0), batch=batch)

    latest_updates = latest_per_key(updates, ["order_id"], VERSION_COLUMNS)
    job.run(
        ForeachBatchSink(
            latest_updates, overdue_table, update_overdue, output_mode="update"
        )
    )
    return overdue_table.read()


def _as_of_date(metadata: dict) -> Column:
    return lit(metadata.get("clock")).cast("date")


def stream_quality_monitor(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Run the order staging checks on the change feed and count violations per arrival date.

    Failing updates are deduplicated and written to ``quarantined_updates`` in their raw form,
    along with the names of the failed checks.
    """
    job = StreamJob(spark, source, target, pace)
    report_table = job.table("feed_quality")
    status = col("order_status")
    checks = {
        "null_status": status.isNull(),
        "unknown_status": ~status.isin(*statuses.ACCEPTED),
        "no_purchase_time": col("purchase_ts").isNull(),
        "delivered_without_time": is_delivered() & col("delivered_ts").isNull(),
    }
    failures = [
        when(~col("is_deleted") & violated, name) for name, violated in checks.items()
    ]
    feed = job.stream("order_updates").withColumn("record", struct("*"))
    checked_updates = order_timeline(stage_updates(feed)).select(
        "update_id",
        "record",
        utc_date("received_at").alias("received_date"),
        array_compact(array(*failures)).alias("failed_checks"),
    )

    # Union the deduplicated updates and their check results with one row per arrival (null
    # update_id), so a single aggregation can count both distinct updates and duplicates.
    unique_updates = deduplicate_stream(checked_updates.drop("record"), ["update_id"])
    combined = unique_updates.unionByName(
        checked_updates.select("received_date"), allowMissingColumns=True
    )
    update_count = count("update_id")
    has_failed = array_size("failed_checks") > 0
    daily_metrics = combined.groupBy("received_date").agg(
        update_count.alias("update_count"),
        (count_if(col("update_id").isNull()) - update_count).alias("extra_copies"),
        *[
            count_if(array_contains("failed_checks", name)).alias(name)
            for name in checks
        ],
        (count_if(has_failed) == 0).alias("passed"),
    )
    invalid_updates = checked_updates.filter(has_failed).select(
        "record.*", "failed_checks"
    )
    job.run(
        ForeachBatchSink(
            daily_metrics, report_table, report_table.replace, output_mode="complete"
        ),
        job.file_sink(
            "quarantined_updates", deduplicate_stream(invalid_updates, ["update_id"])
        ),
    )
    return report_table.read()
