"""Streaming join of deliveries with their reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from shiplens.functions.dates import SECONDS_PER_HOUR, hours_between
from shiplens.operators.frames import fingerprint
from shiplens.operators.joins import lookup_join
from shiplens.staging.orders import is_delivered, order_timeline
from shiplens.staging.reviews import has_valid_score, parse_reviews
from shiplens.streaming.runtime import (
    Pace,
    ForeachBatchSink,
    StreamJob,
    deduplicate_stream,
    has_batch,
)


def stream_delivery_reviews(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    within_hours: int = 14 * 24,
) -> DataFrame:
    """Left join deliveries to the reviews answered up to ``within_hours`` after delivery.

    Either side may arrive first, and arbitrarily late. A stream-stream outer join would need a
    watermark that drops late rows, and it would send all reviews of an order to one task. Instead,
    both sides are written to an event log, and a match is appended to ``delivery_reviews`` in the
    batch where its second event arrives. Unmatched deliveries have null review columns.
    """
    job = StreamJob(spark, source, target, pace)
    event_log = job.table("delivery_review_events")
    matches_table = job.table("delivery_reviews")
    events = _delivery_events(job.stream("raw_orders")).unionByName(
        _review_events(job.stream("raw_order_reviews")), allowMissingColumns=True
    )

    def append_matches(new_events: DataFrame, batch: int) -> None:
        if not has_batch(event_log, batch):
            batch_events = new_events.drop("fingerprint").withColumn(
                "batch", lit(batch)
            )
            event_log.append(batch_events, batch=batch)
        candidates = _read_candidate_events(new_events, event_log.read(), within_hours)
        matches_table.append(
            _match_events_for_batch(batch, candidates, within_hours), batch=batch
        )

    job.run(
        ForeachBatchSink(
            deduplicate_stream(events, ["order_id", "fingerprint"]),
            matches_table,
            append_matches,
        )
    )

    matched = matches_table.read()
    deliveries = event_log.read().filter(isnull("score")).select("order_id", "at")
    unmatched = deliveries.join(
        matched.select("order_id").distinct(), "order_id", "left_anti"
    )
    return matched.unionByName(
        unmatched.withColumnRenamed("at", "delivered_ts"), allowMissingColumns=True
    )


def _delivery_events(raw_orders: DataFrame) -> DataFrame:
    """Return recorded deliveries as events. Unlike review events, they have no ``score``."""
    orders = order_timeline(raw_orders.filter(is_delivered()))
    return orders.select("order_id", col("recorded_delivery_ts").alias("at")).dropna()


def _review_events(raw_reviews: DataFrame) -> DataFrame:
    """Return valid reviews as events, with a ``fingerprint`` of the raw row for deduplication."""
    return (
        parse_reviews(raw_reviews.filter(has_valid_score()))
        .withColumnRenamed("answered_ts", "at")
        .select(
            "order_id", "at", "review_id", "score", fingerprint(raw_reviews.columns)
        )
        .dropna(subset=["order_id", "at"])
    )


def _read_candidate_events(
    new_events: DataFrame, event_log: DataFrame, max_hours: int
) -> DataFrame:
    """Return logged events that could match a new event, skipping files outside the time range."""
    epoch_seconds = unix_seconds("at")
    margin_seconds = max_hours * SECONDS_PER_HOUR
    bounds = new_events.agg(
        F.min(epoch_seconds) - margin_seconds, F.max(epoch_seconds) + margin_seconds
    ).first()
    in_range = event_log.filter(
        col("at").between(*(timestamp_seconds(lit(bound)) for bound in bounds))
    )
    return lookup_join(
        in_range, new_events.select("order_id").distinct(), "order_id", "left_semi"
    )


def _match_events_for_batch(batch: int, events: DataFrame, max_hours: int) -> DataFrame:
    deliveries = events.filter(isnull("score")).select(
        "order_id",
        col("at").alias("delivered_ts"),
        col("batch").alias("delivery_batch"),
    )
    hours_to_answer = hours_between("at", "delivered_ts")
    return (
        lookup_join(events.filter(isnotnull("score")), deliveries, "order_id")
        .filter(
            (greatest("batch", "delivery_batch") == batch)
            & hours_to_answer.between(0, max_hours)
        )
        .select(
            "order_id",
            "delivered_ts",
            "review_id",
            col("score").alias("review_score"),
            hours_to_answer.alias("hours_to_answer"),
        )
    )
