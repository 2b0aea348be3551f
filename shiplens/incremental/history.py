"""Order status history and transitions derived from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from shiplens.functions.dates import hours_between
from shiplens.incremental.feed import consume_feed
from shiplens.operators.joins import lookup_join
from shiplens.operators.runs import collapse_runs
from shiplens.operators.statistics import exact_quantiles
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import KeyedTable
from shiplens.staging.updates import VERSION_COLUMNS, stage_updates


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.select(
        "order_id", *VERSION_COLUMNS, "order_status", "is_deleted"
    ).distinct()


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Return the periods each order spent in one status or deleted. Expects deduplicated updates."""
    states = updates.withColumn("state", struct("order_status", "is_deleted"))
    return collapse_runs(states, ["order_id"], VERSION_COLUMNS, "state").select(
        "order_id",
        col("run").alias("version"),
        "state.*",
        col("started").alias("valid_from"),
        col("ended").alias("valid_to"),
        col("ended").isNull().alias("is_current"),
        col("row_count").alias("update_count"),
    )


def order_status_history(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Update and return the SCD Type 2 table of order statuses.

    A late-arriving update can split or extend stored periods, so all periods of an updated order
    are recomputed from an update log stored by order. A new update never reduces an order's number
    of periods, so the upsert overwrites all of its existing rows.
    """
    raw = RawTables(spark, source)
    output_dir = output_folder(spark, target)
    history = KeyedTable(
        spark, output_dir, "order_status_history", ["order_id", "version"]
    )
    update_log = KeyedTable(
        spark, output_dir, "order_status_log", ["order_id", "update_id"]
    )

    def process_batch(updates: DataFrame, **checkpoint: str) -> None:
        update_log.upsert(_deduplicate_updates(updates))
        logged_updates = update_log.get(update_log.last_upsert()).drop("written_in")
        history.upsert(build_status_periods(logged_updates), **checkpoint)

    consume_feed(raw, history.table, batches, process_batch)
    if not history.table.exists():
        history.upsert(
            build_status_periods(stage_updates(raw.read("order_updates").limit(0)))
        )
    return history.read().drop("written_in")


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count each observed status transition, with its share and median waiting time.

    The status flow mart infers two steps from each order's current status. This job reports the
    actual transitions, including cancellations and returns to an earlier status.
    """
    updates = _deduplicate_updates(
        stage_updates(RawTables(spark, source).read("order_updates"))
    )
    transition_keys = ["source_status", "target_status"]
    transitions = spill(
        collapse_runs(
            updates.dropna(subset="order_status"),
            ["order_id"],
            VERSION_COLUMNS,
            "order_status",
        )
        .filter(col("ended").isNotNull())
        .select(
            "order_id",
            col("order_status").alias("source_status"),
            col("next_value").alias("target_status"),
            hours_between("ended", "started").alias("hours"),
        )
    )
    transition_counts = transitions.groupBy(*transition_keys).agg(
        count("*").alias("move_count"), count_distinct("order_id").alias("order_count")
    )
    source_totals = transition_counts.groupBy("source_status").agg(
        F.sum("move_count").alias("departures")
    )
    return (
        lookup_join(transition_counts, source_totals, "source_status")
        .withColumn("source_share", col("move_count") / col("departures"))
        .drop("departures")
        .join(
            exact_quantiles(
                transitions, transition_keys, "hours", {"median_hours": 0.5}
            ),
            transition_keys,
        )
    )
