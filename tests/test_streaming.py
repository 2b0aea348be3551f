import time
from datetime import date, datetime

import pytest

from shiplens.concurrency import run_concurrently
from shiplens.definitions import build_definition_sql
from shiplens.sources.tables import KeyedTable, Table
from shiplens.streaming import orders, reviews, updates
from shiplens.streaming.runtime import Pace
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_rows_equal,
    query_duckdb,
    rows,
)
from tests.support.crashes import crash_before_publishing, remove_checkpoint_commits
from tests.support.csv_files import as_csv, expected_load
from tests.support.tables import (
    add_file,
    deletion,
    drop,
    order,
    review,
    update,
    write_tables,
)
from tests.support.untidy import DirtyDataGenerator

STREAMED_TABLES = ("raw_orders", "raw_order_reviews", "order_updates")
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def read_live_table(spark, target, name):
    return spark.read.parquet(f"{target}/live/{name}")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (orders.stream_geo_delay, "geo_delay"),
        (orders.stream_customer_retention, "customer_retention"),
        (reviews.stream_delivery_reviews, "delivery_reviews"),
        (updates.stream_status_flow, "orders_per_status"),
        (updates.stream_hourly_updates, "hourly_updates"),
        (updates.stream_overdue_orders, "overdue_orders"),
        (updates.stream_quality_monitor, "feed_quality"),
    ],
)
def test_stream_matches_reference_after_out_of_order_batches_and_crash(
    spark, shop, target, job, table
):
    tables = DirtyDataGenerator(seed=11).tables()
    source = shop(**tables | {name: tables[name][::3] for name in STREAMED_TABLES})
    for name in STREAMED_TABLES:
        add_file(source, name, tables[name][1::3])
        add_file(source, name, tables[name][2::3])
    with crash_before_publishing(table, version=2):
        job(spark, source, target, ONE_FILE_PER_BATCH)
    assert_matches_reference_sql(
        job(spark, source, target, ONE_FILE_PER_BATCH), job.__name__, source
    )


def test_ingested_orders_match_staging_reference_sql(spark, sample, tmp_path):
    reference_source = write_tables(
        tmp_path, raw_orders=expected_load(sample, "orders").rows()
    )
    expected = rows(query_duckdb(reference_source, build_definition_sql("stg_orders")))
    assert_rows_equal(
        orders.stream_ingest_orders(spark, sample).drop("file_id"), expected
    )


def test_files_are_ingested_and_quarantined_exactly_once_after_crash(
    spark, shop, target
):
    content = as_csv("orders", [order("a"), ("too", "short")])
    source = shop(
        csv_drops=[drop(1, "orders.csv", content), drop(2, "orders.csv.tmp", content)]
    )
    add_file(
        source,
        "csv_drops",
        [drop(3, "orders.csv", content), drop(4, "orders.csv", "id\n1")],
    )
    orders.stream_ingest_orders(spark, source, target, ONE_FILE_PER_BATCH)
    assert remove_checkpoint_commits(target, batch=1) == 2
    ingested_df = orders.stream_ingest_orders(spark, source, target, ONE_FILE_PER_BATCH)
    assert_rows_equal(ingested_df.select("file_id", "order_id"), [(1, "a"), (3, "a")])
    assert_rows_equal(
        read_live_table(spark, target, "landed_orders_quarantine").select(
            "file_id", "problem"
        ),
        [(1, "wrong_field_count"), (3, "wrong_field_count"), (4, "wrong_header")],
    )


def test_order_files_are_streamed_from_directory(spark, tmp_path, target):
    for count, name in enumerate("ab", start=1):
        export_dir = tmp_path / "exports" / name
        export_dir.mkdir(parents=True)
        (export_dir / "orders.csv").write_text(as_csv("orders", [order(name)]))
        ingested_df = orders.stream_ingest_orders(spark, str(export_dir.parent), target)
        assert_rows_equal(ingested_df.select("order_id"), zip("ab"[:count]))


def test_unmatched_delivery_joins_later_review_within_time_window(spark, shop, target):
    source = shop(raw_orders=[order("a")])
    delivered_at = datetime(2018, 1, 6, 10)
    joined_df = reviews.stream_delivery_reviews(spark, source, target)
    assert_rows_equal(joined_df, [("a", delivered_at, None, None, None)])
    new_reviews = [
        review("a", "4", "just in time", answered="2018-01-20 10:00:00"),
        review("a", "4", "too late", answered="2018-01-20 10:00:01"),
        review("a", "4", "too early", answered="2018-01-06 09:59:59"),
    ]
    add_file(source, "raw_order_reviews", new_reviews)
    joined_df = reviews.stream_delivery_reviews(spark, source, target)
    assert_rows_equal(joined_df, [("a", delivered_at, "just in time", 4.0, 336.0)])


def test_overdue_alert_fires_as_event_time_advances_and_clears_on_later_estimate(
    spark, shop, target
):
    def make_shipped_order(estimate):
        return order("a", status="shipped", estimate=f"{estimate} 00:00:00")

    source = shop(
        order_updates=[update(1, make_shipped_order("2019-01-10"), "2019-01-10")]
    )
    assert_rows_equal(updates.stream_overdue_orders(spark, source, target), [])
    add_file(source, "order_updates", [deletion(2, "other", "2019-01-12")])
    assert_rows_equal(
        updates.stream_overdue_orders(spark, source, target),
        [("a", "shipped", date(2019, 1, 10), datetime(2019, 1, 10), 2)],
    )
    add_file(
        source,
        "order_updates",
        [update(3, make_shipped_order("2019-02-01"), "2019-01-11")],
    )
    assert_rows_equal(updates.stream_overdue_orders(spark, source, target), [])


def test_late_updates_are_deduplicated_and_routed_to_side_table(spark, shop, target):
    on_time_update = update(1, order("a"), "2019-01-01 10:59", "2019-01-03 10:59")
    late_update = update(2, order("b"), "2019-01-01 10:00", "2019-01-03 10:00:01")
    source = shop(order_updates=[on_time_update, late_update, late_update])
    counts_df = updates.stream_hourly_updates(spark, source, target)
    assert_rows_equal(counts_df, [(datetime(2019, 1, 1, 10), "delivered", 1, 1)])
    assert_rows_equal(
        read_live_table(spark, target, "late_updates").select("update_id", "order_id"),
        [(2, "b")],
    )


def test_micro_batch_upserts_only_changed_hours(spark, shop, target):
    def make_null_status_update(update_id, hour):
        return update(
            update_id, order(f"o{update_id}", status=None), f"2019-01-01 {hour}:30"
        )

    source = shop(
        order_updates=[make_null_status_update(1, 10), make_null_status_update(2, 11)]
    )
    add_file(source, "order_updates", [make_null_status_update(3, 10)])
    counts_df = updates.stream_hourly_updates(spark, source, target, ONE_FILE_PER_BATCH)
    hour_10 = datetime(2019, 1, 1, 10)
    hour_11 = datetime(2019, 1, 1, 11)
    assert_rows_equal(counts_df, [(hour_10, None, 2, 0), (hour_11, None, 1, 0)])
    hourly_table = KeyedTable(spark, f"{target}/live", "hourly_updates", ["slot"])
    assert_rows_equal(
        hourly_table.last_upsert().select("hour_start", "update_count"), [(hour_10, 2)]
    )


def test_invalid_updates_are_quarantined_once_with_failed_checks(spark, shop, target):
    invalid_update = update(1, order("a", status="lost", purchased="NaT"), "2019-01-01")
    source = shop(
        order_updates=[invalid_update, invalid_update, deletion(2, "a", "2019-01-01")]
    )
    report_df = updates.stream_quality_monitor(spark, source, target)
    assert_rows_equal(report_df, [(date(2019, 1, 1), 2, 1, 0, 1, 1, 0, False)])
    quarantine_df = read_live_table(spark, target, "quarantined_updates")
    assert_rows_equal(
        quarantine_df.select("order_purchase_timestamp", "failed_checks"),
        [("NaT", ["unknown_status", "no_purchase_time"])],
    )


def test_interval_trigger_processes_new_files_until_stopped(spark, shop, target):
    source = shop(order_updates=[update(1, order("a"), "2019-01-01")])
    flow_table = Table(spark, f"{target}/live", "order_status_flow")

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while flow_table.version() < version and time.monotonic() < deadline:
            time.sleep(0.2)

    def add_file_and_stop_streams():
        wait_for_version(1)
        add_file(
            source,
            "order_updates",
            [update(2, order("a", status="shipped"), "2019-01-02")],
        )
        wait_for_version(2)
        for query in spark.streams.active:
            query.stop()

    def run_stream():
        return updates.stream_status_flow(
            spark, source, target, Pace(interval="1 second")
        )

    result_df, _ = run_concurrently(spark, [run_stream, add_file_and_stop_streams])
    assert_rows_equal(
        result_df, [("purchased", "shipped", 1), ("shipped", "delivered", 0)]
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path, target):
    (tmp_path / "order_updates.parquet").mkdir()
    counts_df = updates.stream_status_flow(spark, str(tmp_path), target).select(
        "order_count"
    )
    assert_rows_equal(counts_df, [(0,), (0,)])
    add_file(tmp_path, "order_updates", [update(1, order("a"), "2019-01-01")])
    counts_df = updates.stream_status_flow(spark, str(tmp_path), target).select(
        "order_count"
    )
    assert_rows_equal(counts_df, [(1,), (1,)])
