from datetime import date, datetime

import pytest

from shiplens.incremental.geo_delay import (
    filter_batch_customers,
    with_delay_entries,
    create_delay_ledger,
    geo_delay_incremental,
)
from shiplens.incremental.history import order_status_history
from shiplens.incremental.orders import OrderStore, orders_month_backfill, orders_upsert
from shiplens.sources.raw import RawTables
from shiplens.sources.tables import Table
from shiplens.staging.updates import stage_updates
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_rows_equal,
    get_physical_plan,
    rows,
)
from tests.support.crashes import crash_before_publishing, remove_old_versions
from tests.support.tables import (
    add_file,
    customer,
    deletion,
    order,
    rewrite_file,
    update,
)


@pytest.mark.parametrize(
    ("job", "table", "version"),
    [
        (orders_upsert, "current_orders", 3),
        (order_status_history, "order_status_history", 2),
        (geo_delay_incremental, "geo_delay_entries", 3),
        (geo_delay_incremental, "current_geo_delay", 3),
    ],
)
def test_job_resumes_after_crash(spark, untidy, target, job, table, version):
    with crash_before_publishing(table, version):
        job(spark, untidy, target)
    assert_matches_reference_sql(
        job(spark, untidy, target, batches=1), job.__name__, untidy
    )


def test_stale_update_does_not_override_newer_upsert_or_delete(spark, shop, target):
    source = shop(
        raw_orders=[order("kept"), order("kept"), order("gone"), order("back")],
        order_updates=[
            update(1, order("new", status="shipped"), "2019-01-05"),
            deletion(2, "gone", "2019-01-05"),
            deletion(3, "back", "2019-01-05"),
        ],
    )
    orders_upsert(spark, source, target)
    late_updates = [
        update(4, order("new", status="created"), "2019-01-01", "2019-02-01"),
        update(5, order("gone"), "2019-01-01", "2019-02-01"),
        update(6, order("back", status=None), "2019-01-05", "2019-02-01"),
    ]
    add_file(source, "order_updates", late_updates)
    assert_rows_equal(
        orders_upsert(spark, source, target).select(
            "order_id", "order_status", "last_update_id"
        ),
        [("kept", "delivered", None), ("new", "shipped", 1), ("back", None, 6)],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (orders_upsert, "current_orders"),
        (orders_month_backfill, "current_orders"),
        (order_status_history, "order_status_history"),
        (geo_delay_incremental, "geo_delay_entries"),
    ],
)
def test_applies_updates_at_or_before_last_processed_timestamp(
    spark, shop, target, job, table
):
    initial_update = update(1, order("seen"), "2019-02-01 10:00")
    source = shop(order_updates=[initial_update], raw_customers=[customer("c1")])
    job(spark, source, target)
    add_file(
        source, "order_updates", [update(2, order("same time"), "2019-02-01 10:00")]
    )
    with crash_before_publishing(table, Table(spark, target, table).version() + 1):
        job(spark, source, target)
    add_file(
        source, "order_updates", [update(3, order("weeks before"), "2019-01-01 08:00")]
    )
    assert_matches_reference_sql(job(spark, source, target), job.__name__, source)


def test_overwritten_feed_file_is_reprocessed(spark, shop, target):
    source = shop(order_updates=[update(1, order("a"), "2019-02-01")])
    orders_upsert(spark, source, target)
    rewrite_file(source, "order_updates", [update(2, order("b"), "2019-01-01")])
    assert_rows_equal(
        orders_upsert(spark, source, target).select("order_id"), [("a",), ("b",)]
    )


def test_filter_batch_customers_avoids_shuffle_for_small_batch(
    spark, large_sample, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    raw = RawTables(spark, large_sample)
    df = filter_batch_customers(
        raw.read("order_updates").limit(5), raw.read("raw_customers")
    )
    assert "hashpartitioning" not in get_physical_plan(df)


def test_backfill_requires_only_latest_table_version(spark, shop, target):
    source = shop(
        raw_orders=[order("a")], order_updates=[deletion(1, "a", "2019-01-01")]
    )
    orders_month_backfill(spark, source, target)
    remove_old_versions(OrderStore(spark, target).table)
    assert_rows_equal(
        orders_month_backfill(spark, source, target),
        [(date(2018, 1, 1), 1, 0, 0, True)],
    )


def test_batch_replay_is_idempotent(spark, untidy, target):
    raw = RawTables(spark, untidy)
    updates_df = stage_updates(raw.read("order_updates"))
    store = OrderStore(spark, target)
    ledger = create_delay_ledger(spark, target)
    store.load(raw.read("raw_orders"))
    snapshots = []
    for _ in range(2):
        store.merge(updates_df)
        ledger.post(with_delay_entries(updates_df, raw.read("raw_customers")))
        snapshots.append(
            (set(rows(store.read())), set(rows(ledger.totals.table.read())))
        )
    assert snapshots[0] == snapshots[1]


def test_backfill_rewrites_only_affected_partitions_and_rerun_is_noop(
    spark, shop, target
):
    source = shop(
        raw_orders=[order("still"), order("moved", purchased="2018-02-01 00:00:00")],
        order_updates=[update(1, order("moved", purchased=None), "2019-01-01")],
    )
    table = OrderStore(spark, target).table
    for _ in range(2):
        assert_rows_equal(
            orders_month_backfill(spark, source, target),
            [
                (date(2018, 1, 1), 1, 1, 1, False),
                (date(2018, 2, 1), 1, 0, 0, True),
                (None, 0, 1, 1, True),
            ],
        )
        assert table.version() == 2
    assert table.manifest().parts["2018-01-01"] == table.manifest(1).parts["2018-01-01"]


def test_state_is_dropped_when_its_last_order_moves_to_another_state(
    spark, shop, target
):
    customers = [customer("c1"), customer("c2", state=None)]
    source = shop(raw_orders=[order("a")], raw_customers=customers)
    assert_rows_equal(geo_delay_incremental(spark, source, target), [("SP", -5.0, 1)])
    add_file(
        source,
        "order_updates",
        [update(1, order("a", "c2", delivered=None), "2019-01-01")],
    )
    assert_rows_equal(geo_delay_incremental(spark, source, target), [(None, 0.0, 1)])


def test_late_update_splits_existing_validity_interval(spark, shop, target):
    shipped_order = order("a", status="shipped")
    updates = [
        update(1, shipped_order, "2019-01-01"),
        update(2, shipped_order, "2019-01-03"),
    ]
    source = shop(order_updates=updates)
    jan_1, jan_2, jan_3 = (datetime(2019, 1, day) for day in (1, 2, 3))
    history_df = order_status_history(spark, source, target)
    assert_rows_equal(history_df, [("a", 1, "shipped", False, jan_1, None, True, 2)])
    add_file(source, "order_updates", [deletion(3, "a", "2019-01-02", "2019-02-01")])
    assert_rows_equal(
        order_status_history(spark, source, target),
        [
            ("a", 1, "shipped", False, jan_1, jan_2, False, 1),
            ("a", 2, None, True, jan_2, jan_3, False, 1),
            ("a", 3, "shipped", False, jan_3, None, True, 1),
        ],
    )
