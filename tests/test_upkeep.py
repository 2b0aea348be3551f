"""Tests for change audits, erased order purges and address repair, with hand-calculated results."""

from shiplens.incremental.erasure import erased_orders_purge
from shiplens.operators.frames import create_literal_df
from shiplens.plans.assets import ASSETS
from shiplens.plans.changes import find_changed_keys, warehouse_change_audit
from shiplens.plans.warehouse import Warehouse
from shiplens.quality.addresses import address_state_repair
from shiplens.sources.raw import RawTables
from shiplens.sources.tables import Table
from tests.support.compare import assert_rows_equal, rows
from tests.support.crashes import crash_before_publishing, remove_old_versions
from tests.support.tables import (
    customer,
    deletion,
    item,
    order,
    point,
    product,
    review,
    seller,
    update,
)


def test_change_detection_compares_values_and_counts_ignoring_row_order_and_rounding(
    spark,
):
    before = [
        ("same", 1.0),
        ("same", 2.0),
        (None, None),
        ("copy", 1.0),
        ("up", 1.0),
        ("old", 1.0),
    ]
    after = [
        ("same", 2.0 + 1e-12),
        ("same", 1.0),
        (None, 0.0),
        ("up", 1.001),
        ("new", 1.0),
    ]
    after += [("copy", 1.0)] * 2
    snapshots = (
        create_literal_df(spark, data, "id string, x double")
        for data in (before, after)
    )
    changed = [(key, "changed") for key in (None, "copy", "up")]
    assert_rows_equal(
        find_changed_keys(*snapshots), [*changed, ("old", "removed"), ("new", "added")]
    )


def test_change_audit_rebuilds_affected_assets_and_skips_all_on_rerun(
    spark, shop, target
):
    source = shop(
        raw_orders=[order("stays"), order("goes"), order("goes")],
        raw_order_items=[item("stays"), item("goes", seller="s2")],
        raw_customers=[customer("c1")],
        raw_products=[product("p1")],
        order_updates=[
            deletion(1, "goes", "2019-01-01"),
            update(2, order("comes", status="created"), "2019-01-01"),
        ],
    )
    assert_rows_equal(
        warehouse_change_audit(spark, source, target),
        [
            ("stg_orders", True, 3, 2, 1, 1, 0),
            ("stg_order_items", True, 2, 2, 0, 0, 0),
            ("stg_products", False, 1, 1, 0, 0, 0),
            ("order_status_flow", True, 2, 2, 0, 0, 2),
            ("logistics_efficiency", True, 3, 1, 0, 1, 0),
            ("review_vs_latency", True, 2, 1, 0, 1, 0),
            ("geo_delivery_delay", True, 1, 1, 0, 0, 1),
            ("customer_retention", True, 1, 1, 0, 0, 1),
            ("seller_performance", True, 2, 1, 0, 1, 0),
        ],
    )
    changes_df = Table(spark, f"{target}/changes", "stg_orders").read()
    assert_rows_equal(changes_df, [("comes", "added"), ("goes", "removed")])
    for name in ASSETS:
        remove_old_versions(Warehouse(spark, source, target).table(name))
    assert not any(
        row[1] for row in rows(warehouse_change_audit(spark, source, target))
    )


def test_order_purge_cascades_to_child_rows_and_unshared_customers(spark, shop, target):
    source = shop(
        raw_orders=[
            order("erased", "own"),
            order("also", "shared"),
            order("restored", "shared"),
        ],
        raw_order_items=[item("erased"), item("erased"), item("orphan")],
        raw_order_reviews=[review("also", "1"), review(None, "5")],
        raw_customers=[customer(name) for name in ("own", "moved", "shared", "idle")],
        order_updates=[
            deletion(2, "erased", "2019-01-02"),
            update(1, order("erased", "moved"), "2019-01-01", "2019-02-01"),
            deletion(3, "also", "2019-01-01"),
            deletion(4, "restored", "2019-01-01"),
            update(5, order("restored", "shared"), "2019-01-01"),
        ],
    )
    with crash_before_publishing("raw_customers", 1):
        erased_orders_purge(spark, source, target)
    assert_rows_equal(
        erased_orders_purge(spark, source, target),
        [
            ("raw_orders", 3, 2, 1),
            ("raw_order_items", 3, 2, 1),
            ("raw_order_payments", 0, 0, 0),
            ("raw_order_reviews", 2, 1, 1),
            ("review_followups", 0, 0, 0),
            ("order_updates", 5, 1, 4),
            ("raw_customers", 4, 2, 2),
        ],
    )
    assert_rows_equal(
        Table(spark, target, "erased_orders").read(), [("erased",), ("also",)]
    )
    all_versions_df = spark.read.parquet(f"{target}/purged/raw_customers/data/*")
    assert_rows_equal(
        all_versions_df.select("customer_id").distinct(), [("shared",), ("idle",)]
    )
    assert_rows_equal(
        erased_orders_purge(spark, f"{target}/purged").select("rows_removed"),
        [(0,)] * 7,
    )


def test_address_repair_normalizes_or_imputes_states_without_overwriting_conflicts(
    spark, shop, target
):
    states = {
        "fine": "SP",
        "untidy": " sp ",
        "other": "RJ",
        "garbled": "S1",
        "tab": "\tSP",
    }
    source = shop(
        raw_customers=[customer(name, state=state) for name, state in states.items()],
        raw_sellers=[seller("lost", state=None, zip_prefix="99999")],
        raw_geolocation=[point("01000", "1", "1", "TO")] * 3
        + [point("01000", None, None, "sp")],
    )
    assert_rows_equal(
        address_state_repair(spark, source, target).select(
            "party_id", "state", "outcome"
        ),
        [
            ("fine", "SP", "unchanged"),
            ("untidy", "SP", "tidied"),
            ("other", "RJ", "conflict"),
            ("garbled", "SP", "filled"),
            ("tab", "SP", "filled"),
            ("lost", None, "unresolved"),
        ],
    )
    repaired_df = RawTables(spark, f"{target}/repaired").read("raw_customers")
    expected = [
        customer(name, state="RJ" if name == "other" else "SP") for name in states
    ]
    assert_rows_equal(repaired_df, expected)
    quarantine_df = Table(spark, f"{target}/quarantine", "addresses").read()
    assert_rows_equal(quarantine_df.select("party_id"), [("other",), ("lost",)])
