"""Test reports against hand-calculated results for a five-order dataset.

=====  =========  ========  ====  =======  =======  ==============================================
order  purchased  customer  days  latency  reviews  items (seller, price, freight)
=====  =========  ========  ====  =======  =======  ==============================================
a      1 Jan      ana, SP   5     -5       5        s1 100 10; the order row is duplicated
b      1 Jan      bia, RJ   13    3        1, 3     s1 50 10 (duplicated), s2 40 20
c      1 Feb      ana, SP   10    0        none     s2 10 1; the delivery timestamp is imputed
d      1 Feb      bia, RJ                           s2 5 9; approved, shipped and then canceled
e      1 Feb      bia, RJ                           none; created, and approved before the purchase
=====  =========  ========  ====  =======  =======  ==============================================
"""

from datetime import date
from math import radians, sqrt

import pytest

from shiplens.jobs import JOBS
from shiplens.marts.logistics import compute_delivery_durations
from shiplens.plans.assets import ASSETS
from shiplens.plans.warehouse import Warehouse
from shiplens.quality.checks import run_checks
from shiplens.staging.items import parse_order_items
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    customer,
    deletion,
    item,
    order,
    payment,
    point,
    product,
    review,
    seller,
    update,
    write_tables,
)

JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
FEBRUARY_ORDER_TIMES = {
    "purchased": "2018-02-01 10:00:00",
    "estimate": "2018-02-11 00:00:00",
}
THREE_DEGREES_KM = 6371 * radians(3)

EXPECTED = {
    "category_performance": [
        ("books", 3, 3, 2, 160.0, 21 / 160, 3.5, 28 / 3),
        (None, 1, 1, 1, 40.0, 0.5, 2.0, 13.0),
    ],
    "cohort_retention": [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 1, 2, 1, 0.5)],
    "delivery_by_distance": [
        (0, 1, 0.0, 5.0, 0.0),
        (250, 1, THREE_DEGREES_KM, 13.0, 1.0),
        (None, 2, None, 11.5, 0.5),
    ],
    "dq_item_drop_reasons": [
        ("s1", "kept", 3, 200.0, 1.0),
        ("s2", "kept", 2, 50.0, 2 / 3),
        ("s2", "freight_above_price", 1, 5.0, 1 / 3),
    ],
    "dq_time_travel": [("e", "purchased", "approved", 60)],
    "imputed_delivery_impact": [
        (JANUARY, 2, 0, -1.0, 0.5, -1.0, 0.5),
        (FEBRUARY, 1, 1, 0.0, 0.0, None, None),
    ],
    "lane_performance": [
        ("SP", "SP", 2, 7.5, 9.5, 0.0, 0.1),
        ("SP", "RJ", 2, 13.0, 13.0, 1.0, 1 / 3),
    ],
    "order_funnel": [
        (JANUARY, 2, 2, 2, 2, 0, 0, 0.0),
        (FEBRUARY, 3, 3, 2, 1, 1, 0, 1 / 3),
    ],
    "orders_without_items": [
        ("d", "canceled", 1, "all_filtered"),
        ("e", "created", 0, "no_items"),
    ],
    "review_by_delay": [
        (-5, 1, 1, 5.0, 1.0, 0.0),
        (0, 1, 0, None, None, None),
        (3, 1, 1, 2.0, 0.0, 1.0),
    ],
    "seller_monthly_ranks": [
        (JANUARY, "s1", 2, 9.0, 1, None, None),
        (JANUARY, "s2", 1, 13.0, 2, None, None),
        (FEBRUARY, "s2", 1, 10.0, 1, 2, 1),
    ],
    "seller_performance_deduped": [
        ("s1", 2, 2, 9.0, 4.0, 1, 1),
        ("s2", 2, 1, 11.5, 3.0, 2, 2),
    ],
    "seller_revenue_share": [("s1", 15_000, 1, 0.75, 0.75), ("s2", 5000, 2, 0.25, 1.0)],
    "seller_shipping_sla": [("s1", 2, 1, 0.5, 36.0, 1)],
    "status_flow_edges": [("purchased", "shipped", 4), ("shipped", "delivered", 4)],
    "status_transitions": [
        ("created", "shipped", 2, 1, 2 / 3, 3.0),
        ("created", "canceled", 1, 1, 1 / 3, 6.0),
        ("shipped", "created", 1, 1, 1.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def five_orders(tmp_path_factory):
    def generate_status_events(order_id, **statuses):
        for hour, status in statuses.items():
            yield order(order_id, status=status), f"2019-01-01 0{hour[1]}:00"

    shipping_limit = {"limit": "2018-01-03 00:00:00"}
    before_purchase = "2018-02-01 09:59:00"
    shipped_times = {
        "approved": "2018-02-01 11:00:00",
        "carrier": "2018-02-02 00:00:00",
    }
    status_events = [
        *generate_status_events(
            "x", h0="created", h1="created", h2="shipped", h3="created", h7="shipped"
        ),
        *generate_status_events("y", h0="created", h1=None, h6="canceled"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("five_orders"),
        raw_orders=[
            *[order("a", carrier="2018-01-03 00:00:00")] * 2,
            order(
                "b",
                "c2",
                carrier="2018-01-04 12:00:00",
                delivered="2018-01-14 08:00:00",
            ),
            order("c", delivered=None, **FEBRUARY_ORDER_TIMES),
            order(
                "d",
                "c2",
                "canceled",
                delivered=None,
                **shipped_times,
                **FEBRUARY_ORDER_TIMES,
            ),
            order(
                "e",
                "c2",
                "created",
                approved=before_purchase,
                delivered="",
                **FEBRUARY_ORDER_TIMES,
            ),
        ],
        raw_order_items=[
            item("a", **shipping_limit),
            *[item("b", price="50", **shipping_limit)] * 2,
            item("b", "2", "unknown", "s2", price="40", freight="20"),
            item("c", seller="s2", price="10", freight="1"),
            item("d", seller="s2", price="5", freight="9"),
        ],
        raw_order_reviews=[
            review("a", "5"),
            review("a", "10", "r2"),
            review("b", "1", "r3"),
            review("b", "3", "r4", answered="2018-01-20 00:00:00"),
        ],
        raw_customers=[customer("c1"), customer("c2", "bia", "RJ", "20000")],
        raw_sellers=[seller("s1"), seller("s2", zip_prefix="unplaced")],
        raw_geolocation=[point("01000", "0", "10"), point("20000", "0", "13")],
        raw_products=[product("p1")],
        raw_category_translation=[("livros", "books")],
        order_updates=[
            *(update(seq, *event) for seq, event in enumerate(status_events)),
            deletion(99, "y", "2019-01-01 03:00"),
        ],
    )


@pytest.fixture
def one_slow_order(shop):
    """Create fifteen 5-day deliveries and one 21-day outlier (mean 6, standard deviation 4)."""
    typical_orders = [order(f"o{i}") for i in range(15)]
    return shop(
        raw_orders=[*typical_orders, order("slow", delivered="2018-01-22 00:00:00")]
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, five_orders, name):
    assert_rows_equal(JOBS[name](spark, five_orders), EXPECTED[name])


def test_only_duplicate_order_fails_mart_checks(spark, five_orders):
    report_df = JOBS["dq_mart_report"](spark, five_orders)
    failed_df = report_df.filter("NOT passed").drop("passed")
    assert_rows_equal(failed_df, [("logistics_efficiency", "order_id", "unique", 1)])
    assert report_df.count() == 23


def test_column_profile_counts_raw_string_values(spark, five_orders):
    profile_df = JOBS["raw_column_profile"](spark, five_orders).drop("table_name")
    expected = [
        ("order_delivered_customer_date", 6, 2, 3, 19, "2018-01-06 10:00:00", 2),
        ("review_score", 4, 0, 4, 2, "1", 1),
        ("review_comment_title", 4, 4, 0, None, None, 0),
    ]
    assert_rows_equal(
        profile_df.filter(profile_df.column_name.isin([row[0] for row in expected])),
        expected,
    )


def test_delivery_outliers_include_baseline_statistics(spark, one_slow_order):
    outliers_df = JOBS["delivery_outliers"](spark, one_slow_order)
    assert_rows_equal(outliers_df, [("slow", 21.0, 6.0, 4.0, 18.0, 3.75)])


def test_no_outliers_check_fails_on_unfiltered_deliveries(spark, one_slow_order):
    catalog = Warehouse(spark, one_slow_order).rows
    checks = [
        c for c in ASSETS["logistics_efficiency"].checks if c.name == "no_outliers"
    ]
    (result,) = run_checks(
        "untrimmed", compute_delivery_durations(catalog("stg_orders")), checks, catalog
    )
    assert (result.violations, result.passed) == (1, False)


def test_freight_check_fails_when_freight_exceeds_price(spark, five_orders):
    catalog = Warehouse(spark, five_orders).rows
    checks = [
        c for c in ASSETS["stg_order_items"].checks if c.name == "freight_within_price"
    ]
    unfiltered_df = parse_order_items(catalog("raw_order_items"))
    (result,) = run_checks("unfiltered", unfiltered_df, checks, catalog)
    assert (result.violations, result.passed) == (1, False)


def test_weekly_delay_anomaly_requires_baseline_of_thirty_recent_orders(spark, shop):
    days = ["01-05"] * 15 + ["01-07"] * 15 + ["01-10", "03-05"]
    orders = [
        order(f"o{i}", delivered=f"2018-{day} 12:00:00") for i, day in enumerate(days)
    ]
    source = shop(raw_orders=orders, raw_customers=[customer("c1")])
    assert_rows_equal(
        JOBS["weekly_delay_anomalies"](spark, source),
        [
            ("SP", JANUARY, 30, 5.0, 0, None, None, False),
            ("SP", date(2018, 1, 8), 1, 9.0, 30, 5.0, sqrt(30 / 29), True),
            ("SP", date(2018, 3, 5), 1, 63.0, 1, 9.0, None, False),
        ],
    )


def test_bigint_sum_overflow_returns_null_without_failing_job(spark, shop):
    overflow_items = [item("a", item_id, price="90000000000000000") for item_id in "12"]
    source = shop(
        raw_orders=[order("a")],
        raw_order_items=overflow_items,
        raw_order_payments=[payment("a", "1")],
    )
    reconciled_df = JOBS["payment_reconciliation"](spark, source)
    assert_rows_equal(reconciled_df, [("a", None, 100, None, "underpaid")])
    assert_rows_equal(
        JOBS["seller_revenue_share"](spark, source), [("s1", None, 1, 1.0, 1.0)]
    )
