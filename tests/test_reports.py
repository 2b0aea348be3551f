"""Boundary condition tests for reports, using small inputs and hand-calculated results."""

from datetime import date

from shiplens.customers.loyalty import repeat_after_late_delivery
from shiplens.customers.value import customer_lifetime_value
from shiplens.delivery.backlog import daily_backlog
from shiplens.delivery.outliers import sigma_trim_by_state
from shiplens.delivery.promises import late_delivery_causes, promise_calibration
from shiplens.sales.orders import order_fact, payment_reconciliation
from shiplens.sales.revenue import revenue_rollup
from shiplens.sellers.punctuality import rolling_late_rate, seller_history_at_purchase
from shiplens.sources.tables import Table
from tests.support.compare import assert_rows_equal
from tests.support.tables import customer, item, order, payment, point, product, review


def noon(day):
    return f"{day} 12:00:00"


def test_order_is_open_until_delivered_and_overdue_from_estimated_date(spark, shop):
    orders = [
        order("slow", delivered=noon("2018-01-20")),
        order("same day", purchased=noon("2018-01-11"), delivered=noon("2018-01-11")),
        order(
            "unpromised", purchased=noon("2018-01-20"), delivered=None, estimate=None
        ),
    ]
    assert_rows_equal(
        daily_backlog(spark, shop(raw_orders=orders)).drop("customer_state"),
        [
            (date(2018, 1, 1), 1, 0, 0.0),
            (date(2018, 1, 11), 1, 1, 10.0),
            (date(2018, 1, 20), 1, 0, 0.0),
        ],
    )


def test_outlier_trimming_uses_per_state_baseline(spark, shop, target):
    normal_ids = [f"o{i}" for i in range(20)]
    slow_delivery = {"delivered": noon("2018-03-01")}
    source = shop(
        raw_orders=[
            *map(order, normal_ids),
            order("lost", **slow_delivery),
            order("far", "c2", **slow_delivery),
        ],
        raw_customers=[customer("c1"), customer("c2", state="AM")],
    )
    summary_df = sigma_trim_by_state(spark, source, target)
    assert_rows_equal(
        summary_df.select("customer_state", "trimmed_high"), [("SP", 1), ("AM", 0)]
    )
    inliers_df = Table(spark, target, "state_trimmed_orders").read()
    assert_rows_equal(
        inliers_df.select("order_id"),
        [(order_id,) for order_id in [*normal_ids, "far"]],
    )


def test_calibration_returns_minimum_shift_meeting_on_time_target(spark, shop):
    orders = [
        order(f"o{day}", delivered=noon(f"2018-01-{day:02}")) for day in (7, 9, 12, 20)
    ]
    source = shop(raw_orders=orders, raw_customers=[customer("c1")])
    assert_rows_equal(
        promise_calibration(spark, source, on_time_percent=75), [("SP", 4, 0.5, 1)]
    )
    assert_rows_equal(
        promise_calibration(spark, source, on_time_percent=50), [("SP", 4, 0.5, -2)]
    )


def test_delay_is_attributed_to_largest_overrun_not_longest_stage(spark, shop):
    approved = "2018-01-01 11:00:00"
    orders = [
        order(
            "usual",
            approved=approved,
            carrier=noon("2018-01-02"),
            delivered=noon("2018-01-10"),
        ),
        order(
            "late",
            approved=approved,
            carrier=noon("2018-01-05"),
            delivered=noon("2018-01-14"),
        ),
    ]
    causes_df = late_delivery_causes(
        spark, shop(raw_orders=orders, raw_customers=[customer("c1")])
    )
    assert_rows_equal(causes_df, [("SP", "handling", 1, 3.0, 72.0, 1.0)])


def test_rolling_late_rate_window_spans_28_days(spark, shop):
    days = ["2018-01-01", "2018-01-28", "2018-01-29"]
    orders = [order(day, delivered=noon(day)) for day in days]
    rates_df = rolling_late_rate(
        spark, shop(raw_orders=orders, raw_order_items=map(item, days))
    )
    assert_rows_equal(
        rates_df.select("shipments_28d", "late_28d"), [(1, 0), (2, 1), (2, 2)]
    )


def test_seller_history_includes_only_deliveries_strictly_before_purchase(spark, shop):
    orders = [
        order("a", delivered="2018-01-06 10:00:00"),
        order("b", status="canceled", purchased="2018-01-06 10:00:00"),
        order("c", status="created", purchased="2018-01-06 10:00:01"),
    ]
    source = shop(raw_orders=orders, raw_order_items=map(item, "abc"))
    assert_rows_equal(
        seller_history_at_purchase(spark, source).drop("seller_id"),
        [("a", 0, None, None), ("b", 0, None, None), ("c", 1, 5.0, 0.0)],
    )


def test_first_year_value_excludes_orders_after_day_364(spark, shop):
    days = ["2017-01-01", "2017-12-31", "2018-01-01"]
    source = shop(
        raw_orders=[order(day, purchased=noon(day)) for day in days],
        raw_order_items=map(item, days + days),
        raw_customers=[customer("c1")],
    )
    ltv_df = customer_lifetime_value(spark, source)
    assert_rows_equal(
        ltv_df.select("lifetime_value", "first_year_value"), [(330.0, 220.0)]
    )


def test_repeat_purchase_counts_only_within_180_days_after_first_delivery(spark, shop):
    second_purchases = {
        "same day": "2018-01-06",
        "day 180": "2018-07-05",
        "day 181": "2018-07-06",
    }
    orders = [order(name, name) for name in second_purchases]
    orders += [
        order(day, name, purchased=noon(day)) for name, day in second_purchases.items()
    ]
    customers = [customer(name, person=name, state=name) for name in second_purchases]
    rates_df = repeat_after_late_delivery(
        spark, shop(raw_orders=orders, raw_customers=customers)
    )
    assert_rows_equal(
        rates_df.select("customer_state", "returned_people"),
        zip(second_purchases, [0, 1, 0]),
    )


def test_order_fact_joins_items_payments_and_reviews_without_fan_out(spark, shop):
    source = shop(
        raw_orders=[order("a")] * 2,
        raw_customers=[customer("c1")],
        raw_geolocation=[
            point("01000", lat, "-46") for lat in ("-24", "-23", "23", "91")
        ],
        raw_order_items=[item("a"), item("a"), item("a", "2")],
        raw_order_payments=[payment("a", "110"), payment("a", "110", "2")],
        raw_order_reviews=[review("a", "5"), review("a", "2"), review("a", "10")],
    )
    fact_df = order_fact(spark, source)
    metrics_df = fact_df.select(fact_df.columns[5:])
    assert_rows_equal(metrics_df, [(-23.0, -46.0, 2, 200.0, 20.0, 220.0, 2, 3.5, -5)])


def test_payments_are_reconciled_to_the_nearest_cent(spark, shop):
    amount_by_outcome = {
        "matched": "110.014",
        "overpaid": "110.015",
        "underpaid": "109.98",
        "unreadable": "110,00",
        "no_items": "1",
    }
    outcomes = [*amount_by_outcome, "no_payment"]
    source = shop(
        raw_order_items=[item(name) for name in outcomes if name != "no_items"],
        raw_order_payments=[
            payment(name, value) for name, value in amount_by_outcome.items()
        ],
    )
    actual_df = payment_reconciliation(spark, source).select("order_id", "outcome")
    assert_rows_equal(actual_df, zip(outcomes, outcomes))


def test_multi_category_order_counts_once_per_subtotal(spark, shop):
    source = shop(
        raw_orders=[order("a")],
        raw_order_items=[item("a"), item("a", product="unknown")],
        raw_products=[product("p1")],
    )
    assert_rows_equal(
        revenue_rollup(spark, source).select(
            "level", "category", "item_count", "order_count"
        ),
        [
            (3, "livros", 1, 1),
            (3, None, 1, 1),
            *((level, None, 2, 1) for level in range(3)),
        ],
    )
