"""Test staging tables and marts on hand-written rows against manually computed results."""

from datetime import datetime

import pytest

from shiplens.marts.geo_delay import delay_by_state
from shiplens.marts.status_flow import StatusTransition, count_steps
from shiplens.plans.warehouse import Warehouse
from shiplens.staging.orders import DELIVERED_TS, stage_orders
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.tables import customer, item, order, product, review


@pytest.fixture
def views(spark, shop):
    """Return a factory that takes raw rows and builds a by-name reader of raw tables and assets."""
    return lambda **tables: Warehouse(spark, shop(**tables)).rows


def test_imputes_delivery_time_from_estimate_only_for_delivered_orders(views):
    orders = [
        order("filled", delivered="NaT"),
        order("shipped", status="shipped", delivered=None),
        order("shouted", status="DELIVERED", delivered=None),
        order("blank", delivered=None, estimate=""),
    ]
    staged_df = stage_orders(views(raw_orders=orders)("raw_orders"), flag_imputed=True)
    assert_rows_equal(
        staged_df.select("order_id", DELIVERED_TS, "is_imputed"),
        [
            ("filled", datetime(2018, 1, 11), True),
            *((row[0], None, False) for row in orders[1:]),
        ],
    )


def test_staged_items_require_positive_freight_not_exceeding_price(views):
    amounts = [
        ("10", "0"),
        ("10", "10"),
        ("10", "10.01"),
        ("0", "0"),
        (None, "1"),
        ("12,50", "1"),
    ]
    items = [
        item("a", line="x", price=price, freight=freight) for price, freight in amounts
    ]
    staged_df = views(raw_order_items=items)("stg_order_items")
    assert_rows_equal(staged_df, [("a", None, "p1", "s1", None, 10.0, 10.0)])


def test_untranslated_categories_fall_back_to_original_name(views):
    categories = ["livros", "Livros", "moveis", "jogos", None]
    staged_df = views(
        raw_products=[product(f"p{i}", name) for i, name in enumerate(categories)],
        raw_category_translation=[("livros", "books"), ("moveis", None), ("jogos", "")],
    )("stg_products")
    assert_rows_equal(
        staged_df.select("product_category_name", "product_category_name_en"),
        zip(categories, ["books", "Livros", "moveis", "", None]),
    )


@pytest.mark.parametrize(
    ("found", "counts"),
    [
        ([], [None, None]),
        (["canceled", None], [0, 0]),
        (["shipped", "delivered", "Shipped"], [2, 1]),
    ],
)
def test_status_flow_counts(views, found, counts):
    orders = [order(f"o{i}", status=status) for i, status in enumerate(found)]
    flow_df = views(raw_orders=orders)("order_status_flow")
    assert_rows_equal(
        flow_df, zip(["purchased", "shipped"], ["shipped", "delivered"], counts)
    )


def test_transition_counts_use_single_scan_of_status_column(views):
    transitions = [
        StatusTransition("purchased", end, (end,))
        for end in ("canceled", "shipped", "delivered")
    ]
    flow_df = count_steps(views(raw_orders=[order("a")])("stg_orders"), transitions)
    assert get_physical_plan(flow_df).count("FileScan") == 1
    assert "ReadSchema: struct<order_status:string>" in get_physical_plan(flow_df)
    assert_rows_equal(flow_df.select("order_count"), [(0,), (0,), (1,)])


@pytest.mark.parametrize(("mode", "mean"), [("calendar", -2.5), ("elapsed", -2.0)])
def test_delay_by_state(views, mode, mean):
    read = views(
        raw_orders=[
            order("early"),
            order("filled", delivered=None),
            order("stranger", "c9"),
        ],
        raw_customers=[customer("c1", state=None)],
    )
    assert_rows_equal(
        delay_by_state(read("stg_orders"), read("raw_customers"), mode),
        [(None, mean, 2)],
    )


def test_logistics_excludes_only_slow_delivery_outliers(views):
    orders = [
        *(order(f"usual{i}") for i in range(30)),
        order("late", delivered="2018-01-14 01:00:00"),
        order("undated", purchased=None),
        order("lost", delivered="2018-12-01 00:00:00"),
    ]
    items = [
        item("late"),
        item("late", "2", price="300", freight="50"),
        item("late", freight="0"),
    ]
    mart_df = views(raw_orders=orders, raw_order_items=items)("logistics_efficiency")
    assert_rows_equal(
        mart_df.filter("order_id NOT LIKE 'usual%'").select(
            "order_id", *mart_df.columns[5:]
        ),
        [
            ("late", 13.0, 10.0, 3.0, 0.7, 0.15, 400.0, 60.0),
            ("undated", None, None, -5.0, None, None, None, None),
        ],
    )


def test_averages_reviews_per_order_and_keeps_unreviewed_orders(views):
    mart_df = views(
        raw_orders=[order("a"), order("a"), order("b")],
        raw_order_reviews=[
            review("z", "1"),
            *(review("a", score) for score in ("5", "2", "good")),
        ],
    )("review_vs_latency")
    assert_rows_equal(mart_df, [("a", 3.5, -5.0), ("b", None, -5.0)])


def test_retention_groups_by_unique_customer_and_ignores_cancellations(views):
    mart_df = views(
        raw_orders=[
            order("a", "c1", "canceled", "2017-01-01 00:00:00"),
            order("b", "c1", "shipped", "2018-01-01 23:00:00"),
            order("c", "c2", "approved", "2018-01-02 01:00:00"),
            order("d", "c2", "approved", "2018-06-01 00:00:00"),
            order("e", "c3"),
        ],
        raw_customers=[customer("c1"), customer("c2"), customer("c3", "bo")],
    )("customer_retention")
    assert_rows_equal(
        mart_df,
        [
            ("ana", datetime(2018, 1, 1, 23), datetime(2018, 1, 2, 1), 1.0, True),
            ("bo", datetime(2018, 1, 1, 10), None, None, False),
        ],
    )


def test_weights_orders_by_review_count_and_ranks_unreviewed_sellers_last(views):
    mart_df = views(
        raw_orders=[*map(order, "acd"), order("b", delivered="2018-01-12 00:00:00")],
        raw_order_items=[
            *map(item, "aab"),
            item("c", seller="s2"),
            item("d", seller=None),
        ],
        raw_order_reviews=[review("a", "5"), review("a", "3"), review("d", "1")],
    )("seller_performance")
    assert_rows_equal(
        mart_df,
        [
            ("s1", 4.0, 7.0, 2, 1, 3),
            ("s2", None, 5.0, 1, 3, 1),
            (None, 1.0, 5.0, 1, 2, 1),
        ],
    )
