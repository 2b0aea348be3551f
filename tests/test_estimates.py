"""Validate approximate and iterative reports against exact results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from shiplens.delivery.timing import approx_delivery_percentiles
from shiplens.sales.products import approx_top_products
from shiplens.sellers import reach
from shiplens.sellers.rankings import seller_adjusted_speed
from shiplens.sources.tables import Table
from tests.support.compare import assert_rows_equal, query_duckdb, rows


@pytest.fixture(params=["large_sample", "untidy", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_percentiles_are_within_rank_error(spark, source):
    sql = """
        SELECT customer_state, purchase_month,
               list(date_diff('second', purchase_ts, delivered_ts) / 3600)
        FROM orders GROUP BY ALL
    """
    exact_rows = rows(query_duckdb(source, sql, orders="state_deliveries"))
    hours_by_group = {
        (state, month): np.array(hours) for state, month, hours in exact_rows
    }
    actual = rows(approx_delivery_percentiles(spark, source))
    assert {row[:2] for row in actual} == hours_by_group.keys()
    for state, month, count, *estimates in actual:
        hours = hours_by_group[state, month]
        assert count == len(hours) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (hours < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (hours <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_distinct_buyer_estimates_are_within_tolerance_across_month_ranges(
    spark, source, target
):
    sql = """
        WITH months AS (
            SELECT seller_id, purchase_month, list(customer_unique_id) AS people
            FROM purchases JOIN parcels USING (order_id) GROUP BY ALL
        )
        SELECT seller_id, purchase_month, len(people) AS bought, list_unique(people) AS buyers,
               list_unique(flatten(list(people) OVER (
                   PARTITION BY seller_id ORDER BY purchase_month RANGE INTERVAL 11 MONTH PRECEDING
               ))) AS in_year
        FROM months
    """
    exact_rows = rows(
        query_duckdb(source, sql, purchases="purchases", parcels="parcels")
    )
    expected = {row[:2]: row[2:] for row in exact_rows}
    actual = {
        row[:2]: row[2:]
        for row in rows(reach.approx_distinct_buyers(spark, source, target))
    }
    assert actual.keys() == expected.keys()
    for key, (purchases, *buyers) in actual.items():
        assert purchases == expected[key][0]
        assert buyers == pytest.approx(expected[key][1:], rel=0.05, abs=1)

    start_month = date(2017, 12, 1)
    end_month = date(2018, 11, 1)
    sketches_df = Table(spark, target, reach.SKETCH_TABLE).read()
    estimates = dict(
        rows(reach.estimate_distinct_buyers(sketches_df, start_month, end_month))
    )
    for seller, month, *_, buyers_12m in exact_rows:
        assert month != end_month or estimates[seller] == pytest.approx(
            buyers_12m, rel=0.05, abs=1
        )


def test_top_products_include_all_heavy_hitters(spark, source):
    sql = "SELECT product_id, count(*) FROM items WHERE product_id IS NOT NULL GROUP BY ALL"
    expected = dict(rows(query_duckdb(source, sql, items="stg_order_items")))
    units = sum(expected.values())
    actual = rows(approx_top_products(spark, source))
    assert {key for key in expected if expected[key] >= 0.001 * units} <= {
        row[0] for row in actual
    }
    for key, estimate, total in actual:
        assert total == units
        assert abs(estimate - expected[key]) <= 0.0005 * units <= expected[key]


def test_adjusted_speeds_match_closed_form_ridge_solution(spark, source):
    sql = "FROM parcels JOIN orders USING (order_id)"
    shipments = query_duckdb(
        source, sql, parcels="parcels", orders="state_deliveries"
    ).to_pandas()
    seller_idx, sellers = pd.factorize(shipments.seller_id)
    state_idx, states = pd.factorize(shipments.customer_state, use_na_sentinel=False)
    feature_indices = (seller_idx, len(sellers) + state_idx)
    days = shipments.delivery_days

    residual_sums = np.zeros(len(sellers) + len(states))
    normal_matrix = 10 * np.eye(len(residual_sums))
    for row_idx in feature_indices:
        np.add.at(residual_sums, row_idx, (days - days.mean()).to_numpy())
        for col_idx in feature_indices:
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    adjusted = days.mean() + np.linalg.solve(normal_matrix, residual_sums)
    by_seller = days.groupby(seller_idx)
    expected = zip(
        sellers, by_seller.size().tolist(), by_seller.mean().tolist(), adjusted.tolist()
    )
    assert_rows_equal(seller_adjusted_speed(spark, source), expected, tolerance=1e-7)
