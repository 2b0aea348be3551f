import json

import pytest

from shiplens.operators.frames import create_literal_df
from shiplens.quality import checks
from shiplens.quality.keys import dq_duplicate_keys
from shiplens.quality.values import dq_raw_values, dq_unknown_statuses
from shiplens.sources.tables import Table
from tests.support.compare import assert_rows_equal, rows
from tests.support.tables import item, order, point, review

ROWS = [("a", 1), ("a", 0), ("a", -1), ("x", None), (None, 5), (None, 5)]


def run_check(spark, check, values):
    df = create_literal_df(spark, values, "code string, amount int")
    reference_df = create_literal_df(spark, [("a",), ("a",)], "code string")
    (result,) = checks.run_checks("asset", df, [check], {"known": reference_df}.get)
    return result.violations, result.passed


@pytest.mark.parametrize(
    ("check", "violations", "passes_when_empty"),
    [
        (checks.not_null("code"), 2, True),
        (checks.unique("code"), 1, True),
        (checks.positive("amount"), 2, True),
        (checks.accepted_values("code", ["a"]), 1, True),
        (checks.references("is_known", "code", "known"), 3, True),
        (checks.no_rows_match("is_modest", "amount", "amount > 9"), 0, False),
        (
            checks.sql_check(
                "adds_up", "amount", "SELECT sum(amount) = 10 FROM {rows}"
            ),
            0,
            False,
        ),
        (
            checks.sql_check("is_short", "code", "SELECT count(*) < 3 FROM {rows}"),
            1,
            True,
        ),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_checks_count_violations_and_handle_empty_input(
    spark, check, violations, passes_when_empty
):
    assert run_check(spark, check, ROWS) == (violations, violations == 0)
    assert run_check(spark, check, [])[1] == passes_when_empty


@pytest.mark.parametrize("declared", ["id int", "key bigint", "id bigint, note string"])
def test_require_schema_rejects_column_or_type_mismatch(spark, declared):
    checks.require_schema("asset", spark.range(1), "id bigint")
    with pytest.raises(checks.DataQualityError, match="declared"):
        checks.require_schema("asset", spark.range(1), declared)


def test_invalid_values_are_quarantined_with_column_and_record(spark, shop, target):
    source = shop(
        raw_orders=[order("a", approved="2018-02-30 00:00:00", carrier="")] * 2,
        raw_order_items=[item("a", price="NaN", freight="0")],
        raw_geolocation=[point("01000", "-90", "180")],
    )
    dq_raw_values(spark, source, target)
    quarantine_df = Table(spark, f"{target}/quarantine", "raw_values").read()
    actual = {
        (table, column, json.loads(record)[column], verdict, row_count)
        for table, column, verdict, record, row_count in rows(quarantine_df)
    }
    assert actual == {
        ("raw_orders", "order_approved_at", "2018-02-30 00:00:00", "unreadable", 2),
        ("raw_order_items", "price", "NaN", "unreadable", 1),
        ("raw_order_items", "freight_value", "0", "out_of_range", 1),
    }
    assert {json.loads(row.record)["order_id"] for row in quarantine_df.collect()} == {
        "a"
    }


def test_duplicate_key_report_distinguishes_exact_duplicates_from_conflicts(
    spark, shop
):
    source = shop(
        raw_orders=[order("a")] * 3,
        raw_order_reviews=[
            review(None, "5", message=""),
            review(None, "5", message=None),
        ],
    )
    duplicates_df = dq_duplicate_keys(spark, source)
    assert_rows_equal(
        duplicates_df, [("order", "a", None, 3, 1), ("review", "r1", None, 2, 2)]
    )


def test_status_suggestions_normalize_only_spaces_and_ascii_case(spark, shop):
    statuses = [" Shipped ", "\tshipped", "SHİPPED", "shipped", None]
    source = shop(
        raw_orders=[order(f"o{n}", status=status) for n, status in enumerate(statuses)]
    )
    suggestions_df = dq_unknown_statuses(spark, source).select(
        "order_status", "suggested_status"
    )
    assert_rows_equal(suggestions_df, zip(statuses, ["shipped", None, None]))
