import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lag,
    lead,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from shiplens.operators import ordered
from shiplens.operators.ranking import (
    pivot_smallest_values,
    latest_per_key,
    with_dense_rank,
)
from shiplens.operators.runs import collapse_runs
from tests.support.compare import assert_rows_equal, get_physical_plan, rows


@pytest.fixture
def events(spark, many_tasks):
    choice = random.Random(1).choice
    groups = ["hot"] * 12 + [None] * 6 + list("abcdefghijk")
    data = [(choice(groups), ts, choice([1, 1, 1, 2, None])) for ts in range(600)]
    return spark.createDataFrame(data, "owner string, at int, value bigint")


@pytest.mark.parametrize("by", [["owner"], []])
def test_scan_matches_builtin_window_functions(events, by):
    window = Window.partitionBy(*by).orderBy("at")
    is_run_start = (row_number().over(window) == 1) | ~col("value").eqNullSafe(
        lag("value").over(window)
    )
    expected_df = events.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum("value").over(window)),
        F.sum("value").over(Window.partitionBy(*by)),
        first("value").over(window),
        lag("value").over(window),
        lead("value").over(window),
        F.sum(is_run_start.cast("int")).over(window),
    )
    scanned_df = ordered.scan(
        events,
        by,
        ["at"],
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        first=ordered.first_value("value"),
        previous=ordered.previous_value("value"),
        next=ordered.next_value("value"),
        run=ordered.run_number("value"),
    )
    assert_rows_equal(scanned_df, rows(expected_df))


def test_scan_distributes_hot_key_across_partitions(events):
    scanned_df = ordered.scan(events, ["owner"], ["at"], number=ordered.row_number())
    hot_key_df = scanned_df.withColumn("task", spark_partition_id()).filter(
        "owner = 'hot'"
    )
    assert hot_key_df.select("task").distinct().count() >= 3


@pytest.mark.parametrize(
    ("descending", "ranks"), [(False, [1, 2, 3]), (True, [2, 1, 3])]
)
def test_dense_rank_preserves_ties_across_partitions_with_nulls_last(
    events, descending, ranks
):
    ranked_df = with_dense_rank(events, "rank", "value", "at", descending=descending)
    assert_rows_equal(
        ranked_df.select("value", "rank").distinct(), zip([1, 2, None], ranks)
    )


def test_pivot_smallest_values_keeps_ties_and_limits_before_shuffle(spark):
    data = [("a", 5), ("a", 5), ("a", 9), ("b", 7), (None, 2), (None, 1)]
    df = spark.createDataFrame(data, "owner string, at int")
    earliest_df = pivot_smallest_values(df, ["owner"], "at", ["first", "second"])
    assert_rows_equal(earliest_df, [("a", 5, 5), ("b", 7, None), (None, 1, 2)])
    assert "2, Partial" in get_physical_plan(earliest_df)


def test_latest_per_key_treats_null_as_oldest(spark):
    versions = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, None, "z"),
    ]
    df = spark.createDataFrame(versions, "key string, at int, id int, note string")
    assert_rows_equal(latest_per_key(df, ["key"], ["at", "id"]), versions[2:])


def test_nonconsecutive_repeated_value_starts_new_run(spark, many_tasks):
    states = [("k", ts, state) for ts, state in enumerate(["x", "x", None, None, "x"])]
    df = spark.createDataFrame(states, "key string, at int, state string")
    assert_rows_equal(
        collapse_runs(df, ["key"], ["at"], "state"),
        [
            ("k", 1, "x", 2, 0, 2, None),
            ("k", 2, None, 2, 2, 4, "x"),
            ("k", 3, "x", 1, 4, None, None),
        ],
    )
