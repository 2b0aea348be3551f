import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from shiplens.operators.frames import fingerprint, create_literal_df
from shiplens.operators.joins import lookup_join, find_orphan_keys
from tests.support.compare import assert_rows_equal, get_physical_plan, rows


@pytest.fixture
def facts(spark):
    return create_literal_df(
        spark, [("a",), ("a",), ("",), ("x",), (None,)], "key string"
    )


@pytest.fixture
def table(spark):
    return create_literal_df(
        spark, [("a", 1), ("", 2), (None, 3)], "key string, value int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(facts, table, how):
    assert_rows_equal(
        lookup_join(facts, table, "key", how), rows(facts.join(table, "key", how))
    )


def test_null_safe_lookup_join_matches_null_keys(facts, table):
    matched_df = lookup_join(facts, table, "key", nulls_match=True)
    assert_rows_equal(matched_df, [("a", 1), ("a", 1), ("", 2), (None, 3)])


def test_skew_join_applies_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(100_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    result_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
    assert len(result_df.collect()) == 10_000
    assert "skew=true" in get_physical_plan(result_df)


def test_null_foreign_keys_are_orphans(facts, table):
    assert_rows_equal(
        find_orphan_keys(facts, "key", table.union(table), "key"), [("x", 1), (None, 1)]
    )


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_literal_df(spark, pairs + pairs, "left string, right string")
    assert df.select(fingerprint(df.columns)).distinct().count() == len(pairs)
