"""Query plan tests for problems that would only surface on large or skewed tables."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from shiplens.marts.logistics import score_deliveries
from shiplens.marts.sellers import rate_sellers
from shiplens.operators.joins import ROWS_PER_SALT
from shiplens.operators.sampling import stratified_sample
from shiplens.plans import publish, warehouse
from shiplens.plans.changes import find_changed_keys
from shiplens.plans.warehouse import Warehouse
from shiplens.quality.checks import references, run_checks, unique
from shiplens.sources.scratch import spill
from shiplens.staging.marketplace import Marketplace
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.tables import item, order
from tests.support.traffic import shuffled


def rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_skewed_join_key_is_spread_across_partitions_without_row_loss(
    spark, shop, settings, many_tasks
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "31",
        }
    )
    dwh = Warehouse(
        spark, shop(raw_orders=[order("a")], raw_order_items=[item("a")] * 2)
    )
    copy_index = explode(sequence(lit(1), lit(1_000_000)))
    skewed_df = spill(
        dwh.rows("stg_orders").withColumn("copy", copy_index).drop("copy")
    )
    scored_df = score_deliveries(skewed_df, dwh.rows("stg_order_items"))
    partition_sizes = rows_per_partition(
        scored_df.filter("coalesce(freight_total, 0) = 20")
    )
    assert (
        sum(partition_sizes) == 1_000_000 and max(partition_sizes) <= 2 * ROWS_PER_SALT
    )


def test_large_stratum_sample_avoids_single_partition_sort(spark, many_tasks):
    df = spark.range(8000).withColumn("stratum", lit(1))
    sample_df = stratified_sample(df, "stratum", "id", 4000)
    assert max(rows_per_partition(sample_df)) < 2000
    expected_df = df.orderBy(xxhash64("id")).limit(4000).select("id")
    assert_rows_equal(sample_df.select("id"), expected_df.collect())


def test_orders_are_filtered_before_shuffle_and_deduplicated_without_sorting(
    spark, sample
):
    plan = get_physical_plan(
        Marketplace(spark, sample).sales().select("customer_id", "purchase_ts")
    )
    assert "Sort" not in plan and plan.index("Exchange") < plan.index("Filter")
    assert "order_approved_at" not in plan


@pytest.mark.parametrize(
    "job",
    [warehouse.warehouse_build, publish.dq_mart_report, publish.logistics_efficiency],
)
def test_raw_orders_and_items_are_scanned_once(
    spark, untidy, settings, monkeypatch, job
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans = []
    original_write = DataFrameWriter.parquet

    def record_scans(df):
        for table in ("raw_orders", "raw_order_items"):
            scans.extend([table] * get_physical_plan(df).count(f"/{table}.parquet"))

    def spy_write(writer, *args, **kwargs):
        record_scans(writer._df)
        original_write(writer, *args, **kwargs)

    def spy_run_checks(asset, df, checks, catalog):
        record_scans(df.agg(*[check.violations(df, catalog) for check in checks]))
        return run_checks(asset, df, checks, catalog)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(warehouse, "run_checks", spy_run_checks)
    job(spark, untidy)
    assert Counter(scans) == {"raw_orders": 1, "raw_order_items": 1}


def test_change_detection_shuffles_each_key_once_per_side(spark):
    before_df = spill(
        spark.range(5000).withColumns({"note": lit("a"), "x": col("id") + 1.0})
    )
    delta = when(col("id") == 1, 1e-12).when(col("id") == 2, 0.5).otherwise(0)
    note = when(col("id") != 3, "a")
    after_df = spill(before_df.withColumns({"note": note, "x": col("x") + delta}))
    with shuffled(spark) as shuffle_metrics:
        assert_rows_equal(
            find_changed_keys(before_df, after_df), [(2, "changed"), (3, "changed")]
        )
    assert 5000 <= shuffle_metrics["rows"] < 11_000


def test_key_checks_do_not_shuffle_full_id_strings(spark):
    ids_df = spark.range(5003).select(
        sha2((col("id") % 5000).cast("string"), 512).alias("id")
    )
    ids_df = ids_df.union(spark.range(2).select(lit(None)))
    checks = [unique("id"), references("known", "id", "ids")]
    with shuffled(spark) as shuffle_metrics:
        results = run_checks("ids", ids_df, checks, lambda _: ids_df)
    assert [result.violations for result in results] == [3, 2]
    assert 0 < shuffle_metrics["bytes"] < 32 * shuffle_metrics["rows"]


def test_rate_sellers_shuffles_orders_and_items_once(spark, shop, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dwh = Warehouse(spark, shop(raw_orders=[order("a")], raw_order_items=[item("a")]))
    order_ids = explode(sequence(lit(1), lit(5000)).cast("array<string>"))
    orders_df, items_df = (
        spill(dwh.rows(name).withColumn("order_id", order_ids))
        for name in ("stg_orders", "stg_order_items")
    )
    with shuffled(spark) as shuffle_metrics:
        ratings_df = rate_sellers(orders_df, items_df, dwh.rows("raw_order_reviews"))
        assert_rows_equal(ratings_df.select("delivered_orders"), [(5000,)])
    assert 5000 <= shuffle_metrics["rows"] < 11_000
