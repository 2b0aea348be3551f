from pathlib import Path

import pytest

from shiplens.plans import dashboard, publish, warehouse
from shiplens.plans.assets import ASSETS, build_stages
from shiplens.plans.catalog import register_in_catalog
from shiplens.plans.warehouse import Warehouse, warehouse_build, warehouse_build_resume
from shiplens.quality.checks import DataQualityError, run_checks
from shiplens.sources.tables import MissingTableError, Table
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_rows_equal,
    query_duckdb,
    rows,
)
from tests.support.tables import add_file, customer, item, order, product, rewrite_file


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_assets_are_built_in_dependency_order():
    built = set()
    for stage in build_stages():
        assert all(ASSETS.keys() & ASSETS[name].depends_on <= built for name in stage)
        built.update(stage)
    assert built == ASSETS.keys()


def test_build_reports_all_missing_raw_tables_before_writing(spark, tmp_path, target):
    add_file(tmp_path, "raw_orders", [order("a")])
    with pytest.raises(MissingTableError, match="raw_customers, raw_order_items"):
        warehouse_build(spark, str(tmp_path), target)
    assert not Path(target).exists()


def test_build_resumes_after_crash_without_exposing_partial_assets(
    spark, untidy, target, monkeypatch
):
    def crash_after_writing_logistics(asset, *args):
        if asset == "logistics_efficiency":
            raise ConnectionError("lost the cluster")
        return run_checks(asset, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "run_checks", crash_after_writing_logistics)
        warehouse_build(spark, untidy, target)
    dwh = Warehouse(spark, untidy, target)
    assert any(Path(dwh.table("logistics_efficiency").path).rglob("*.parquet"))
    assert not dwh.table("logistics_efficiency").exists()

    pending_assets = ("logistics_efficiency", "review_vs_latency")
    expected_runs = [(name, 2 if name in pending_assets else 1) for name in ASSETS]
    assert_rows_equal(
        warehouse_build_resume(spark, untidy, target).drop("row_count"), expected_runs
    )
    for name in ASSETS:
        assert_matches_reference_sql(dwh.table(name).read(), name, untidy)

    mtimes_before = get_file_mtimes(target)
    assert_rows_equal(
        warehouse_build_resume(spark, untidy, target).drop("row_count"), expected_runs
    )
    assert get_file_mtimes(target) == mtimes_before


def test_resume_rebuilds_only_assets_with_changed_inputs(spark, shop, target):
    source = shop(raw_orders=[order("a")], raw_products=[product("p1")])
    dwh = Warehouse(spark, source, target)
    asset_names = ["stg_products", "order_status_flow"]
    dwh.build(asset_names)
    add_file(source, "raw_orders", [order("b")])
    dwh.build(asset_names, resume=True)
    assert [dwh.table(name).version() for name in asset_names] == [1, 2]
    assert_rows_equal(dwh.rows("order_status_flow").select("order_count"), [(2,), (2,)])


def test_failed_blocking_check_skips_only_downstream_assets(spark, shop, target):
    source = shop(
        raw_orders=[order("a")],
        raw_customers=[customer("c1")],
        raw_order_items=[item("a"), item("unknown")],
    )
    with pytest.raises(DataQualityError, match="maps_to_order"):
        warehouse_build(spark, source, target, blocking=True)
    dwh = Warehouse(spark, source, target)
    skipped_assets = {name for name in ASSETS if not dwh.table(name).exists()}
    assert skipped_assets == {
        "logistics_efficiency",
        "review_vs_latency",
        "seller_performance",
    }


@pytest.mark.parametrize(
    ("job", "column"),
    [(publish.stg_orders, "order_approved_at"), (publish.stg_order_items, "price")],
)
def test_unparseable_values_are_counted_or_raise_in_strict_mode(
    spark, shop, target, job, column
):
    source = shop(
        raw_orders=[order("a", approved="soon", carrier="")],
        raw_order_items=[item("a", price="12,50", freight="")],
    )
    dwh = Warehouse(spark, source, target)
    with pytest.raises(DataQualityError, match=column):
        job(spark, source, target, strict=True)
    assert not dwh.table(job.__name__).exists()
    job(spark, source, target)
    counts = dwh.unreadable_values(job.__name__)
    assert counts[column] == sum(counts.values()) == 1


def test_blocking_report_is_written_before_raising(spark, shop, target):
    with pytest.raises(DataQualityError, match="unique"):
        publish.dq_staging_report(
            spark, shop(raw_orders=[order("a")] * 2), target, blocking=True
        )
    assert Table(spark, f"{target}/checks", "staging_report").read().count() == 19


def test_assets_can_be_queried_as_views(spark, shop):
    Warehouse(spark, shop(raw_orders=[order("a")])).register_views(["stg_orders"])
    assert_rows_equal(spark.sql("SELECT order_id FROM stg_orders"), [("a",)])


def test_catalog_views_reflect_latest_build(spark, shop, target):
    source = shop(raw_customers=[customer("c1")])
    dwh = Warehouse(spark, source, target)
    sql = "SELECT count(*) FROM shop_staging.orders JOIN shop_raw.customers USING (customer_id)"
    for order_count in (1, 2):
        add_file(source, "raw_orders", [order(f"o{order_count}")])
        dwh.build(["stg_orders", "order_status_flow"])
        assert "shop_mart.order_status_flow" in register_in_catalog(dwh, prefix="shop_")
        assert_rows_equal(spark.newSession().sql(sql), [(order_count,)])


def test_extracts_are_sorted_and_reuse_materialized_mart(spark, shop, target):
    source = shop(
        raw_orders=[order("a"), order("b", "c2"), order("c", "c3", delivered=None)],
        raw_customers=[
            customer("c1", state=None),
            customer("c2"),
            customer("c3", state="TO"),
        ],
    )
    publish.geo_delivery_delay(spark, source, target)
    for _ in range(2):
        ranked_df = dashboard.geo_delay_ranked(spark, source, target)
        assert rows(ranked_df) == [
            (1, "TO", 0.0, 1),
            (2, "SP", -5.0, 1),
            (3, None, -5.0, 1),
        ]
    assert Warehouse(spark, source, target).table("geo_delivery_delay").version() == 1


def test_same_size_file_rewrite_invalidates_mart(spark, shop, target):
    source = shop(raw_orders=[order("a")], raw_customers=[customer("c1", state="SP")])
    dashboard.geo_delay_ranked(spark, source, target)
    rewrite_file(source, "raw_customers", [customer("c1", state="RJ")])
    assert rows(dashboard.geo_delay_ranked(spark, source, target)) == [
        (1, "RJ", -5.0, 1)
    ]


def test_scatter_sample_is_representative_of_each_score_stratum(spark, sample):
    population_pdf = query_duckdb(
        sample, "FROM orders", orders="reviewed_latency"
    ).to_pandas()
    population_pdf["stratum"] = (
        (population_pdf.review_score + 0.5).floordiv(1).clip(1, 5).astype("int64")
    )
    sample_pdf = dashboard.review_scatter_sample(spark, sample).toPandas()
    assert (
        len(sample_pdf.merge(population_pdf))
        == sample_pdf.order_id.nunique()
        == len(sample_pdf)
    )
    for stratum, stratum_orders in population_pdf.groupby("stratum"):
        stratum_sample = sample_pdf[sample_pdf.stratum == stratum]
        assert len(stratum_sample) == min(len(stratum_orders), 500)
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum_orders))
        sampling_error = abs(
            stratum_sample.latency_days.mean() - stratum_orders.latency_days.mean()
        )
        assert sampling_error <= 0.2 * stratum_orders.latency_days.std(ddof=0)
