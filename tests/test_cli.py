import json

import pytest

from shiplens import cli
from shiplens.jobs import JOBS
from shiplens.sources.raw import RawTables
from tests.support.compare import assert_rows_equal
from tests.support.csv_files import as_csv
from tests.support.tables import item, order, update


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, shop, target):
    source = shop(raw_orders=[order("a")], raw_order_items=[item("a")])
    options = ["--source", source, "--days", "7", "--output", target]
    assert cli.main(["rolling_late_rate", *options]) == 0
    assert_rows_equal(
        spark.read.parquet(target).select("seller_id", "shipments_7d"), [("s1", 1)]
    )


def test_streaming_job_accepts_files_per_batch_option(shop, target, capsys):
    source = shop(order_updates=[update(1, order("a"), "2019-01-01")])
    options = ["--source", source, "--target", target, "--files-per-batch", "1"]
    assert cli.main(["stream_status_flow", *options]) == 0
    assert "purchased" in capsys.readouterr().out


def test_returns_exit_code_1_on_failed_blocking_check_or_missing_table(shop, target):
    source = shop(raw_orders=[order("a", status="lost")])
    assert cli.main(["dq_staging_report", "--source", source, "--blocking"]) == 1
    assert cli.main(["warehouse_build", "--source", target]) == 1


def test_manifest_configures_file_pattern_and_splittable_flag(spark, tmp_path, target):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "sales-2018.csv").write_text(as_csv("orders", [order("a")]))
    manifest = tmp_path / "manifest.json"
    feed = {"file_name": "sales-*.csv", "table": "raw_orders", "splittable": True}
    manifest.write_text(json.dumps([feed]))
    options = ["--target", target, "--manifest", str(manifest), "--require-complete"]
    assert (
        cli.main(["ingest_raw_files", "--source", str(tmp_path / "export"), *options])
        == 0
    )
    assert_rows_equal(
        RawTables(spark, f"{target}/raw").read("raw_orders"), [order("a")]
    )
