from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from shiplens.concurrency import run_concurrently
from shiplens.operators.frames import create_literal_df
from shiplens.sources import files, scratch
from shiplens.sources.raw import RawTables
from shiplens.sources.tables import KeyedTable, Manifest, MissingTableError, Table
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.crashes import crash_before_publishing, remove_old_versions


@pytest.fixture
def table(spark, target):
    return Table(spark, target, "numbers")


@pytest.mark.parametrize(
    "name", ["", "../orders", "raw orders", "1st", "orders\n", "a;drop"]
)
def test_invalid_table_names_are_rejected(spark, target, name):
    with pytest.raises(ValueError, match="plain identifier"):
        Table(spark, target, name)


def test_draft_is_not_visible_until_published(spark, table):
    draft = table.draft(spark.range(2))
    with pytest.raises(MissingTableError):
        table.read()
    table.publish(draft, note="first")
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.facts() == {"note": "first"}


def test_failed_write_preserves_current_version(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).select((1 / (col("id") - 8)).alias("id")))
    assert_rows_equal(table.read(), [(0,)])


def test_replace_preserves_snapshot_isolation_for_readers(spark, table):
    snapshot_df = table.replace(spark.range(1))
    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7))
    assert_rows_equal(snapshot_df, [(0,)])
    assert_rows_equal(table.read(version=2), [(5,)])
    assert_rows_equal(table.read(), [(5,), (6,)])


def test_new_reader_resolves_latest_version(spark, target, table):
    for version in range(1, 20):
        table.publish(Manifest())
        assert Table(spark, target, "numbers").version() == version


def test_table_is_usable_after_old_versions_are_removed(spark, target, table):
    for size in (1, 2, 3):
        table.replace(spark.range(size))
    remove_old_versions(table)
    reopened = Table(spark, target, "numbers")
    reopened.append(spark.range(3, 4))
    assert (reopened.version(), table.read().count()) == (4, 4)


def test_append_compacts_small_parts_without_rewriting_large_part(spark, table):
    table.append(spark.range(100, 50_000))
    (large_part,) = table.folders()
    for i in range(7):
        table.append(spark.range(i, i + 1, numPartitions=1), max_parts=4)
        assert len(table.folders()) <= 4 and large_part in table.folders()
    assert_rows_equal(table.read().filter("id < 100"), zip(range(7)))


def test_small_key_lookup_pushes_down_bucket_filter(spark, target):
    keyed_table = KeyedTable(spark, target, "values", ["id"])
    keyed_table.upsert(spark.range(50_000))
    matched_df = keyed_table.get(spark.range(7, 9)).select("id")
    assert "In(key_bucket, [" in get_physical_plan(matched_df)
    assert_rows_equal(matched_df, [(7,), (8,)])


def test_raw_tables_are_replaced_atomically(spark, target):
    raw = RawTables(spark, target)
    with crash_before_publishing("second", 1):
        raw.replace({"first": spark.range(1), "second": spark.range(1)})
    assert not raw.exists("first")
    raw.replace({"first": spark.range(2), "second": spark.range(2)})
    with crash_before_publishing("second", 2):
        raw.replace({"first": spark.range(3), "second": spark.range(3)})
    assert raw.read("first").count() == raw.read("second").count() == 2


def test_create_text_does_not_overwrite_existing_file(spark, target):
    files.create_text(spark, f"{target}/note", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{target}/note", "second")
    assert files.read_text(spark, f"{target}/note") == "first"


def test_partition_overwrite_preserves_other_partitions_and_rejects_out_of_scope_rows(
    spark, table
):
    def create_df(*values):
        return create_literal_df(spark, values, "part string, id int")

    table.replace_parts(create_df(("a", 1), ("b", 2), ("c", 3)), "part", [])
    original_folder = table.folders()["a"]
    table.replace_parts(create_df(("b", 20)), "part", ["b", "c"])
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_parts(create_df(("a", 10)), "part", ["b"])
    assert_rows_equal(table.read(), [(1,), (20,)])
    assert table.folders()["a"] == original_folder


def test_upserts_are_periodically_compacted_into_base(spark, target):
    keyed_table = KeyedTable(spark, target, "values", ["id"], max_upserts=2)
    for step in range(5):
        keyed_table.upsert(spark.range(step, step + 2).withColumn("step", lit(step)))
        assert len(keyed_table.table.folders()) <= 3
        assert_rows_equal(
            keyed_table.last_upsert().select("id"), [(step,), (step + 1,)]
        )
        assert_rows_equal(
            keyed_table.get(spark.range(step, step + 1)).select("step"), [(step,)]
        )
    assert_rows_equal(
        keyed_table.read().select("id", "step"),
        [(key, min(key, 4)) for key in range(6)],
    )


def test_spills_use_checkpoint_dir_and_only_temporary_spills_are_removed(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    long_lived_df = scratch.spill(spark.range(1))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.short_lived_spills(spark):
        scratch.spill(spark.range(1))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert_rows_equal(long_lived_df, [(0,)])


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_awaits_all_actions_before_raising(
    spark,
):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(2).count]) == [
        3,
        2,
    ]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(4).count())]
        )
    assert counts == [4]
