"""Load CSV exports into raw tables.

The source is a folder that holds either ``csv_drops``, a table with one row per landed file, or the
CSV files themselves. The raw tables are written to ``raw/`` in the target, which downstream jobs
can use as their source. Rejected files and rows are written to ``quarantine/``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    max_by,
    octet_length,
    size,
    struct,
    when,
    zeroifnull,
)

from shiplens.concurrency import run_concurrently
from shiplens.operators.frames import create_literal_df
from shiplens.operators.joins import lookup_join
from shiplens.plans.dashboard import geo_delay_ranked
from shiplens.plans.warehouse import Warehouse
from shiplens.quality.checks import DataQualityError
from shiplens.sources.csv_feeds import (
    MANIFEST,
    Feed,
    list_folder,
    select_valid_rows,
    parse_landed_files,
    read_folder,
    select_rejected_rows,
)
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import Table

ALL_FEEDS = tuple(MANIFEST.values())


def load_feeds(
    spark: SparkSession,
    source: str,
    target: str,
    feeds: Sequence[Feed],
    quarantine_name: str,
    require_complete: bool = False,
) -> DataFrame:
    """Replace each feed's raw table and the quarantine table, and return the parsed records.

    The files are parsed once, regardless of the number of feeds. A feed without a valid file yields
    an empty table, unless ``require_complete`` fails the load before anything is replaced.
    """
    records = _parse_feeds(spark, source, feeds)
    if require_complete:
        valid_files = records.filter(col("is_file") & isnull("problem")).select(
            "table_name"
        )
        available_tables = {table for (table,) in valid_files.distinct().collect()}
        if missing_files := [
            feed.file_name for feed in feeds if feed.table not in available_tables
        ]:
            raise DataQualityError(f"The export has no sound file of {missing_files}")
    raw = RawTables(spark, f"{target}/raw")
    quarantine = Table(spark, f"{target}/quarantine", quarantine_name)
    tables = {feed.table: select_valid_rows(records, feed) for feed in feeds}
    rejected = select_rejected_rows(records)
    run_concurrently(
        spark, [lambda: raw.replace(tables), lambda: quarantine.replace(rejected)]
    )
    raw.require(tables)
    return records


def _parse_feeds(spark: SparkSession, source: str, feeds: Sequence[Feed]) -> DataFrame:
    source_tables = RawTables(spark, source)
    if source_tables.exists("csv_drops"):
        return spill(
            parse_landed_files(source_tables.read("csv_drops"), feeds),
            partition_by=["table_name"],
        )
    return read_folder(spark, source, feeds)


def _list_landed_files(
    spark: SparkSession, source: str, feeds: Sequence[Feed]
) -> DataFrame:
    """List files with ``file_id``, ``batch_id``, ``table_name``, ``bytes`` and ``arrival`` order."""
    source_tables = RawTables(spark, source)
    if not source_tables.exists("csv_drops"):
        return list_folder(spark, source, feeds).withColumn("arrival", lit(0))
    file_to_table = [
        lit(name) for feed in feeds for name in (feed.file_name, feed.table)
    ]
    return source_tables.read("csv_drops").select(
        "file_id",
        "batch_id",
        "file_name",
        create_map(*file_to_table)[col("file_name")].alias("table_name"),
        zeroifnull(octet_length("content")).alias("bytes"),
        struct("arrived_at", "file_id").alias("arrival"),
    )


def _batch_columns(files: DataFrame) -> list[str]:
    """Return the batch key columns: ``batch_id``, plus the ``export`` path for folder sources."""
    return [name for name in ("batch_id", "export") if name in files.columns]


def ingest_raw_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: Sequence[Feed] = ALL_FEEDS,
    require_complete: bool = False,
) -> DataFrame:
    """Load all feeds, replacing earlier loads, and return loaded and rejected counts per table.

    With ``require_complete``, a feed without a valid file fails the job before anything is replaced.
    """
    target = output_folder(spark, target)
    records = load_feeds(spark, source, target, feeds, "raw_files", require_complete)
    is_file = col("is_file")
    is_valid = col("problem").isNull()
    metrics = {
        "files_loaded": count_if(is_file & is_valid),
        "files_rejected": count_if(is_file & ~is_valid),
        "rows_loaded": count_if(~is_file & is_valid),
        "rows_rejected": count_if(~is_file & ~is_valid),
        "missing_fields": F.sum(
            array_size("fields") - array_size(array_compact("fields"))
        ),
    }
    counts = records.groupBy("table_name").agg(
        *[agg.alias(name) for name, agg in metrics.items()]
    )
    tables = create_literal_df(
        spark, [(feed.table,) for feed in feeds], "table_name string"
    )
    return tables.join(counts, "table_name", "left").fillna(0)


def ingest_review_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load only the review feed, and return its records with unmodified text and ``file_id``."""
    feed = MANIFEST["order_reviews"]
    records = load_feeds(
        spark, source, output_folder(spark, target), [feed], "review_files"
    )
    return select_valid_rows(records, feed, "file_id")


def raw_files_ready(
    spark: SparkSession, source: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Report which manifest files are present and non-empty in each export batch or folder."""
    files = _list_landed_files(spark, source, feeds)
    batches = files.groupBy(*_batch_columns(files)).agg(
        # The size of this set is bounded by the number of tables in the manifest.
        collect_set(when(col("bytes") > 0, col("table_name"))).alias("present"),
        count_if(isnull("table_name")).alias("stray_files"),
    )
    missing_files = [
        when(~array_contains("present", feed.table), feed.file_name)
        for feed in sorted(feeds, key=lambda feed: feed.file_name)
    ]
    return batches.select(
        *_batch_columns(files),
        size("present").cast("bigint").alias("files_present"),
        concat_ws(",", *missing_files).alias("missing_files"),
        "stray_files",
        array_contains("present", MANIFEST["orders"].table).alias("orders_ready"),
        (size("present") == len(feeds)).alias("ready"),
    )


def publish_complete_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feeds: Sequence[Feed] = ALL_FEEDS,
    strict: bool = False,
) -> DataFrame:
    """Replace the raw tables using only complete exports, and report on every export's files.

    An export (a batch or a folder) is accepted if each feed's latest file has the expected header,
    so a missing or empty file never overwrites a valid table. If no export is accepted, the tables
    are left unchanged. The report is written to ``checks/export_readiness`` before the raw tables
    are replaced; with ``strict``, any rejected export then fails the job. Files from rejected
    exports and invalid records from accepted ones are written to ``quarantine/exports``.
    """
    target = output_folder(spark, target)
    files, records = _list_landed_files(spark, source, feeds), _parse_feeds(
        spark, source, feeds
    )
    latest_files = files.dropna(subset="table_name").groupBy("batch_id", "file_name")
    latest_files = spill(
        latest_files.agg(max_by("file_id", "arrival").alias("file_id")).drop(
            "file_name"
        )
    )
    records = lookup_join(records, latest_files, "file_id")
    exports = files.select(*_batch_columns(files)).distinct()
    report = Table(spark, f"{target}/checks", "export_readiness").replace(
        _check_export_readiness(exports, records, feeds)
    )

    accepted = col("export_accepted")
    any_accepted, all_accepted = report.agg(
        bool_or(accepted), bool_and(accepted)
    ).first()
    records = lookup_join(
        records, spill(report.select("batch_id", accepted).distinct()), "batch_id"
    )
    rejection_reason = when(col("is_file") & ~accepted, "incomplete_export")
    Table(spark, f"{target}/quarantine", "exports").replace(
        select_rejected_rows(
            records.withColumn("problem", coalesce("problem", rejection_reason))
        )
    )
    if strict and all_accepted is False:
        raise DataQualityError(
            f"Some exports are incomplete; see {target}/checks/export_readiness"
        )
    if any_accepted:
        tables = {
            feed.table: select_valid_rows(records.filter(accepted), feed)
            for feed in feeds
        }
        RawTables(spark, f"{target}/raw").replace(tables)
    return report


def _check_export_readiness(
    exports: DataFrame, records: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    is_file = col("is_file")
    is_valid = isnull("problem")
    file_error = F.max(when(is_file, col("problem")))
    file_stats = records.groupBy("batch_id", "table_name").agg(
        when(file_error.isNull(), "ok")
        .when(file_error.isin("no_content", "no_header"), "empty")
        .when(file_error == "wrong_header", "bad_header")
        .otherwise(file_error)
        .alias("file_state"),
        count_if(~is_file & is_valid).alias("rows_loaded"),
        count_if(~is_file & ~is_valid).alias("rows_rejected"),
    )
    accepted = col("export_accepted")
    count_cols = ("rows_loaded", "rows_rejected")
    all_files_ok = bool_and(col("file_state") == "ok").over(
        Window.partitionBy("batch_id")
    )
    return (
        exports.withColumn("table_name", explode(lit([feed.table for feed in feeds])))
        .join(file_stats, ["batch_id", "table_name"], "left")
        .fillna({"file_state": "absent"})
        .withColumn("export_accepted", all_files_ok)
        .withColumns(
            {name: when(accepted, col(name)).otherwise(0) for name in count_cols}
        )
        .select(*exports.columns, "table_name", "file_state", accepted, *count_cols)
    )


def csv_to_geo_delay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the pipeline from CSV files to the dashboard's delay by state, and return the mart."""
    target = output_folder(spark, target)
    load_feeds(
        spark,
        source,
        target,
        [MANIFEST["orders"], MANIFEST["customers"]],
        "delay_files",
    )
    warehouse = Warehouse(spark, f"{target}/raw", target)
    warehouse.build(["stg_orders", "geo_delivery_delay"])
    geo_delay_ranked(spark, f"{target}/raw", target)
    return warehouse.table("geo_delivery_delay").read()
