import csv
import random
from dataclasses import replace

import pytest

from shiplens.definitions import build_definition_sql
from shiplens.plans import ingest
from shiplens.plans.warehouse import Warehouse
from shiplens.quality.checks import DataQualityError
from shiplens.sources.csv_feeds import MANIFEST
from shiplens.sources.raw import RawTables
from shiplens.sources.tables import MissingTableError, Table
from tests.support.compare import assert_rows_equal, query_duckdb, rows
from tests.support.csv_files import as_csv, expected_load
from tests.support.tables import (
    customer,
    drop,
    order,
    product,
    review,
    seller,
    write_tables,
)

# Synthetic review comments that a naive CSV parser would split, trim or unescape.
COMMENTS = [
    'a, "b"',
    "one\n\ntwo\n",
    "  padded ",
    "back\\",
    '\\"',
    '"',
    "cafe\u0301 😀",
    "#1",
]
REVIEWS = [review("o1", "5", message=text) for text in [*COMMENTS, "x" * 60_000]]

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"

# Synthetic files: one with malformed records, one with only a header, and two with invalid headers.
SELLER_FILES = [
    f'\ufeff\n{SELLER_HEADER}\r\ns1,01000,"a,b",SP\r\n\r\ns2,NA,"null",\ns3,1,x\ns4,1,x,SP,more',
    f"{SELLER_HEADER}\n",
    f"{SELLER_HEADER},extra\ns5,1,x,SP,more\n",
    "s6,1,x,SP\n",
]
VALID_SELLERS = [("s1", "01000", "a,b", "SP"), ("s2", None, None, None)]


def write_files(base_dir, file_name, contents):
    for i, content in enumerate(contents):
        (base_dir / f"batch_{i}").mkdir(parents=True, exist_ok=True)
        (base_dir / f"batch_{i}" / file_name).write_bytes(content.encode())
    return str(base_dir)


@pytest.mark.parametrize("tables", ["large_sample", "empty"])
def test_load_summary_matches_python_csv_reader(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected = [
        (f"raw_{feed}", *expected_load(source, feed).summary()) for feed in MANIFEST
    ]
    assert_rows_equal(ingest.ingest_raw_files(spark, source), expected)


def test_sample_reviews_match_python_csv_reader(spark, large_sample):
    expected = expected_load(large_sample, "order_reviews").records
    assert_rows_equal(ingest.ingest_review_files(spark, large_sample), expected)


@pytest.mark.parametrize("landed_as", ["table", "folder"])
def test_preserves_free_text_across_csv_dialects(spark, shop, tmp_path, landed_as):
    contents = [
        as_csv("order_reviews", REVIEWS, lineterminator="\n").removesuffix("\n"),
        "\ufeff" + as_csv("order_reviews", REVIEWS, quoting=csv.QUOTE_ALL),
    ]
    if landed_as == "table":
        files = [drop(i, "order_reviews.csv", text) for i, text in enumerate(contents)]
        source = shop(csv_drops=files)
    else:
        source = write_files(tmp_path / "export", "order_reviews.csv", contents)
    assert_rows_equal(
        ingest.ingest_review_files(spark, source).drop("file_id"), REVIEWS * 2
    )


def test_random_text_round_trips_exactly(spark, shop):
    # Generate random text from characters that CSV parsers often treat specially.
    rng = random.Random(10)
    alphabet = [
        *'",\n\\ \t#aé😀',
        *map(chr, (0x00, 0x1A, 0x85, 0x2028, 0xFEFF, 0xFFFF)),
    ]
    records = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(7))
        for _ in range(500)
    ]
    source = shop(
        csv_drops=[drop(1, "order_reviews.csv", as_csv("order_reviews", records))]
    )
    assert_rows_equal(
        ingest.ingest_review_files(spark, source).drop("file_id"), records
    )


def test_ingest_quarantines_invalid_files_and_records_and_is_idempotent(
    spark, shop, target
):
    contents = [*SELLER_FILES, "", None]
    files = [drop(i, "sellers.csv", content) for i, content in enumerate(contents)]
    source = shop(csv_drops=[*files, drop(9, "sellers.csv.tmp", SELLER_FILES[0])])
    for _ in range(2):
        summary_df = ingest.ingest_raw_files(
            spark, source, target, [MANIFEST["sellers"]]
        )
        assert_rows_equal(summary_df, [("raw_sellers", 2, 4, 2, 2, 3)])
        assert_rows_equal(
            RawTables(spark, f"{target}/raw").read("raw_sellers"), VALID_SELLERS
        )
    quarantine_df = Table(spark, f"{target}/quarantine", "raw_files").read()
    assert_rows_equal(
        quarantine_df.select("file_id", "problem", "rejected_text"),
        [
            (0, "wrong_field_count", "s3,1,x"),
            (0, "wrong_field_count", "s4,1,x,SP,more"),
            (2, "wrong_header", contents[2]),
            (3, "wrong_header", contents[3]),
            (4, "no_header", ""),
            (5, "no_content", None),
        ],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_directory_source_applies_same_validation_rules(
    spark, tmp_path, target, multiline
):
    source = write_files(tmp_path / "export", "sellers.csv", SELLER_FILES)
    feed = replace(MANIFEST["sellers"], multiline=multiline)
    summary_df = ingest.ingest_raw_files(spark, source, target, [feed])
    assert_rows_equal(summary_df, [("raw_sellers", 2, 2, 2, 2, 3)])
    assert_rows_equal(
        RawTables(spark, f"{target}/raw").read("raw_sellers"), VALID_SELLERS
    )


def test_large_file_is_split_across_tasks(spark, tmp_path, target, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    sellers = [seller(f"s{i}") for i in range(500)]
    source = write_files(
        tmp_path / "export", "sellers.csv", [as_csv("sellers", sellers)]
    )
    ingest.ingest_raw_files(
        spark, source, target, [replace(MANIFEST["sellers"], multiline=False)]
    )
    loaded_df = RawTables(spark, f"{target}/raw").read("raw_sellers")
    assert_rows_equal(loaded_df, sellers)
    assert len(loaded_df.inputFiles()) > 1


def test_numeric_columns_are_cast_to_schema_types(spark, shop, target):
    products = [product("p1"), product("p2", weight="heavy")]
    source = shop(csv_drops=[drop(1, "products.csv", as_csv("products", products))])
    ingest.ingest_raw_files(spark, source, target, [MANIFEST["products"]])
    loaded_df = RawTables(spark, f"{target}/raw").read("raw_products")
    assert_rows_equal(loaded_df, [product("p1"), product("p2", weight=None)])


def test_feed_rejects_invalid_table_name():
    with pytest.raises(ValueError, match="plain identifier"):
        replace(MANIFEST["orders"], table="orders; drop table x")


def test_ingest_raises_when_directory_has_no_exports(spark, tmp_path):
    with pytest.raises(MissingTableError, match="orders.csv"):
        ingest.ingest_raw_files(spark, str(tmp_path))


def test_batch_is_ready_when_all_expected_files_are_non_empty(spark, shop):
    complete = [drop(i, f"{feed}.csv", "x") for i, feed in enumerate(MANIFEST)]
    partial = [
        ("orders.csv", "x"),
        ("orders.csv", "x"),
        ("sellers.csv", ""),
        ("Products.csv", "x"),
    ]
    files = [
        *complete,
        *(drop(20 + n, *file, batch=2) for n, file in enumerate(partial)),
    ]
    missing = ",".join(sorted(f"{feed}.csv" for feed in MANIFEST if feed != "orders"))
    assert_rows_equal(
        ingest.raw_files_ready(spark, shop(csv_drops=files)),
        [(1, 9, "", 0, True, True), (2, 1, missing, 1, True, False)],
    )


def test_csv_pipeline_matches_reference_sql(spark, large_sample, tmp_path):
    reference_source = write_tables(
        tmp_path,
        raw_orders=expected_load(large_sample, "orders").rows(),
        raw_customers=expected_load(large_sample, "customers").rows(),
    )
    expected = rows(
        query_duckdb(reference_source, build_definition_sql("geo_delivery_delay"))
    )
    assert_rows_equal(ingest.csv_to_geo_delay(spark, large_sample), expected)


def test_csv_pipeline_fans_out_duplicate_join_keys_and_records_check_results(
    spark, shop, target
):
    orders = as_csv("orders", [order("a"), order("a"), order("b", customer="NULL")])
    customers = as_csv(
        "customers", [customer("c1"), customer("c1", state="NA"), customer("")]
    )
    source = shop(
        csv_drops=[drop(1, "orders.csv", orders), drop(2, "customers.csv", customers)]
    )
    assert_rows_equal(
        ingest.csv_to_geo_delay(spark, source, target),
        [("SP", -5.0, 2), (None, -5.0, 2)],
    )
    assert Table(spark, f"{target}/dashboard", "geo_delay_ranked").read().count() == 2
    warehouse = Warehouse(spark, f"{target}/raw", target)
    results = warehouse.check_results("stg_orders", "geo_delivery_delay")
    failed = {
        (result.column_name, result.check_name)
        for result in results
        if not result.passed
    }
    assert failed == {("order_id", "unique"), ("customer_state", "not_null")}


def test_empty_files_are_quarantined_and_can_fail_completeness_check(
    spark, tmp_path, target
):
    feeds = [MANIFEST["sellers"]]
    valid_source = write_files(
        tmp_path / "first + 100% é", "sellers.csv", ["", "\n", SELLER_FILES[0]]
    )
    summary_df = ingest.ingest_raw_files(
        spark, valid_source, target, feeds, require_complete=True
    )
    assert_rows_equal(summary_df, [("raw_sellers", 1, 2, 2, 2, 3)])
    quarantine_df = Table(spark, f"{target}/quarantine", "raw_files").read()
    assert_rows_equal(
        quarantine_df.filter("is_file").select("problem"), [("no_header",)] * 2
    )

    empty_source = write_files(tmp_path / "second", "sellers.csv", [""])
    with pytest.raises(DataQualityError, match="sellers.csv"):
        ingest.ingest_raw_files(
            spark, empty_source, target, feeds, require_complete=True
        )
    assert_rows_equal(
        RawTables(spark, f"{target}/raw").read("raw_sellers"), VALID_SELLERS
    )


def test_rejects_entire_splittable_file_with_quoted_newline(spark, tmp_path, target):
    # Synthetic multiline city value whose middle line would parse as a valid record.
    content = as_csv("sellers", [seller("s1", city="x\ns2,1,y,SP\nz")])
    source = write_files(tmp_path / "export", "sellers.csv", [content])
    feed = replace(MANIFEST["sellers"], multiline=False)
    summary_df = ingest.ingest_raw_files(spark, source, target, [feed])
    assert_rows_equal(summary_df, [("raw_sellers", 0, 1, 0, 0, 0)])


def test_reports_readiness_per_export_directory(spark, tmp_path):
    write_files(tmp_path, "orders.csv", ["x", ""])
    write_files(tmp_path, "notes.txt", ["x"])
    source = write_files(tmp_path, "sellers.csv", ["x", "x"])
    readiness_df = ingest.raw_files_ready(
        spark, source, [MANIFEST["orders"], MANIFEST["sellers"]]
    )
    assert_rows_equal(
        readiness_df.drop("batch_id"),
        [
            (f"file:{source}/batch_0", 2, "", 1, True, True),
            (f"file:{source}/batch_1", 1, "orders.csv", 0, False, False),
        ],
    )


def test_publishes_only_complete_exports_and_adds_newly_completed_on_rerun(
    spark, tmp_path, target
):
    feeds = [replace(MANIFEST["sellers"], file_name="shops.csv"), MANIFEST["orders"]]
    write_files(
        tmp_path / "in",
        "shops.csv",
        [SELLER_FILES[0], as_csv("sellers", [seller("s9")])],
    )
    source = write_files(tmp_path / "in", "orders.csv", [as_csv("orders", []), ""])
    raw = RawTables(spark, f"{target}/raw")

    with pytest.raises(DataQualityError, match="incomplete"):
        ingest.publish_complete_exports(spark, source, target, feeds, strict=True)
    assert not raw.exists("raw_sellers")
    assert_rows_equal(
        ingest.publish_complete_exports(spark, source, target, feeds).drop(
            "batch_id", "export"
        ),
        [
            ("raw_sellers", "ok", True, 2, 2),
            ("raw_orders", "ok", True, 0, 0),
            ("raw_sellers", "ok", False, 0, 0),
            ("raw_orders", "empty", False, 0, 0),
        ],
    )
    assert_rows_equal(raw.read("raw_sellers"), VALID_SELLERS)
    problems_df = (
        Table(spark, f"{target}/quarantine", "exports").read().select("problem")
    )
    assert_rows_equal(
        problems_df, zip(["incomplete_export", "no_header", *["wrong_field_count"] * 2])
    )

    write_files(tmp_path / "in", "orders.csv", [as_csv("orders", [])] * 2)
    ingest.publish_complete_exports(spark, source, target, feeds, strict=True)
    assert_rows_equal(raw.read("raw_sellers"), [*VALID_SELLERS, seller("s9")])


def test_uses_latest_file_per_name_and_rejected_exports_leave_tables_unchanged(
    spark, shop, target
):
    raw = RawTables(spark, f"{target}/raw")
    raw.replace({"raw_sellers": spark.range(3)})
    files = [
        drop(1, "sellers.csv", SELLER_FILES[0]),
        drop(2, "sellers.csv", SELLER_FILES[2]),
        drop(3, "sellers.csv", "\ufeff\r\n", batch=2),
        drop(4, "sellers.csv.tmp", SELLER_FILES[0], batch=3),
    ]
    source = shop(csv_drops=files)
    feeds = [MANIFEST["sellers"]]
    assert_rows_equal(
        ingest.publish_complete_exports(spark, source, target, feeds).drop(
            "table_name"
        ),
        [
            (1, "bad_header", False, 0, 0),
            (2, "empty", False, 0, 0),
            (3, "absent", False, 0, 0),
        ],
    )
    assert raw.read("raw_sellers").count() == 3
