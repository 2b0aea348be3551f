"""Read an export's CSV feeds from a folder or from a table of landed files.

Both readers return *records*: one row per file, plus one row per record of each accepted file.

============== ===============================================================================
file_id        the file's id, or a hash of its path
file_name      the file's name or path
table_name     the file's target raw table
is_file        true for the file-level row
problem        the rejection reason; null if the file or record is valid
rejected_text  the raw text of the rejected file or record, if available
fields         a valid record's fields, with missing values as null
============== ===============================================================================
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    create_map,
    get,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from shiplens.functions.parsing import parse_decimal
from shiplens.operators.frames import union_all
from shiplens.operators.joins import lookup_join
from shiplens.sources import files
from shiplens.sources.schemas import SCHEMAS
from shiplens.sources.scratch import spill
from shiplens.sources.tables import MissingTableError, require_identifier

# Strings that exporters use to represent null.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "null", "NULL")

# Records are delimited by unquoted line breaks and fields by unquoted commas. Possessive
# quantifiers keep matching linear and prevent stack overflows on long input.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
_BYTE_ORDER_MARK = r"\A\ufeff"


@dataclass(frozen=True)
class Feed:
    """A CSV file in the export and its target raw table.

    Set ``multiline=False`` for a feed that never has quoted line breaks. Spark can then split a
    large file in a folder across tasks, and any file that does contain one is rejected entirely.
    """

    file_name: str
    table: str
    schema: StructType
    multiline: bool = True

    def __post_init__(self) -> None:
        require_identifier(self.table)


MANIFEST = {
    name: Feed(f"{name}.csv", f"raw_{name}", SCHEMAS[f"raw_{name}"])
    for name in (
        "category_translation",
        "customers",
        "geolocation",
        "order_items",
        "order_payments",
        "order_reviews",
        "orders",
        "products",
        "sellers",
    )
}


def read_manifest(path: str) -> tuple[Feed, ...]:
    """Load a JSON list of feeds, each with ``file_name``, ``table`` and optional ``splittable``."""
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    tables = [entry["table"] for entry in entries]
    if (
        not tables
        or len(set(tables)) < len(tables)
        or not SCHEMAS.keys() >= set(tables)
    ):
        raise ValueError(
            f"A manifest names some of {list(SCHEMAS)} once each, not {tables}"
        )
    return tuple(
        Feed(
            entry["file_name"],
            table,
            SCHEMAS[table],
            multiline=not entry.get("splittable"),
        )
        for table, entry in zip(tables, entries)
    )


def list_folder(spark: SparkSession, folder: str, feeds: Sequence[Feed]) -> DataFrame:
    """List ``folder`` recursively, returning one row per file, including empty files.

    ``export`` is the file's parent folder and ``batch_id`` is a hash of it. ``table_name`` is the
    target table of the matching feed, or null if no feed matches.
    """

    def to_row(file: files.FileInfo) -> dict:
        export, _, name = file.path.rpartition("/")
        table = next(
            (feed.table for feed in feeds if fnmatchcase(name, feed.file_name)), None
        )
        return {
            "file_name": file.path,
            "export": export,
            "table_name": table,
            "bytes": file.length,
        }

    if not files.exists(spark, folder):
        raise MissingTableError(f"There is no folder {folder}")
    string_fields = [
        (name, pa.string()) for name in ("file_name", "export", "table_name")
    ]
    file_rows = list(map(to_row, files.list_files(spark, folder)))
    table = pa.Table.from_pylist(
        file_rows, pa.schema([*string_fields, ("bytes", pa.int64())])
    )
    id_columns = {"file_id": xxhash64("file_name"), "batch_id": xxhash64("export")}
    return spark.createDataFrame(table).withColumns(id_columns)


def stream_folder(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int | None
) -> DataFrame:
    """Stream a feed's files from ``folder`` recursively, as input for ``parse_landed_files``.

    Each file is read as a single row once it is non-empty.
    """
    reader = spark.readStream.options(
        pathGlobFilter=feed.file_name, recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder, wholetext=True).select(
        xxhash64(_file_path()).alias("file_id"),
        lit(feed.file_name).alias("file_name"),
        col("value").alias("content"),
    )


def parse_landed_files(
    landed_files: DataFrame,
    feeds: Sequence[Feed],
    null_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Parse landed files (rows of ``file_id``, ``file_name`` and ``content``) into records.

    The content is RFC 4180 CSV. A byte-order mark and empty lines are skipped, and files that match
    no feed are ignored. Fields are extracted by regex because ``from_csv`` alters free text
    containing NUL or U+FFFF. No shuffle is needed, and ``landed_files`` may be a stream.
    """
    table_by_file, header_by_file = (
        create_map(
            *[lit(item) for feed in feeds for item in (feed.file_name, getter(feed))]
        )
        for getter in (lambda feed: feed.table, lambda feed: feed.schema.names)
    )
    name = col("file_name")
    content = col("content")
    lines = regexp_extract_all(
        regexp_replace(content, _BYTE_ORDER_MARK, ""), lit(_RECORD_PATTERN), 0
    )
    file_error = (
        when(content.isNull(), "no_content")
        .when(size("lines") == 0, "no_header")
        .when(_split_fields(get("lines", 0)) != header_by_file[name], "wrong_header")
    )
    texts = when(col("file_problem").isNull(), col("lines")).otherwise(array(content))
    raw_records = (
        landed_files.filter(name.isin([feed.file_name for feed in feeds]))
        .withColumn("lines", lines)
        .withColumn("file_problem", file_error)
        .select(
            "file_id",
            name,
            "file_problem",
            posexplode_outer(texts).alias("index", "text"),
        )
        .withColumns(
            {"table_name": table_by_file[name], "fields": _split_fields(col("text"))}
        )
    )
    is_malformed = size("fields") != size(header_by_file[name])
    return _as_records(raw_records, col("index") == 0, is_malformed, null_values)


def read_folder(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed],
    null_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Read the feeds' files under ``folder`` recursively into records, using Spark's CSV source.

    Files are read incrementally, so they can be any size. Each is parsed once and materialized in
    the shared scratch folder. A file with no lines is rejected for its missing header.
    """
    feed_files = list_folder(spark, folder, feeds).dropna(subset="table_name")
    if feed_files.isEmpty():
        raise MissingTableError(
            f"{folder} holds none of {[feed.file_name for feed in feeds]}"
        )
    parsed = union_all(_read_feed(spark, folder, feed) for feed in feeds)
    lines = spill(parsed, partition_by=["table_name"])
    file_error = when(~min_by("names_columns", "place"), "wrong_header").when(
        bool_or("is_torn"), "quoted_line_break"
    )
    headers = spill(
        lines.groupBy("file_name").agg(
            F.min("place").alias("header_place"), file_error.alias("file_problem")
        )
    )
    is_header = col("place").eqNullSafe(col("header_place"))
    checked = lookup_join(lines, headers, "file_name").filter(
        is_header | isnull("file_problem")
    )
    empty_files = feed_files.join(headers, "file_name", "left_anti").select(
        "file_id", "file_name", "table_name", lit("no_header").alias("file_problem")
    )
    raw_records = checked.unionByName(spill(empty_files), allowMissingColumns=True)
    return _as_records(raw_records, is_header, col("text").isNotNull(), null_values)


def select_valid_rows(records: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Return a feed's valid records cast to its declared schema, with ``extra_columns`` first."""

    def cast_field(index: int, field: StructField) -> Column:
        text = col("fields")[index]
        value = parse_decimal(text) if field.dataType == DoubleType() else text
        return value.try_cast(field.dataType).alias(field.name)

    is_valid = (
        (col("table_name") == feed.table) & ~col("is_file") & col("problem").isNull()
    )
    return records.filter(is_valid).select(
        *extra_columns,
        *[cast_field(index, field) for index, field in enumerate(feed.schema)],
    )


def select_rejected_rows(records: DataFrame) -> DataFrame:
    """Return the rejected files and records with their rejection reasons."""
    return records.filter(col("problem").isNotNull()).drop("fields")


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    fields = transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN)), unquote
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def _file_path() -> Column:
    """Return the row's source file path, URL-decoded to match the paths in a file listing."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def _read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read all records of a feed, including headers, with their file position as ``place``."""
    read_fn = _read_whole_files if feed.multiline else _read_lines
    return read_fn(spark, folder, feed).select(
        xxhash64(_file_path()).alias("file_id"),
        _file_path().alias("file_name"),
        lit(feed.table).alias("table_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        "names_columns",
        "is_torn",
        "text",
        "fields",
    )


def _read_lines(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read one record per line. ``is_torn`` flags partial records by their unbalanced quotes."""
    columns, line = feed.schema.names, col("line")
    reader = spark.read.options(pathGlobFilter=feed.file_name, recursiveFileLookup=True)
    return (
        reader.text(folder, lineSep="\n")
        .select("_metadata", regexp_replace("value", r"\r\z", "").alias("line"))
        .filter(line != "")
        .withColumn("fields", _split_fields(line))
        .withColumns(
            {
                "names_columns": col("fields") == lit(columns),
                "is_torn": regexp_count(line, lit('"')) % 2 == 1,
                "text": when(size("fields") != len(columns), line),
            }
        )
    )


def _read_whole_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    columns = feed.schema.names
    lines = spark.read.csv(
        folder,
        schema=", ".join(f"`{name}` string" for name in [*columns, "_broken"]),
        columnNameOfCorruptRecord="_broken",
        escape='"',
        multiLine=feed.multiline,
        lineSep="\n",
        pathGlobFilter=feed.file_name,
        recursiveFileLookup=True,
    )
    # Auto-detection applies the first line ending to the whole file. With lineSep set to LF, the
    # reader leaves the CR of a CRLF in the last field or as a blank record, so remove it here.
    lines = lines.filter(~col("_broken").eqNullSafe("")).withColumns(
        {name: regexp_replace(name, r"\r\z", "") for name in (columns[-1], "_broken")}
    )
    # After a byte-order mark, the reader treats the first field's quotes as literal characters.
    first_field = regexp_replace(columns[0], _BYTE_ORDER_MARK + r'("?)(.*)\1\z', "$2")
    is_header = (array(first_field, *columns[1:]) == lit(columns)) & col(
        "_broken"
    ).isNull()
    return lines.select(
        "_metadata",
        is_header.alias("names_columns"),
        lit(False).alias("is_torn"),
        col("_broken").alias("text"),
        array(*columns).alias("fields"),
    )


def _as_records(
    raw_records: DataFrame,
    is_file: Column,
    is_malformed: Column,
    null_values: Sequence[str],
) -> DataFrame:
    error = when(is_file, col("file_problem")).when(is_malformed, "wrong_field_count")
    values = transform("fields", lambda field: when(~field.isin(*null_values), field))
    return raw_records.withColumn("problem", error).select(
        "file_id",
        "file_name",
        "table_name",
        is_file.alias("is_file"),
        "problem",
        when(col("problem").isNotNull(), col("text")).alias("rejected_text"),
        when(col("problem").isNull() & ~is_file, values).alias("fields"),
    )
