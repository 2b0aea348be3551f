"""Audits of the values in the raw tables, before staging casts or drops them."""

import string
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    length,
    lit,
    min_by,
    struct,
    to_json,
    translate,
    trim,
    when,
)

from shiplens import statuses
from shiplens.functions.parsing import Parser, is_missing, parse_decimal, parse_time
from shiplens.operators.frames import (
    explode_records,
    create_literal_df,
    union_all,
    with_columns_once,
)
from shiplens.sources.raw import RawTables
from shiplens.sources.schemas import SCHEMAS
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import Table
from shiplens.staging.geolocation import MAX_LATITUDE, MAX_LONGITUDE
from shiplens.staging.items import is_billable, parse_order_items
from shiplens.staging.orders import TIME_COLUMNS
from shiplens.staging.reviews import MAX_SCORE, MIN_SCORE
from shiplens.staging.updates import is_delete

VALIDATION_STATUSES = ("missing", "unreadable", "out_of_range", "valid")
QUARANTINE_STATUSES = ("unreadable", "out_of_range")
PROFILED_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_customers",
    "raw_order_reviews",
)


@dataclass(frozen=True)
class ValueRule:
    """The parser and range check used to validate a raw column."""

    parse: Parser
    in_range: Callable[[Column], Column] = lambda value: when(value.isNotNull(), True)

    def verdict(self, column: str) -> Column:
        """Classify each value in ``column`` as one of ``VALIDATION_STATUSES``."""
        in_range = self.in_range(self.parse(column))
        return (
            when(is_missing(column), "missing")
            .when(in_range, "valid")
            .when(~in_range, "out_of_range")
            .otherwise("unreadable")
        )


def _number_between(min_value: float, max_value: float) -> ValueRule:
    return ValueRule(parse_decimal, lambda value: value.between(min_value, max_value))


_TIMESTAMP_RULE = ValueRule(parse_time)
_POSITIVE_RULE = ValueRule(parse_decimal, lambda value: value > 0)

VALUE_RULES = {
    "raw_orders": dict.fromkeys(TIME_COLUMNS.values(), _TIMESTAMP_RULE),
    "raw_order_items": {
        "order_item_id": _POSITIVE_RULE,
        "shipping_limit_date": _TIMESTAMP_RULE,
        "price": _POSITIVE_RULE,
        "freight_value": _POSITIVE_RULE,
    },
    "raw_order_payments": {"payment_value": _POSITIVE_RULE},
    "raw_order_reviews": {"review_score": _number_between(MIN_SCORE, MAX_SCORE)},
    "raw_geolocation": {
        "geolocation_lat": _number_between(-MAX_LATITUDE, MAX_LATITUDE),
        "geolocation_lng": _number_between(-MAX_LONGITUDE, MAX_LONGITUDE),
    },
}


def dq_raw_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the missing, malformed, out-of-range and valid values of each typed raw column.

    Overwrites the table ``quarantine/raw_values`` with one entry per malformed or out-of-range
    value, including the column name, the full row as JSON and the row's occurrence count.
    """
    raw = RawTables(spark, source)
    validation_df = spill(
        union_all(_validate_values(raw.read(table), table) for table in VALUE_RULES)
    )
    status = col("verdict")
    quarantine_table = Table(
        spark, f"{output_folder(spark, target)}/quarantine", "raw_values"
    )
    quarantine_table.replace(validation_df.filter(status.isin(*QUARANTINE_STATUSES)))
    count_exprs = [
        F.sum(when(status == name, col("copies"))).alias(f"{name}_count")
        for name in VALIDATION_STATUSES
    ]
    return _fill_missing_column_stats(
        validation_df.groupBy("table_name", "column_name").agg(*count_exprs),
        VALUE_RULES,
    )


def _validate_values(df: DataFrame, table: str) -> DataFrame:
    """Validate a table's values in one scan. Rows with nothing to quarantine are only counted."""
    status_exprs = {
        f"{name}_verdict": rule.verdict(name)
        for name, rule in VALUE_RULES[table].items()
    }
    has_invalid_value = reduce(
        or_, (col(name).isin(*QUARANTINE_STATUSES) for name in status_exprs)
    )
    record_json = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    column_results = explode_records(
        {"table_name": table, "column_name": column, "verdict": col(status_column)}
        for column, status_column in zip(VALUE_RULES[table], status_exprs)
    )
    return (
        with_columns_once(df, status_exprs)
        .groupBy(*status_exprs, when(has_invalid_value, record_json).alias("record"))
        .agg(F.count("*").alias("copies"))
        .select(column_results, "record", "copies")
    )


def _fill_missing_column_stats(
    stats_df: DataFrame, columns_by_table: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Add zero-count rows to the per-column statistics for the columns of empty tables."""
    column_keys = [
        (table, column)
        for table in columns_by_table
        for column in columns_by_table[table]
    ]
    all_columns_df = create_literal_df(
        stats_df.sparkSession, column_keys, "table_name string, column_name string"
    )
    count_columns = [name for name in stats_df.columns if name.endswith("_count")]
    return all_columns_df.join(stats_df, all_columns_df.columns, "left").fillna(
        0, count_columns
    )


def dq_unknown_statuses(spark: SparkSession, source: str) -> DataFrame:
    """List the unrecognized order statuses in the export and the change feed.

    ``suggested_status`` is the accepted status that differs only in padding or ASCII case.
    """
    raw = RawTables(spark, source)
    source_dfs = {
        "raw_orders": raw.read("raw_orders"),
        "order_updates": raw.read("order_updates").filter(~is_delete()),
    }
    normalized_status = translate(
        trim("order_status"), string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        union_all(
            df.select(lit(name).alias("source_table"), "order_status", "order_id")
            for name, df in source_dfs.items()
        )
        .filter(~col("order_status").isin(*statuses.ACCEPTED))
        .groupBy("source_table", "order_status")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
        )
        .withColumn(
            "suggested_status",
            when(normalized_status.isin(*statuses.ACCEPTED), normalized_status),
        )
    )


def dq_item_drop_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Report the item rows and revenue dropped in staging, by seller and reason."""
    price = col("price")
    freight = col("freight_value")
    outcome = (
        when(is_billable(price, freight), "kept")
        .when(price.isNull() | freight.isNull(), "unreadable")
        .when(price <= 0, "price_not_positive")
        .when(freight <= 0, "freight_not_positive")
        .otherwise("freight_above_price")
    )
    seller_row_count = F.sum("item_rows").over(Window.partitionBy("seller_id"))
    return (
        parse_order_items(RawTables(spark, source).read("raw_order_items"))
        .groupBy("seller_id", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("item_rows"),
            F.sum(when(price > 0, price).otherwise(0.0)).alias("price_total"),
        )
        .withColumn("row_share", col("item_rows") / seller_row_count)
    )


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each column of the main raw tables: nulls, distinct values, length, top value.

    Each table is scanned once, and all statistics are derived from the per-value counts.
    """
    raw = RawTables(spark, source)
    unpivoted_df = union_all(
        raw.read(table)
        .unpivot([], SCHEMAS[table].names, "column_name", "value")
        .withColumn("table_name", lit(table))
        for table in PROFILED_TABLES
    )
    value, count = col("value"), col("count")
    non_null_count = when(value.isNotNull(), count).otherwise(0)
    profile_df = (
        unpivoted_df.groupBy("table_name", "column_name", "value")
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(count - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).cast("bigint").alias("max_length"),
            min_by(value, struct(-non_null_count, value)).alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    return _fill_missing_column_stats(
        profile_df, {table: SCHEMAS[table].names for table in PROFILED_TABLES}
    )
