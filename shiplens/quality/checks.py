"""Define and evaluate declarative data quality checks."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, isnull, when, zeroifnull
from pyspark.sql.types import StructType

from shiplens.operators.frames import hash_key
from shiplens.operators.joins import find_orphan_keys

# Lets a check look up other tables by name.
Catalog = Callable[[str], DataFrame]

RESULT_COLUMNS = "asset string, column_name string, check_name string, violations bigint, passed boolean"


class DataQualityError(RuntimeError):
    """Raised when a data quality failure prevents the job from continuing."""


@dataclass(frozen=True)
class Check:
    """A data quality rule. ``violations`` returns the violation count as an aggregate or subquery.

    With ``needs_rows``, an empty table also fails, since it gives no evidence that the rule holds.
    """

    name: str
    column: str
    violations: Callable[[DataFrame, Catalog], Column]
    needs_rows: bool = False


class CheckResult(NamedTuple):
    """The result of running one check on an asset."""

    asset: str
    column_name: str
    check_name: str
    violations: int
    passed: bool


def not_null(column: str) -> Check:
    """Check that the column has no nulls."""
    return Check("not_null", column, lambda *_: count_if(isnull(column)))


def positive(column: str) -> Check:
    """Check that all non-null values are greater than zero."""
    return Check("positive", column, lambda *_: count_if(col(column) <= 0))


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Check that every non-null value exactly matches one of ``values``."""
    return Check(
        "accepted_values", column, lambda *_: count_if(~col(column).isin(*values))
    )


def no_rows_match(name: str, column: str, condition: str) -> Check:
    """Check that the table is non-empty and no row matches the SQL ``condition``."""
    return Check(name, column, lambda *_: count_if(expr(condition)), needs_rows=True)


def unique(column: str) -> Check:
    """Check that non-null values are unique. Each duplicated value counts as one violation."""

    def count_violations(df: DataFrame, _: Catalog) -> Column:
        (keys_df,) = _select_comparison_keys(column, df)
        key_counts_df = keys_df.groupBy("value").agg(F.count("value").alias("_copies"))
        return key_counts_df.agg(count_if(col("_copies") > 1)).scalar()

    return Check("unique", column, count_violations)


def references(name: str, column: str, parent_table: str) -> Check:
    """Check referential integrity: each value must exist in the same column of ``parent_table``."""

    def count_violations(df: DataFrame, catalog: Catalog) -> Column:
        child_keys_df, parent_keys_df = _select_comparison_keys(
            column, df, catalog(parent_table)
        )
        orphans_df = find_orphan_keys(child_keys_df, "value", parent_keys_df, "value")
        return orphans_df.agg(zeroifnull(F.sum("row_count"))).scalar()

    return Check(name, column, count_violations)


def _select_comparison_keys(column: str, *dfs: DataFrame) -> list[DataFrame]:
    """Select each DataFrame's ``column`` as ``value``, hashing strings to reduce shuffle size."""
    key_dfs = [df.select(col(column).alias("value")) for df in dfs]
    if all(df.dtypes == [("value", "string")] for df in key_dfs):
        return [df.select(hash_key("value")) for df in key_dfs]
    return key_dfs


def sql_check(name: str, column: str, query: str) -> Check:
    """Create a custom check from an SQL query over ``{rows}`` that returns a single boolean.

    Any result other than true, including null or no rows, counts as one violation.
    """

    def count_violations(df: DataFrame, _: Catalog) -> Column:
        passed = df.sparkSession.sql(query, rows=df).scalar()
        return when(passed, 0).otherwise(1)

    return Check(name, column, count_violations)


def run_checks(
    asset_name: str, df: DataFrame, checks: Sequence[Check], catalog: Catalog
) -> list[CheckResult]:
    """Evaluate all checks in one query, with row-level checks sharing a single scan."""
    count_exprs = [check.violations(df, catalog) for check in checks]
    row_count, violation_counts = df.agg(F.count("*"), array(*count_exprs)).first()
    return [
        CheckResult(
            asset_name,
            check.column,
            check.name,
            count,
            _passes(check, count, row_count),
        )
        for check, count in zip(checks, violation_counts)
    ]


def _passes(check: Check, violation_count: int, row_count: int) -> bool:
    return violation_count == 0 and (row_count > 0 or not check.needs_rows)


def format_failures(results: Iterable[CheckResult]) -> str:
    """Return a summary of the failed checks, or an empty string if all passed."""
    return "; ".join(
        f"{result.asset}.{result.column_name} fails {result.check_name}: {result.violations} found"
        for result in results
        if not result.passed
    )


def require_schema(asset_name: str, df: DataFrame, expected_ddl: str) -> None:
    """Raise ``DataQualityError`` unless the columns and types exactly match ``expected_ddl``."""
    expected = StructType.fromDDL(expected_ddl).simpleString()
    actual = df.schema.simpleString()
    if actual != expected:
        raise DataQualityError(
            f"{asset_name} is declared as {expected} but was built as {actual}"
        )
