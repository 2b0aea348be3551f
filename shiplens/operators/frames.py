"""Small helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All inputs must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def explode_records(
    records: Iterable[Mapping[str, Column | str | int | bool]],
) -> Column:
    """Return a generator expression that explodes each input row into one row per record.

    Non-Column values are treated as literals.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows and a DDL ``schema`` without starting Python workers."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    return spark.sql("SELECT 1").select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating costly expressions in later filters.

    Predicate pushdown inlines an expression wherever the filter references it, and the projection
    then evaluates it again. Wrapping the expressions in a generator prevents this.
    """
    output_cols = dict.fromkeys([*df.columns, *columns])
    passthrough_cols = [name for name in output_cols if name not in columns]
    return df.select(*passthrough_cols, explode_records([columns])).select(*output_cols)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash for detecting duplicates without shuffling entire rows.

    The probability of any collision among a trillion distinct rows is about 1 in 10 ** 15.
    """
    # xxhash64 skips nulls, so include null flags to encode their positions.
    null_flags = [isnull(name) for name in columns]
    hash_parts = [
        xxhash64(lit(part), *null_flags, *columns).alias(part)
        for part in ("high", "low")
    ]
    return struct(*hash_parts).alias("fingerprint")


def hash_key(key_col: str) -> Column:
    """Return the ``fingerprint`` of an ID column, aliased to the original column name.

    Intended for IDs that are only matched or counted. The hash takes 16 bytes in a shuffle
    regardless of the ID's length. Nulls are preserved.
    """
    return when(isnotnull(key_col), fingerprint([key_col])).alias(key_col)
