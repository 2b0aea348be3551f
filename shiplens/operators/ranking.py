"""Ranking and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    max_by,
    struct,
    when,
)

from shiplens.functions import ColumnOrName
from shiplens.operators.ordered import row_number, run_number, scan

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Up to the window group limit threshold (1,000 by default), Spark applies the limit before and
    after the shuffle, so each task sends at most ``n`` rows of a skewed group. Above the threshold,
    groups are range-partitioned with ``scan``.
    """
    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        return scan(df, by, order, position=row_number()).filter(col("position") <= n)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_df = df.withColumn("position", position).filter(col("position") <= n)
    return top_df.withColumn("position", col("position").cast("bigint"))


def pivot_smallest_values(
    df: DataFrame, by: Sequence[str], column: str, output_cols: Sequence[str]
) -> DataFrame:
    """Pivot the smallest values of ``column`` into ``output_cols``, returning one row per group.

    Duplicate values each fill a column. Unfilled columns are null.
    """
    smallest_df = top_per_group(df.select(*by, column), by, [column], len(output_cols))
    return smallest_df.groupBy(*by).agg(
        *[
            F.max(when(col("position") == position, col(column))).alias(name)
            for position, name in enumerate(output_cols, start=1)
        ]
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``version_cols``, treating nulls as oldest.

    Uses an aggregation rather than a window, so it also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_newest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_newest.*")
        .select(*df.columns)
    )


def with_dense_rank(
    df: DataFrame,
    output_col: str,
    value_col: str,
    row_key: str,
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add the dense rank of ``value_col`` within each group. Nulls share the last rank.

    ``row_key`` uniquely identifies a row within its group, which allows a very common value to be
    spread across tasks.
    """
    sort_order = desc_nulls_last if descending else asc_nulls_last
    return scan(
        df, by, [sort_order(value_col), row_key], **{output_col: run_number(value_col)}
    )
