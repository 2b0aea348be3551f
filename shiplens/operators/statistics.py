"""Exact order statistics per group, for groups of any size.

Spark's ``percentile`` and ``mode`` buffer every distinct value of a group in one task's memory.
These operators pre-aggregate to value counts and then process the counts in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    min_by,
    product,
    sqrt,
    struct,
    when,
)

from shiplens.operators.joins import lookup_join
from shiplens.operators.ordered import group_sum, running_sum, scan
from shiplens.sources.scratch import checkpoint


def _value_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(*by, column).agg(count("*").alias("_count"))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of ``column`` for each group that has a non-null value.

    Quantile q is interpolated linearly at position q * (n - 1) of the sorted values.
    """
    cumulative_counts = scan(
        _value_counts(df, by, column),
        by,
        [column],
        _through=running_sum("_count"),
        _total=group_sum("_count"),
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(column)))

    def quantile(fraction: float) -> Column:
        position = (col("_total") - 1) * float(fraction)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*by).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )


def most_frequent(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the mode of ``column`` per group, ignoring nulls. Ties go to the smallest value."""
    mode = min_by(column, struct(-col("_count"), column))
    return _value_counts(df, by, column).groupBy(*by).agg(mode.alias(column))


def correlations(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute ``row_count``, ``pearson`` and ``spearman`` per group for two non-null columns.

    Tied values get their average rank. Both coefficients are null if either column is constant.
    Rows are pre-aggregated to one per distinct value pair before ranking.
    """
    points = df.withColumns({"x": col(x).cast("double"), "y": col(y).cast("double")})
    pair_counts = checkpoint(
        points.groupBy(*by, "x", "y").agg(count("*").alias("weight"))
    )
    weight, value = col("weight"), col("value")
    marginal_counts = (
        pair_counts.unpivot([*by, "weight"], ["x", "y"], "axis", "value")
        .groupBy(*by, "axis", "value")
        .agg(F.sum(weight).alias("weight"))
    )
    cumulative_counts = scan(
        marginal_counts,
        [*by, "axis"],
        ["value"],
        through=running_sum(weight),
        total=group_sum(weight),
        value_sum=group_sum(weight * value),
    )
    deviations = struct(
        (value - col("value_sum") / col("total")).alias("value"),
        (col("through") - (weight + col("total")) / 2).alias("rank"),
    )
    for axis in ("x", "y"):
        deviations_df = cumulative_counts.filter(col("axis") == axis).select(
            *by, value.alias(axis), deviations.alias(f"d{axis}")
        )
        pair_counts = lookup_join(
            pair_counts, deviations_df, [*by, axis], nulls_match=True
        )

    def coefficient(field: str) -> Column:
        dx, dy = col("dx")[field], col("dy")[field]
        has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
        denominator = sqrt(F.sum(weight * dx * dx) * F.sum(weight * dy * dy))
        return when(has_variance, F.sum(weight * dx * dy) / denominator)

    return pair_counts.groupBy(*by).agg(
        F.sum(weight).alias("row_count"),
        coefficient("value").alias("pearson"),
        coefficient("rank").alias("spearman"),
    )


def kaplan_meier(subjects: DataFrame, duration_col: str, event_col: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve from right-censored durations in whole days.

    Returns ``at_risk``, ``events`` and ``survival`` for each duration with an event. The
    unpartitioned windows process one row per distinct duration, so the date range bounds their size.
    """
    duration_counts = subjects.groupBy(duration_col).agg(
        count("*").alias("ended"), count_if(event_col).alias("events")
    )
    at_risk = F.sum("ended").over(Window.orderBy(desc(duration_col)))
    survival = product(1 - col("events") / col("at_risk")).over(
        Window.orderBy(duration_col)
    )
    return (
        duration_counts.select(duration_col, at_risk.alias("at_risk"), "events")
        .filter(col("events") > 0)
        .withColumn("survival", survival)
    )
