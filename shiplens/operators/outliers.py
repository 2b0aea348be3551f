"""Z-score outlier detection: values more than k standard deviations from the mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from shiplens.functions import ColumnOrName, as_column
from shiplens.functions.measures import stddev_from_sums, sum_of_squares
from shiplens.operators.joins import lookup_join
from shiplens.sources.scratch import spill

SIGMAS = 3.0

# A value exactly at the threshold is not an outlier. This tolerance, in standard deviations, stops
# it from being flagged because of floating-point error in the mean, which depends on row order.
_ROUNDING_TOLERANCE = 1e-11


def _baseline(column: str) -> Column:
    return struct(avg(column).alias("mean"), stddev_samp(column).alias("stddev"))


def global_baseline(df: DataFrame, column: str) -> Column:
    """Return a struct of the column's ``mean`` and sample ``stddev`` as a scalar subquery."""
    return df.agg(_baseline(column)).scalar()


def with_baseline(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``baseline`` struct with the per-group ``mean`` and sample ``stddev`` of ``column``.

    Uses a scalar subquery if ``by`` is empty. Otherwise the baselines are materialized first so
    Spark knows their size, and ``df`` is shuffled only if they are too large to broadcast.
    """
    if not by:
        return df.withColumn("baseline", global_baseline(df, column))
    baselines = spill(df.groupBy(*by).agg(_baseline(column).alias("baseline")))
    return lookup_join(df, baselines, by, nulls_match=True)


def _exceeds_threshold(deviation: Column, stddev: Column, sigmas: float) -> Column:
    is_outlier = (stddev > 0) & (deviation > (sigmas + _ROUNDING_TOLERANCE) * stddev)
    return coalesce(is_outlier, lit(False))


def is_high_outlier(
    value: ColumnOrName, baseline: ColumnOrName, sigmas: float = SIGMAS
) -> Column:
    """Return whether a value is an outlier above the baseline mean. Never null."""
    baseline = as_column(baseline)
    return _exceeds_threshold(
        as_column(value) - baseline["mean"], baseline["stddev"], sigmas
    )


def is_low(
    value: ColumnOrName, baseline: ColumnOrName, sigmas: float = SIGMAS
) -> Column:
    """Return whether a value is an outlier below the baseline mean. Never null."""
    baseline = as_column(baseline)
    return _exceeds_threshold(
        baseline["mean"] - as_column(value), baseline["stddev"], sigmas
    )


def drop_high_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), sigmas: float = SIGMAS
) -> DataFrame:
    """Drop outliers above the mean in a single round, keeping nulls and single-row groups."""
    with_baseline_df = with_baseline(df, column, by)
    return with_baseline_df.filter(~is_high_outlier(column, "baseline", sigmas)).drop(
        "baseline"
    )


def clip_until_stable(
    df: DataFrame, days_col: str, by: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Sigma-clip high outliers in a column of whole days until convergence, and summarise.

    Equivalent to repeating ``drop_high_outliers`` until it removes nothing. Returns, per group, the
    number of ``rounds`` that removed rows, the ``kept`` and ``removed`` counts, and the ``mean``,
    ``stddev`` and ``max`` of the remaining values.

    Each round retains all values up to some cutoff, so the statistics for every possible cutoff
    follow from cumulative sums over the group's histogram, whose size is bounded by the date range.
    All rounds run in one descending pass over the histogram, so the input is read only once.
    """
    histogram = df.groupBy(*by, days_col).agg(
        F.count("*").alias("count"),
        F.sum(days_col).alias("total"),
        sum_of_squares(days_col).alias("squares"),
    )
    cumulative_window = Window.partitionBy(*by).orderBy(days_col)
    count, total, squares = (
        F.sum(name).over(cumulative_window) for name in ("count", "total", "squares")
    )
    cumulative_stats = struct(
        col(days_col).alias("max"),
        count.alias("kept"),
        (total / count).alias("mean"),
        stddev_from_sums(count, total, squares).alias("stddev"),
    )
    group_stats = (
        histogram.select(*by, cumulative_stats.alias("survivors"))
        .groupBy(*by)
        .agg(sort_array(collect_list("survivors"), asc=False).alias("steps"))
    )

    def update_state(state: Column, candidate: Column) -> Column:
        current = state["survivors"]
        has_outlier = is_high_outlier(current["max"], current, sigmas)
        ends_round = has_outlier & ~is_high_outlier(candidate["max"], current, sigmas)
        next_state = struct(
            candidate.alias("survivors"), (state["rounds"] + 1).alias("rounds")
        )
        return when(ends_round, next_state).otherwise(state)

    unclipped_stats = get("steps", 0)
    initial_state = struct(
        unclipped_stats.alias("survivors"), lit(0).cast("bigint").alias("rounds")
    )
    return group_stats.withColumn(
        "end", aggregate("steps", initial_state, update_state)
    ).select(
        *by,
        "end.rounds",
        "end.survivors.*",
        (unclipped_stats["kept"] - col("end.survivors.kept")).alias("removed"),
    )
