"""Collapse consecutive equal values into time intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from shiplens.operators.ordered import next_value, run_number, scan


def collapse_runs(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per run of consecutive rows with the same ``value_col`` within a group.

    ``order`` must start with the time column and break all ties. The output has the group and value
    columns, the ``run`` number, ``row_count`` and the ``started`` time. ``ended`` and
    ``next_value`` hold the next run's start time and value, and are null for a group's last run.
    """
    time_col = order[0]
    numbered_df = scan(
        df.select(*by, *order, value_col),
        by,
        order,
        run=run_number(value_col),
        following=next_value(struct(time_col, value_col)),
    )
    next_row = col("following")
    next_run_start = F.max(
        when(~next_row[value_col].eqNullSafe(col(value_col)), next_row)
    )
    return numbered_df.groupBy(*by, "run", value_col).agg(
        count("*").alias("row_count"),
        F.min(time_col).alias("started"),
        next_run_start[time_col].alias("ended"),
        next_run_start[value_col].alias("next_value"),
    )
