"""Ordered window functions for groups too large for one task.

``Window.partitionBy(key).orderBy(...)`` processes each key in a single task, or the whole table if
there is no key. ``scan`` computes the same results in three parallel steps:

1. Range-partition the rows by key and sort order into partitions (``_slice``) of similar size. A
   large group spans several adjacent partitions.
2. Run a regular window over each *segment*, the rows of one group within one partition.
3. Only a partition's first and last segments can continue in other partitions. From their final
   states, at most two rows per partition, compute each segment's *carry* (the state it needs from
   the rest of its group) and broadcast it back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    first,
    inline,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shiplens.functions import ColumnOrName, as_column
from shiplens.sources.scratch import checkpoint


@dataclass(frozen=True)
class ScanFunction:
    """A window function that can be computed per segment and merged across partitions.

    ``local`` computes each row's state from a window over its segment. ``inherit`` computes a
    segment's carry from a window over the final states of its group's segments. ``finish`` combines
    a row's state with the carry, which is null for groups that do not touch a partition boundary.
    """

    local: Callable[[WindowSpec], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, Column], Column]


def scan(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    **functions: ScanFunction
) -> DataFrame:
    """Add one column per keyword argument, computed over each ``by`` group in the given order.

    Null keys form their own group, and an empty ``by`` treats the table as one group. ``order``
    must break all ties within a group. Runs eagerly: range boundaries come from a random sample, so
    the partitioned rows are checkpointed to ensure steps 2 and 3 see the same boundaries.
    """
    segment_window = Window.partitionBy("_slice", *by).orderBy(*order)
    partitioned_df = rows.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    states = struct(
        *[
            function.local(segment_window).alias(name)
            for name, function in functions.items()
        ]
    )
    local_state_df = checkpoint(
        partitioned_df.withColumns(
            {
                "_state": states,
                "_ends_piece": lead(lit(1)).over(segment_window).isNull(),
            }
        )
    ).withColumn("_group", struct(col("_slice").isNull().alias("_any"), *by))

    final_state = struct("_group", "_state")
    boundary_segments = (
        local_state_df.filter("_ends_piece")
        .groupBy("_slice")
        .agg(
            array_distinct(array(F.min(final_state), F.max(final_state))).alias(
                "pieces"
            )
        )
        .select("_slice", inline("pieces"))
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carry_df = boundary_segments.select(
        "_slice",
        "_group",
        struct(
            *[
                function.inherit(col("_state")[name], group_window).alias(name)
                for name, function in functions.items()
            ]
        ).alias("_inherited"),
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of input size.
    return local_state_df.join(
        broadcast(carry_df), ["_slice", "_group"], "left"
    ).select(
        *rows.columns,
        *[
            function.finish(col("_state")[name], col("_inherited")[name]).alias(name)
            for name, function in functions.items()
        ],
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _wrap_nullable(value: ColumnOrName) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return struct(as_column(value).alias("value"))


def running_sum(value: ColumnOrName) -> ScanFunction:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return ScanFunction(
        local=lambda window: F.sum(value).over(_cumulative_frame(window)),
        inherit=lambda state, window: F.sum(state).over(_preceding_frame(window)),
        finish=lambda state, carry: zeroifnull(state) + zeroifnull(carry),
    )


def row_number() -> ScanFunction:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> ScanFunction:
    """Compute the sum over the whole group."""
    return ScanFunction(
        local=lambda window: F.sum(value).over(_whole(window)),
        inherit=lambda state, window: F.sum(state).over(_whole(window)),
        finish=lambda state, carry: coalesce(carry, state),
    )


def first_value(value: ColumnOrName) -> ScanFunction:
    """Get the value from the group's first row."""
    return ScanFunction(
        local=lambda window: first(_wrap_nullable(value)).over(
            _cumulative_frame(window)
        ),
        inherit=lambda state, window: first(state).over(_cumulative_frame(window)),
        finish=lambda state, carry: coalesce(carry, state)["value"],
    )


def previous_value(value: ColumnOrName) -> ScanFunction:
    """Get the previous row's value, like ``lag``. Null for the group's first row."""
    return ScanFunction(
        local=lambda window: struct(
            lag(_wrap_nullable(value)).over(window).alias("before"),
            _wrap_nullable(value).alias("own"),
        ),
        inherit=lambda state, window: lag(state["own"]).over(window),
        finish=lambda state, carry: coalesce(state["before"], carry)["value"],
    )


def next_value(value: ColumnOrName) -> ScanFunction:
    """Get the next row's value, like ``lead``. Null for the group's last row."""
    return ScanFunction(
        local=lambda window: struct(
            lead(_wrap_nullable(value)).over(window).alias("after"),
            first(_wrap_nullable(value))
            .over(_cumulative_frame(window))
            .alias("opening"),
        ),
        inherit=lambda state, window: lead(state["opening"]).over(window),
        finish=lambda state, carry: coalesce(state["after"], carry)["value"],
    )


def run_number(value: ColumnOrName) -> ScanFunction:
    """Number runs of consecutive equal values from 1, using null-safe equality."""
    current = _wrap_nullable(value)

    def compute_local_state(window: WindowSpec) -> Column:
        starts_run = ~current.eqNullSafe(lag(current).over(window))
        return struct(
            F.sum(starts_run.cast("int")).over(_cumulative_frame(window)).alias("runs"),
            first(current).over(_cumulative_frame(window)).alias("opening"),
            current.alias("own"),
        )

    def compute_carry(state: Column, window: WindowSpec) -> Column:
        continues_run = state["opening"].eqNullSafe(lag(state["own"]).over(window))
        new_runs = state["runs"] - continues_run.cast("int")
        return F.sum(new_runs).over(_cumulative_frame(window)) - state["runs"]

    return ScanFunction(
        compute_local_state,
        compute_carry,
        finish=lambda state, carry: state["runs"] + zeroifnull(carry),
    )
