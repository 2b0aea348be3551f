"""Order fulfillment funnel, inferred from each order's current status."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from shiplens import statuses
from shiplens.operators.frames import explode_records


class StatusTransition(NamedTuple):
    """A transition between two stages, and the statuses that imply an order has completed it."""

    source: str
    target: str
    reached_by: tuple[str, ...]


STATUS_TRANSITIONS = (
    StatusTransition("purchased", "shipped", statuses.SHIPPED),
    StatusTransition("shipped", "delivered", (statuses.DELIVERED,)),
)


def count_steps(
    orders: DataFrame,
    steps: Sequence[StatusTransition] = STATUS_TRANSITIONS,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per transition with the ``order_count`` that completed it, in a single pass.

    ``weight`` names a column with the number of orders that each row represents. The counts are
    null for empty input, so that an empty load fails the mart's checks.
    """
    row_weight = col(weight) if weight else lit(1)
    counts = [
        F.sum(when(col("order_status").isin(*step.reached_by), row_weight).otherwise(0))
        for step in steps
    ]
    return orders.agg(array(*counts).alias("counts")).select(
        explode_records(
            {
                "source_status": step.source,
                "target_status": step.target,
                "order_count": col("counts")[index],
            }
            for index, step in enumerate(steps)
        )
    )
