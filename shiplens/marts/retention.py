"""Customer retention: repeat purchases and time to second purchase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiplens import statuses
from shiplens.functions.dates import DayMode, day_diff
from shiplens.operators.frames import hash_key
from shiplens.operators.ranking import pivot_smallest_values, top_per_group
from shiplens.staging.marketplace import PERSON_KEY
from shiplens.staging.orders import PURCHASE_TS

FIRST_PURCHASE = "first_purchase_ts_utc"
SECOND_PURCHASE = "second_purchase_ts_utc"


def get_first_two_purchases(
    purchases: DataFrame, time_column: str, mode: DayMode = "calendar"
) -> DataFrame:
    """Return each person's two earliest ``time_column`` values and the days between them."""
    days_between = day_diff(SECOND_PURCHASE, FIRST_PURCHASE, mode)
    earliest = pivot_smallest_values(
        purchases, [PERSON_KEY], time_column, [FIRST_PURCHASE, SECOND_PURCHASE]
    )
    return earliest.withColumns(
        {
            "days_to_second_purchase": days_between.cast("double"),
            "has_second_purchase": col(SECOND_PURCHASE).isNotNull(),
        }
    )


def retention_by_person(
    orders: DataFrame, customers: DataFrame, mode: DayMode = "calendar"
) -> DataFrame:
    """Return the first two purchases of each person, across all their customer ids.

    Customers without a person key are grouped under null, so that the mart's checks flag them.
    """
    purchases = orders.filter(
        col("order_status").isin(*statuses.PURCHASED) & col(PURCHASE_TS).isNotNull()
    ).select(hash_key("customer_id"), PURCHASE_TS)
    person_lookup = customers.select(hash_key("customer_id"), PERSON_KEY)
    # Only two rows per customer id are needed, which limits join skew from hot keys and duplicates.
    earliest = top_per_group(purchases, ["customer_id"], [PURCHASE_TS], 2)
    return get_first_two_purchases(
        earliest.join(person_lookup, "customer_id"), PURCHASE_TS, mode
    )
