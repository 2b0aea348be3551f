"""Column expressions for delivery metrics and for statistics over pre-aggregated rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, avg, cos, radians, sin, sqrt, when

from shiplens.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def clamp_min(value: ColumnOrName, lower: float) -> Column:
    """Clamp a value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower, lower).otherwise(value)


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def latency_score(latency_days: ColumnOrName, promised_days: ColumnOrName) -> Column:
    """Return 1 minus the ratio of days late to promised days. On-time deliveries score 1.

    The score has no lower bound. It is null unless ``promised_days`` is positive.
    """
    promised_days = as_column(promised_days)
    return when(promised_days > 0, 1 - clamp_min(latency_days, 0) / promised_days)


def freight_ratio(freight: ColumnOrName, price: ColumnOrName) -> Column:
    """Return freight as a fraction of price, or null if the price is not positive."""
    price = as_column(price)
    return when(price > 0, as_column(freight) / price)


def great_circle_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    lat_1, lng_1, lat_2, lng_2 = map(radians, (from_lat, from_lng, to_lat, to_lng))
    lat_term = sin((lat_2 - lat_1) / 2) ** 2
    lng_term = cos(lat_1) * cos(lat_2) * sin((lng_2 - lng_1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamp(lat_term + lng_term, 0.0, 1.0)))


def fraction_where(condition: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of rows matching a condition, ignoring nulls."""
    return avg(as_column(condition).cast("int"))


def sum_of_squares(column: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of squared integers, for ``stddev_from_sums``."""
    value = as_column(column).cast("bigint")
    return F.sum((value * value).cast("decimal(18,0)"))


def stddev_from_sums(
    count: ColumnOrName, total: ColumnOrName, sum_squares: ColumnOrName
) -> Column:
    """Compute the sample standard deviation of integers from their count, sum and sum of squares.

    Unlike standard deviations, sums are additive across groups. The subtraction uses exact decimals
    to avoid precision loss. Returns null for fewer than two values.
    """
    count = as_column(count)
    total = as_column(total).cast("decimal(19,0)")
    variance_numerator = (as_column(sum_squares) * count - total * total).cast("double")
    return when(count > 1, sqrt(variance_numerator / count / (count - 1)))
