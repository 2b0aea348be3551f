"""Approximate frequent-item detection using fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A frequent-items sketch tracking m values has a per-value count error below this * rows / m.
_ERROR_FACTOR = 3.5

# Pre-merge sketches in this many groups so that no single task receives every task's sketch.
_MERGE_GROUPS = 256


def heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return frequent non-null values with their count ``estimate`` and the exact ``total``.

    Includes every value whose fraction of the total is at least ``min_support``, and none below
    half of that. Estimates are within ``min_support * total / 4`` of the true count. Runs in a
    single pass and shuffles only sketches, regardless of the column's cardinality.
    """
    max_items_tracked = math.ceil(_ERROR_FACTOR / (min_support / 4))
    max_results = math.ceil(2 / min_support)
    sketch = call_function(
        "approx_top_k_accumulate", col(column), lit(max_items_tracked)
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return (
        df.select(column)
        .filter(col(column).isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        # Group by a dummy key so that empty input yields no rows rather than an empty sketch.
        .groupBy(col("total") > 0)
        .agg(merged.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(top_items), "total")
        .filter(col("count") >= 0.75 * min_support * col("total"))
        .toDF(column, "estimate", "total")
    )
