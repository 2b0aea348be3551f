"""Approximate distinct buyer counts per seller.

Monthly distinct counts are not additive, but HyperLogLog sketches can be merged. Storing one sketch
per seller and month supports queries over any range of months without rescanning the orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from shiplens.functions.dates import month_number
from shiplens.sources.scratch import output_folder
from shiplens.sources.tables import Table
from shiplens.staging.marketplace import PERSON_KEY, Marketplace

SKETCH_TABLE = "seller_buyer_sketches"

# 2 ** 12 registers give a standard error of 1.6%. Low-cardinality sketches stay small and exact.
_REGISTER_BITS = 12


def approx_distinct_buyers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate each seller's distinct buyers per month and over the trailing twelve months.

    Overwrites the ``seller_buyer_sketches`` table with the monthly sketches; see
    ``estimate_distinct_buyers``.
    """
    market = Marketplace(spark, source)
    # Hash first to reduce shuffle size and to count empty strings, which the sketch would skip.
    purchases = market.purchases().withColumn("buyer", xxhash64(PERSON_KEY))
    sketches = Table(spark, output_folder(spark, target), SKETCH_TABLE).replace(
        market.shipments(purchases)
        .groupBy("seller_id", "purchase_month")
        .agg(
            count("*").alias("purchase_count"),
            hll_sketch_agg("buyer", _REGISTER_BITS).alias("sketch"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy(
        month_number("purchase_month")
    )
    window_12m = seller_window.rangeBetween(-11, Window.currentRow)
    return sketches.select(
        "seller_id",
        "purchase_month",
        "purchase_count",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_12m)).alias(
            "buyers_12m"
        ),
    )


def estimate_distinct_buyers(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate each seller's distinct ``buyers`` over a range of months from stored sketches."""
    return (
        sketches.filter(col("purchase_month").between(first_month, last_month))
        .groupBy("seller_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )
