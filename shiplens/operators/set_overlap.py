"""Find item pairs that co-occur in multiple large baskets.

Order all baskets by size. If two items share m baskets, the smallest of those is not among the
m - 1 largest baskets of either item. Each item's m - 1 largest baskets can therefore be excluded
from candidate generation. This is the prefix filter used in set-similarity joins
(Chaudhuri, Ganti and Kaushik, 2006).

In all functions, ``basket_items`` must contain distinct, non-null (``basket``, ``item``) pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shiplens.operators.joins import lookup_join
from shiplens.operators.ranking import top_per_group

_TILE_SIZE = 500


def generate_candidate_pairs(
    basket_items: DataFrame, min_shared: int, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Return a superset of the pairs (``left < right``) that share at least ``min_shared`` baskets.

    After prefix filtering, each basket is split into tiles. Each pair of tiles has its own join
    key, which limits a task to roughly ``tile_size`` squared pairs from one basket.
    """
    with_sizes_df = lookup_join(
        basket_items, basket_items.groupBy("basket").count(), "basket"
    )
    largest_baskets = top_per_group(
        with_sizes_df, ["item"], [desc("count"), "basket"], min_shared - 1
    )
    tile_count = ceil(col("count") / tile_size)
    tiled_df = with_sizes_df.join(
        largest_baskets, ["basket", "item"], "left_anti"
    ).select(
        "basket",
        "item",
        pmod(xxhash64("item"), tile_count),
        explode(sequence(lit(0), tile_count - 1)),
    )
    left_df = tiled_df.toDF("basket", "left", "left_tile", "right_tile")
    right_df = tiled_df.toDF("basket", "right", "right_tile", "left_tile")
    pairs = left_df.join(right_df, ["basket", "left_tile", "right_tile"])
    return pairs.filter(col("left") < col("right")).select("left", "right").distinct()


def count_shared_baskets(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count the baskets ``shared`` by each pair, omitting pairs that share none.

    ``pairs`` must be distinct. The less frequent item's baskets are probed for the other item, so
    an item that appears in nearly every basket costs no more than the items it is paired with.
    """
    frequencies = basket_items.groupBy("item").count()
    for side in ("left", "right"):
        pairs = lookup_join(pairs, frequencies.toDF(side, f"{side}_baskets"), side)
    is_left_rarer = col("left_baskets") <= col("right_baskets")
    rarer_item, other_item = (
        when(use_left, col("left")).otherwise(col("right"))
        for use_left in (is_left_rarer, ~is_left_rarer)
    )
    probe_df = lookup_join(
        pairs.withColumn("item", rarer_item), basket_items, "item"
    ).withColumn("item", other_item)
    return (
        lookup_join(probe_df, basket_items, ["basket", "item"], "left_semi")
        .groupBy("left", "right")
        .agg(count("*").alias("shared"))
    )
