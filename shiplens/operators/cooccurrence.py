"""Exact item co-occurrence counts for baskets of any size.

Two items are *partners* if they co-occur in at least ``min_shared`` baskets. Regular baskets are
small, so their item pairs are counted directly. A *bulk* basket, such as a wholesaler's order of
half the catalogue, is not exploded into pairs. Instead:

* Pairs found in regular baskets are looked up in the bulk baskets to complete their counts.
* Items that appear in exactly the same bulk baskets are grouped. One representative per group is
  used to find partners that co-occur only in bulk baskets.

This avoids materializing all pairs, even when repeated bulk baskets make millions of items partners
of one another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    xxhash64,
)

from shiplens.operators.graphs import symmetrize_edges
from shiplens.operators.joins import lookup_join
from shiplens.operators.ranking import top_per_group
from shiplens.operators.set_overlap import (
    generate_candidate_pairs,
    count_shared_baskets,
)
from shiplens.sources.scratch import spill


class ItemCooccurrence:
    """Item pairs that co-occur in at least ``min_shared`` baskets, computed eagerly.

    ``basket_items`` must contain distinct, non-null (``basket``, ``item``) pairs and is read twice.
    The threshold between regular and bulk baskets, ``max_regular_size``, only affects performance.
    """

    def __init__(
        self, basket_items: DataFrame, min_shared: int, max_regular_size: int = 64
    ) -> None:
        if min_shared < 2:
            raise ValueError(
                "With min_shared below 2, everything in a basket would be partners"
            )
        self._min_shared = min_shared
        baskets = spill(
            top_per_group(basket_items, ["basket"], ["item"], max_regular_size + 1)
            .groupBy("basket")
            .agg(collect_list("item").alias("items"))
            .filter(size("items") > 1)
        )
        is_bulk = size("items") > max_regular_size
        pairs = _count_regular_pairs(baskets.filter(~is_bulk))
        self._twins = None
        bulk_baskets = baskets.filter(is_bulk).select("basket")
        if not bulk_baskets.isEmpty():
            bulk_items = spill(
                lookup_join(basket_items, spill(bulk_baskets), "basket", "left_semi")
            )
            pairs = _add_bulk_counts(pairs, bulk_items)
            self._twins = _BulkItemGroups(bulk_items, min_shared)
        self._pairs = spill(pairs.filter(col("shared") >= min_shared))

    def best(self, n: int) -> DataFrame:
        """Return the top ``n`` partners (``right``) of each item (``left``) by ``shared`` count.

        ``position`` holds the rank. Ties are broken by ascending partner ID.
        """
        partners = symmetrize_edges(self._pairs.drop("in_bulk"))
        if self._twins:
            # Deduplicate with max: for a pair in both inputs, self._pairs has the full count.
            partners = (
                partners.unionByName(self._twins.best(n))
                .groupBy("left", "right")
                .agg(F.max("shared").alias("shared"))
            )
        return top_per_group(partners, ["left"], [desc("shared"), "right"], n)

    def counts(self) -> DataFrame:
        """Return the number of ``partners`` for each ``item`` that has at least one."""
        non_bulk_edges = symmetrize_edges(
            self._pairs.filter(col("in_bulk") < self._min_shared)
        )
        partial_counts = non_bulk_edges.select(
            col("left").alias("item"), lit(1).alias("partners")
        )
        if self._twins:
            partial_counts = partial_counts.unionByName(self._twins.counts())
        return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))

    def spanning_pairs(self) -> DataFrame:
        """Return (``left``, ``right``) edges that preserve the partner graph's connectivity."""
        pairs = self._pairs.select("left", "right")
        return pairs.union(self._twins.spanning_pairs()) if self._twins else pairs


class _BulkItemGroups:
    """Co-occurrence within bulk baskets only.

    Items with identical basket sets form a group, identified by its representative (``leader``).
    """

    def __init__(self, bulk_items: DataFrame, min_shared: int) -> None:
        # Detect identical basket sets with an order-independent 128-bit hash.
        hash_parts = [
            bit_xor(xxhash64(lit(part), "basket")).alias(part)
            for part in ("high", "low")
        ]
        signatures = (
            bulk_items.groupBy("item")
            .agg(count("*").alias("baskets"), *hash_parts)
            .filter(col("baskets") >= min_shared)
        )
        groups = signatures.groupBy("high", "low").agg(
            F.min("item").alias("leader"), count("*").alias("size")
        )
        self._members = spill(
            lookup_join(signatures, groups, ["high", "low"]).drop("high", "low")
        )
        self._leaders = self._members.filter(col("item") == col("leader"))
        leader_baskets = spill(
            lookup_join(bulk_items, self._leaders, "item", "left_semi")
        )
        overlaps = count_shared_baskets(
            generate_candidate_pairs(leader_baskets, min_shared), leader_baskets
        )
        self_loops = self._leaders.select("leader", "leader", "baskets")
        cross_group_edges = symmetrize_edges(
            overlaps.filter(col("shared") >= min_shared)
        )
        self._links = spill(cross_group_edges.union(self_loops))

    def best(self, n: int) -> DataFrame:
        """Return each item's top ``n`` partners, possibly with one extra.

        ``n + 1`` candidates are selected because one of them may be the item itself.
        """
        top_members = top_per_group(self._members, ["leader"], ["item"], n + 1)
        group_partners = top_members.select("leader", "item").toDF("right", "partner")
        candidates = lookup_join(self._links, group_partners, "right")
        top_partners = top_per_group(
            candidates, ["left"], [desc("shared"), "partner"], n + 1
        )
        return (
            lookup_join(
                self._members,
                top_partners.withColumnRenamed("left", "leader"),
                "leader",
            )
            .filter(col("item") != col("partner"))
            .select(col("item").alias("left"), col("partner").alias("right"), "shared")
        )

    def counts(self) -> DataFrame:
        group_sizes = self._leaders.select(col("leader").alias("right"), "size")
        partner_counts = (
            lookup_join(self._links, group_sizes, "right")
            .groupBy(col("left").alias("leader"))
            .agg((F.sum("size") - 1).alias("partners"))
            .filter(col("partners") > 0)
        )
        return lookup_join(self._members, partner_counts, "leader").select(
            "item", "partners"
        )

    def spanning_pairs(self) -> DataFrame:
        member_edges = self._members.select("leader", "item")
        return (
            self._links.drop("shared")
            .union(member_edges)
            .filter(col("left") < col("right"))
        )


def _count_regular_pairs(baskets: DataFrame) -> DataFrame:
    return (
        baskets.withColumn("left", explode("items"))
        .withColumn("right", explode("items"))
        .filter(col("left") < col("right"))
        .groupBy("left", "right")
        .agg(count("*").alias("shared"), lit(0).alias("in_bulk"))
    )


def _add_bulk_counts(pairs: DataFrame, bulk_items: DataFrame) -> DataFrame:
    bulk_counts = count_shared_baskets(pairs, bulk_items).withColumn(
        "in_bulk", col("shared")
    )
    return (
        pairs.unionByName(bulk_counts)
        .groupBy("left", "right")
        .agg(F.sum("shared").alias("shared"), F.sum("in_bulk").alias("in_bulk"))
    )
