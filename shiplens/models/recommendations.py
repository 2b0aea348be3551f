"""Product recommendations for existing customers.

Customers tend to buy again from the same categories, and otherwise buy popular products. A
product's score for a customer therefore blends its global share of buyers with its share within
the customer's categories.

Products are ranked by popularity within *scopes* (the ``shelf`` column): one per category, plus a
global one. If a customer owns n products in a scope, the top k unowned ones are in its top n + k.
Only those candidates are scored, which gives exactly the same result as scoring every product.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    try_divide,
    when,
)

from shiplens.models.store import ModelStore
from shiplens.operators.joins import lookup_join
from shiplens.operators.ordered import group_sum, row_number, scan
from shiplens.operators.ranking import top_per_group
from shiplens.sources.scratch import spill
from shiplens.staging.marketplace import PERSON_KEY, Marketplace

CUTOFF = date(2018, 7, 1)

# Weight of the customer's own categories in the blended score.
CATEGORY_AFFINITY = 0.4

# Pseudo-count added to each category's buyers, so a tiny category's only product can't dominate.
_CATEGORY_SMOOTHING = 10

_FIRST_TIER_SIZE = 16
_FIRST_TIER_SALT_BUCKETS = 64


def product_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    length: int = 10,
) -> DataFrame:
    """Publish the top ``length`` unowned products for each customer who bought before ``cutoff``.

    The quality report gives the hit rate among customers who later bought a new product, compared
    with a best-seller baseline.
    """
    store = ModelStore(spark, target, "product_recommendations")
    purchases = spill(_get_purchased_products(Marketplace(spark, source), cutoff))
    owned = purchases.filter("is_owned")
    holdout = purchases.filter(~col("is_owned"))
    rankings = _rank_products_by_popularity(owned)
    recommendations = store.table("recommendations").replace(
        _select_top_k(_generate_candidates(owned, rankings, length), "score", length)
    )

    returning_customer_history = lookup_join(
        owned, holdout.select(PERSON_KEY).distinct(), PERSON_KEY, "left_semi"
    )
    best_sellers = _select_top_k(
        _generate_candidates(returning_customer_history, rankings, length),
        "buyers",
        length,
    )
    customer_count = count_distinct(PERSON_KEY)
    metrics = returning_customer_history.agg(
        customer_count.alias("returning_people"),
        try_divide(
            _count_customers_with_hits(recommendations, holdout), customer_count
        ).alias("hit_rate"),
        try_divide(
            _count_customers_with_hits(best_sellers, holdout), customer_count
        ).alias("baseline_hit_rate"),
    )
    store.report(metrics.first().asDict())
    return recommendations


def _get_purchased_products(market: Marketplace, cutoff: date) -> DataFrame:
    """Return each customer's products with ``category`` and ``is_owned`` (bought before cutoff)."""
    products = market.raw.read("raw_products").select(
        "product_id", col("product_category_name").alias("category")
    )
    purchases = (
        lookup_join(market.baskets(), market.purchases(), "order_id")
        .groupBy(PERSON_KEY, "product_id")
        .agg((F.min("purchase_date") < cutoff).alias("is_owned"))
    )
    return lookup_join(purchases, products, "product_id", "left")


def _explode_ranking_scopes() -> Column:
    """Explode a product into one row per ranking scope. The global scope is null."""
    global_scope = lit(None).cast("string")
    return explode(array_distinct(array(global_scope, "category"))).alias("shelf")


def _rank_tier(rank: Column) -> Column:
    """Bucket ranks into tiers that double in size, so any rank limit needs few join keys."""
    return ceil(log2(ceil(rank / _FIRST_TIER_SIZE)))


def _rank_products_by_popularity(owned: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) and share of buyers within each of its scopes."""
    products = owned.groupBy("product_id", "category").agg(count("*").alias("buyers"))
    ranked = scan(
        products.select(_explode_ranking_scopes(), "product_id", "buyers"),
        ["shelf"],
        [desc("buyers"), "product_id"],
        place=row_number(),
        shelf_buyers=group_sum("buyers"),
    )
    category_share = col("buyers") / (col("shelf_buyers") + _CATEGORY_SMOOTHING)
    return spill(
        ranked.withColumns(
            {
                "tier": _rank_tier(col("place")),
                "shop_share": col("buyers") / owned.agg(count("*")).scalar(),
                "category_share": when(
                    col("shelf").isNotNull(), category_share
                ).otherwise(0.0),
            }
        )
    )


def _generate_candidates(
    owned: DataFrame, rankings: DataFrame, length: int
) -> DataFrame:
    """Return each customer's unowned candidate products, with their ``score`` and ``buyers``."""
    scope_counts = (
        owned.select(PERSON_KEY, _explode_ranking_scopes())
        .groupBy(PERSON_KEY, "shelf")
        .agg(count("*").alias("owns"))
    )
    total_counts = owned.groupBy(PERSON_KEY).agg(count("*").alias("owns_in_all"))
    max_rank = col("owns") + length
    requested_tiers = lookup_join(scope_counts, total_counts, PERSON_KEY).withColumn(
        "tier", explode(sequence(lit(0), _rank_tier(max_rank)))
    )
    category_score = col("owns") / col("owns_in_all") * col("category_share")
    score = CATEGORY_AFFINITY * category_score + (1 - CATEGORY_AFFINITY) * col(
        "shop_share"
    )
    candidates = (
        _join_requested_tiers(requested_tiers, rankings)
        .filter(col("place") <= max_rank)
        .select(PERSON_KEY, "product_id", score.alias("score"), "buyers")
    )
    return (
        candidates.unionByName(
            owned.select(PERSON_KEY, "product_id"), allowMissingColumns=True
        )
        .groupBy(PERSON_KEY, "product_id")
        .agg(
            F.max("score").alias("score"),
            F.max("buyers").alias("buyers"),
            bool_or(col("score").isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )


def _join_requested_tiers(requested_tiers: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join tiers to their products. Tier 0 is salted, as every customer requests the global one."""
    salt_buckets = when(col("tier") == 0, _FIRST_TIER_SALT_BUCKETS).otherwise(1)
    return lookup_join(
        requested_tiers.withColumn("copy", pmod(F.hash(PERSON_KEY), salt_buckets)),
        rankings.withColumn("copy", explode(sequence(lit(0), salt_buckets - 1))),
        ["shelf", "tier", "copy"],
        nulls_match=True,
    )


def _select_top_k(candidates: DataFrame, score_column: str, length: int) -> DataFrame:
    top_k = top_per_group(
        candidates, [PERSON_KEY], [desc(score_column), "product_id"], length
    )
    return top_k.select(PERSON_KEY, "position", "product_id")


def _count_customers_with_hits(
    recommendations: DataFrame, holdout: DataFrame
) -> Column:
    """Count the customers who bought a recommended product in the holdout period."""
    hits = recommendations.join(holdout, [PERSON_KEY, "product_id"], "left_semi")
    return hits.agg(count_distinct(PERSON_KEY)).scalar()
