"""Business entities shared by reports: orders, purchases, shipments and review scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from shiplens import statuses
from shiplens.functions.parsing import parse_cents
from shiplens.operators.frames import fingerprint
from shiplens.operators.joins import lookup_join
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import spill
from shiplens.staging.geolocation import median_zip_centroids, stage_geolocation
from shiplens.staging.items import stage_order_items
from shiplens.staging.orders import order_timeline
from shiplens.staging.products import stage_products
from shiplens.staging.reviews import has_comment, has_valid_score, parse_reviews

# Every checkout generates a new customer_id; this column identifies a person across orders.
PERSON_KEY = "customer_unique_id"


class Marketplace:
    """Lazily evaluated views over the raw tables in a folder.

    The export contains duplicate rows. The marts count them as is; these views deduplicate them.
    Each view exposes more columns than any one report needs, and Spark prunes the unused ones.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self.raw = RawTables(spark, source)
        self._centres: DataFrame | None = None

    def orders(
        self, status_filter: Sequence[str] | None = None, known: Sequence[str] = ()
    ) -> DataFrame:
        """Return one ``order_timeline`` row per order whose ``known`` columns are non-null."""
        raw_orders = self.raw.read("raw_orders")
        if status_filter:
            raw_orders = raw_orders.filter(col("order_status").isin(*status_filter))
        # Rows sharing an order_id are duplicates. Keying on every string column avoids a sort.
        return _drop_nulls(order_timeline(raw_orders), known).dropDuplicates(
            ["order_id", "customer_id", "order_status"]
        )

    def deliveries(self, *known: str) -> DataFrame:
        """Return delivered orders whose ``known`` columns are non-null."""
        return self.orders([statuses.DELIVERED], known)

    def sales(self) -> DataFrame:
        """Return paid, non-canceled orders that have a purchase timestamp."""
        return self.orders(statuses.PURCHASED, ["purchase_ts"])

    def purchases(self) -> DataFrame:
        """Return sales with customer columns and a non-null ``PERSON_KEY``."""
        return self.with_person(self.sales())

    def with_customer(self, orders: DataFrame, how: str = "inner") -> DataFrame:
        """Join customer columns; ``how="left"`` keeps orders with no matching customer."""
        return lookup_join(orders, self.raw.read("raw_customers"), "customer_id", how)

    def with_person(self, orders: DataFrame) -> DataFrame:
        """Join customer columns and keep orders with a non-null ``PERSON_KEY``."""
        return _drop_nulls(self.with_customer(orders), [PERSON_KEY])

    def item_rows(self) -> DataFrame:
        """Return billable items with duplicates; cheaper than ``items`` when those are harmless."""
        return stage_order_items(self.raw.read("raw_order_items"))

    def items(self, *columns: str) -> DataFrame:
        """Return deduplicated billable items with order ID, price, freight and extra ``columns``.

        ``columns`` may include ``price_cents`` as well as any staged column.
        """
        raw_items = self.raw.read("raw_order_items")
        price_cents = parse_cents("price").alias("price_cents")
        fingerprinted = raw_items.select(
            "*", fingerprint(raw_items.columns), price_cents
        )
        return _deduplicate(
            stage_order_items(fingerprinted),
            "order_id",
            "price",
            "freight_value",
            *columns
        )

    def shipments(self, orders: DataFrame) -> DataFrame:
        """Expand ``orders`` to one row per order and non-null seller with a billable item."""
        order_sellers = _drop_nulls(self.item_rows(), ["seller_id"]).select(
            "order_id", "seller_id"
        )
        return lookup_join(order_sellers.distinct(), orders, "order_id")

    def baskets(self) -> DataFrame:
        """Return distinct (order, product) pairs of billable items, excluding null product IDs."""
        order_products = _drop_nulls(self.item_rows(), ["product_id"]).select(
            "order_id", "product_id"
        )
        return order_products.distinct()

    def with_category(self, items: DataFrame) -> DataFrame:
        """Add the product's ``category``, in English if available; null for unmatched products."""
        products = stage_products(
            self.raw.read("raw_products"), self.raw.read("raw_category_translation")
        ).select("product_id", col("product_category_name_en").alias("category"))
        return lookup_join(items, products, "product_id", "left")

    def comments(self) -> DataFrame:
        """Return deduplicated, typed reviews with a valid score and a non-blank message."""
        reviews = self.raw.read("raw_order_reviews").filter(
            has_valid_score() & has_comment()
        )
        return parse_reviews(reviews.distinct())

    def order_scores(self) -> DataFrame:
        """Return ``review_count`` and mean ``score`` per order, over reviews with a valid score."""
        raw_reviews = self.raw.read("raw_order_reviews")
        reviews = parse_reviews(
            raw_reviews.filter(has_valid_score()).select(
                "*", fingerprint(raw_reviews.columns)
            )
        )
        return (
            _deduplicate(reviews, "order_id", "score")
            .groupBy("order_id")
            .agg(count("*").alias("review_count"), avg("score").alias("score"))
        )

    def zip_centres(self) -> DataFrame:
        """Return ``lat`` and ``lng`` per ``zip_code_prefix``, materialized on the first call."""
        if self._centres is None:
            self._centres = spill(
                median_zip_centroids(
                    stage_geolocation(self.raw.read("raw_geolocation"))
                )
            )
        return self._centres


def _deduplicate(df: DataFrame, *columns: str) -> DataFrame:
    return df.select("fingerprint.*", *columns).distinct().select(*columns)


def _drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df
