"""Staged products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shiplens.operators.joins import lookup_join


def stage_products(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``product_category_name_en``, falling back to the original name if untranslated."""
    leading_columns = ["product_id", "product_category_name"]
    category_en = coalesce("product_category_name_english", "product_category_name")
    return lookup_join(
        raw_products, translation, "product_category_name", "left"
    ).select(
        *leading_columns,
        category_en.alias("product_category_name_en"),
        *[name for name in raw_products.columns if name not in leading_columns],
    )
