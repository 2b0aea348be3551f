"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct_fields(*names: str, of: DataType = StringType()) -> list[StructField]:
    return [StructField(name, of) for name in names]


_ORDER_COLUMNS = _struct_fields(
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Columns of each input table, in export order. The "lenght" misspelling comes from the export.
_COLUMNS = {
    "raw_orders": _ORDER_COLUMNS,
    "raw_order_items": _struct_fields(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "raw_order_payments": _struct_fields(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "raw_order_reviews": _struct_fields(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_customers": _struct_fields(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_sellers": _struct_fields(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    ),
    "raw_geolocation": _struct_fields(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "raw_products": [
        *_struct_fields("product_id", "product_category_name"),
        *_struct_fields(
            "product_name_lenght",
            "product_description_lenght",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
            of=DoubleType(),
        ),
    ],
    "raw_category_translation": _struct_fields(
        "product_category_name", "product_category_name_english"
    ),
    "review_followups": [
        *_struct_fields("followup_id", of=LongType()),
        *_struct_fields(
            "order_id", "review_score", "review_comment_message", "review_creation_date"
        ),
    ],
    "order_updates": [
        *_struct_fields("update_id", of=LongType()),
        *_struct_fields("operation"),
        *_struct_fields("changed_at", "received_at", of=TimestampNTZType()),
        *_ORDER_COLUMNS,
    ],
    "csv_drops": [
        *_struct_fields("file_id", "batch_id", of=LongType()),
        *_struct_fields("file_name"),
        *_struct_fields("arrived_at", of=TimestampNTZType()),
        *_struct_fields("content"),
    ],
}

SCHEMAS = {table: StructType(columns) for table, columns in _COLUMNS.items()}
