"""Declared schemas of the eight marketplace uploads.

Every column listed here is required; readers bind by name, ignore extra
columns and fail when a required column is missing or cannot be read as its
declared type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()
_L = T.LongType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "buyers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _M),
    ),
    "order_lines": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _M),
        ("freight_value", _M),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
    ),
    "category_translation": _schema(
        ("string_field_0", _S),
        ("string_field_1", _S),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _L),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Labels the row-count profile reports each upload under, in report order,
# with the upload that feeds it.
ROW_COUNT_LABELS: tuple[tuple[str, str], ...] = (
    ("orders", "shop_orders"),
    ("customers", "buyers"),
    ("order_items", "order_lines"),
    ("order_payments", "order_payments"),
    ("products", "products"),
    ("order_reviews", "order_reviews"),
    ("sellers", "sellers"),
    ("category_translation", "category_translation"),
)

# Text the header-less lookup upload carries in its first row.
LOOKUP_HEADER = "product_category_name"
