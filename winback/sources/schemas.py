"""Declared schemas of the stored tables (no inference anywhere)."""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cost_price", T.DecimalType(10, 2)),
    T.StructField("selling_price", T.DecimalType(10, 2)),
    T.StructField("category", T.StringType()),
])

USER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("product_price", T.DecimalType(10, 2)),
    T.StructField("product_category", T.StringType()),
])

SENT_OFFERS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("discount_applied", T.DecimalType(5, 2)),
    T.StructField("message_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("converted", T.BooleanType()),
    T.StructField("conversion_timestamp", T.TimestampType()),
])

CONVERSIONS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("converted_at", T.TimestampType()),
])

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("event_id", T.LongType()),
])

SCHEMAS = {
    "users": USERS,
    "products": PRODUCTS,
    "user_events": USER_EVENTS,
    "sent_offers": SENT_OFFERS,
    "conversions": CONVERSIONS,
    "order_lines": ORDER_LINES,
}

# The tables that every shop has; order lines are only read by the jobs on orders.
TABLE_NAMES = ("users", "products", "user_events", "sent_offers", "conversions")

# Required (NOT NULL) columns per table, as declared by the shop's DDL.
REQUIRED_COLUMNS = {
    "users": ("user_id", "name", "email", "phone"),
    "products": ("product_id", "name", "cost_price", "selling_price", "category"),
    "user_events": tuple(f.name for f in USER_EVENTS.fields),
    "sent_offers": ("offer_id", "user_id", "product_id", "discount_applied",
                    "message_type", "channel", "sent_at", "converted"),
}

PRIMARY_KEYS = {
    "users": "user_id",
    "products": "product_id",
    "user_events": "event_id",
    "sent_offers": "offer_id",
}

# (child table, child column, parent table, parent key)
FOREIGN_KEYS = (
    ("user_events", "user_id", "users", "user_id"),
    ("user_events", "product_id", "products", "product_id"),
    ("sent_offers", "user_id", "users", "user_id"),
    ("sent_offers", "product_id", "products", "product_id"),
)
