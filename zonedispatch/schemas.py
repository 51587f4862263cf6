"""Fixed schemas of the stored tables, the request feeds and the request log."""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


COURIERS = _struct(
    ("courier_id", LongType()),
    ("name", StringType()),
    ("zone", StringType()),
    ("is_available", BooleanType()),
)

ORDERS = _struct(
    ("order_id", LongType()),
    ("details", StringType()),
    ("zone", StringType()),
    ("added_at", TimestampNTZType()),
)

ASSIGNMENTS = _struct(
    ("order_id", LongType()),
    ("courier_id", LongType()),
)

COURIER_FEED = _struct(
    ("seq", LongType()),
    ("op", StringType()),
    ("courier_id", LongType()),
    ("name", StringType()),
    ("zone", StringType()),
    ("is_available", BooleanType()),
    ("sent_at", TimestampNTZType()),
)

ORDER_FEED = _struct(
    ("seq", LongType()),
    ("op", StringType()),
    ("order_id", LongType()),
    ("details", StringType()),
    ("zone", StringType()),
    ("added_at", TimestampNTZType()),
    ("sent_at", TimestampNTZType()),
)

ASSIGNMENT_FEED = _struct(
    ("seq", LongType()),
    ("order_id", LongType()),
    ("courier_id", LongType()),
    ("sent_at", TimestampNTZType()),
)

RETRY_CALLS = _struct(
    ("seq", LongType()),
    ("called_at", TimestampNTZType()),
)

API_REQUESTS = _struct(
    ("seq", LongType()),
    ("received_at", TimestampNTZType()),
    ("method", StringType()),
    ("path", StringType()),
    ("body", StringType()),
)

SALESFACT = _struct(
    ("key", LongType()),
    ("sales_date", StringType()),
    ("product", StringType()),
    ("value", StringType()),
)

# Stored name of every table, with its schema.
TABLES = {
    "couriers": COURIERS,
    "delivery_orders": ORDERS,
    "assignments": ASSIGNMENTS,
    "courier_feed": COURIER_FEED,
    "order_feed": ORDER_FEED,
    "assignment_feed": ASSIGNMENT_FEED,
    "retry_calls": RETRY_CALLS,
    "api_requests": API_REQUESTS,
    "salesfact": SALESFACT,
}

# Key column of each keyed table.
KEYS = {"couriers": "courier_id", "delivery_orders": "order_id", "assignments": "order_id"}

# The courier id that marks an order as waiting.
WAITING = -1

# The zone codes a courier or order is meant to carry.
ZONES = ("N", "S", "E", "W")
