"""Event-level helpers: de-duplication and exact type tests.

Redelivered copies of an event share its ``event_id`` and every value, so a
``distinct()`` over ``event_id`` and just the needed columns removes them:
a hash aggregate that drops copies map-side before one shuffle keyed by the
(evenly spread) event id.  (``dropDuplicates(["event_id"])`` would give the
same rows but keeps ``first()`` of every other column, which Spark can only
run as a sort-based aggregate.)  Jobs that only ask "did this user ever do
X" skip de-duplication: a copy cannot change a distinct set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIEW = "product_view"
CART = "add_to_cart"
REMOVE = "remove_from_cart"
CHECKOUT = "checkout_started"
PURCHASE = "purchase"

# The five valid event types, matched exactly.
EVENT_TYPES_EXACT = (VIEW, CART, REMOVE, CHECKOUT, PURCHASE)


def is_type(event_type: str) -> Column:
    """Exact (case- and space-sensitive) event type test."""
    return F.col("event_type") == F.lit(event_type)


def unique_events(events: DataFrame, *cols: str) -> DataFrame:
    """``event_id`` plus ``cols``, one row per event id (copies are identical)."""
    wanted = ["event_id"] + [c for c in cols if c != "event_id"]
    return events.select(*wanted).distinct()


MICROS_PER_DAY = 86_400_000_000


def utc_day(col: str = "timestamp") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
