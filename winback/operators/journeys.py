"""One row per visit: how long it took, how deep it went and what it was worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.operators.events import CART, CHECKOUT, PURCHASE, VIEW, is_type, unique_events, utc_day

#: Event types of the funnel with the names that visit reports give them, the furthest first.
VISIT_STAGES = ((PURCHASE, "Purchase Completed"), (CHECKOUT, "Checkout Started"), (CART, "Add to Cart"), (VIEW, "Product Viewed"))


def visit_journeys(events: DataFrame) -> DataFrame:
    """Visits, the events of one shopper and session, with flags, value, seconds and furthest stage.

    Everything is a count, sum or limit, so even a visit with very many events shuffles as a few
    partial rows. Events without shopper or session belong to no visit.
    """
    own = unique_events(events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()),
                        "user_id", "session_id", "event_type", "timestamp", "product_price")
    stage = F.coalesce(*[F.when(F.bool_or(is_type(kind)), F.lit(name)) for kind, name in VISIT_STAGES])
    spent = F.sum(F.when(is_type(PURCHASE), F.col("product_price")))
    visits = own.groupBy("user_id", "session_id").agg(
        F.min("timestamp").alias("began"), F.max("timestamp").alias("ended"), F.count_if(is_type(VIEW)).alias("page_views"),
        *[F.bool_or(is_type(kind)).cast("int").alias(name) for kind, name in ((CART, CART), (CHECKOUT, CHECKOUT), (PURCHASE, "purchase_completed"))],
        F.coalesce(spent.cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).alias("purchase_value"), stage.alias("funnel_stage"))
    seconds = F.floor((F.unix_micros("ended") - F.unix_micros("began")) / F.lit(1_000_000)).cast("long")
    return visits.select(
        "user_id", "session_id", utc_day("began").alias("visit_date"), "page_views", CART, CHECKOUT, "purchase_completed",
        "purchase_value", seconds.alias("session_duration"), "funnel_stage",
        F.when(F.col("purchase_completed") == 1, "Converted").otherwise("Not Converted").alias("conversion_status"))
