"""Pair counts, tiers and offers kept current from an event stream.

The stream de-duplicates events by id and keeps running counts per (user,
product) in state.  Each micro-batch re-decides only the pairs whose counts
changed and replaces their rows in the table of current decisions.  A pair
whose decision is "skip" (it converted) has no offer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from winback.operators.events import CART, CHECKOUT, PURCHASE, VIEW, is_type
from winback.operators.intent import with_intent_tier
from winback.operators.offers import with_offer_decision
from winback.policy import DEFAULT_POLICY, Policy
from winback.streaming.current import CurrentTable, replace_rows

OFFER_COLUMNS = ["user_id", "product_id", "intent_tier", "purchase_probability",
                 "final_discount_pct", "message_type"]


def running_pair_counts(events: DataFrame) -> DataFrame:
    return (events.dropDuplicates(["event_id"])
            .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("user_id", "product_id")
            .agg(F.count_if(is_type(VIEW)).alias("view_count"),
                 F.count_if(is_type(CART)).alias("cart_count"),
                 F.count_if(is_type(CHECKOUT)).alias("checkout_count"),
                 F.count_if(is_type(PURCHASE)).alias("purchase_count")))


def decide_changed(changed: DataFrame, users: DataFrame, products: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decisions for the pairs of one batch; ``is_offer`` is false for skips.

    Pairs of unknown shoppers or products are dropped (a left-semi and an
    inner join): they can never hold an offer, so nothing has to be retracted.
    """
    catalogue = products.select("product_id", "cost_price", "selling_price")
    known = (changed.join(users.select("user_id"), "user_id", "left_semi")
             .join(catalogue, "product_id"))
    decided = with_offer_decision(with_intent_tier(known, policy), policy)
    return decided.select(*OFFER_COLUMNS, (F.col("message_type") != "skip").alias("is_offer"))


DECISION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("intent_tier", T.StringType()),
    T.StructField("purchase_probability", T.DoubleType()),
    T.StructField("final_discount_pct", T.DoubleType()),
    T.StructField("message_type", T.StringType()), T.StructField("is_offer", T.BooleanType())])
PAIR = ["user_id", "product_id"]


def current_decisions(spark: SparkSession, folder: str) -> CurrentTable:
    return CurrentTable(spark, f"{folder}/decisions", DECISION_SCHEMA, PAIR)


def start_incremental_offers(events: DataFrame, users: DataFrame, products: DataFrame,
                             folder: str, checkpoint: str,
                             policy: Policy = DEFAULT_POLICY) -> StreamingQuery:
    table = current_decisions(events.sparkSession, folder)

    def merge(changed: DataFrame, batch_id: int) -> None:
        table.update(decide_changed(changed, users, products, policy), replace_rows(PAIR))

    return (running_pair_counts(events).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start())


def read_current_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The offers after the latest batch (none before any)."""
    return current_decisions(spark, folder).read().where("is_offer").select(*OFFER_COLUMNS)
