"""Carts left for a day, found while events arrive as a stream.

The table of marks has a row for every moment at which a shopper put a product into the cart or
bought it, with the next such moment within reach.  Each micro-batch adds its moments and looks
again at the shoppers they belong to.  So late events count however late they come: a purchase
withdraws a cart that was reported, and a second cart takes the place of the first.  Copies of an
event are the same moment, and neither order nor repeated batches matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from winback.operators.events import CART, PURCHASE, is_type
from winback.streaming.current import CurrentTable

MOMENT = ["user_id", "product_id", "at"]
MARK_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("at", T.TimestampType()), T.StructField("carted", T.BooleanType()),
    T.StructField("bought", T.BooleanType()), T.StructField("next_at", T.TimestampType())])
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.IntegerType()), T.StructField("latest", T.TimestampType())])

A_DAY = dt.timedelta(days=1)


def marks_of(events: DataFrame) -> DataFrame:
    """The moments at which a known shopper carted or bought a known product."""
    wanted = F.col("event_type").isin(CART, PURCHASE) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    return (events.where(wanted & F.col("timestamp").isNotNull())
            .groupBy("user_id", "product_id", F.col("timestamp").alias("at"))
            .agg(F.bool_or(is_type(CART)).alias("carted"), F.bool_or(is_type(PURCHASE)).alias("bought")))


def with_next(marks: DataFrame, wait: dt.timedelta) -> DataFrame:
    """Adds ``next_at``, the pair's next moment, if it comes within ``wait``; later ones may be null.

    Time is cut into spans of that length, and each moment is looked at with those of its own and
    the following span.  So a pair with very many moments is spread over tasks.
    """
    micros = int(wait / dt.timedelta(microseconds=1))
    span = F.floor(F.unix_micros("at") / F.lit(micros))
    spread = marks.withColumn("span", F.explode(F.array(span, span - 1))).withColumn("own", F.col("span") == span)
    following = Window.partitionBy("user_id", "product_id", "span").orderBy("at")
    return spread.withColumn("next_at", F.lead("at").over(following)).where("own").drop("span", "own")


def abandoned(marks: DataFrame, latest: DataFrame, wait: dt.timedelta) -> DataFrame:
    """Carts after which nothing came within ``wait``, although events go on that long."""
    until = F.col("at") + F.lit(wait)
    left = F.col("carted") & ~F.col("bought") & (F.col("next_at").isNull() | (F.col("next_at") > until))
    # One row, with the time of the latest event.
    return (marks.where(left).crossJoin(F.broadcast(latest.agg(F.max("latest").alias("latest"))))
            .where(F.col("latest") >= until)
            .select("user_id", "product_id", F.col("at").alias("carted_at")))


def abandoned_carts(events: DataFrame, wait: dt.timedelta = A_DAY) -> DataFrame:
    """``user_id, product_id, carted_at`` of every cart without a purchase or further cart within ``wait``."""
    return abandoned(with_next(marks_of(events), wait), events.select(F.col("timestamp").alias("latest")), wait)


def _tables(spark: SparkSession, folder: str) -> tuple[CurrentTable, CurrentTable]:
    # By shopper and product, so that a bucket has all moments of its pairs.
    return (CurrentTable(spark, f"{folder}/marks", MARK_SCHEMA, ["user_id", "product_id"]),
            CurrentTable(spark, f"{folder}/clock", CLOCK_SCHEMA, ["clock"], buckets=1))


def start_abandoned_carts(events: DataFrame, folder: str, checkpoint: str,
                          wait: dt.timedelta = A_DAY) -> StreamingQuery:
    """Keep the carts left for ``wait`` current in ``folder``; always start it with the same ``wait``."""
    marks, clock = _tables(events.sparkSession, folder)

    def merge_marks(rows: DataFrame, new: DataFrame) -> DataFrame:
        both = rows.drop("next_at").unionByName(new).groupBy(*MOMENT).agg(
            F.bool_or("carted").alias("carted"), F.bool_or("bought").alias("bought"))
        return with_next(both, wait)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(F.lit(0).alias("clock")).agg(F.max("timestamp").alias("latest"))
        marks.update(marks_of(batch), merge_marks)
        clock.update(latest, lambda old, new: old.unionByName(new).groupBy("clock").agg(F.max("latest").alias("latest")))

    columns = ["user_id", "product_id", "event_type", "timestamp"]
    return (events.select(*columns).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start())


def read_abandoned_carts(spark: SparkSession, folder: str, wait: dt.timedelta = A_DAY) -> DataFrame:
    """The carts left for ``wait`` as of the latest batch."""
    marks, clock = _tables(spark, folder)
    return abandoned(marks.read(), clock.read(), wait)
