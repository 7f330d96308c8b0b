"""What shoppers order: revenue and basket size, and products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.operators.events import CART, PURCHASE, is_type, utc_day
from winback.operators.frames import splittable

#: Sessions of purchases that followed an offer start with this.
OFFER_SESSION = "conv-"

#: Partners of a product are looked up in blocks of this many, best first.
BLOCK = 16


def order_report(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day and ``won_back``: orders, items and revenue, in total and per order.

    An order belongs to the day of its earliest line. It is won back if a line names an event of a
    session that followed an offer. Lines without a price count as items but bring no revenue.
    Resent lines count once.
    """
    offered = events.where(F.col("session_id").startswith(OFFER_SESSION)).select("event_id")
    won = (lines.where(F.col("event_id").isNotNull()).join(offered, "event_id", "left_semi")
           .select("order_id", F.lit(True).alias("won_back")))
    amount = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)).cast("decimal(22,2)")
    sold = (lines.select("line_id", "order_id", "quantity", "unit_price", "ordered_at").distinct()
            .select("order_id", "quantity", amount.alias("amount"), "ordered_at", F.lit(False).alias("won_back")))
    # Marks are added as rows of their order instead of joined, so that lines move once.
    orders = (sold.unionByName(won, allowMissingColumns=True).groupBy("order_id")
              .agg(F.min("ordered_at").alias("began"), F.max("won_back").alias("won_back"),
                   F.sum("quantity").alias("items"), F.sum("amount").alias("revenue")))
    days = orders.groupBy(utc_day("began").alias("order_day"), "won_back").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"), F.sum("revenue").cast("double").alias("revenue"))
    return days.withColumns({"revenue_per_order": F.col("revenue") / F.col("orders"), "items_per_order": F.col("items") / F.col("orders")})


def ordered_together(lines: DataFrame, wanted: DataFrame, products: DataFrame) -> DataFrame:
    """In how many orders each ``wanted`` product shares a basket with each other listed product.

    Columns ``goes_with`` (the wanted product), ``product_id`` and ``score``.
    """
    # Dealt by order first, so that removing repeats and pairing need no further shuffle.
    baskets = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition("order_id").distinct()
    left = baskets.join(splittable(wanted.distinct()), "product_id", "left_semi").withColumnRenamed("product_id", "goes_with")
    right = baskets.join(products.select("product_id"), "product_id", "left_semi")
    return (left.join(right, "order_id").where(F.col("goes_with") != F.col("product_id"))
            .groupBy("goes_with", "product_id").agg(F.count(F.lit(1)).alias("score")))


def cart_suggestions(events: DataFrame, lines: DataFrame, products: DataFrame, count: int = 5) -> DataFrame:
    """Up to ``count`` products per shopper that others ordered together with what was left in the cart.

    A product is left if it was put in the cart and never bought. Suggested are listed products that
    the shopper never carted, bought or ordered, by the ``score``: the most orders that hold one
    together with a left product, which ``goes_with`` names. Ties go to the smaller id.

    A product in many carts may have partners in very many orders. A shopper who knows n products
    finds the best ``count`` suggestions among the first ``count`` + n partners of each left product,
    so only that many are looked up, in blocks.
    """
    taken = events.where(F.col("event_type").isin(CART, PURCHASE)).select(
        "user_id", "product_id", is_type(CART).alias("carted"), is_type(PURCHASE).alias("bought"))
    ordered = lines.select("user_id", "product_id", F.lit(False).alias("carted"), F.lit(False).alias("bought"))
    known = (taken.unionByName(ordered).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("user_id", "product_id").agg((F.max("carted") & ~F.max("bought")).alias("is_left")))
    left = known.where("is_left").select("user_id", F.col("product_id").alias("goes_with"))
    sizes = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("known"))

    best_first = Window.partitionBy("goes_with").orderBy(F.desc("score"), "product_id")
    partners = (ordered_together(lines, left.select(F.col("goes_with").alias("product_id")), products)
                .withColumn("place", F.row_number().over(best_first) - 1).withColumn("block", F.floor(F.col("place") / BLOCK)))
    last_block = F.floor((F.col("known") + (count - 1)) / BLOCK)
    lookups = left.join(sizes, "user_id").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    found = (lookups.join(splittable(partners), ["goes_with", "block"])
             .groupBy("user_id", "product_id").agg(F.min(F.struct((-F.col("score")).alias("minus"), "goes_with")).alias("best"))
             .join(known, ["user_id", "product_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("best.minus", "product_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("user_id", "rank", "product_id", "best.goes_with", (-F.col("best.minus")).alias("score")))
