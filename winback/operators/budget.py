"""Choosing the offers that a fixed budget can pay for."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.policy import HIGH, LOW, VERY_HIGH, DEFAULT_POLICY, Policy
from winback.session import reliable_checkpoint

#: What the default budget is of the cost of all offers.
DEFAULT_SHARE = Decimal("0.1")


def budgeted_offers(offers: DataFrame, budget: Decimal | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The best offers whose discounts and messages together cost at most ``budget``.

    Higher intent goes first, then the higher price, then the smaller user and product id. The first
    offer that would exceed the budget ends the selection. ``spent`` is the cost of an offer and all
    before it. Without a budget, a tenth of the cost of all offers is spent.

    Offers are dealt out in order to many partitions, whose costs alone tell where the budget ends.
    Only the partitions up to there are sorted, each for itself.
    """
    messages = sum((Decimal(str(cost)) for _, cost in policy.channel_costs), Decimal(0))
    discount = F.col("selling_price") * F.col("final_discount_pct").cast("decimal(5,2)") * F.lit(Decimal("0.01"))
    tiers = F.array(*map(F.lit, (VERY_HIGH, HIGH, LOW)))
    order = [F.array_position(tiers, F.col("intent_tier")), F.desc("selling_price"), F.col("user_id"), F.col("product_id")]
    costed = offers.select("user_id", "product_id", "intent_tier", "selling_price", "final_discount_pct", "message_type",
                           (discount + F.lit(messages)).cast("decimal(14,4)").alias("cost"))
    # Written once: dealt out again, the partitions could be cut at other places.
    dealt = reliable_checkpoint(costed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("part").agg(F.sum("cost").alias("part_cost"))
    everything = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    available = F.lit(budget) if budget is not None else F.sum("part_cost").over(everything) * F.lit(DEFAULT_SHARE)
    # One row per partition, so these windows and the broadcast are small.
    starts = parts.select("part", F.coalesce(F.sum("part_cost").over(before), F.lit(Decimal(0))).alias("earlier"), available.alias("available"))
    so_far = F.sum("cost").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (dealt.join(F.broadcast(starts.where("earlier < available")), "part")
            .withColumn("spent", (F.col("earlier") + so_far).cast("decimal(24,4)")).where("spent <= available")
            .select("user_id", "product_id", "intent_tier", "final_discount_pct", "message_type", "cost", "spent"))
