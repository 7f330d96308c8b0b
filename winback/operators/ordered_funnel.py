"""Shoppers who went through the funnel stages in order, for one product and within a week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions import safe_ratio
from winback.operators.frames import unpivot_row
from winback.policy import DEFAULT_POLICY, Policy

A_WEEK = dt.timedelta(days=7)


def furthest_stages(events: DataFrame, within: dt.timedelta = A_WEEK, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``user_id`` and ``reached``, the number of stages that the shopper took in order for one product.

    A stage follows the one before it at the same time or later, and the last comes at most
    ``within`` after the first. Of all ways to a stage, the one that began last counts, so one pass
    over a pair's events in time order finds it. Time is cut into spans of ``within``, and events
    are looked at with those of the following span, so a pair with very many events is spread over
    tasks. Copies and repeats at one moment are removed before anything is sorted.
    """
    length = F.lit(int(within / dt.timedelta(microseconds=1)))
    stage = F.array_position(F.array(*map(F.lit, policy.stages)), F.col("event_type"))
    moments = (events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("timestamp").isNotNull()
                            & F.col("event_type").isin(*policy.stages))
               .select("user_id", "product_id", stage.alias("stage"), F.unix_micros("timestamp").alias("at")).distinct())
    span = F.floor(F.col("at") / length)
    in_order = Window.partitionBy("user_id", "product_id", "span").orderBy("at", "stage").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # began: when the latest-begun way to this stage began, if there is one
    ways = moments.withColumn("span", F.explode(F.array(span, span - 1))).withColumn("began", F.when(F.col("stage") == 1, F.col("at")))
    for number in range(2, len(policy.stages) + 1):
        before = F.max(F.when(F.col("stage") == number - 1, F.col("began"))).over(in_order)
        ways = ways.withColumn("began", F.when(F.col("stage") == number, before).otherwise(F.col("began")))
    return ways.where(F.col("at") - F.col("began") <= length).groupBy("user_id").agg(F.max("stage").alias("reached"))


def ordered_funnel(events: DataFrame, within: dt.timedelta = A_WEEK, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Shoppers who reached each stage in order, and the percentage lost on the way to the next."""
    count = len(policy.stages)
    wide = furthest_stages(events, within, policy).agg(
        *[F.count_if(F.col("reached") >= number).alias(f"users{number}") for number in range(1, count + 1)])
    lost = [F.when(F.col(f"users{n}") > 0, (1.0 - safe_ratio(f"users{n + 1}", f"users{n}", 1.0)) * 100.0).otherwise(0.0)
            for n in range(1, count)]
    rows = [F.struct(F.lit(stage).alias("stage"), F.lit(n).cast("int").alias("stage_order"), F.col(f"users{n}").alias("users"),
                     pct.alias("dropoff_to_next_pct"))
            for n, (stage, pct) in enumerate(zip(policy.stages, [*lost, F.lit(None).cast("double")], strict=True), 1)]
    return wide.select(F.inline(F.array(*rows)))
