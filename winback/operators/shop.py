"""Shared aggregates for jobs that report many figures at once.

The dashboard and the report export need the funnel, the shopper segments,
the user counts behind the KPIs, revenue, cart prices and category revenue.
Computed one by one, each would scan the events again.  ``ShopSummary``
reads them twice: once into a per-shopper aggregate (four event counts per
user) and once into a per (event type, category) money aggregate.  Both are
checkpointed to the shared folder, and every figure is derived from those
compact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.operators.events import CART, CHECKOUT, PURCHASE, VIEW, is_type, unique_events
from winback.operators.frames import combine_rows
from winback.operators.funnel import _stage_col
from winback.operators.intent import INTENT_TIERS, tier_expr
from winback.policy import DEFAULT_POLICY, Policy
from winback.session import reliable_checkpoint


class ShopSummary:
    def __init__(self, events: DataFrame, policy: Policy = DEFAULT_POLICY):
        self.policy = policy
        per_user = (unique_events(events, "user_id", "event_type")
                    .where(F.col("user_id").isNotNull())
                    .groupBy("user_id")
                    .agg(F.count_if(is_type(VIEW)).alias("views"),
                         F.count_if(is_type(CART)).alias("carts"),
                         F.count_if(is_type(CHECKOUT)).alias("checkouts"),
                         F.count_if(is_type(PURCHASE)).alias("purchases"),
                         *[F.count_if(is_type(s)).alias(_stage_col(i))
                           for i, s in enumerate(policy.stages)]))
        self.per_user = reliable_checkpoint(per_user)
        money = (unique_events(events.where(F.col("event_type").isin(PURCHASE, CART)),
                               "event_type", "product_price", "product_category")
                 .groupBy("event_type", "product_category")
                 .agg(F.sum("product_price").alias("price_sum"),
                      F.count("product_price").alias("price_n")))
        self.money = reliable_checkpoint(money)

    def funnel_wide(self) -> DataFrame:
        return self.per_user.agg(*[F.count_if(F.col(_stage_col(i)) > 0).alias(_stage_col(i))
                                   for i in range(len(self.policy.stages))])

    def user_tiers(self) -> DataFrame:
        return self.per_user.withColumn("intent_tier", tier_expr(
            F.col("views"), F.col("carts"), F.col("checkouts"), F.col("purchases"),
            self.policy, pair_grain=False))

    def segment_counts(self) -> DataFrame:
        wide = self.user_tiers().agg(*[F.count_if(F.col("intent_tier") == t).alias(f"n{i}")
                                       for i, t in enumerate(INTENT_TIERS)])
        structs = [F.struct(F.lit(t).alias("intent_tier"), F.col(f"n{i}").alias("users"))
                   for i, t in enumerate(INTENT_TIERS)]
        return wide.select(F.inline(F.array(*structs)))

    def kpi_inputs(self) -> DataFrame:
        """Same columns as ``kpis.kpi_inputs`` (one row)."""
        users = self.per_user.agg(
            F.count(F.lit(1)).alias("total_users"),
            F.count_if(F.col("purchases") > 0).alias("purchasers"),
            F.count_if(F.col("carts") > 0).alias("carters"),
            F.count_if((F.col("carts") > 0) & (F.col("purchases") == 0)).alias("abandoners"))
        money = self.money.agg(
            F.sum(F.when(is_type(PURCHASE), F.col("price_sum"))).alias("revenue_sum"),
            F.sum(F.when(is_type(CART), F.col("price_sum"))).alias("cart_price_sum"),
            F.sum(F.when(is_type(CART), F.col("price_n"))).alias("cart_price_n"))
        row = combine_rows(users, money)
        zero = [F.coalesce(F.col(c), F.lit(0)).alias(c)
                for c in ("total_users", "purchasers", "carters", "abandoners", "cart_price_n")]
        return row.select(*zero, "revenue_sum", "cart_price_sum")

    def revenue_by_category(self) -> DataFrame:
        from winback.functions import py_round
        from winback.operators.frames import broadcast_one_row
        per_category = (self.money.where(is_type(PURCHASE))
                        .select(F.col("product_category").alias("category"),
                                F.col("price_sum").alias("revenue_sum")))
        total = per_category.agg(F.sum("revenue_sum").alias("total_sum"))
        return (broadcast_one_row(per_category, total)
                .select("category",
                        py_round(F.coalesce(F.col("revenue_sum").cast("double"), F.lit(0.0)), 2)
                        .alias("revenue"),
                        py_round(F.coalesce(F.col("total_sum").cast("double"), F.lit(0.0)), 2)
                        .alias("total_revenue"))
                .orderBy(F.desc("revenue"), F.asc_nulls_first("category")))
