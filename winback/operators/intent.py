"""Purchase-intent tiers at pair grain and at user grain.

One rule with a ``fallback`` tier serves both grains: a pair with a cart but
fewer than the High-intent views falls through to High, while the user-grain
dashboard view sends it to Low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions import js_round
from winback.operators.events import CART, CHECKOUT, PURCHASE, VIEW, is_type, unique_events
from winback.operators.frames import unpivot_row
from winback.policy import CONVERTED, HIGH, INTENT_TIERS, LOW, VERY_HIGH, DEFAULT_POLICY, Policy

TIER_COLUMNS = ["user_id", "product_id", "view_count", "cart_count", "checkout_count",
                "purchase_count", "intent_tier"]


def tier_expr(views: Column, carts: Column, checkouts: Column, purchases: Column,
              policy: Policy = DEFAULT_POLICY, pair_grain: bool = True) -> Column:
    """First matching rule wins; the last branch differs by grain."""
    rule = (F.when(purchases > 0, F.lit(CONVERTED))
            .when((views >= policy.very_high_min_views) & (carts >= 1) & (checkouts >= 1),
                  F.lit(VERY_HIGH))
            .when((views >= policy.high_min_views) & (carts >= 1), F.lit(HIGH)))
    if pair_grain:
        return rule.when(carts == 0, F.lit(LOW)).otherwise(F.lit(HIGH))
    return rule.otherwise(F.lit(LOW))


def with_intent_tier(summary: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``intent_tier`` to pair rows carrying the four counts; keeps every row."""
    return summary.withColumn("intent_tier", tier_expr(
        F.col("view_count"), F.col("cart_count"), F.col("checkout_count"),
        F.col("purchase_count"), policy))


def intent_tiers(summary: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pair, counts and tier (Converted pairs included)."""
    return with_intent_tier(summary, policy).select(*TIER_COLUMNS)


def actionable_pairs(tiers: DataFrame) -> DataFrame:
    """Tiered pairs that have not converted."""
    return tiers.where(F.col("intent_tier") != F.lit(CONVERTED))


def _tier_wide_counts(labels: DataFrame, count_name: str) -> DataFrame:
    return labels.agg(*[F.count_if(F.col("intent_tier") == F.lit(t)).alias(f"n{i}")
                        for i, t in enumerate(INTENT_TIERS)])


def _unpivot_tiers(wide: DataFrame, count_name: str) -> DataFrame:
    items = [([t], F.col(f"n{i}")) for i, t in enumerate(INTENT_TIERS)]
    return unpivot_row(wide, items, ["intent_tier", count_name])


def intent_tier_counts(tiers: DataFrame) -> DataFrame:
    """Pairs per tier; all four tiers present, zero-filled."""
    return _unpivot_tiers(_tier_wide_counts(tiers, "pairs"), "pairs")


def user_tiers(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per non-null user: event counts over all products and the user-grain tier."""
    counts = (unique_events(events, "user_id", "event_type")
              .where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count_if(is_type(VIEW)).alias("views"),
                   F.count_if(is_type(CART)).alias("carts"),
                   F.count_if(is_type(CHECKOUT)).alias("checkouts"),
                   F.count_if(is_type(PURCHASE)).alias("purchases")))
    return counts.withColumn("intent_tier", tier_expr(
        F.col("views"), F.col("carts"), F.col("checkouts"), F.col("purchases"),
        policy, pair_grain=False))


def user_segment_wide(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _tier_wide_counts(user_tiers(events, policy), "users")


def user_segment_counts(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Users per user-grain tier; four rows, zero-filled."""
    return _unpivot_tiers(user_segment_wide(events, policy), "users")


def user_segment_shares(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each user-grain tier's whole-percent share, ``floor(x + 0.5)``; 0 with no users."""
    wide = user_segment_wide(events, policy)
    total = sum((F.col(f"n{i}") for i in range(len(INTENT_TIERS))), F.lit(0))
    structs = []
    for i, tier in enumerate(INTENT_TIERS):
        users = F.col(f"n{i}")
        share = F.when(total > 0, js_round(users.cast("double") / total.cast("double")
                                           * F.lit(100.0))).otherwise(F.lit(0))
        structs.append(F.struct(F.lit(tier).alias("intent_tier"), users.alias("users"),
                                share.cast("long").alias("share_pct")))
    return wide.select(F.inline(F.array(*structs)))
