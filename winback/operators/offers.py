"""Offer decisions: probability, discount band, margin guard.

All rules are column expressions evaluated in one narrow stage (no shuffle,
no Python).  Margins are computed in double precision in the same operation
order as the shop's rules, so a margin of 19.999999999999996 is below the
20% floor exactly as it is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions import py_round
from winback.policy import CONVERTED, DEFAULT_POLICY, Policy

OFFER_COLUMNS = ["user_id", "product_id", "intent_tier", "purchase_probability",
                 "raw_discount_pct", "final_discount_pct", "message_type",
                 "original_margin", "post_discount_margin"]


def probability_rules(policy: Policy = DEFAULT_POLICY) -> list[tuple]:
    """``(tier, many_views, many_carts, probability, raw_discount)`` for every case.

    The probability depends only on the tier and two yes/no facts, so the
    policy arithmetic (double steps, floor, round to four decimals, band
    lookup) runs once per case on the driver, exactly as the rules state,
    and rows only look the answer up.  ``tier`` None stands for any tier
    the policy does not name.
    """
    step, floor = policy.probability_step, policy.probability_floor
    bases = list(policy.base_probability) + [(None, policy.unknown_tier_probability)]
    rules = []
    for tier, base in bases:
        for many_views in (False, True):
            for many_carts in (False, True):
                p = float(base)
                if many_views:
                    p = max(floor, p - step)
                if many_carts:
                    p = max(floor, p - step)
                p = round(p, 4)
                rules.append((tier, many_views, many_carts, p, discount_for(p, policy)))
    return rules


def discount_for(p: float, policy: Policy = DEFAULT_POLICY) -> float:
    """Discount band of a probability: none above the top threshold, then bands."""
    if p > policy.no_discount_above:
        return 0.0
    for lower, pct in policy.discount_bands:
        if p >= lower:
            return float(pct)
    return float(policy.max_discount)


def _rule_key(tier: Column, many_views: Column, many_carts: Column) -> Column:
    return F.concat_ws("|", tier, many_views.cast("string"), many_carts.cast("string"))


def probability_lookup(tier: Column, views: Column, carts: Column,
                       policy: Policy = DEFAULT_POLICY) -> Column:
    """``struct(p, raw)`` for a pair, looked up in the precomputed rule map.

    The map is one SQL literal (``repr`` of a double round-trips exactly),
    so building it costs one call instead of one per entry.
    """
    many_views = views > policy.many_views_above
    many_carts = carts >= policy.many_carts_at_least
    entries = []
    for rule_tier, mv, mc, p, raw in probability_rules(policy):
        name = "?" if rule_tier is None else rule_tier.replace("'", "\\'")
        entries.append(f"'{name}|{str(mv).lower()}|{str(mc).lower()}', "
                       f"named_struct('p', {p!r}D, 'raw', {raw!r}D)")
    table = F.expr(f"map({', '.join(entries)})")
    hit = F.try_element_at(table, _rule_key(tier, many_views, many_carts))
    fallback = F.try_element_at(table, _rule_key(F.lit("?"), many_views, many_carts))
    return F.coalesce(hit, fallback)


def probability_expr(tier: Column, views: Column, carts: Column,
                     policy: Policy = DEFAULT_POLICY) -> Column:
    """Base probability by tier, less a step for many views and for repeated carts."""
    return probability_lookup(tier, views, carts, policy).getField("p")


def discount_expr(p: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Discount percent for a (rounded) probability, before the margin check."""
    rule = F.when(p > F.lit(float(policy.no_discount_above)), F.lit(0.0))
    for lower, pct in policy.discount_bands:
        rule = rule.when(p >= F.lit(float(lower)), F.lit(float(pct)))
    return rule.otherwise(F.lit(float(policy.max_discount)))


def margin_expr(sell: Column, cost: Column) -> Column:
    """``((sell - cost) / sell) * 100`` in double; 0 when sell <= 0."""
    s, c = sell.cast("double"), cost.cast("double")
    return F.when(s > 0, ((s - c) / s) * F.lit(100.0)).otherwise(F.lit(0.0))


def discounted_margin_expr(sell: Column, cost: Column, pct: Column) -> Column:
    """Margin after ``pct`` off: ``d = sell * (1 - pct / 100)``; 0 when d <= 0."""
    s, c = sell.cast("double"), cost.cast("double")
    d = s * (F.lit(1.0) - pct.cast("double") / F.lit(100.0))
    return F.when(d > 0, ((d - c) / d) * F.lit(100.0)).otherwise(F.lit(0.0))


def purchase_probability(tiers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per tiered pair: heuristic chance of buying without help (four decimals)."""
    return tiers.select("user_id", "product_id", "intent_tier", probability_expr(
        F.col("intent_tier"), F.col("view_count"), F.col("cart_count"), policy
    ).alias("purchase_probability"))


def discount_tier(probabilities: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per pair: the discount band its rounded probability calls for."""
    return probabilities.select("user_id", "product_id", "purchase_probability",
                                discount_expr(F.col("purchase_probability"), policy)
                                .alias("raw_discount_pct"))


def list_margin(products: DataFrame) -> DataFrame:
    """Gross margin percentage per catalogue product, unrounded."""
    return products.select("product_id", margin_expr(
        F.col("selling_price"), F.col("cost_price")).alias("margin_pct"))


def post_discount_margin(products: DataFrame, discounts=(5.0, 10.0, 15.0)) -> DataFrame:
    """Margin per product after each discount; a fan-out by ``explode``, not a join."""
    return (products
            .select("product_id", "selling_price", "cost_price",
                    F.explode(F.array(*[F.lit(float(d)) for d in discounts]))
                    .alias("discount_pct"))
            .select("product_id", "discount_pct", discounted_margin_expr(
                F.col("selling_price"), F.col("cost_price"), F.col("discount_pct")
            ).alias("margin_pct")))


def with_offer_decision(pairs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds the decision columns to tiered pair rows that carry catalogue prices.

    Converted pairs are skipped (probability 1.0, no discount, null
    margins).  Otherwise a discount is kept only when the unrounded
    post-discount margin stays at or above the policy floor; if not, the
    offer becomes a nudge with no discount.  Margins are rounded last.
    Built as two projections (inputs, then decisions), so the plan stays
    small and every expression is evaluated once per row.
    """
    converted = F.col("intent_tier") == F.lit(CONVERTED)
    rule = probability_lookup(F.col("intent_tier"), F.col("view_count"),
                              F.col("cart_count"), policy)
    raw = F.when(converted, F.lit(0.0)).otherwise(rule.getField("raw"))
    sell, cost = F.col("selling_price"), F.col("cost_price")
    staged = pairs.select(
        "*", rule.alias("__rule"), raw.alias("__raw"),
        margin_expr(sell, cost).alias("__listed"),
        discounted_margin_expr(sell, cost, raw).alias("__at_raw"))
    discount_ok = (~converted & (F.col("__raw") > 0)
                   & (F.col("__at_raw") >= F.lit(float(policy.margin_floor))))
    no_margin = F.lit(None).cast("double")
    kept = [c for c in pairs.columns if c not in (
        "purchase_probability", "raw_discount_pct", "final_discount_pct", "message_type",
        "original_margin", "post_discount_margin")]
    return staged.select(
        *kept,
        F.when(converted, F.lit("skip")).when(discount_ok, F.lit("discount"))
        .otherwise(F.lit("nudge")).alias("message_type"),
        F.when(converted, F.lit(1.0)).otherwise(F.col("__rule.p")).alias("purchase_probability"),
        F.col("__raw").alias("raw_discount_pct"),
        F.when(discount_ok, F.col("__raw")).otherwise(F.lit(0.0)).alias("final_discount_pct"),
        F.when(converted, no_margin).otherwise(py_round(F.col("__listed"), 2))
        .alias("original_margin"),
        F.when(converted, no_margin).otherwise(py_round(
            F.when(discount_ok, F.col("__at_raw")).otherwise(F.col("__listed")), 2))
        .alias("post_discount_margin"))


def offer_decisions(tiered_summary: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One decision per tiered pair (skip, nudge or discount)."""
    return with_offer_decision(tiered_summary, policy).select(*OFFER_COLUMNS)


ACTIONABLE_COLUMNS = ["user_id", "product_id", "name", "email", "phone", "product_name",
                      "category", "selling_price", "intent_tier", "purchase_probability",
                      "raw_discount_pct", "final_discount_pct", "message_type",
                      "original_margin", "post_discount_margin"]


def actionable_offers(tiered_summary: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Non-skip decisions with contact and product details: the offers to send."""
    unconverted = tiered_summary.where(F.col("intent_tier") != F.lit(CONVERTED))
    return with_offer_decision(unconverted, policy).select(*ACTIONABLE_COLUMNS)
