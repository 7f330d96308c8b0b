"""Tier, probability, discount band and margin guard at their boundaries."""

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from winback.operators.funnel import user_product_summary
from winback.operators.intent import user_segment_counts, with_intent_tier
from winback.operators.offers import (actionable_offers, discount_expr, offer_decisions,
                                      post_discount_margin)

# views, carts, checkouts, purchases, cost, pair tier, user tier, p, raw, final, type, margin
CASES = [
    (0, 0, 0, 1, 500, "Converted", "Converted", 1.0, 0, 0, "skip", None),
    (10, 1, 1, 0, 500, "Very High Intent", "Very High Intent", 0.15, 15, 15, "discount", 41.18),
    (9, 1, 1, 0, 500, "High Intent", "High Intent", 0.35, 10, 10, "discount", 44.44),
    (13, 2, 1, 0, 500, "Very High Intent", "Very High Intent", 0.05, 15, 15, "discount", 41.18),
    (12, 2, 0, 0, 500, "High Intent", "High Intent", 0.30, 10, 10, "discount", 44.44),
    (4, 1, 0, 0, 500, "High Intent", "Low Intent", 0.35, 10, 10, "discount", 44.44),
    (13, 0, 1, 0, 500, "Low Intent", "Low Intent", 0.60, 5, 5, "discount", 47.37),
    (0, 0, 0, 0, 500, "Low Intent", "Low Intent", 0.65, 5, 5, "discount", 47.37),
    (5, 1, 0, 0, 720, "High Intent", "High Intent", 0.35, 10, 10, "discount", 20.00),
    (5, 1, 0, 0, 721, "High Intent", "High Intent", 0.35, 10, 0, "nudge", 27.90),
    (10, 1, 1, 0, 700, "Very High Intent", "Very High Intent", 0.15, 15, 0, "nudge", 30.00),
]


@pytest.fixture(scope="module")
def case_tables(spark):
    users, prods, rows, eid = [], [], [], 1
    for i, (v, c, x, p, cost, *_rest) in enumerate(CASES):
        uid, pid = f"u{i}", f"p{i}"
        users.append((uid, f"Name {i}", f"{uid}@example.test", "+15550000000"))
        prods.append((pid, f"Product {i}", cost, 1000, "Home"))
        pair = b.pair_events(spark, uid, pid, v, c, x, p, start_id=eid)
        if not pair:  # a pair seen only through another event type
            pair = [(eid, uid, pid, "remove_from_cart")]
        rows += pair
        eid += len(pair) + 1
    return b.users(spark, users), b.products(spark, prods), b.events(spark, rows)


def test_pair_decisions_follow_the_rules(spark, case_tables):
    users, prods, events = case_tables
    summary = with_intent_tier(user_product_summary(events, users, prods))
    got = {r.user_id: r for r in offer_decisions(summary).collect()}
    for i, (*_c, tier, _ut, p, raw, final, mtype, margin) in enumerate(CASES):
        row = got[f"u{i}"]
        assert (row.intent_tier, row.purchase_probability, row.raw_discount_pct,
                row.final_discount_pct, row.message_type, row.post_discount_margin) == (
            tier, p, raw, final, mtype, margin), i


def test_user_grain_tiers(spark, case_tables):
    _, _, events = case_tables
    counts = {r.intent_tier: r.users for r in user_segment_counts(events).collect()}
    expected = {}
    for case in CASES:
        expected[case[6]] = expected.get(case[6], 0) + 1
    assert counts == {t: expected.get(t, 0) for t in counts}


def test_actionable_offers_drop_only_converted(spark, case_tables):
    users, prods, events = case_tables
    offers = actionable_offers(with_intent_tier(user_product_summary(events, users, prods)))
    assert offers.count() == len(CASES) - 1
    assert offers.where(F.col("message_type") == "skip").count() == 0


def test_discount_band_edges(spark):
    df = spark.createDataFrame([(0.81,), (0.80,), (0.50,), (0.49,), (0.20,), (0.19,)], "p double")
    got = [r.d for r in df.select(discount_expr(F.col("p")).alias("d")).collect()]
    assert got == [0.0, 5.0, 5.0, 10.0, 10.0, 15.0]


def test_thin_margin_is_compared_unrounded(spark):
    # 1.00 / 0.76 at 5% off leaves 19.999999999999996%, below the 20% floor.
    prods = b.products(spark, [("p1", "Thin", 0.76, 1.00, "Home"), ("p0", "Free", 0, 0, "Home"),
                               ("p2", "Loss", 12, 10, "Home")])
    margins = {(r.product_id, r.discount_pct): r.margin_pct
               for r in post_discount_margin(prods).collect()}
    assert margins[("p1", 5.0)] == 19.999999999999996
    assert margins[("p0", 10.0)] == 0.0
    assert margins[("p2", 5.0)] < 0
    users = b.users(spark, [("u1", None, None, None)])
    events = b.events(spark, [(1, "u1", "p1", "product_view")])
    summary = with_intent_tier(user_product_summary(events, users, prods))
    row = offer_decisions(summary).first()
    assert (row.raw_discount_pct, row.message_type, row.final_discount_pct,
            row.post_discount_margin) == (5.0, "nudge", 0.0, 24.0)
