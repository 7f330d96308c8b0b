"""Offer decisions equal a plain-Python statement of the rules on random pairs."""

import random
from decimal import Decimal

from winback.operators.intent import with_intent_tier
from winback.operators.offers import offer_decisions


def tier(v, c, x, p):
    if p > 0:
        return "Converted"
    if v >= 10 and c >= 1 and x >= 1:
        return "Very High Intent"
    if v >= 5 and c >= 1:
        return "High Intent"
    if c == 0:
        return "Low Intent"
    return "High Intent"


def decide(v, c, x, p, cost, sell):
    t = tier(v, c, x, p)
    if t == "Converted":
        return t, 1.0, 0.0, 0.0, "skip", None, None
    prob = {"Very High Intent": 0.15, "High Intent": 0.35, "Low Intent": 0.65}[t]
    if v > 12:
        prob = max(0.05, prob - 0.05)
    if c >= 2:
        prob = max(0.05, prob - 0.05)
    prob = round(prob, 4)
    raw = 0.0 if prob > 0.8 else 5.0 if prob >= 0.5 else 10.0 if prob >= 0.2 else 15.0
    listed = ((sell - cost) / sell) * 100 if sell > 0 else 0.0
    d = sell * (1 - raw / 100)
    at_raw = ((d - cost) / d) * 100 if d > 0 else 0.0
    if raw > 0 and at_raw >= 20:
        return t, prob, raw, raw, "discount", round(listed, 2), round(at_raw, 2)
    return t, prob, raw, 0.0, "nudge", round(listed, 2), round(listed, 2)


def test_random_pairs_match_the_rules(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        sell = rng.choice([0, 1, rng.randint(1, 100000) / 100])
        cost = rng.choice([0.76 * sell, rng.uniform(0, 1.2) * sell, rng.randint(0, 5000) / 100])
        rows.append((f"u{i}", "p", rng.randint(0, 20), rng.randint(0, 3), rng.randint(0, 2),
                     rng.choice([0, 0, 0, 1]), Decimal(f"{cost:.2f}"), Decimal(f"{sell:.2f}")))
    df = spark.createDataFrame(rows, "user_id string, product_id string, view_count long, "
                                     "cart_count long, checkout_count long, purchase_count long, "
                                     "cost_price decimal(10,2), selling_price decimal(10,2)")
    got = {r.user_id: tuple(r)[2:] for r in offer_decisions(with_intent_tier(df)).collect()}
    for uid, _, v, c, x, p, cost, sell in rows:
        assert got[uid] == decide(v, c, x, p, float(cost), float(sell)), (uid, v, c, x, p,
                                                                           cost, sell)
