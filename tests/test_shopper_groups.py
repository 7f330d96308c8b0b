"""Ordered funnel, budgeted offers, shopper clusters and offer uplift on made-up rows."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from winback.operators.budget import budgeted_offers
from winback.operators.clusters import COUNTS, user_clusters
from winback.operators.ordered_funnel import furthest_stages, ordered_funnel
from winback.operators.outcomes import offer_uplift_by_channel
from winback.policy import FUNNEL_STAGES, HIGH, LOW, VERY_HIGH

WEEK = 7 * 24 * 60


def plain_reach(rows: list[tuple]) -> dict[str, int]:
    """Brute force over all ways through the stages."""
    reached: dict[str, int] = {}
    for pair in {(r[1], r[2]) for r in rows if r[1] and r[2]}:
        times = [[r[4] for r in rows if (r[1], r[2]) == pair and r[3] == stage] for stage in FUNNEL_STAGES]
        for count in range(1, 5):
            if any([*way] == sorted(way) and way[-1] - way[0] <= WEEK for way in itertools.product(*times[:count])):
                reached[pair[0]] = max(count, reached.get(pair[0], 0))
    return reached


def test_ordered_stages_equal_brute_force(spark):
    choose = random.Random(4)
    kinds = [*FUNNEL_STAGES, "remove_from_cart", " purchase"]
    rows: list[tuple] = []
    for _ in range(150):  # journeys with gaps of up to half a week, some with a stage of another kind
        user, product, at = f"u{choose.randrange(60)}", choose.choice(["p", "q", None]), WEEK // 4 * choose.randrange(12)
        for stage in FUNNEL_STAGES:
            rows.append((len(rows), user, product, stage if choose.random() < 0.8 else choose.choice(kinds), at))
            at += choose.choice([-1, 0, 1, WEEK // 4, WEEK // 2, WEEK // 3])
    want = plain_reach(rows)
    assert {1, 2, 3, 4} == {*want.values()}
    events = b.events(spark, rows + rows[:50])
    assert {r.user_id: r.reached for r in furthest_stages(events).collect()} == want
    funnel = ordered_funnel(events).collect()
    assert [(r.stage, r.stage_order) for r in funnel] == [(s, i + 1) for i, s in enumerate(FUNNEL_STAGES)]
    assert [r.users for r in funnel] == [sum(n >= i for n in want.values()) for i in (1, 2, 3, 4)]
    assert funnel[3].dropoff_to_next_pct is None


def test_ordered_funnel_limits(spark):
    def users(*moments):
        return [r.users for r in ordered_funnel(b.events(spark, [(i, "u", "p", kind, at) for i, (kind, at) in enumerate(moments)])).collect()]

    view, cart, checkout, purchase = FUNNEL_STAGES
    assert users((view, 0), (cart, 0), (checkout, 0), (purchase, WEEK)) == [1, 1, 1, 1]
    assert users((view, 0), (cart, 5), (checkout, 9), (purchase, WEEK + 1)) == [1, 1, 1, 0]
    assert users((view, 0), (view, 5), (cart, 5), (checkout, 9), (purchase, WEEK + 1)) == [1, 1, 1, 1]
    assert users((cart, 0), (view, 1), (checkout, 2)) == [1, 0, 0, 0]
    assert [tuple(r)[2:] for r in ordered_funnel(b.events(spark, [])).collect()] == [(0, 0.0), (0, 0.0), (0, 0.0), (0, None)]


OFFER = "user_id string, product_id string, intent_tier string, selling_price decimal(10,2), final_discount_pct double, message_type string"


def test_budget_equals_a_plain_running_sum(spark):
    choose = random.Random(2)
    rows = [(f"u{i}", f"p{choose.randrange(9)}", choose.choice([VERY_HIGH, HIGH, LOW]), Decimal(choose.choice(["9.99", "20.00", "0.00"])),
             choose.choice([0.0, 5.0, 15.0]), "discount") for i in range(400)]
    offers = spark.createDataFrame(rows, OFFER).repartition(7)
    rank = {VERY_HIGH: 0, HIGH: 1, LOW: 2}
    ordered = sorted(rows, key=lambda r: (rank[r[2]], -r[3], r[0], r[1]))
    costs = [r[3] * Decimal(r[4]) / 100 + Decimal("0.031") for r in ordered]
    sums = [*itertools.accumulate(costs)]
    for budget in (None, Decimal(0), Decimal("0.031"), sums[99], sums[99] - Decimal("0.0001"), Decimal(10**6)):
        limit = sums[-1] / 10 if budget is None else budget
        want = [(r[0], r[1], cost, spent) for r, cost, spent in zip(ordered, costs, sums, strict=True) if spent <= limit]
        got = budgeted_offers(offers, budget).orderBy("spent").collect()
        assert [(r.user_id, r.product_id, r.cost, r.spent) for r in got] == want
    assert budgeted_offers(offers.limit(0)).count() == 0


def points_of(rows) -> list[tuple]:
    return [tuple(math.log1p(r[name]) for name in COUNTS) for r in rows]


@pytest.mark.parametrize("kinds", [1, 3, 300])
def test_clusters_hold_the_shoppers_nearest_to_their_centre(spark, kinds):
    choose = random.Random(kinds)
    habits = [[choose.choice([0, 1, 3, 20]) for _ in range(4)] for _ in range(kinds)]
    habits[0][0] = 50_000 if kinds > 3 else 2  # such as a crawler
    rows, number = [], 0
    for user in range(500 if kinds > 3 else 30):
        for stage, count in zip(FUNNEL_STAGES, habits[user % kinds], strict=True):
            rows += [(number := number + 1, f"u{user}", None, stage, 0)] * min(count, 40)
        rows.append((number := number + 1, f"u{user}", "p", "remove_from_cart", 0))
    found = user_clusters(b.events(spark, rows)).collect()
    points, labels = points_of(found), [r.cluster for r in found]
    different = len({*points})
    assert {*labels} == {*range(1, min(4, different) + 1)} and len({*zip(points, labels, strict=True)}) == different
    centres = {c: [sum(x) / labels.count(c) for x in zip(*(p for p, l in zip(points, labels, strict=True) if l == c), strict=True)] for c in {*labels}}
    misplaced = sum(min(math.dist(p, m) for m in centres.values()) < math.dist(p, centres[c]) - 1e-9 for p, c in zip(points, labels, strict=True))
    assert misplaced <= 0.01 * len(found)


def test_uplift_against_similar_pairs_of_the_run(spark):
    day = 24 * 60
    rows = []
    for i in range(8):  # carts before the first run, by shoppers 0 to 7
        rows.append((i, f"u{i}", "p", "add_to_cart", 0))
    rows += [(20, "u0", "p", "purchase", day + 60),  # offered, converts within the week
             (21, "u1", "p", "purchase", 9 * day),  # offered, too late for the first run, in time for the second
             (22, "u4", "p", "purchase", day),  # not offered, converts at the very start
             (23, "u5", "p", "purchase", 8 * day),  # not offered, exactly a week later: no conversion
             (24, "low", "p", "product_view", 0)]  # another tier, offered, without similar pairs
    ledger = b.ledger(spark, [(1, "u0", "p", 5, "discount", "email", False), (2, "u1", "p", 5, "discount", "email", False),
                              (3, "u1", "p", 5, "discount", "sms", False), (4, "low", "p", 5, "discount", "sms", False),
                              (5, "nobody", "p", 5, "discount", "sms", False)])
    first, second = (b.T0 + dt.timedelta(minutes=m) for m in (day, 8 * day + 60))
    ledger = ledger.withColumn("sent_at", F.lit(first)).unionByName(
        ledger.where("offer_id = 2").withColumn("offer_id", F.lit(9).cast("long")).withColumn("sent_at", F.lit(second)))
    got = {r.channel: r for r in offer_uplift_by_channel(ledger, b.events(spark, rows + rows[:3])).collect()}
    # First run: of the six others with a cart, one converts. Second: u0, u4 and u5 have bought, none of u2, u3, u6, u7 converts.
    assert (got["email"].pairs, got["email"].conversions) == (3, 2)
    assert math.isclose(got["email"].baseline_rate, (100 / 6 + 100 / 6 + 0) / 3)
    assert math.isclose(got["email"].lift, (200 / 3) / (100 / 9))
    assert (got["sms"].pairs, got["sms"].conversions, got["sms"].lift) == (1, 0, 0.0)
