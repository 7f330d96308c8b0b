"""Order report, cart suggestions, contact groups and the message audit on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from winback.functions.text import WHITE_SPACE
from winback.operators.contacts import contact_groups
from winback.operators.message_audit import message_audit
from winback.operators.orders import BLOCK, cart_suggestions, order_report
from winback.sources.schemas import SENT_OFFERS

DAY = 24 * 60


def test_orders_are_reported_on_their_first_day(spark):
    lines = [
        (1, 1, "u", "p", 2, 5, 10, 0), (1, 1, "u", "p", 2, 5, 10, 0),  # resent
        (2, 1, "u", "q", 1, None, None, DAY),  # next day, no price
        (3, 2, "v", None, 3, 1.5, 11, 0),
        (4, 3, None, "p", 1, 7, 12, 0),
        (5, 4, "u", "p", 1, 7, 99, DAY),  # names an event that isn't known
    ]
    sessions = F.when(F.col("event_id") == 10, "conv-7").when(F.col("event_id") == 11, "my-conv-7")
    events = b.events(spark, [(i, "u", "p", "purchase") for i in (10, 10, 11, 12)]).withColumn("session_id", sessions)
    day = b.T0.date()
    want = {(day, True, 1, 3, 10.0, 10.0, 3.0), (day, False, 2, 4, 11.5, 5.75, 2.0),
            (day + dt.timedelta(days=1), False, 1, 1, 7.0, 7.0, 1.0)}
    assert {tuple(r) for r in order_report(b.order_lines(spark, lines), events).collect()} == want
    assert order_report(b.order_lines(spark, []), events).isEmpty()


def plain_suggestions(events, lines, listed):
    """Brute force over all baskets for each left product."""
    carted = {(e[1], e[2]) for e in events if e[3] == "add_to_cart" and e[1] and e[2]}
    bought = {(e[1], e[2]) for e in events if e[3] == "purchase"}
    known = carted | bought | {(line[2], line[3]) for line in lines}
    baskets = defaultdict(set)
    for line in lines:
        if line[3]:
            baskets[line[1]].add(line[3])
    together = Counter((x, y) for basket in baskets.values() for x in basket for y in basket if x != y)
    out = set()
    for user in {u for u, _ in carted}:
        best = {}
        for left in (p for u, p in carted - bought if u == user):
            for product in listed:
                if together[left, product] and (user, product) not in known:
                    best[product] = min(best.get(product, (0, "")), (-together[left, product], left))
        ranked = sorted((minus, product, left) for product, (minus, left) in best.items())
        out |= {(user, rank, product, left, -minus) for rank, (minus, product, left) in enumerate(ranked[:5], 1)}
    return out


def test_suggestions_equal_brute_force(spark):
    choose = random.Random(3)
    names = [f"p{i:02}" for i in range(60)]
    events = [(i, choose.choice(["u1", "u2", "u3", "u4", None]), choose.choice([*names[:20], None]),
               choose.choice(["add_to_cart", "add_to_cart", "purchase", "product_view"])) for i in range(60)]
    events += [(100, "many", "p00", "add_to_cart"), (101, "unknown", "not ordered", "add_to_cart")]
    lines = [(i, choose.randrange(80), choose.choice(["u1", "u9", None]), choose.choice([*names, "p00", "p00", None])) for i in range(600)]
    # Knows the best partners of the product that was left, so that the suggestions lie in later blocks.
    together = Counter(line[3] for line in lines if line[1] in {x[1] for x in lines if x[3] == "p00"} and line[3] not in (None, "p00"))
    lines += [(1000 + i, 1000 + i, "many", product) for i, (product, _) in enumerate(together.most_common(2 * BLOCK))]
    listed = names[5:]
    products = b.products(spark, [(p, p, 1, 2, "c") for p in listed])
    got = cart_suggestions(b.events(spark, events), b.order_lines(spark, lines), products)
    want = plain_suggestions(events, lines, listed)
    assert sum(row[0] == "many" for row in want) == 5
    assert got.count() == len(want)
    assert {tuple(r) for r in got.collect()} == want
    assert cart_suggestions(b.events(spark, []), b.order_lines(spark, lines), products).isEmpty()


def test_groups_follow_chains_and_stars(spark):
    chain = [f"c{i:03}" for i in range(200)]
    random.Random(5).shuffle(chain)
    # Each user of the chain shares an address with one neighbour and a number with the other.
    rows = [(user, "n", f" Chain{i // 2}@Example.org\u3000", f"whatsapp:+1 ({(i + 1) // 2})") for i, user in enumerate(chain)]
    rows += [(f"s{i:03}", None, "STAR@example.org" if i % 2 else "star@example.org ", None) for i in range(300)]
    rows += [("x1", "n", None, None), ("x2", "n", " ", "none"), ("x3", "n", "", ""), ("x4", "n", "É@example.org", "12"),
             ("x5", "n", "é@example.org", None), ("x6", "n", "12", None)]
    got = {r.user_id: (r.group_id, r.group_size) for r in contact_groups(b.users(spark, rows)).collect()}
    want = {user: ("c000", 200) for user in chain} | {f"s{i:03}": ("s000", 300) for i in range(300)}
    # x4 has the number 12, as have two users of the chain.
    want = {user: (group, size + 1) if group == "c000" else (group, size) for user, (group, size) in want.items()}
    want |= {f"x{i}": (f"x{i}", 1) for i in (1, 2, 3, 5, 6)} | {"x4": ("c000", 201)}
    assert got == want
    assert contact_groups(b.users(spark, [])).isEmpty()


# Texts are made up for the test: (message, kind of offer, discount, faults).
MESSAGES = [
    (None, "discount", "10", {"no_text"}),
    (f"{WHITE_SPACE}", "nudge", "0", {"no_text"}),
    ("Ann, take 10% off the Red Lamp!", "discount", "10.00", set()),
    ("Ann, take 010.0% off the Red Lamp!", "discount", "10", set()),
    ("Ann, take 110% off the Red Lamp!", "discount", "10", {"no_discount"}),
    ("Ann, take 10 % off the Red Lamp!", "discount", "10", {"no_discount"}),
    ("Ann, 5% or 12.5% off the Red Lamp", "discount", "12.5", set()),
    ("Ann, the Red Lamp is 100% yours", "nudge", "0", {"discount_in_nudge"}),
    ("ann, the red lamp waits", "Discount", "5", {"no_name", "no_product"}),
    ("Ann. Red Lamp! It waits?! Still... ", "nudge", "0", set()),
    ("Ann. Red Lamp! It waits?! Still... yes", "nudge", "0", {"too_long"}),
    ("Ann. Red Lamp! It waits?!\u2003Still.\nYes.", "nudge", "0", {"too_long"}),
    ("Ann: v1.2.3.4.5.6 of the Red Lamp", "nudge", "0", set()),
    ("Ann, Red Lamp " + "9" * 50_000 + "." * 50_000 + "x", "nudge", "0", set()),
]


@pytest.mark.parametrize("copies", [1, 2])
def test_messages_are_checked_by_each_rule(spark, copies):
    users = b.users(spark, [("u", "\u00a0Ann Lee", None, None), ("blank", " ", None, None)])
    products = b.products(spark, [("p", " Red Lamp\u3000", 1, 2, "c")])
    rows = [(i, "u", "p", Decimal(discount), kind, "sms", text, b.T0, False, None) for i, (text, kind, discount, _) in enumerate(MESSAGES)]
    rows += [(100, "blank", "?", Decimal(0), "nudge", "sms", "Hello", b.T0, False, None),
             (101, "?", "p", Decimal(0), "nudge", "sms", "Hello", b.T0, False, None)]
    got = message_audit(spark.createDataFrame(rows * copies, SENT_OFFERS), users, products).collect()
    want = {(i, fault) for i, (*_, faults) in enumerate(MESSAGES) for fault in faults} | {(101, "no_product")}
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
