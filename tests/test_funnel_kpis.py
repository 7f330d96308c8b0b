"""Funnel, abandonment and KPI semantics on hand-built rows."""

from tests import builders as b
from winback.operators import funnel as fn
from winback.operators.intent import user_segment_shares


def test_stage_counts_exact_types_null_users_and_negative_dropoff(spark):
    events = b.events(spark, [
        (1, "a", "p", "product_view"), (2, "a", "p", "product_view"),
        (3, "b", "p", "purchase"), (4, "c", "p", "purchase"),
        (5, None, "p", "product_view"), (6, "d", "p", " purchase"),
        (7, "e", "p", "Purchase"), (8, "a", "p", "add_to_cart"),
    ])
    counts = {r.stage: r.users for r in fn.funnel_stage_counts(events).collect()}
    assert counts == {"product_view": 1, "add_to_cart": 1, "checkout_started": 0, "purchase": 2}
    drops = {r.from_stage: (r.dropoff_pct, r.label) for r in fn.funnel_dropoffs(events).collect()}
    assert drops["add_to_cart"] == (100.0, "drop-off")
    assert drops["checkout_started"] == (0.0, "drop-off")  # from 0 users
    events2 = b.events(spark, [(1, "a", "p", "product_view"), (2, "a", "p", "add_to_cart"),
                               (3, "b", "p", "add_to_cart")])
    drops2 = {r.from_stage: (r.dropoff_pct, r.label) for r in fn.funnel_dropoffs(events2).collect()}
    assert drops2["product_view"] == (-100.0, "reactivation")


def test_abandonment_has_two_grains(spark):
    # u1 bought A and left B: not a shopper-level abandoner, but B is abandoned.
    products = b.products(spark, [("A", "Lamp", 5, 10, "Home"), ("B", "Lamp", 5, 10, "Home"),
                                  ("C", "Mug", 1, 2, "Home")])
    events = b.events(spark, [
        (1, "u1", "A", "add_to_cart"), (2, "u1", "A", "purchase"), (3, "u1", "B", "add_to_cart"),
        (4, "u2", "C", "add_to_cart"), (5, "u2", "C", "remove_from_cart"),
        (6, "u3", "B", "add_to_cart"), (7, "u3", "A", "add_to_cart"),
        (8, None, "C", "purchase"),
    ])
    assert {r.user_id for r in fn.cart_abandoners(events).collect()} == {"u2", "u3"}
    top = [tuple(r) for r in fn.top_abandoned_products(events, products).collect()]
    # "Lamp" merges A and B: u1 (B) and u3 (A and B) count once each.
    assert top == [(1, "Lamp", 2), (2, "Mug", 1)]


def test_top_k_breaks_ties_by_name(spark):
    rows, products = [], []
    for i, name in enumerate(["f", "e", "d", "c", "b", "a"]):
        products.append((f"p{i}", name, 1, 2, "Home"))
        rows.append((i + 1, f"u{i}", f"p{i}", "add_to_cart"))
    top = fn.top_abandoned_products(b.events(spark, rows), b.products(spark, products), k=5)
    assert [r.product for r in top.collect()] == ["a", "b", "c", "d", "e"]


def test_pair_counts_count_copies_once(spark):
    events = b.events(spark, [(1, "u", "p", "product_view"), (1, "u", "p", "product_view"),
                              (2, "u", "p", "remove_from_cart"), (3, "u", None, "purchase")])
    rows = fn.pair_counts(events).collect()
    assert [(r.view_count, r.cart_count, r.purchase_count) for r in rows] == [(1, 0, 0)]
