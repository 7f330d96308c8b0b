"""Reports after the conversions of a campaign count its new purchases."""

from tests import builders as b
from winback.operators.funnel import user_product_summary, with_further_events


def test_further_events_are_added_to_the_pairs_they_belong_to(spark):
    people = b.users(spark, [("u", "Ann", None, None)])
    items = b.products(spark, [("p", "Mug", 2, 10, "Home"), ("q", "Cup", 2, 10, "Home")])
    before = b.events(spark, [(1, "u", "p", "add_to_cart"), (2, "u", "q", "product_view")])
    added = b.events(spark, [(3, "u", "p", "purchase"), (3, "u", "p", "purchase"), (4, "u", "p", "product_view")])
    updated = with_further_events(user_product_summary(before, people, items), added)
    recounted = user_product_summary(before.unionByName(added), people, items)
    assert sorted(map(repr, updated.collect())) == sorted(map(repr, recounted.collect()))
