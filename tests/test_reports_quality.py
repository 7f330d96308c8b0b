"""Report files round-trip; constraint and validation checks count correctly."""

import datetime as dt

from tests import builders as b
from winback.operators import quality as q
from winback.operators import reports
from winback.operators.funnel import user_product_summary
from winback.operators.intent import with_intent_tier
from winback.operators.ledger import ledger_rows, run_id
from winback.operators.offers import actionable_offers
from winback.plans.common import tables
from winback.session import work_dir


def test_segments_csv_round_trip_keeps_awkward_text(spark):
    # Made-up names with commas, quotes, line breaks and outer spaces.
    users = b.users(spark, [("u1", ' Ana, "Lee"\nJr ', None, None), ("u2", None, "", None)])
    prods = b.products(spark, [("p1", "Lamp, large", 1, 2, "Home")])
    events = b.events(spark, [(1, "u1", "p1", "product_view"), (2, "u2", "p1", "add_to_cart")])
    summary = with_intent_tier(user_product_summary(events, users, prods))
    out = work_dir(spark, "test_csv")
    back = {r.user_id: r for r in reports.export_segments(spark, summary, out).collect()}
    assert back["u1"].name == ' Ana, "Lee"\nJr ' and back["u1"].product_name == "Lamp, large"
    assert back["u2"].name is None and back["u2"].cart_count == 1


def test_export_all_lists_written_files(spark, small_dir):
    t = tables(spark, small_dir)
    out = work_dir(spark, "test_export_all")
    summary = with_intent_tier(user_product_summary(t.user_events, t.users, t.products))
    listed = {r.file_name: r.data_rows for r in
              reports.export_all(spark, t.user_events, summary, t.sent_offers, out).collect()}
    assert listed["funnel_summary.csv"] == 4 and listed["kpi_summary.csv"] == 11
    assert listed["segments.csv"] == summary.count()
    empty = summary.limit(0)
    listed2 = reports.export_all(spark, t.user_events, empty, t.sent_offers, out + "/e")
    assert "segments.csv" not in {r.file_name for r in listed2.collect()}


def test_constraint_violations_on_planted_rows(spark):
    users = b.users(spark, [("u1", None, "a@x.test", "1"), ("u1", "B", "b@x.test", "2"),
                            (None, "C", "c@x.test", "3")])
    prods = b.products(spark, [("p1", "Lamp", 1, 2, "Home")])
    events = b.events(spark, [(1, "u1", "p1", "purchase"), (1, "u1", "p1", "purchase"),
                              (2, "U1", "p9", "purchase"), (3, None, "p1", "purchase")])
    ledger = b.ledger(spark, [(1, "u1", "p1", 5, "discount", "email", False)])
    got = {(r.table_name, r.rule, r.column_name): r.violations
           for r in q.constraint_violations({"users": users, "products": prods,
                                             "user_events": events,
                                             "sent_offers": ledger}).collect()}
    assert len(got) == 33
    assert got[("users", "not_null", "name")] == 1
    assert got[("users", "not_null", "user_id")] == 1
    assert got[("users", "duplicate_key", "user_id")] == 1
    assert got[("user_events", "duplicate_key", "event_id")] == 1
    assert got[("user_events", "orphan", "user_id")] == 1
    assert got[("user_events", "orphan", "product_id")] == 1
    assert got[("sent_offers", "orphan", "user_id")] == 0


def test_validate_events_one_row_per_rule(spark):
    users = b.users(spark, [("u1", "A", None, None)])
    prods = b.products(spark, [("p1", "Lamp", 1, 2, "Home")])
    events = b.events(spark, [(1, "u1", "p1", "product_view"), (2, "u9", None, "wishlist_add"),
                              (2, "u9", None, "wishlist_add"), (3, "u1", "p1", "purchase", 3, None)])
    flagged = q.flag_events(events, users, prods)
    bad = sorted((r.event_id, r.rule) for r in q.quarantine(flagged).collect())
    assert bad == [(2, "bad_type"), (2, "null_product"), (2, "unknown_user"), (3, "null_price")]
    assert [r.event_id for r in q.clean_events(flagged).collect()] == [1]


def test_dashboard_document_is_one_nested_row(spark, small_dir):
    t = tables(spark, small_dir)
    doc = reports.dashboard_document(t.user_events, t.users, t.products, t.sent_offers,
                                     dt.datetime(2026, 12, 1, 9)).collect()
    assert len(doc) == 1
    row = doc[0]
    assert [s.stage for s in row.funnel] == ["product_view", "add_to_cart", "checkout_started",
                                             "purchase"]
    assert len(row.dropoffs) == 3 and len(row.executive_briefing) == 4
    assert set(row.segments) == {"Very High Intent", "High Intent", "Low Intent", "Converted"}
    assert len(row.top_abandoned_products) <= 5
    assert row.kpis.total_offers_sent == t.sent_offers.distinct().count()
    assert row.kpis.health_status in {"Excellent Health", "Good Health", "Risk Detected"}
    assert sum(row.segments.values()) == row.kpis.total_users
    assert set(row.segment_shares) == set(row.segments)
    costs = {c.channel: c for c in row.channel_costs}
    assert costs["sms"].volume == row.kpis.sms_sent
    assert costs["email"].cost == row.kpis.emails_sent * 0.001


def test_validate_events_writes_clean_table_and_quarantine(spark, odd_dir):
    from winback.plans.quality import read_clean_events, validate_events

    t = tables(spark, odd_dir)
    out = work_dir(spark, "test_validate")
    bad = validate_events(spark, t.user_events, t.users, t.products, out)
    clean = read_clean_events(spark, out)
    bad_ids = {r.event_id for r in bad.select("event_id").distinct().collect()}
    clean_ids = [r.event_id for r in clean.select("event_id").collect()]
    assert len(clean_ids) == len(set(clean_ids))
    assert not bad_ids & set(clean_ids)
    assert len(bad_ids) + len(clean_ids) == t.user_events.select("event_id").distinct().count()
