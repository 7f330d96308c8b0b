"""Each exact job equals its reference SQL, run by DuckDB over the same files.

Runs on the small tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from winback.plans import campaign, contacts, funnel, kpis, ledger, offers, orders, outcomes, quality, streams

CASES = {
    "funnel_stage_counts": (funnel.funnel_stage_counts_job, funnel.FUNNEL_STAGE_COUNTS_SQL),
    "funnel_dropoffs": (funnel.funnel_dropoffs_job, funnel.FUNNEL_DROPOFFS_SQL),
    "cart_abandoners": (funnel.cart_abandoners_job, funnel.CART_ABANDONERS_SQL),
    "user_product_summary": (funnel.user_product_summary_job, funnel.USER_PRODUCT_SUMMARY_SQL),
    "top_abandoned_products": (funnel.top_abandoned_products_job,
                               funnel.TOP_ABANDONED_PRODUCTS_SQL),
    "daily_funnel_stage_counts": (funnel.daily_funnel_stage_counts_job,
                                  funnel.DAILY_FUNNEL_STAGE_COUNTS_SQL),
    "intent_tier_counts": (funnel.intent_tier_counts_job, funnel.INTENT_TIER_COUNTS_SQL),
    "user_segment_shares": (funnel.user_segment_shares_job, funnel.USER_SEGMENT_SHARES_SQL),
    "offer_decisions": (offers.offer_decisions_job, offers.OFFER_DECISIONS_SQL),
    "actionable_offers": (offers.actionable_offers_job, offers.ACTIONABLE_OFFERS_SQL),
    "channel_outbox": (offers.channel_outbox_job, offers.CHANNEL_OUTBOX_SQL),
    "run_campaign": (campaign.run_campaign_job, campaign.RUN_CAMPAIGN_SQL),
    "post_discount_margin": (offers.post_discount_margin_job, offers.POST_DISCOUNT_MARGIN_SQL),
    "read_tables": (quality.read_tables_job, quality.READ_TABLES_SQL),
    "constraint_violations": (quality.constraint_violations_job,
                              quality.CONSTRAINT_VIOLATIONS_SQL),
    "validate_events": (quality.validate_events_job, quality.VALIDATE_EVENTS_SQL),
    "apply_conversions": (ledger.apply_conversions_job, ledger.APPLY_CONVERSIONS_SQL),
    "record_conversions": (ledger.record_conversions_job, ledger.RECORD_CONVERSIONS_SQL),
    "core_kpis": (kpis.core_kpis_job, kpis.CORE_KPIS_SQL),
    "core_kpis_by_day": (kpis.core_kpis_by_day_job, kpis.CORE_KPIS_BY_DAY_SQL),
    "channel_totals_by_day": (kpis.channel_totals_by_day_job, kpis.CHANNEL_TOTALS_BY_DAY_SQL),
    "campaign_roas": (kpis.campaign_roas_job, kpis.CAMPAIGN_ROAS_SQL),
    "offer_performance_by_channel": (kpis.offer_performance_by_channel_job,
                                     kpis.OFFER_PERFORMANCE_BY_CHANNEL_SQL),
    "offer_repeat_counts": (kpis.offer_repeat_counts_job, kpis.OFFER_REPEAT_COUNTS_SQL),
    "offer_conversion_lag": (kpis.offer_conversion_lag_job, kpis.OFFER_CONVERSION_LAG_SQL),
    "funnel_analysis": (funnel.funnel_analysis_job, funnel.FUNNEL_ANALYSIS_SQL),
    "revenue_by_category": (kpis.revenue_by_category_job, kpis.REVENUE_BY_CATEGORY_SQL),
    "revenue_at_risk": (kpis.revenue_at_risk_job, kpis.REVENUE_AT_RISK_SQL),
    "health_score": (kpis.health_score_job, kpis.HEALTH_SCORE_SQL),
    "export_kpi_summary": (campaign.export_kpi_summary_job, campaign.EXPORT_KPI_SUMMARY_SQL),
    "export_offer_performance": (campaign.export_offer_performance_job,
                                 campaign.EXPORT_OFFER_PERFORMANCE_SQL),
    "full_cycle": (campaign.full_cycle_job, campaign.FULL_CYCLE_SQL),
    "daily_campaign_backfill": (campaign.daily_campaign_backfill_job,
                                campaign.DAILY_CAMPAIGN_BACKFILL_SQL),
    "incremental_offers": (streams.incremental_offers_job, streams.INCREMENTAL_OFFERS_SQL),
    "intent_tier_transitions": (campaign.intent_tier_transitions_job,
                                campaign.INTENT_TIER_TRANSITIONS_SQL),
    "buyer_cohorts": (outcomes.buyer_cohorts_job, outcomes.BUYER_COHORTS_SQL),
    "campaign_profit": (outcomes.campaign_profit_job, outcomes.CAMPAIGN_PROFIT_SQL),
    "conversion_reconciliation": (outcomes.conversion_reconciliation_job,
                                  outcomes.CONVERSION_RECONCILIATION_SQL),
    "visit_journeys": (funnel.visit_journeys_job, funnel.VISIT_JOURNEYS_SQL),
    "ordered_funnel": (funnel.ordered_funnel_job, funnel.ORDERED_FUNNEL_SQL),
    "budgeted_offers": (offers.budgeted_offers_job, offers.BUDGETED_OFFERS_SQL),
    "offer_uplift_by_channel": (outcomes.offer_uplift_by_channel_job, outcomes.OFFER_UPLIFT_BY_CHANNEL_SQL),
    "order_report": (orders.order_report_job, orders.ORDER_REPORT_SQL),
    "cart_suggestions": (orders.cart_suggestions_job, orders.CART_SUGGESTIONS_SQL),
    "contact_groups": (contacts.contact_groups_job, contacts.CONTACT_GROUPS_SQL),
    "message_audit": (contacts.message_audit_job, contacts.MESSAGE_AUDIT_SQL),
    "stream_abandoned_carts": (streams.stream_abandoned_carts_job, streams.STREAM_ABANDONED_CARTS_SQL),
    "stream_core_kpis": (streams.stream_core_kpis_job, streams.STREAM_CORE_KPIS_SQL),
    "stream_conversion_updates": (streams.stream_conversion_updates_job, streams.STREAM_CONVERSION_UPDATES_SQL),
    "export_all": (campaign.export_all_job, campaign.EXPORT_ALL_SQL),
    "discount_effectiveness": (outcomes.discount_effectiveness_job,
                               outcomes.DISCOUNT_EFFECTIVENESS_SQL),
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, f"{x:.6f}" if isinstance(x, float) else str(x)) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("users", "products", "user_events", "sent_offers", "conversions", "order_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"'{os.path.join(odd_dir, name + '.parquet')}'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, duck, odd_dir, name):
    job, sql = CASES[name]
    got = _rows(tuple(r) for r in job(spark, odd_dir).collect())
    want = _rows(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (int, float)):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
