"""Shared plumbing for jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from winback.operators.funnel import user_product_summary
from winback.operators.intent import with_intent_tier
from winback.policy import DEFAULT_POLICY, Policy
from winback.sources import Tables, load_tables

# Default campaign run time for jobs that take one: 09:00 UTC, the day after
# the sample activity window.
DEFAULT_RUN_TS = dt.datetime(2026, 12, 1, 9, 0, 0, tzinfo=dt.timezone.utc)


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return load_tables(spark, tables_dir)


def tiered_summary(t: Tables, policy: Policy = DEFAULT_POLICY):
    """Pair summary with the intent tier (the input of every offer job)."""
    return with_intent_tier(user_product_summary(t.user_events, t.users, t.products), policy)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs compute, over views
# named after the stored tables.  Tests run it and compare with the jobs.
# Rounding uses printf on the exact double, like the jobs' format_number;
# "+ 0.0" turns a negative zero into 0.0.
# ---------------------------------------------------------------------------

def sql_round(expr: str, digits: int = 2) -> str:
    return f"(CAST(printf('%.{digits}f', {expr}) AS DOUBLE) + 0.0)"


UNIQUE_EVENTS_SQL = "ev AS (SELECT DISTINCT * FROM user_events)"

def pair_tiers_sql(key: str = "", source: str = "ev") -> str:
    """CTEs from de-duplicated events to per-pair decisions.

    ``key`` (e.g. ``run_day``) is an extra grouping column of ``source``
    carried through every step.
    """
    k = f"{key}, " if key else ""
    ck = f"c.{key}, " if key else ""
    return f"""pair_counts AS (
  SELECT {k}user_id, product_id,
         count(*) FILTER (WHERE event_type = 'product_view') AS view_count,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'checkout_started') AS checkout_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
  FROM {source} WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY {k}user_id, product_id),
summary AS (
  SELECT {ck}c.user_id, u.name, u.email, u.phone, c.product_id, p.name AS product_name,
         p.cost_price, p.selling_price, p.category,
         c.view_count, c.cart_count, c.checkout_count, c.purchase_count
  FROM pair_counts c JOIN users u ON u.user_id = c.user_id
  JOIN products p ON p.product_id = c.product_id),
tiers AS (
  SELECT *, CASE WHEN purchase_count > 0 THEN 'Converted'
                 WHEN view_count >= 10 AND cart_count >= 1 AND checkout_count >= 1
                   THEN 'Very High Intent'
                 WHEN view_count >= 5 AND cart_count >= 1 THEN 'High Intent'
                 WHEN cart_count = 0 THEN 'Low Intent'
                 ELSE 'High Intent' END AS intent_tier
  FROM summary),
prob0 AS (
  SELECT *, CASE intent_tier WHEN 'Very High Intent' THEN 0.15::DOUBLE
                             WHEN 'High Intent' THEN 0.35::DOUBLE
                             WHEN 'Converted' THEN 1.0::DOUBLE
                             ELSE 0.65::DOUBLE END AS p0
  FROM tiers),
prob1 AS (
  SELECT *, CASE WHEN view_count > 12 THEN greatest(0.05::DOUBLE, p0 - 0.05::DOUBLE)
                 ELSE p0 END AS p1 FROM prob0),
prob AS (
  SELECT *, {sql_round("CASE WHEN cart_count >= 2 THEN greatest(0.05::DOUBLE, p1 - 0.05::DOUBLE) ELSE p1 END", 4)}
            AS probability FROM prob1),
raw AS (
  SELECT *, CASE WHEN probability > 0.8::DOUBLE THEN 0.0::DOUBLE
                 WHEN probability >= 0.5::DOUBLE THEN 5.0::DOUBLE
                 WHEN probability >= 0.2::DOUBLE THEN 10.0::DOUBLE
                 ELSE 15.0::DOUBLE END AS raw0,
            CAST(selling_price AS DOUBLE) AS sell, CAST(cost_price AS DOUBLE) AS cost
  FROM prob),
margins AS (
  SELECT *, CASE WHEN sell > 0 THEN ((sell - cost) / sell) * 100.0::DOUBLE
                 ELSE 0.0::DOUBLE END AS listed,
            CASE WHEN sell * (1.0::DOUBLE - raw0 / 100.0::DOUBLE) > 0
                 THEN ((sell * (1.0::DOUBLE - raw0 / 100.0::DOUBLE) - cost)
                       / (sell * (1.0::DOUBLE - raw0 / 100.0::DOUBLE))) * 100.0::DOUBLE
                 ELSE 0.0::DOUBLE END AS at_raw
  FROM raw),
decisions AS (
  SELECT *,
    CASE WHEN intent_tier = 'Converted' THEN 'skip'
         WHEN raw0 > 0 AND at_raw >= 20.0::DOUBLE THEN 'discount' ELSE 'nudge' END AS message_type,
    CASE WHEN intent_tier = 'Converted' THEN 1.0::DOUBLE ELSE probability END
      AS purchase_probability,
    CASE WHEN intent_tier = 'Converted' THEN 0.0::DOUBLE ELSE raw0 END AS raw_discount_pct,
    CASE WHEN intent_tier <> 'Converted' AND raw0 > 0 AND at_raw >= 20.0::DOUBLE THEN raw0
         ELSE 0.0::DOUBLE END AS final_discount_pct,
    CASE WHEN intent_tier = 'Converted' THEN NULL ELSE {sql_round("listed")} END
      AS original_margin,
    CASE WHEN intent_tier = 'Converted' THEN NULL
         WHEN raw0 > 0 AND at_raw >= 20.0::DOUBLE THEN {sql_round("at_raw")}
         ELSE {sql_round("listed")} END AS post_discount_margin
  FROM margins)"""


PAIR_TIERS_SQL = f"{UNIQUE_EVENTS_SQL},\n{pair_tiers_sql()}"

KPI_INPUTS_SQL = f"""{UNIQUE_EVENTS_SQL},
flags AS (
  SELECT user_id, bool_or(event_type = 'add_to_cart') AS carted,
         bool_or(event_type = 'purchase') AS purchased
  FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id),
users_k AS (
  SELECT count(*) AS total_users, count(*) FILTER (WHERE purchased) AS purchasers,
         count(*) FILTER (WHERE carted) AS carters,
         count(*) FILTER (WHERE carted AND NOT purchased) AS abandoners FROM flags),
money AS (
  SELECT coalesce(CAST(sum(product_price) FILTER (WHERE event_type = 'purchase') AS DOUBLE),
                  0.0::DOUBLE) AS revenue,
         sum(product_price) FILTER (WHERE event_type = 'add_to_cart') AS cart_sum,
         count(product_price) FILTER (WHERE event_type = 'add_to_cart') AS cart_n
  FROM ev),
k AS (
  SELECT revenue, total_users, purchasers, carters, abandoners, cart_sum, cart_n,
         CASE WHEN total_users > 0 THEN {sql_round("purchasers / total_users * 100.0::DOUBLE")}
              ELSE 0.0::DOUBLE END AS cvr,
         CASE WHEN carters > 0 THEN {sql_round("abandoners / carters * 100.0::DOUBLE")}
              ELSE 0.0::DOUBLE END AS abandonment_rate
  FROM users_k, money)"""

LEDGER_SQL = "led AS (SELECT DISTINCT * FROM sent_offers)"

LEDGER_TOTALS_SQL = f"""{LEDGER_SQL},
lt AS (
  SELECT count(*) FILTER (WHERE channel = 'email') AS emails_sent,
         count(*) FILTER (WHERE channel = 'sms') AS sms_sent,
         count(*) FILTER (WHERE channel = 'whatsapp') AS whatsapp_sent,
         count(*) AS total_offers_sent,
         count(*) FILTER (WHERE converted) AS total_conversions FROM led),
cost AS (
  SELECT emails_sent * 0.001::DOUBLE + sms_sent * 0.01::DOUBLE
         + whatsapp_sent * 0.02::DOUBLE AS cost FROM lt)"""

DISCOUNT_BUCKET_SQL = """CASE WHEN discount_applied = 0 THEN 'No Discount (Nudge)'
     WHEN discount_applied = 5 THEN '5% Discount'
     WHEN discount_applied = 10 THEN '10% Discount'
     WHEN discount_applied = 15 THEN '15% Discount' ELSE 'Other' END"""
