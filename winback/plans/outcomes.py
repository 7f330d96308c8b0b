"""Jobs on what offers and first purchases led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import outcomes
from winback.plans.common import LEDGER_SQL, UNIQUE_EVENTS_SQL, tables


def buyer_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat purchases and spending by the week of the first purchase."""
    return outcomes.buyer_cohorts(tables(spark, tables_dir).user_events)


def campaign_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit of each run day's messages per channel."""
    t = tables(spark, tables_dir)
    return outcomes.campaign_profit(t.sent_offers, t.user_events, t.products)


def conversion_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreements between the ledger, observed conversions and purchase events."""
    t = tables(spark, tables_dir)
    return outcomes.conversion_reconciliation(t.sent_offers, t.conversions, t.user_events)


def discount_effectiveness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether discounts convert better than nudges within each intent tier."""
    t = tables(spark, tables_dir)
    return outcomes.discount_effectiveness(t.sent_offers, t.user_events)


def offer_uplift_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether offers on a channel convert better than similar pairs without an offer."""
    t = tables(spark, tables_dir)
    return outcomes.offer_uplift_by_channel(t.sent_offers, t.user_events)


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

BUYER_COHORTS_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
p AS (SELECT user_id, product_price, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
      FROM ev WHERE event_type = 'purchase' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM p GROUP BY user_id),
size AS (SELECT cohort_week, count(*) AS buyers FROM c GROUP BY cohort_week),
grid AS (SELECT cohort_week, buyers, CAST(w AS DATE) AS week FROM size,
         generate_series(CAST(cohort_week AS TIMESTAMP), (SELECT max(week) FROM p)::TIMESTAMP, INTERVAL 7 DAY) g(w)),
w AS (SELECT cohort_week, week, count(DISTINCT user_id) AS active, sum(product_price) AS spent
      FROM p JOIN c USING (user_id) GROUP BY ALL)
SELECT g.cohort_week, date_diff('day', g.cohort_week, g.week) // 7 AS weeks_since, g.buyers,
  coalesce(w.active, 0) AS active, coalesce(w.active, 0) / g.buyers * 100 AS active_pct,
  coalesce(w.spent, 0)::DOUBLE AS revenue,
  coalesce((SELECT sum(spent) FROM w b WHERE b.cohort_week = g.cohort_week AND b.week <= g.week), 0)::DOUBLE
    / g.buyers AS revenue_per_buyer
FROM grid g LEFT JOIN w ON w.cohort_week = g.cohort_week AND w.week = g.week"""

CAMPAIGN_PROFIT_SQL = f"""WITH {LEDGER_SQL}, {UNIQUE_EVENTS_SQL},
s AS (SELECT l.offer_id, l.discount_applied::DOUBLE AS d, e.product_price::DOUBLE AS price,
             (SELECT max(cost_price) FROM products p WHERE p.product_id = l.product_id)::DOUBLE AS cost
      FROM led l JOIN ev e ON e.session_id = 'conv-' || l.offer_id
      WHERE e.event_type = 'purchase' AND e.product_price IS NOT NULL
        AND l.product_id IN (SELECT product_id FROM products)),
o AS (SELECT offer_id, count(*) AS n, sum(price * (1 - d / 100)) AS paid, sum(cost) AS cost FROM s GROUP BY offer_id),
r AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS run_day, channel, count(*) AS messages,
             count(*) * CASE channel WHEN 'email' THEN 0.001::DOUBLE WHEN 'sms' THEN 0.01::DOUBLE
                                     WHEN 'whatsapp' THEN 0.02::DOUBLE ELSE 0 END AS messaging_cost,
             coalesce(sum(n), 0)::BIGINT AS purchases, coalesce(sum(paid), 0) AS revenue,
             coalesce(sum(paid - cost), 0) AS gross_margin
      FROM led LEFT JOIN o USING (offer_id) GROUP BY 1, 2)
SELECT *, gross_margin - messaging_cost AS profit FROM r"""

CONVERSION_RECONCILIATION_SQL = f"""WITH {LEDGER_SQL}, {UNIQUE_EVENTS_SQL},
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
l AS (SELECT *, 'conv-' || offer_id AS session_id FROM led),
f AS (
  SELECT session_id, 'no_purchase' AS fault FROM l
  WHERE converted AND session_id NOT IN (SELECT session_id FROM p WHERE session_id IS NOT NULL)
  UNION SELECT session_id, 'repeated_purchase' FROM l JOIN p USING (session_id) GROUP BY session_id HAVING count(*) > 1
  UNION SELECT session_id, 'not_marked' FROM l WHERE NOT converted
    AND (session_id IN (SELECT session_id FROM p)
         OR offer_id IN (SELECT offer_id FROM conversions WHERE converted_at IS NOT NULL))
  UNION SELECT session_id, 'wrong_pair' FROM l JOIN p USING (session_id)
    WHERE p.user_id IS NULL OR p.product_id IS NULL OR p.user_id <> l.user_id OR p.product_id <> l.product_id
  UNION SELECT session_id, 'no_time' FROM l WHERE converted AND conversion_timestamp IS NULL
  UNION SELECT session_id, 'unknown_offer' FROM (
    SELECT 'conv-' || offer_id AS session_id FROM conversions WHERE offer_id IS NOT NULL
    UNION SELECT session_id FROM p WHERE starts_with(session_id, 'conv-')) s
    WHERE session_id NOT IN (SELECT session_id FROM l))
SELECT session_id, fault, (SELECT count(*) FROM p WHERE p.session_id = f.session_id) AS purchases FROM f"""

DISCOUNT_EFFECTIVENESS_SQL = f"""WITH {LEDGER_SQL}, {UNIQUE_EVENTS_SQL},
l AS (SELECT *, CAST(timezone('UTC', sent_at) AS DATE) AS day FROM led),
o AS (SELECT day, user_id, product_id, bool_or(message_type = 'discount') AS discounted, bool_or(converted) AS converted
      FROM l GROUP BY ALL),
s AS (SELECT day, min(sent_at) AS start FROM l GROUP BY day),
c AS (SELECT o.day, o.user_id, o.product_id, any_value(discounted) AS discounted, any_value(converted) AS converted,
             count(*) FILTER (WHERE event_type = 'product_view') AS v,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS a,
             count(*) FILTER (WHERE event_type = 'checkout_started') AS k
      FROM o JOIN s USING (day)
      JOIN ev ON ev.user_id = o.user_id AND ev.product_id = o.product_id AND ev."timestamp" < s.start
      GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE event_type = 'purchase') = 0),
r AS (SELECT CASE WHEN v >= 10 AND a >= 1 AND k >= 1 THEN 'Very High Intent'
                  WHEN a >= 1 THEN 'High Intent' ELSE 'Low Intent' END AS intent_tier, day,
             count(*) FILTER (WHERE discounted) AS dp, count(*) FILTER (WHERE discounted AND converted) AS dc,
             count(*) FILTER (WHERE NOT discounted) AS np, count(*) FILTER (WHERE NOT discounted AND converted) AS nc
      FROM c GROUP BY 1, 2 HAVING dp > 0 AND np > 0),
t AS (SELECT intent_tier, count(*) AS runs, sum(dp)::BIGINT AS discounted_pairs, sum(dc)::BIGINT AS discounted_conversions,
             sum(np)::BIGINT AS nudged_pairs, sum(nc)::BIGINT AS nudged_conversions,
             sum(dc) / sum(dp) * 100 AS discounted_rate, sum(nc / np * 100 * dp) / sum(dp) AS nudged_rate
      FROM r GROUP BY intent_tier)
SELECT *, CASE WHEN nudged_rate > 0 THEN discounted_rate / nudged_rate END AS lift FROM t"""

OFFER_UPLIFT_BY_CHANNEL_SQL = f"""WITH {UNIQUE_EVENTS_SQL}, {LEDGER_SQL},
runs AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, min(sent_at) AS start FROM led GROUP BY day),
counts AS (
  SELECT day, user_id, product_id, any_value(start) AS start,
         count(*) FILTER (WHERE event_type = 'product_view' AND "timestamp" < start) AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart' AND "timestamp" < start) AS carts,
         count(*) FILTER (WHERE event_type = 'checkout_started' AND "timestamp" < start) AS checkouts,
         count(*) FILTER (WHERE event_type = 'purchase' AND "timestamp" < start) AS purchases,
         bool_or(event_type = 'purchase' AND "timestamp" >= start) AS converts
  FROM runs JOIN ev ON "timestamp" < start + INTERVAL 7 DAY
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY day, user_id, product_id HAVING count(*) FILTER (WHERE "timestamp" < start) > 0),
candidates AS (
  SELECT day, user_id, product_id, converts,
         CASE WHEN views >= 10 AND carts >= 1 AND checkouts >= 1 THEN 'Very High Intent'
              WHEN carts = 0 THEN 'Low Intent' ELSE 'High Intent' END AS tier
  FROM counts WHERE purchases = 0),
offered AS (SELECT DISTINCT CAST(timezone('UTC', sent_at) AS DATE) AS day, user_id, product_id, channel FROM led),
baseline AS (
  SELECT day, tier, avg(CASE WHEN converts THEN 100.0::DOUBLE ELSE 0.0::DOUBLE END) AS rate
  FROM candidates ANTI JOIN offered USING (day, user_id, product_id) GROUP BY day, tier)
SELECT channel, count(*) AS pairs, count(*) FILTER (WHERE converts) AS conversions,
       count(*) FILTER (WHERE converts) / count(*) * 100.0::DOUBLE AS offered_rate, avg(rate) AS baseline_rate,
       CASE WHEN avg(rate) > 0 THEN count(*) FILTER (WHERE converts) / count(*) * 100.0::DOUBLE / avg(rate) END AS lift
FROM candidates JOIN offered USING (day, user_id, product_id) JOIN baseline USING (day, tier) GROUP BY channel"""
