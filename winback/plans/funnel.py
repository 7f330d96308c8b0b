"""Funnel and segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import funnel as fn
from winback.operators import clusters, intent, journeys, ordered_funnel
from winback.plans.common import (PAIR_TIERS_SQL, UNIQUE_EVENTS_SQL, sql_round, tables,
                                   tiered_summary)


def funnel_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shoppers at each funnel stage (view, cart, checkout, purchase), in order."""
    return fn.funnel_stage_counts(tables(spark, tables_dir).user_events)


def funnel_dropoffs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of shoppers lost between adjacent stages; negative means a later stage is larger."""
    return fn.funnel_dropoffs(tables(spark, tables_dir).user_events)


def daily_funnel_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage counts per UTC day, four rows for every day with any event."""
    return fn.daily_funnel_stage_counts(tables(spark, tables_dir).user_events)


def cart_abandoners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers who added anything to a cart and never bought anything."""
    return fn.cart_abandoners(tables(spark, tables_dir).user_events)


def user_product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper and product: view, cart, checkout and purchase counts with contact and prices."""
    t = tables(spark, tables_dir)
    return fn.user_product_summary(t.user_events, t.users, t.products)


def top_abandoned_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five product names carted and not bought by the most shoppers."""
    t = tables(spark, tables_dir)
    return fn.top_abandoned_products(t.user_events, t.products, k=5)


def intent_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shopper-product pair with its counts and purchase-intent tier."""
    return intent.intent_tiers(tiered_summary(tables(spark, tables_dir)))


def intent_tier_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per intent tier, all four tiers present."""
    return intent.intent_tier_counts(tiered_summary(tables(spark, tables_dir)))


def actionable_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered pairs that have not converted, so can still be won back."""
    tiers = intent.intent_tiers(tiered_summary(tables(spark, tables_dir)))
    return intent.actionable_pairs(tiers)


def user_segment_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers per intent tier at shopper grain (events summed over products)."""
    return intent.user_segment_counts(tables(spark, tables_dir).user_events)


def user_segment_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper-grain tier's whole-percent share of all shoppers."""
    return intent.user_segment_shares(tables(spark, tables_dir).user_events)


def funnel_analysis(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> fn.FunnelAnalysis:
    """The whole funnel job; writes the three side outputs when ``out_dir`` is given."""
    from winback.session import checkpoint_root
    checkpoint_root(spark)
    t = tables(spark, tables_dir)
    analysis = fn.FunnelAnalysis(t.user_events, t.users, t.products)
    if out_dir:
        analysis.stage_counts().write.mode("overwrite").parquet(f"{out_dir}/stage_counts")
        analysis.dropoffs().write.mode("overwrite").parquet(f"{out_dir}/dropoffs")
        analysis.cart_abandoners().write.mode("overwrite").parquet(f"{out_dir}/cart_abandoners")
    return analysis


def funnel_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair summary of the one-pass funnel job; its side outputs are written alongside."""
    from winback.session import work_dir
    return funnel_analysis(spark, tables_dir, work_dir(spark, "funnel_analysis")).pair_summary()


def approx_funnel_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage reach estimated with HyperLogLog++ sketches (well within 5%)."""
    return fn.approx_funnel_stage_counts(tables(spark, tables_dir).user_events)


def ordered_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers who took the stages in order for one product within a week, and those lost at each."""
    return ordered_funnel.ordered_funnel(tables(spark, tables_dir).user_events)


def user_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's event counts and which of four groups of similar shoppers they belong to."""
    return clusters.user_clusters(tables(spark, tables_dir).user_events)


def visit_journeys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit with its length, depth and value."""
    return journeys.visit_journeys(tables(spark, tables_dir).user_events)


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

STAGES_SQL = """stages AS (SELECT * FROM (VALUES ('product_view', 1), ('add_to_cart', 2),
  ('checkout_started', 3), ('purchase', 4)) t(stage, stage_order))"""

STAGE_COUNTS_SQL = f"""{STAGES_SQL},
reach AS (SELECT event_type, count(DISTINCT user_id) AS users FROM user_events
          WHERE user_id IS NOT NULL GROUP BY event_type),
counts AS (SELECT s.stage, CAST(s.stage_order AS INTEGER) AS stage_order,
                  CAST(coalesce(r.users, 0) AS BIGINT) AS users
           FROM stages s LEFT JOIN reach r ON r.event_type = s.stage)"""

FUNNEL_STAGE_COUNTS_SQL = f"WITH {STAGE_COUNTS_SQL} SELECT * FROM counts ORDER BY stage_order"

DROPOFFS_SQL = f"""{STAGE_COUNTS_SQL},
drops AS (
  SELECT a.stage AS from_stage, b.stage AS to_stage, a.users AS from_users, b.users AS to_users,
         CASE WHEN a.users > 0
              THEN {sql_round("(1.0::DOUBLE - b.users / a.users) * 100.0::DOUBLE")}
              ELSE 0.0::DOUBLE END AS dropoff_pct
  FROM counts a JOIN counts b ON b.stage_order = a.stage_order + 1)"""

FUNNEL_DROPOFFS_SQL = f"""WITH {DROPOFFS_SQL}
SELECT *, CASE WHEN dropoff_pct < 0 THEN 'reactivation' ELSE 'drop-off' END AS label
FROM drops"""

CART_ABANDONERS_SQL = """SELECT user_id FROM user_events WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING bool_or(event_type = 'add_to_cart') AND NOT bool_or(event_type = 'purchase')"""

USER_PRODUCT_SUMMARY_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, name, email, phone, product_id, product_name, cost_price, selling_price,
       category, view_count, cart_count, checkout_count, purchase_count FROM summary"""

TOP_ABANDONED_PRODUCTS_SQL = """WITH pairs AS (
  SELECT user_id, product_id FROM user_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY user_id, product_id
  HAVING bool_or(event_type = 'add_to_cart') AND NOT bool_or(event_type = 'purchase')),
named AS (SELECT p.name AS product, count(DISTINCT a.user_id) AS users
          FROM pairs a JOIN products p ON p.product_id = a.product_id GROUP BY p.name)
SELECT CAST(row_number() OVER (ORDER BY users DESC, product) AS INTEGER) AS rank,
       product, users FROM named ORDER BY users DESC, product LIMIT 5"""

DAILY_FUNNEL_STAGE_COUNTS_SQL = f"""WITH {STAGES_SQL},
days AS (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM user_events),
reach AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, event_type,
                 count(DISTINCT user_id) AS users
          FROM user_events WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT d.day, s.stage, CAST(s.stage_order AS INTEGER) AS stage_order,
       CAST(coalesce(r.users, 0) AS BIGINT) AS users
FROM days d CROSS JOIN stages s
LEFT JOIN reach r ON r.day = d.day AND r.event_type = s.stage"""

TIER_COLUMNS_SQL = ("user_id, product_id, view_count, cart_count, checkout_count, "
                    "purchase_count, intent_tier")

INTENT_TIERS_SQL = f"WITH {PAIR_TIERS_SQL} SELECT {TIER_COLUMNS_SQL} FROM tiers"

ACTIONABLE_PAIRS_SQL = (f"WITH {PAIR_TIERS_SQL} SELECT {TIER_COLUMNS_SQL} FROM tiers "
                        "WHERE intent_tier <> 'Converted'")

TIER_NAMES_SQL = """tier_names AS (SELECT * FROM (VALUES ('Very High Intent'), ('High Intent'),
  ('Low Intent'), ('Converted')) t(intent_tier))"""

INTENT_TIER_COUNTS_SQL = f"""WITH {PAIR_TIERS_SQL}, {TIER_NAMES_SQL}
SELECT n.intent_tier, CAST(count(t.user_id) AS BIGINT) AS pairs
FROM tier_names n LEFT JOIN tiers t ON t.intent_tier = n.intent_tier GROUP BY n.intent_tier"""

USER_TIERS_SQL = f"""{UNIQUE_EVENTS_SQL}, {TIER_NAMES_SQL},
per_user AS (
  SELECT user_id,
         count(*) FILTER (WHERE event_type = 'product_view') AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
         count(*) FILTER (WHERE event_type = 'checkout_started') AS checkouts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM ev WHERE user_id IS NOT NULL GROUP BY user_id),
labelled AS (
  SELECT CASE WHEN purchases > 0 THEN 'Converted'
              WHEN views >= 10 AND carts >= 1 AND checkouts >= 1 THEN 'Very High Intent'
              WHEN views >= 5 AND carts >= 1 THEN 'High Intent'
              ELSE 'Low Intent' END AS intent_tier FROM per_user),
seg AS (SELECT n.intent_tier, CAST(count(l.intent_tier) AS BIGINT) AS users
        FROM tier_names n LEFT JOIN labelled l ON l.intent_tier = n.intent_tier
        GROUP BY n.intent_tier)"""

USER_SEGMENT_COUNTS_SQL = f"WITH {USER_TIERS_SQL} SELECT * FROM seg"

USER_SEGMENT_SHARES_SQL = f"""WITH {USER_TIERS_SQL}
SELECT intent_tier, users,
       CAST(CASE WHEN sum(users) OVER () > 0
                 THEN floor(users / sum(users) OVER () * 100.0::DOUBLE + 0.5::DOUBLE)
                 ELSE 0 END AS BIGINT) AS share_pct
FROM seg"""


FUNNEL_ANALYSIS_SQL = USER_PRODUCT_SUMMARY_SQL

ORDERED_FUNNEL_SQL = """WITH ev AS (
  SELECT DISTINCT user_id, product_id, event_type, "timestamp" AS at FROM user_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
v AS (SELECT * FROM ev WHERE event_type = 'product_view'),
c AS (SELECT v.user_id, v.product_id, v.at AS first, min(e.at) AS at FROM v JOIN ev e
      ON e.user_id = v.user_id AND e.product_id = v.product_id AND e.event_type = 'add_to_cart' AND e.at >= v.at
      GROUP BY ALL HAVING min(e.at) <= first + INTERVAL 7 DAY),
k AS (SELECT c.user_id, c.product_id, c.first, min(e.at) AS at FROM c JOIN ev e
      ON e.user_id = c.user_id AND e.product_id = c.product_id AND e.event_type = 'checkout_started' AND e.at >= c.at
      GROUP BY ALL HAVING min(e.at) <= first + INTERVAL 7 DAY),
p AS (SELECT k.user_id, k.product_id, k.first, min(e.at) AS at FROM k JOIN ev e
      ON e.user_id = k.user_id AND e.product_id = k.product_id AND e.event_type = 'purchase' AND e.at >= k.at
      GROUP BY ALL HAVING min(e.at) <= first + INTERVAL 7 DAY),
n AS (
  SELECT 'product_view' AS stage, 1 AS stage_order, count(DISTINCT user_id) AS users FROM v
  UNION ALL SELECT 'add_to_cart', 2, count(DISTINCT user_id) FROM c
  UNION ALL SELECT 'checkout_started', 3, count(DISTINCT user_id) FROM k
  UNION ALL SELECT 'purchase', 4, count(DISTINCT user_id) FROM p)
SELECT stage, stage_order, users,
       CASE WHEN stage_order = 4 THEN NULL WHEN users = 0 THEN 0.0::DOUBLE
            ELSE (1.0::DOUBLE - lead(users) OVER (ORDER BY stage_order) / users) * 100.0::DOUBLE END AS dropoff_to_next_pct
FROM n"""

VISIT_JOURNEYS_SQL = f"""WITH {UNIQUE_EVENTS_SQL}
SELECT user_id, session_id, CAST(timezone('UTC', min("timestamp")) AS DATE) AS visit_date,
       count(*) FILTER (WHERE event_type = 'product_view') AS page_views,
       CAST(bool_or(event_type = 'add_to_cart') AS INTEGER) AS add_to_cart,
       CAST(bool_or(event_type = 'checkout_started') AS INTEGER) AS checkout_started,
       CAST(bool_or(event_type = 'purchase') AS INTEGER) AS purchase_completed,
       coalesce(sum(product_price) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000000 AS session_duration,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'Purchase Completed'
            WHEN bool_or(event_type = 'checkout_started') THEN 'Checkout Started'
            WHEN bool_or(event_type = 'add_to_cart') THEN 'Add to Cart'
            WHEN bool_or(event_type = 'product_view') THEN 'Product Viewed' END AS funnel_stage,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'Converted' ELSE 'Not Converted' END AS conversion_status
FROM ev WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id"""
