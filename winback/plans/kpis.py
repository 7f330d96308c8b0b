"""KPI and report-figure jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import kpis as k
from winback.operators.ledger import offer_repeat_counts
from winback.plans.common import (DISCOUNT_BUCKET_SQL, KPI_INPUTS_SQL, LEDGER_SQL,
                                   LEDGER_TOTALS_SQL, UNIQUE_EVENTS_SQL, sql_round, tables)


def core_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, shoppers, purchasers, carters, abandoners, conversion, abandonment and retention."""
    return k.core_kpis(tables(spark, tables_dir).user_events)


def core_kpis_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs within each UTC day of activity."""
    return k.core_kpis_by_day(tables(spark, tables_dir).user_events)


def approx_core_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue with sketch-estimated shopper counts."""
    return k.approx_core_kpis(tables(spark, tables_dir).user_events)


def channel_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per channel, all rows and converted rows."""
    return k.channel_totals(tables(spark, tables_dir).sent_offers)


def channel_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message volume, unit cost and cost per channel."""
    return k.channel_costs(tables(spark, tables_dir).sent_offers)


def channel_totals_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows, conversions and messaging cost per send day and channel."""
    return k.channel_totals_by_day(tables(spark, tables_dir).sent_offers)


def campaign_roas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messaging spend and all purchase revenue divided by it."""
    t = tables(spark, tables_dir)
    return k.campaign_roas(t.user_events, t.sent_offers)


def offer_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, conversions and conversion rate per discount level."""
    return k.offer_performance(tables(spark, tables_dir).sent_offers)


def offer_performance_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate per discount level and channel."""
    out = k.offer_performance(tables(spark, tables_dir).sent_offers, by=["channel"])
    return out.select("channel", "discount_tier", "messages_sent", "conversions",
                      "conversion_rate")


def offer_repeat_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair was offered across runs, and whether it converted."""
    return offer_repeat_counts(tables(spark, tables_dir).sent_offers)


def revenue_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase revenue per recorded event category, with the grand total."""
    return k.revenue_by_category(tables(spark, tables_dir).user_events)


def revenue_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue against the 50,000 target: achievement and gap."""
    return k.revenue_target(tables(spark, tables_dir).user_events)


def revenue_at_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abandoners times the mean cart price, and the 30-50% recoverable range."""
    return k.revenue_at_risk(tables(spark, tables_dir).user_events)


def health_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health score from retention and target achievement, with its label."""
    return k.health_score(tables(spark, tables_dir).user_events)


def executive_briefing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four templated executive insights from the KPIs."""
    t = tables(spark, tables_dir)
    return k.executive_briefing(t.user_events, t.sent_offers)


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

CORE_KPIS_SQL = f"""WITH {KPI_INPUTS_SQL}
SELECT revenue, total_users, purchasers, carters, abandoners, cvr, abandonment_rate,
       {sql_round("100.0::DOUBLE - abandonment_rate")} AS retention_rate FROM k"""

CORE_KPIS_BY_DAY_SQL = f"""WITH ev AS (
  SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM user_events),
flags AS (
  SELECT day, user_id, bool_or(event_type = 'add_to_cart') AS carted,
         bool_or(event_type = 'purchase') AS purchased
  FROM ev WHERE user_id IS NOT NULL GROUP BY day, user_id),
u AS (
  SELECT day, count(*) AS total_users, count(*) FILTER (WHERE purchased) AS purchasers,
         count(*) FILTER (WHERE carted) AS carters,
         count(*) FILTER (WHERE carted AND NOT purchased) AS abandoners
  FROM flags GROUP BY day),
m AS (
  SELECT day, coalesce(CAST(sum(product_price) FILTER (WHERE event_type = 'purchase')
                            AS DOUBLE), 0.0::DOUBLE) AS revenue
  FROM ev GROUP BY day)
SELECT m.day, m.revenue, coalesce(u.total_users, 0) AS total_users,
       coalesce(u.purchasers, 0) AS purchasers, coalesce(u.carters, 0) AS carters,
       coalesce(u.abandoners, 0) AS abandoners,
       CASE WHEN u.total_users > 0
            THEN {sql_round("u.purchasers / u.total_users * 100.0::DOUBLE")}
            ELSE 0.0::DOUBLE END AS cvr,
       CASE WHEN u.carters > 0 THEN {sql_round("u.abandoners / u.carters * 100.0::DOUBLE")}
            ELSE 0.0::DOUBLE END AS abandonment_rate
FROM m LEFT JOIN u ON u.day = m.day"""

CHANNEL_TOTALS_SQL = f"WITH {LEDGER_TOTALS_SQL} SELECT * FROM lt"

CHANNEL_COSTS_SQL = f"""WITH {LEDGER_SQL},
c AS (SELECT * FROM (VALUES ('email', 0.001::DOUBLE), ('sms', 0.01::DOUBLE),
                            ('whatsapp', 0.02::DOUBLE)) t(channel, unit_cost))
SELECT c.channel, count(l.offer_id) AS volume, c.unit_cost,
       count(l.offer_id) * c.unit_cost AS cost
FROM c LEFT JOIN led l ON l.channel = c.channel GROUP BY c.channel, c.unit_cost"""

CHANNEL_TOTALS_BY_DAY_SQL = f"""WITH {LEDGER_SQL}
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, channel, count(*) AS sent,
       count(*) FILTER (WHERE converted) AS conversions,
       count(*) * CASE channel WHEN 'email' THEN 0.001::DOUBLE WHEN 'sms' THEN 0.01::DOUBLE
                               WHEN 'whatsapp' THEN 0.02::DOUBLE ELSE 0.0::DOUBLE END AS cost
FROM led GROUP BY 1, 2"""

CAMPAIGN_ROAS_SQL = f"""WITH {KPI_INPUTS_SQL}, {LEDGER_TOTALS_SQL}
SELECT k.revenue, {sql_round("cost.cost", 4)} AS notification_cost,
       CASE WHEN cost.cost > 0 THEN {sql_round("k.revenue / cost.cost")}
            ELSE 0.0::DOUBLE END AS roas
FROM k, cost"""

OFFER_PERFORMANCE_SQL = f"""WITH {LEDGER_SQL}
SELECT {DISCOUNT_BUCKET_SQL} AS discount_tier, count(*) AS messages_sent,
       count(*) FILTER (WHERE converted) AS conversions,
       {sql_round("count(*) FILTER (WHERE converted) / count(*) * 100.0::DOUBLE")}
         AS conversion_rate
FROM led GROUP BY 1"""

OFFER_PERFORMANCE_BY_CHANNEL_SQL = f"""WITH {LEDGER_SQL}
SELECT channel, {DISCOUNT_BUCKET_SQL} AS discount_tier, count(*) AS messages_sent,
       count(*) FILTER (WHERE converted) AS conversions,
       {sql_round("count(*) FILTER (WHERE converted) / count(*) * 100.0::DOUBLE")}
         AS conversion_rate
FROM led GROUP BY 1, 2"""

OFFER_REPEAT_COUNTS_SQL = f"""WITH {LEDGER_SQL}
SELECT user_id, product_id,
       count(DISTINCT CAST(timezone('UTC', sent_at) AS DATE)) AS runs,
       count(*) AS messages, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       bool_or(converted) AS converted
FROM led GROUP BY user_id, product_id"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
c AS (SELECT product_category AS category, sum(product_price) AS revenue
      FROM ev WHERE event_type = 'purchase' GROUP BY product_category)
SELECT category, {sql_round("coalesce(CAST(revenue AS DOUBLE), 0.0::DOUBLE)")} AS revenue,
       {sql_round("coalesce(CAST(sum(revenue) OVER () AS DOUBLE), 0.0::DOUBLE)")}
         AS total_revenue
FROM c ORDER BY revenue DESC"""

REVENUE_TARGET_SQL = f"""WITH {KPI_INPUTS_SQL}
SELECT revenue, 50000.0::DOUBLE AS target,
       {sql_round("revenue / 50000.0::DOUBLE * 100.0::DOUBLE")} AS achievement_pct,
       {sql_round("revenue - 50000.0::DOUBLE")} AS gap FROM k"""

RISK_SQL = f"""{KPI_INPUTS_SQL},
r AS (
  SELECT abandoners, CASE WHEN cart_n > 0 THEN CAST(cart_sum AS DOUBLE) / cart_n
                          ELSE 0.0::DOUBLE END AS avg_cart_price FROM k),
r2 AS (SELECT *, {sql_round("abandoners * avg_cart_price")} AS revenue_at_risk FROM r)"""

REVENUE_AT_RISK_SQL = f"""WITH {RISK_SQL}
SELECT abandoners, avg_cart_price, revenue_at_risk,
       {sql_round("revenue_at_risk * 0.30::DOUBLE")} AS recovery_low,
       {sql_round("revenue_at_risk * 0.50::DOUBLE")} AS recovery_high FROM r2"""

HEALTH_SCORE_SQL = f"""WITH {KPI_INPUTS_SQL},
h AS (SELECT {sql_round("100.0::DOUBLE - abandonment_rate")} AS retention_rate,
             {sql_round("revenue / 50000.0::DOUBLE * 100.0::DOUBLE")} AS achievement_pct
      FROM k),
s AS (SELECT *, CAST(floor(0.6::DOUBLE * retention_rate
                           + 0.4::DOUBLE * least(achievement_pct, 100.0::DOUBLE)
                           + 0.5::DOUBLE) AS BIGINT) AS score FROM h)
SELECT *, CASE WHEN score >= 90 THEN 'Excellent Health' WHEN score < 75 THEN 'Risk Detected'
               ELSE 'Good Health' END AS status FROM s"""


def offer_conversion_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from send to conversion per channel and discount level."""
    return k.offer_conversion_lag(tables(spark, tables_dir).sent_offers)


OFFER_CONVERSION_LAG_SQL = f"""WITH {LEDGER_SQL},
s AS (SELECT channel, {DISCOUNT_BUCKET_SQL} AS discount_tier,
             (epoch_us(conversion_timestamp) - epoch_us(sent_at)) / 3600000000.0::DOUBLE AS lag
      FROM led WHERE converted AND conversion_timestamp IS NOT NULL)
SELECT channel, discount_tier, count(*) AS conversions,
       count(*) FILTER (WHERE lag <= 24) AS within_24h,
       count(*) FILTER (WHERE lag < 0) AS before_send,
       avg(lag) AS mean_hours, min(lag) AS min_hours, max(lag) AS max_hours
FROM s GROUP BY 1, 2"""


def _briefing_sql() -> str:
    def money(x: str) -> str:
        return f"concat('$', format('{{:,.0f}}', {x}))"

    texts = {
        1: ("concat('The shop took ', " + money("revenue") + ", ', ', " + money("abs(gap)")
            + ", CASE WHEN gap >= 0 THEN ' above' ELSE ' below' END, ' its goal of ', "
            + money("50000.0::DOUBLE") + ", '. That makes ', format('{:.2f}', achievement), "
            "'% of the goal.')"),
        2: ("concat(format('{:.2f}', abandonment_rate), '% of the shoppers who filled a cart "
            "never paid. Their carts hold about ', " + money("revenue_at_risk") + ", '.')"),
        3: ("concat(CAST(total_offers_sent AS VARCHAR), ' messages led to ', "
            "CAST(total_conversions AS VARCHAR), ' purchases. Sales were ', "
            "format('{:,.0f}', roas), ' times what the messages cost.')"),
        4: ("concat('Between ', " + money("recovery_low") + ", ' and ', "
            + money("recovery_high") + ", ' in open carts is within reach.')"),
    }
    rows = "\nUNION ALL ".join(
        f"SELECT {p} AS priority, '{icon}' AS icon, '{title}' AS title, {texts[p]} AS description, "
        f"'{impact}' AS impact, '{conf}' AS confidence, '{action}' AS action FROM b"
        for p, icon, title, impact, conf, action in k.BRIEFING_ITEMS)
    return f"""WITH {RISK_SQL}, {LEDGER_TOTALS_SQL},
b AS (
  SELECT k.revenue, {sql_round("k.revenue - 50000.0::DOUBLE")} AS gap,
         {sql_round("k.revenue / 50000.0::DOUBLE * 100.0::DOUBLE")} AS achievement,
         k.abandonment_rate, k.abandoners, r2.revenue_at_risk,
         {sql_round("r2.revenue_at_risk * 0.30::DOUBLE")} AS recovery_low,
         {sql_round("r2.revenue_at_risk * 0.50::DOUBLE")} AS recovery_high,
         lt.total_conversions, lt.total_offers_sent,
         CASE WHEN cost.cost > 0 THEN {sql_round("k.revenue / cost.cost")} ELSE 0.0::DOUBLE END
           AS roas
  FROM k, r2, lt, cost)
{rows}"""


EXECUTIVE_BRIEFING_SQL = _briefing_sql()
