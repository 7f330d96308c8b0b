"""Offer decision and message jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.operators import messages as msg
from winback.operators import offers as of
from winback.operators.budget import budgeted_offers
from winback.operators.intent import intent_tiers
from winback.operators.ledger import ledger_rows
from winback.operators.propensity import learned_purchase_probability
from winback.plans.common import DEFAULT_RUN_TS, PAIR_TIERS_SQL, tables, tiered_summary
from winback.policy import DEFAULT_POLICY, Policy


def offers_for(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Actionable offers with contact details, from the tables in ``tables_dir``."""
    return of.actionable_offers(tiered_summary(tables(spark, tables_dir), policy), policy)


def purchase_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heuristic chance that each tiered pair buys without help."""
    return of.purchase_probability(intent_tiers(tiered_summary(tables(spark, tables_dir))))


def learned_purchase_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each pair without a purchase still buys, learned from all pairs."""
    return learned_purchase_probability(tables(spark, tables_dir).user_events)


def discount_tier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount band each pair's probability calls for, before the margin guard."""
    probabilities = of.purchase_probability(
        intent_tiers(tiered_summary(tables(spark, tables_dir))))
    return of.discount_tier(probabilities)


def list_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross margin percentage of each product at list price."""
    return of.list_margin(tables(spark, tables_dir).products)


def post_discount_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin each product keeps after 5, 10 and 15 percent off."""
    return of.post_discount_margin(tables(spark, tables_dir).products)


def offer_decisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skip, nudge or margin-safe discount for every tiered pair."""
    return of.offer_decisions(tiered_summary(tables(spark, tables_dir)))


def actionable_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offers to send: every non-skip decision with contact and product details."""
    return offers_for(spark, tables_dir)


def offer_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System and user prompt a text model would get for each offer."""
    return msg.offer_prompts(offers_for(spark, tables_dir))


def template_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic message text for each offer."""
    return msg.template_messages(offers_for(spark, tables_dir))


def channel_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offer expanded to email, SMS and WhatsApp messages with recipients."""
    return msg.channel_outbox(offers_for(spark, tables_dir))


def with_template(offers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return offers.withColumn("message", msg.template_text(policy))


def ledger_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of one run; the offers are written once, then numbered."""
    from winback.session import work_dir
    path = f"{work_dir(spark, 'ledger_rows')}/offers"
    with_template(offers_for(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return ledger_rows(spark.read.parquet(path), DEFAULT_RUN_TS)


def run_summary(offers: DataFrame) -> DataFrame:
    """Offers made, distinct users reached, discounts and nudges of one run."""
    return offers.agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("user_id").alias("users_reached"),
        F.count_if(F.col("message_type") == "discount").alias("discounts"),
        F.count_if(F.col("message_type") == "nudge").alias("nudges"))


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers, shoppers reached, discounts and nudges of one run."""
    return run_summary(offers_for(spark, tables_dir))


def budgeted_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offers to send if a tenth of what all of them cost may be spent."""
    return budgeted_offers(offers_for(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

PURCHASE_PROBABILITY_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, intent_tier, probability AS purchase_probability FROM raw"""

DISCOUNT_TIER_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, probability AS purchase_probability, raw0 AS raw_discount_pct
FROM raw"""

LIST_MARGIN_SQL = """SELECT product_id,
  CASE WHEN CAST(selling_price AS DOUBLE) > 0
       THEN ((CAST(selling_price AS DOUBLE) - CAST(cost_price AS DOUBLE))
             / CAST(selling_price AS DOUBLE)) * 100.0::DOUBLE
       ELSE 0.0::DOUBLE END AS margin_pct
FROM products"""

POST_DISCOUNT_MARGIN_SQL = """WITH d AS (
  SELECT p.product_id, t.discount_pct,
         CAST(p.selling_price AS DOUBLE) * (1.0::DOUBLE - t.discount_pct / 100.0::DOUBLE) AS d,
         CAST(p.cost_price AS DOUBLE) AS cost
  FROM products p, (VALUES (5.0::DOUBLE), (10.0::DOUBLE), (15.0::DOUBLE)) t(discount_pct))
SELECT product_id, discount_pct,
       CASE WHEN d > 0 THEN ((d - cost) / d) * 100.0::DOUBLE ELSE 0.0::DOUBLE END AS margin_pct
FROM d"""

DECISION_COLUMNS_SQL = ("user_id, product_id, intent_tier, purchase_probability, "
                        "raw_discount_pct, final_discount_pct, message_type, original_margin, "
                        "post_discount_margin")

OFFER_DECISIONS_SQL = f"WITH {PAIR_TIERS_SQL} SELECT {DECISION_COLUMNS_SQL} FROM decisions"

ACTIONABLE_OFFERS_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, name, email, phone, product_name, category, selling_price,
       intent_tier, purchase_probability, raw_discount_pct, final_discount_pct, message_type,
       original_margin, post_discount_margin
FROM decisions WHERE message_type <> 'skip'"""

RUN_SUMMARY_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT count(*) AS offers, count(DISTINCT user_id) AS users_reached,
       count(*) FILTER (WHERE message_type = 'discount') AS discounts,
       count(*) FILTER (WHERE message_type = 'nudge') AS nudges
FROM decisions WHERE message_type <> 'skip'"""


def template_sql(template: str) -> str:
    """A policy template as a DuckDB string expression over offer columns."""
    import re
    slots = {"name": "coalesce(name, 'Customer')",
             "product": "coalesce(product_name, 'our product')",
             "pct": "printf('%.1f', final_discount_pct)",
             "category": "coalesce(category, '')"}
    parts, pos = [], 0
    for match in re.finditer(r"\{(name|product|pct|category)\}", template):
        if match.start() > pos:
            parts.append("'" + template[pos:match.start()].replace("'", "''") + "'")
        parts.append(slots[match.group(1)])
        pos = match.end()
    if pos < len(template):
        parts.append("'" + template[pos:].replace("'", "''") + "'")
    return "concat(" + ", ".join(parts) + ")"


MESSAGE_SQL = (f"CASE WHEN message_type = 'discount' "
               f"THEN {template_sql(DEFAULT_POLICY.discount_template)} "
               f"ELSE {template_sql(DEFAULT_POLICY.nudge_template)} END")

TEMPLATE_MESSAGES_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, message_type, {MESSAGE_SQL} AS message
FROM decisions WHERE message_type <> 'skip'"""

CHANNEL_OUTBOX_SQL = f"""WITH {PAIR_TIERS_SQL},
o AS (SELECT *, {MESSAGE_SQL} AS body FROM decisions WHERE message_type <> 'skip')
SELECT user_id, product_id, 'email' AS channel, email AS recipient,
       {template_sql(DEFAULT_POLICY.email_subject_template)} AS subject, body FROM o
UNION ALL
SELECT user_id, product_id, 'sms', phone, NULL, body FROM o
UNION ALL
SELECT user_id, product_id, 'whatsapp',
       CASE WHEN starts_with(phone, 'whatsapp:') THEN phone ELSE 'whatsapp:' || phone END,
       NULL, body FROM o"""

_P = DEFAULT_POLICY

OFFER_PROMPTS_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, message_type,
       CASE WHEN message_type = 'discount' THEN {template_sql(_P.discount_system_prompt)}
            ELSE {template_sql(_P.nudge_system_prompt)} END AS system_prompt,
       concat({template_sql(_P.prompt_head_template)},
              CASE WHEN message_type = 'discount' THEN {template_sql(_P.prompt_discount_template)}
                   ELSE {template_sql(_P.prompt_nudge_template)} END) AS user_prompt
FROM decisions WHERE message_type <> 'skip'"""

BUDGETED_OFFERS_SQL = f"""WITH {PAIR_TIERS_SQL},
costed AS (
  SELECT *, CAST(selling_price * CAST(final_discount_pct AS DECIMAL(5, 2)) * 0.01 + 0.031 AS DECIMAL(14, 4)) AS offer_cost
  FROM decisions WHERE message_type <> 'skip'),
running AS (
  SELECT *, sum(offer_cost) OVER () AS total, sum(offer_cost) OVER (
    ORDER BY CASE intent_tier WHEN 'Very High Intent' THEN 1 WHEN 'High Intent' THEN 2 ELSE 3 END,
             selling_price DESC, user_id, product_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spent FROM costed)
SELECT user_id, product_id, intent_tier, final_discount_pct, message_type, offer_cost AS cost, spent
FROM running WHERE spent * 10 <= total"""
