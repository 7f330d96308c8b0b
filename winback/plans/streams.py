"""Streaming jobs over the tables folder, run until caught up.

Each job streams the table's file(s) from ``tables_dir``, runs with
``availableNow`` and returns the maintained result.  Running a job again
with the same folders resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.plans.common import PAIR_TIERS_SQL, tables
from winback.plans.funnel import FUNNEL_STAGE_COUNTS_SQL
from winback.plans.kpis import CORE_KPIS_SQL
from winback.plans.ledger import APPLY_CONVERSIONS_SQL
from winback.session import work_dir
from winback.streaming import carts, conversions, funnel, ingest, offers
from winback.streaming.common import run_until_caught_up, stream_table


def stream_ingest_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams events into an event table, each event id once, restartable."""
    folder = work_dir(spark, "stream_ingest_events")
    run_until_caught_up(ingest.start_event_ingest(
        stream_table(spark, tables_dir, "user_events"), f"{folder}/user_events", f"{folder}/checkpoint"))
    return ingest.read_event_table(spark, f"{folder}/user_events")


def stream_funnel_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the four stage counts current from an event stream."""
    folder = work_dir(spark, "stream_funnel_counts")
    run_until_caught_up(funnel.start_funnel_counts(
        stream_table(spark, tables_dir, "user_events"), f"{folder}/counts", f"{folder}/checkpoint"))
    return funnel.read_funnel_counts(spark, f"{folder}/counts")


def stream_core_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the headline KPIs current from an event stream."""
    folder = work_dir(spark, "stream_core_kpis")
    run_until_caught_up(funnel.start_core_kpis(
        stream_table(spark, tables_dir, "user_events"), folder, f"{folder}/checkpoint"))
    return funnel.read_core_kpis(spark, folder)


def incremental_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps pair counts, tiers and offers current from an event stream."""
    t = tables(spark, tables_dir)
    folder = work_dir(spark, "incremental_offers")
    run_until_caught_up(offers.start_incremental_offers(
        stream_table(spark, tables_dir, "user_events"), t.users, t.products, folder, f"{folder}/checkpoint"))
    return offers.read_current_offers(spark, folder)


def stream_conversion_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies streamed conversion observations to the ledger."""
    t = tables(spark, tables_dir)
    folder = work_dir(spark, "stream_conversion_updates")
    stream = stream_table(spark, tables_dir, "conversions")
    run_until_caught_up(conversions.start_conversion_updates(
        stream, t.sent_offers, folder, f"{folder}/checkpoint"))
    return conversions.read_current_ledger(spark, folder)


def stream_abandoned_carts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the carts left for a day current from an event stream."""
    folder = work_dir(spark, "stream_abandoned_carts")
    run_until_caught_up(carts.start_abandoned_carts(
        stream_table(spark, tables_dir, "user_events"), folder, f"{folder}/checkpoint"))
    return carts.read_abandoned_carts(spark, folder)


# Reference SQL (DuckDB): each stream, once caught up, equals its batch job.

STREAM_INGEST_EVENTS_SQL = "SELECT DISTINCT * FROM user_events"
STREAM_FUNNEL_COUNTS_SQL = FUNNEL_STAGE_COUNTS_SQL
STREAM_CORE_KPIS_SQL = CORE_KPIS_SQL
STREAM_CONVERSION_UPDATES_SQL = APPLY_CONVERSIONS_SQL
INCREMENTAL_OFFERS_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, intent_tier, purchase_probability, final_discount_pct, message_type
FROM decisions WHERE message_type <> 'skip'"""
STREAM_ABANDONED_CARTS_SQL = """WITH latest AS (SELECT max("timestamp") AS at FROM user_events),
carts AS (SELECT DISTINCT user_id, product_id, "timestamp" AS carted_at FROM user_events
          WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, product_id, carted_at FROM carts, latest
WHERE latest.at >= carted_at + INTERVAL 24 HOUR AND NOT EXISTS (
  SELECT 1 FROM user_events e WHERE e.user_id = carts.user_id AND e.product_id = carts.product_id
  AND e."timestamp" <= carted_at + INTERVAL 24 HOUR
  AND ((e.event_type = 'purchase' AND e."timestamp" >= carted_at)
       OR (e.event_type = 'add_to_cart' AND e."timestamp" > carted_at)))"""
