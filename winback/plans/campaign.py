"""The campaign run, its delivery steps, reports and the dashboard document."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.operators import generation, reports
from winback.operators.delivery import delivery_status, send_outbox
from winback.operators.events import utc_day
from winback.operators.funnel import top_abandoned_products, user_product_summary, with_further_events
from winback.operators.intent import user_segment_counts, with_intent_tier
from winback.operators.kpis import dashboard_kpis
from winback.operators.ledger import ledger_rows, run_id
from winback.operators.messages import channel_outbox, template_text
from winback.operators.offers import actionable_offers
from winback.plans.common import (DEFAULT_RUN_TS, DISCOUNT_BUCKET_SQL, KPI_INPUTS_SQL,
                                   LEDGER_SQL, LEDGER_TOTALS_SQL, PAIR_TIERS_SQL,
                                   UNIQUE_EVENTS_SQL, pair_tiers_sql, tables,
                                   tiered_summary)
from winback.plans.funnel import DROPOFFS_SQL
from winback.plans.kpis import EXECUTIVE_BRIEFING_SQL
from winback.plans.ledger import append_run, record_conversions
from winback.plans.offers import CHANNEL_OUTBOX_SQL, MESSAGE_SQL, offers_for
from winback.policy import DEFAULT_POLICY, Policy
from winback.session import work_dir
from winback.sources.store import COMPRESSION, LOAD_BATCH, TableStore

#: Ledger rows that a task of the backfill sorts: some 200 megabytes, which fit in its memory.
LEDGER_ROWS_PER_TASK = 500_000

RUN_COLUMNS = ["user_id", "product_id", "intent_tier", "final_discount_pct", "message_type",
               "message"]


def deliver(store: TableStore, outbox: DataFrame, run_ts: dt.datetime,
            sender_factory: Callable | None = None) -> DataFrame:
    """Send the outbox once per run and return the run's delivery log.

    Messages already logged for this run (by an earlier attempt) are not
    sent again, so each outbox row is logged exactly once.
    """
    rid = run_id(run_ts)
    logged = (store.read("delivery_log").where(F.col("run_id") == F.lit(rid))
              .select("user_id", "product_id", "channel"))
    todo = outbox.join(logged, ["user_id", "product_id", "channel"], "left_anti")
    log = send_outbox(todo, run_ts, sender_factory, run_key=rid,
                      partitions=store.spark.sparkContext.defaultParallelism)
    (log.withColumn("run_id", F.lit(rid)).write.mode("append").option("compression", COMPRESSION)
     .partitionBy("run_id").parquet(store.path("delivery_log")))
    return store.read("delivery_log").where(F.col("run_id") == F.lit(rid)).drop("run_id")


def run_campaign(store: TableStore, run_ts: dt.datetime, exports_dir: str | None,
                 policy: Policy = DEFAULT_POLICY, model_factory: Callable | None = None,
                 sender_factory: Callable | None = None) -> DataFrame:
    """Analyse, tier, decide, write, send, record and export for one run.

    The pair summary and the offers are written once under the run's folder
    and every later step reads them back, so events are counted and model text
    is generated once, and the ledger, the outbox and the return value agree.
    Without an ``exports_dir`` no reports are written.  Rerunning the same ``run_ts``
    replaces only that run's ledger partition and sends nothing twice.
    """
    users, products, events = store.read("users"), store.read("products"), store.events()
    run_path = f"{store.root}/runs/run_id={run_id(run_ts)}"
    summary = stored(tiered_summary_from(events, users, products, policy), f"{run_path}/summary")
    offers = actionable_offers(summary, policy)
    if model_factory is None:
        offers = offers.withColumn("message", template_text(policy))
    else:
        offers = generation.with_model_message(offers, model_factory, policy).drop("source")
    offers = stored(offers, f"{run_path}/offers")

    deliver(store, channel_outbox(offers, policy, body=F.col("message")), run_ts, sender_factory)
    append_run(store, ledger_rows(offers, run_ts, "message", policy), run_ts)
    if exports_dir:
        ledger = store.current_ledger().drop("run_id")
        reports.export_all(store.spark, events, summary, ledger, exports_dir, policy)
    return offers.select(*RUN_COLUMNS)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that every later step reads instead of computing."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def tiered_summary_from(events, users, products, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return with_intent_tier(user_product_summary(events, users, products), policy)


def _store_with(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    """A store over the given tables, read in place; runs append under its folder."""
    t = tables(spark, tables_dir)
    return TableStore.attached(spark, work_dir(spark, job), {
        "users": t.users, "products": t.products, "user_events": t.user_events,
        "sent_offers": t.sent_offers})


def run_campaign_job(spark: SparkSession, tables_dir: str,
                     run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """A dry-run campaign over the given tables and ledger."""
    store = _store_with(spark, tables_dir, "run_campaign")
    return run_campaign(store, run_ts, f"{store.root}/exports")


def full_cycle(store: TableStore, users: DataFrame, products: DataFrame, events: DataFrame,
               run_ts: dt.datetime, exports_dir: str, conversions: DataFrame,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Setup, one campaign run, conversion recording, then the report export."""
    store.setup(users, products, events)
    run_campaign(store, run_ts, None, policy)  # the reports follow the conversions
    record_conversions(store, conversions)
    ledger = store.current_ledger().drop("run_id")
    run_path = f"{store.root}/runs/run_id={run_id(run_ts)}"
    purchases = store.read("user_events").where(F.col("batch") != F.lit(LOAD_BATCH))
    summary = with_further_events(store.spark.read.parquet(f"{run_path}/summary"), purchases)
    summary = stored(with_intent_tier(summary, policy), f"{run_path}/summary_after_conversions")
    reports.export_all(store.spark, store.events(), summary, ledger, exports_dir, policy)
    return reports.read_csv(store.spark, f"{exports_dir}/kpi_summary.csv",
                            reports.KPI_FILE_SCHEMA).transform(_kpi_order)


def _kpi_order(df: DataFrame) -> DataFrame:
    from winback.operators.kpis import KPI_SUMMARY_ITEMS
    order = F.create_map(*[x for i, name in enumerate(KPI_SUMMARY_ITEMS)
                           for x in (F.lit(name), F.lit(i + 1))])
    return df.select(F.try_element_at(order, F.col("kpi")).cast("int").alias("row_order"),
                     "kpi", "value")


def full_cycle_job(spark: SparkSession, tables_dir: str,
                   run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The all-in-one cycle over the given tables with no observed conversions."""
    t = tables(spark, tables_dir)
    store = TableStore(spark, work_dir(spark, "full_cycle"))
    no_conversions = t.conversions.limit(0)
    return full_cycle(store, t.users, t.products, t.user_events, run_ts,
                      f"{store.root}/exports", no_conversions)


def delivery_log_job(spark: SparkSession, tables_dir: str,
                     run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Dry-run delivery of every outbox message, logged once for the run."""
    store = TableStore(spark, work_dir(spark, "delivery_log"))
    store.create_empty("delivery_log")
    return deliver(store, channel_outbox(offers_for(spark, tables_dir)), run_ts)


def delivery_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer, whether each channel's message went out."""
    return delivery_status(delivery_log_job(spark, tables_dir))


def _exports(spark: SparkSession, tables_dir: str, job: str):
    t = tables(spark, tables_dir)
    return t, work_dir(spark, job)


def export_funnel_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes funnel_summary.csv and returns it read back."""
    t, out = _exports(spark, tables_dir, "export_funnel_summary")
    return reports.export_funnel_summary(spark, t.user_events, out)


def export_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes segments.csv (every tiered pair) and returns it read back."""
    t, out = _exports(spark, tables_dir, "export_segments")
    return reports.export_segments(spark, tiered_summary(t), out)


def export_offer_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes offer_performance.csv and returns it read back."""
    t, out = _exports(spark, tables_dir, "export_offer_performance")
    return reports.export_offer_performance(spark, t.sent_offers, out)


def export_kpi_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the eleven-line kpi_summary.csv and returns it read back."""
    t, out = _exports(spark, tables_dir, "export_kpi_summary")
    return reports.export_kpi_summary(spark, t.user_events, t.sent_offers, out)


def export_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all four reports from shared aggregates; lists files and row counts."""
    t, out = _exports(spark, tables_dir, "export_all")
    summary = stored(tiered_summary(t), f"{out}/summary")
    return reports.export_all(spark, t.user_events, summary, t.sent_offers, out)


def dashboard_snapshot_job(spark: SparkSession, tables_dir: str,
                           run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Builds the dashboard document, writes it as JSON and returns it read back."""
    t = tables(spark, tables_dir)
    doc = reports.dashboard_document(t.user_events, t.users, t.products, t.sent_offers, run_ts)
    path = f"{work_dir(spark, 'dashboard_snapshot')}/data.json"
    doc.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(doc.schema).json(path)


def generated_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer messages with no model configured: every row falls back to the template."""
    return generation.generated_messages(offers_for(spark, tables_dir), model_factory=None)


def briefing_context(events: DataFrame, users: DataFrame, products: DataFrame,
                     ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row with the funnel, drop-offs, segments and top products a briefing prompt cites."""
    from winback.operators.frames import combine_rows
    from winback.operators.funnel import funnel_dropoffs, funnel_stage_counts
    funnel = funnel_stage_counts(events, policy).agg(
        F.sort_array(F.collect_list(F.struct("stage_order", "stage", "users"))).alias("funnel"))
    segments = user_segment_counts(events, policy).agg(
        F.sort_array(F.collect_list(F.struct("intent_tier", "users"))).alias("segments"))
    top = top_abandoned_products(events, products).agg(
        F.sort_array(F.collect_list(F.struct("rank", "product", "users")))
        .alias("top_abandoned_products"))
    dropoffs = funnel_dropoffs(events, policy).withColumn(
        "dropoff_pct", F.col("dropoff_pct").cast("decimal(38,2)"))
    lost = dropoffs.agg(F.sort_array(F.collect_list(F.struct(*dropoffs.columns))).alias("dropoffs"))
    return combine_rows(funnel, lost, segments, top)


def generated_briefings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The executive briefing with no model configured (templated insights)."""
    t = tables(spark, tables_dir)
    kpis = dashboard_kpis(t.user_events, t.sent_offers)
    context = briefing_context(t.user_events, t.users, t.products, t.sent_offers)
    return generation.generated_briefings(kpis, context, model_factory=None)


def briefing_prompt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a text model is asked for the executive briefing, with all figures it needs."""
    t = tables(spark, tables_dir)
    kpis = dashboard_kpis(t.user_events, t.sent_offers)
    context = briefing_context(t.user_events, t.users, t.products, t.sent_offers)
    return generation.briefing_prompt(kpis, context).select(F.col("user_prompt").alias("prompt"))


def daily_campaign_backfill(store: TableStore, first_day, last_day, hour: int = 9,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replay daily runs from ``first_day`` to ``last_day`` into the store's ledger.

    Each run day's ledger rows replace only that day's partition, so a
    rerun of a range (or of one day) leaves other days untouched.  A day
    that no longer has any offers keeps none.
    """
    from winback.operators.backfill import (backfill_summary, held_offers, held_runs, offers_per_run,
                                            run_times, run_ts_of)
    from winback.operators.ledger import multi_run_ledger_rows, run_id_col
    held = stored(held_offers(store.events(), store.read("users"), store.read("products"),
                              first_day, last_day, hour, policy),
                  f"{store.root}/backfill/{first_day:%Y%m%d}-{last_day:%Y%m%d}/offers")
    start, runs = run_times(first_day, last_day, hour)
    made_offers = held.agg(F.sum(F.col("k_end") - F.col("k"))).first()[0] or 0
    rows = multi_run_ledger_rows(
        held, F.transform(held_runs(), lambda i: run_ts_of(i, start)),
        partitions=1 + made_offers * len(policy.channels) // LEDGER_ROWS_PER_TASK, policy=policy)
    store.replace_partitions("sent_offers", rows)
    offers = offers_per_run(held, first_day, hour)
    replayed = [run_id(start + dt.timedelta(days=i)) for i in range(runs)]
    made = offers.select(run_id_col(F.col("run_ts")).alias("run_id")).distinct()
    in_range = store.read("sent_offers").where(F.col("run_id").isin(replayed)).select("run_id").distinct()
    for row in in_range.join(made, "run_id", "left_anti").collect():  # run days at most
        store.empty_partition("sent_offers", row.run_id)
    return backfill_summary(offers, first_day, last_day)


def days_of(events: DataFrame) -> tuple[dt.date, dt.date]:
    """UTC dates of the first and the last event; without events, the default run day."""
    first, last = events.select(utc_day().alias("day")).agg(F.min("day"), F.max("day")).first()
    return first or DEFAULT_RUN_TS.date(), last or DEFAULT_RUN_TS.date()


def daily_campaign_backfill_job(spark: SparkSession, tables_dir: str,
                                first_day: dt.date | None = None,
                                last_day: dt.date | None = None) -> DataFrame:
    """Daily 09:00 runs from the day of the first event to that of the last, unless other days
    are given; the tables are read in place and the replayed runs go to a new, empty ledger."""
    t = tables(spark, tables_dir)
    first, last = days_of(t.user_events)
    store = TableStore.attached(spark, work_dir(spark, "daily_campaign_backfill"), {
        "users": t.users, "products": t.products, "user_events": t.user_events})
    return daily_campaign_backfill(store, first_day or first, last_day or last)


def intent_tier_transitions_job(spark: SparkSession, tables_dir: str,
                                first_day: dt.date | None = None,
                                last_day: dt.date | None = None) -> DataFrame:
    """Tier changes between the daily 09:00 runs, by default over all days with events."""
    from winback.operators.backfill import intent_tier_transitions
    t = tables(spark, tables_dir)
    first, last = days_of(t.user_events)
    return intent_tier_transitions(t.user_events, t.users, t.products, first_day or first, last_day or last)


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

EXPORT_FUNNEL_SUMMARY_SQL = f"""WITH {DROPOFFS_SQL}
SELECT c.stage, c.users, d.dropoff_pct AS dropoff_to_next_pct
FROM counts c LEFT JOIN drops d ON d.from_stage = c.stage ORDER BY c.stage_order"""

EXPORT_SEGMENTS_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, name, email, product_name, intent_tier, view_count, cart_count,
       checkout_count, purchase_count FROM tiers"""

EXPORT_OFFER_PERFORMANCE_SQL = f"""WITH {LEDGER_SQL}
SELECT {DISCOUNT_BUCKET_SQL} AS discount_tier, count(*) AS messages_sent,
       count(*) FILTER (WHERE converted) AS conversions,
       printf('%.2f', count(*) FILTER (WHERE converted) / count(*) * 100.0::DOUBLE)
         AS conversion_rate
FROM led GROUP BY 1 ORDER BY 1"""


def _kpi_lines_sql(revenue: str, ledger_cte: str) -> str:
    return f"""WITH {KPI_INPUTS_SQL}, {ledger_cte}
SELECT * FROM (VALUES
  (1, 'Revenue', printf('%.2f', (SELECT revenue FROM k))),
  (2, 'CVR (%)', printf('%.2f', (SELECT CASE WHEN total_users > 0
       THEN purchasers / total_users * 100.0::DOUBLE ELSE 0.0::DOUBLE END FROM k))),
  (3, 'Abandonment Rate (%)', printf('%.2f', (SELECT CASE WHEN carters > 0
       THEN abandoners / carters * 100.0::DOUBLE ELSE 0.0::DOUBLE END FROM k))),
  (4, 'ROAS', printf('%.2f', (SELECT CASE WHEN cost.cost > 0 THEN {revenue} / cost.cost
       ELSE 0.0::DOUBLE END FROM k, cost))),
  (5, 'Total Users', CAST((SELECT total_users FROM k) AS VARCHAR)),
  (6, 'Purchasers', CAST((SELECT purchasers FROM k) AS VARCHAR)),
  (7, 'Cart Abandoners', CAST((SELECT abandoners FROM k) AS VARCHAR)),
  (8, 'Notification Cost', printf('%.4f', (SELECT cost FROM cost))),
  (9, 'Emails Sent', CAST((SELECT emails_sent FROM lt) AS VARCHAR)),
  (10, 'SMS Sent', CAST((SELECT sms_sent FROM lt) AS VARCHAR)),
  (11, 'WhatsApp Sent', CAST((SELECT whatsapp_sent FROM lt) AS VARCHAR))
) t(row_order, kpi, value)"""


EXPORT_KPI_SUMMARY_SQL = _kpi_lines_sql("k.revenue", LEDGER_TOTALS_SQL)

EXPORT_ALL_SQL = f"""WITH {PAIR_TIERS_SQL}, {LEDGER_SQL}
SELECT 'funnel_summary.csv' AS file_name, 4 AS data_rows
UNION ALL SELECT 'segments.csv', count(*) FROM tiers HAVING count(*) > 0
UNION ALL SELECT 'offer_performance.csv', count(DISTINCT {DISCOUNT_BUCKET_SQL}) FROM led
UNION ALL SELECT 'kpi_summary.csv', 11"""

DELIVERY_STATUS_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, true AS email_ok, true AS sms_ok, true AS whatsapp_ok
FROM decisions WHERE message_type <> 'skip'"""

# The ledger of a fresh setup plus one run: three rows per offer, none converted.
_RUN_LEDGER_SQL = """led AS (SELECT user_id, product_id, c.channel, false AS converted
                        FROM decisions, (VALUES ('email'), ('sms'), ('whatsapp')) c(channel)
                        WHERE message_type <> 'skip'),
lt AS (
  SELECT count(*) FILTER (WHERE channel = 'email') AS emails_sent,
         count(*) FILTER (WHERE channel = 'sms') AS sms_sent,
         count(*) FILTER (WHERE channel = 'whatsapp') AS whatsapp_sent FROM led),
cost AS (
  SELECT emails_sent * 0.001::DOUBLE + sms_sent * 0.01::DOUBLE
         + whatsapp_sent * 0.02::DOUBLE AS cost FROM lt)"""

FULL_CYCLE_SQL = _kpi_lines_sql("k.revenue", f"{pair_tiers_sql()}, {_RUN_LEDGER_SQL}")

RUN_DAYS_SQL = """days AS (
  SELECT CAST(d AS DATE) AS run_day, d + INTERVAL 9 HOUR AS run_ts
  FROM (SELECT unnest(generate_series(date_trunc('day', timezone('UTC', min("timestamp"))),
                                      date_trunc('day', timezone('UTC', max("timestamp"))), INTERVAL 1 DAY)) AS d
        FROM user_events))"""

DAILY_CAMPAIGN_BACKFILL_SQL = f"""WITH {RUN_DAYS_SQL},
{UNIQUE_EVENTS_SQL},
seen AS (SELECT days.run_day, ev.* FROM days JOIN ev
         ON timezone('UTC', ev."timestamp") < days.run_ts),
{pair_tiers_sql(key="run_day", source="seen")},
per_day AS (
  SELECT run_day, count(*) AS offers, count(DISTINCT user_id) AS users_reached,
         count(*) FILTER (WHERE message_type = 'discount') AS discounts,
         count(*) FILTER (WHERE message_type = 'nudge') AS nudges
  FROM decisions WHERE message_type <> 'skip' GROUP BY run_day)
SELECT d.run_day, coalesce(p.offers, 0) AS offers, coalesce(p.users_reached, 0) AS users_reached,
       coalesce(p.discounts, 0) AS discounts, coalesce(p.nudges, 0) AS nudges
FROM days d LEFT JOIN per_day p ON p.run_day = d.run_day ORDER BY d.run_day"""

INTENT_TIER_TRANSITIONS_SQL = f"""WITH {RUN_DAYS_SQL},
{UNIQUE_EVENTS_SQL},
seen AS (SELECT days.run_day, ev.* FROM days JOIN ev
         ON timezone('UTC', ev."timestamp") < days.run_ts),
{pair_tiers_sql(key="run_day", source="seen")},
moves AS (
  SELECT run_day, intent_tier AS to_tier,
         lag(intent_tier) OVER (PARTITION BY user_id, product_id ORDER BY run_day) AS from_tier
  FROM tiers)
SELECT run_day, from_tier, to_tier, count(*) AS pairs FROM moves
WHERE from_tier IS DISTINCT FROM to_tier GROUP BY ALL"""

RUN_CAMPAIGN_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, intent_tier, final_discount_pct, message_type,
       {MESSAGE_SQL} AS message
FROM decisions WHERE message_type <> 'skip'"""

DELIVERY_LOG_SQL = f"""WITH outbox AS ({CHANNEL_OUTBOX_SQL})
SELECT user_id, product_id, channel, recipient, body,
       TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}' AS sent_at, true AS ok,
       CAST(NULL AS VARCHAR) AS error
FROM outbox"""

GENERATED_MESSAGES_SQL = f"""WITH {PAIR_TIERS_SQL}
SELECT user_id, product_id, message_type, {MESSAGE_SQL} AS generated_message,
       'template' AS source
FROM decisions WHERE message_type <> 'skip'"""

GENERATED_BRIEFINGS_SQL = f"""SELECT *, 'template' AS source FROM ({EXECUTIVE_BRIEFING_SQL})"""
