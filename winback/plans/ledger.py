"""Ledger jobs: append a run, apply conversions, record purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.operators import ledger as lg
from winback.operators.ledger import (LEDGER_COLUMNS, RUN_SHIFT, ledger_rows, run_base_id,
                                      run_id)
from winback.plans.common import DEFAULT_RUN_TS, tables
from winback.plans.offers import offers_for, with_template
from winback.session import reliable_checkpoint, work_dir
from winback.sources.store import IMPORTED_RUN, TableStore


def append_run(store: TableStore, rows: DataFrame, run_ts: dt.datetime) -> None:
    """Append one run's ledger rows; a retry of the run replaces only its rows.

    New ids occupy the run's own id range; the job stops if any stored row
    of another run already uses that range.
    """
    base, rid = run_base_id(run_ts), run_id(run_ts)
    clash = (store.read("sent_offers")
             .where((F.col("run_id") != F.lit(rid))
                    & F.col("offer_id").between(base, base + (1 << RUN_SHIFT) - 1))
             .limit(1).count())
    if clash:
        raise ValueError(f"offer ids of run {rid} are already used by another run")
    store.replace_partitions("sent_offers", rows.withColumn("run_id", F.lit(rid)))


def ledger_with_run_ts(ledger: DataFrame) -> DataFrame:
    """Ledger columns plus ``run_ts`` (null for imported rows)."""
    ts = F.when(F.col("run_id") == F.lit(IMPORTED_RUN), F.lit(None).cast("timestamp")).otherwise(
        lg.run_ts_from_id(F.col("run_id")))
    return ledger.select(*LEDGER_COLUMNS, ts.alias("run_ts"))


def append_ledger_job(spark: SparkSession, tables_dir: str,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The stored ledger after appending one run's rows at ``run_ts``."""
    t = tables(spark, tables_dir)
    store = TableStore.attached(spark, work_dir(spark, "append_ledger"),
                                {"sent_offers": t.sent_offers})
    append_run(store, ledger_rows(with_template(offers_for(spark, tables_dir)), run_ts), run_ts)
    return ledger_with_run_ts(store.read("sent_offers"))


def pending_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows still waiting for a conversion."""
    return lg.pending_offers(tables(spark, tables_dir).sent_offers)


def apply_conversions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the converted ledger as a new snapshot and returns it read back."""
    t = tables(spark, tables_dir)
    path = f"{work_dir(spark, 'apply_conversions')}/sent_offers"
    lg.apply_conversions(t.sent_offers, t.conversions).write.mode("overwrite").parquet(path)
    from winback.sources.schemas import SENT_OFFERS
    return spark.read.schema(SENT_OFFERS).parquet(path)


def conversion_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One purchase event, at catalogue price, per newly converted ledger row."""
    t = tables(spark, tables_dir)
    transitions = reliable_checkpoint(lg.conversion_transitions(t.sent_offers, t.conversions)
                                      .where(F.col("newly_converted")))
    return lg.conversion_events(transitions, t.products, t.user_events)


def record_conversions(store: TableStore, conversions: DataFrame) -> dict:
    """Apply observed conversions to the store's ledger and add purchase events.

    Restartable: the batch name is a digest of the transitions, events are
    written before the conversions that mark the ledger, and both writes
    replace their own partition.  A rerun after a stop rewrites the same
    partitions; a rerun after success finds nothing new.
    """
    ledger = store.current_ledger().drop("run_id")
    pending_before = lg.pending_offers(ledger).count()
    transitions = reliable_checkpoint(lg.conversion_transitions(ledger, conversions)
                                      .where(F.col("newly_converted")))
    digest = transitions.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.bit_xor(F.xxhash64("offer_id", "conversion_timestamp")), F.lit(0))
        .alias("h")).first()
    converted_now, events_added = int(digest["n"]), 0
    if converted_now:
        batch = f"conv-{converted_now}-{int(digest['h']) & ((1 << 64) - 1):016x}"
        # A run that stopped half-way may have stored some of the purchases already.
        session = F.concat(F.lit("conv-"), F.col("offer_id").cast("string"))
        stored = store.events().select("session_id").where(F.col("session_id").startswith("conv-"))
        fresh = reliable_checkpoint(transitions.withColumn("session_id", session)
                                    .join(stored, "session_id", "left_anti"))
        if not fresh.isEmpty():
            events = lg.conversion_events(fresh, store.read("products"), store.events())
            store.replace_partitions("user_events", events.withColumn("batch", F.lit(batch)))
            events_added = store.read("user_events").where(F.col("batch") == batch).count()
        store.replace_partitions("ledger_conversions", transitions.select(
            "offer_id", "conversion_timestamp").withColumn("batch", F.lit(batch)))
    return {"pending_before": pending_before, "converted_now": converted_now,
            "events_added": events_added}


def counts_frame(spark: SparkSession, counts: dict) -> DataFrame:
    cols = ", ".join(f"{k} bigint" for k in counts)
    return spark.createDataFrame([tuple(int(v) for v in counts.values())], cols)


def record_conversions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the conversions table against a store holding the given ledger."""
    t = tables(spark, tables_dir)
    store = TableStore.attached(spark, work_dir(spark, "record_conversions"), {
        "products": t.products, "user_events": t.user_events, "sent_offers": t.sent_offers})
    return counts_frame(spark, record_conversions(store, t.conversions))


def setup_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load users, products and events into a fresh store with an empty ledger."""
    t = tables(spark, tables_dir)
    store = TableStore(spark, work_dir(spark, "setup_tables"))
    return store.setup(t.users, t.products, t.user_events)


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

PENDING_OFFERS_SQL = """SELECT DISTINCT offer_id, user_id, product_id FROM sent_offers
WHERE NOT converted"""

APPLIED_LEDGER_SQL = """led AS (SELECT DISTINCT * FROM sent_offers),
first_seen AS (SELECT offer_id, min(converted_at) AS first_at FROM conversions
               WHERE converted_at IS NOT NULL GROUP BY offer_id),
applied AS (
  SELECT l.offer_id, l.user_id, l.product_id, l.discount_applied, l.message_type, l.channel,
         l.message_text, l.sent_at,
         l.converted OR (NOT l.converted AND f.first_at IS NOT NULL) AS converted,
         CASE WHEN NOT l.converted AND f.first_at IS NOT NULL THEN f.first_at
              ELSE l.conversion_timestamp END AS conversion_timestamp,
         NOT l.converted AND f.first_at IS NOT NULL AS newly
  FROM led l LEFT JOIN first_seen f ON f.offer_id = l.offer_id)"""

APPLY_CONVERSIONS_SQL = f"""WITH {APPLIED_LEDGER_SQL}
SELECT offer_id, user_id, product_id, discount_applied, message_type, channel, message_text,
       sent_at, converted, conversion_timestamp FROM applied"""

RECORD_CONVERSIONS_SQL = f"""WITH {APPLIED_LEDGER_SQL}
SELECT (SELECT count(DISTINCT offer_id) FROM led WHERE NOT converted) AS pending_before,
       (SELECT count(*) FROM applied WHERE newly) AS converted_now,
       (SELECT count(*) FROM applied a JOIN products p ON p.product_id = a.product_id
        WHERE a.newly) AS events_added"""

SETUP_TABLES_SQL = """SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'user_events', count(*) FROM user_events
UNION ALL SELECT 'sent_offers', 0"""
