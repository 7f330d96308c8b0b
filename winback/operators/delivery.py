"""Message delivery: dry-run or real sends, recorded per message.

A sender is supplied by the caller as a factory returning an object with
``send(channel, recipient, subject, body, key) -> (ok, error)``.  The
factory runs once per partition (one client per task, not per message) and
``key`` (user, product, channel, run) lets the provider drop a duplicate
send when Spark re-runs a task.  A failure or exception affects only its
own row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.sources.store import DELIVERY_SCHEMA

LOG_COLUMNS = [f.name for f in DELIVERY_SCHEMA.fields]


def dry_run_log(outbox: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every outbox row recorded as sent, without sending (a projection)."""
    return outbox.select("user_id", "product_id", "channel", "recipient", "body",
                         F.lit(run_ts).cast("timestamp").alias("sent_at"),
                         F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"))


def _send_batches(sender_factory: Callable, run_key: str, sent_at: pd.Timestamp):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            sender, broken = sender_factory(), None
        except Exception as exc:
            sender, broken = None, f"{type(exc).__name__}: {exc}"
        for batch in batches:
            oks, errors = [], []
            for row in batch.itertuples(index=False):
                key = f"{row.user_id}|{row.product_id}|{row.channel}|{run_key}"
                if broken:
                    oks.append(False)
                    errors.append(broken)
                    continue
                try:
                    ok, error = sender.send(row.channel, row.recipient, row.subject,
                                            row.body, key)
                except Exception as exc:  # one message's failure stays in its row
                    ok, error = False, f"{type(exc).__name__}: {exc}"
                oks.append(bool(ok))
                errors.append(None if ok else (error or "send failed"))
            yield pd.DataFrame({
                "user_id": batch["user_id"], "product_id": batch["product_id"],
                "channel": batch["channel"], "recipient": batch["recipient"],
                "body": batch["body"], "sent_at": sent_at, "ok": oks, "error": errors})
    return send


def send_outbox(outbox: DataFrame, run_ts: dt.datetime, sender_factory: Callable | None,
                run_key: str, partitions: int | None = None) -> DataFrame:
    """The delivery log rows for ``outbox``; a dry run when no sender is given.

    Real sends run in ``mapInPandas`` over ``partitions`` evenly spread
    partitions (round-robin), so one hot user never holds up a task.
    """
    if sender_factory is None:
        return dry_run_log(outbox, run_ts)
    ts = pd.Timestamp(run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc))
    spread = outbox.repartition(partitions) if partitions else outbox
    return spread.mapInPandas(_send_batches(sender_factory, run_key, ts), DELIVERY_SCHEMA)


def delivery_status(log: DataFrame, channels=("email", "sms", "whatsapp")) -> DataFrame:
    """Per offer (user, product): did each channel's message go out."""
    return log.groupBy("user_id", "product_id").agg(
        *[F.bool_or(F.when(F.col("channel") == F.lit(c), F.col("ok"))).alias(f"{c}_ok")
          for c in channels])
