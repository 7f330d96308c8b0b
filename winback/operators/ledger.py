"""The offer ledger: run rows, deterministic ids, pending rows, conversions.

Parquet has no row updates, so a ledger change is a new snapshot computed
with one join (never an update per row), and every id the jobs create is a
pure function of the data, so a retried task or job writes identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.operators.events import PURCHASE
from winback.operators.frames import broadcast_one_row
from winback.policy import DEFAULT_POLICY, Policy

LEDGER_COLUMNS = ["offer_id", "user_id", "product_id", "discount_applied", "message_type",
                  "channel", "message_text", "sent_at", "converted", "conversion_timestamp"]

# Offer ids of a campaign run are the seconds from 2000-01-01 to the run time,
# shifted left by RUN_SHIFT bits, plus a number within the run: a hash bucket
# and the row's position in it.
RUN_SHIFT = 31
BUCKET_SHIFT = 20
_EPOCH = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def run_base_id(run_ts: dt.datetime) -> int:
    """First offer id of the run starting at ``run_ts`` (an aware or UTC datetime)."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    seconds = int((run_ts - _EPOCH).total_seconds())
    if not 0 < seconds < (1 << (63 - RUN_SHIFT)):
        raise ValueError(f"run time {run_ts} is outside the id range")
    return seconds << RUN_SHIFT


def run_id(run_ts: dt.datetime) -> str:
    """Partition value naming a run, e.g. ``20261201T090000``."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_ts.strftime("%Y%m%dT%H%M%S")


def dense_sequence(df: DataFrame, order_cols: list[str], name: str = "seq",
                   buckets: int = 4096, partition_cols: list[str] | None = None) -> DataFrame:
    """Number rows 0..n-1 by ``order_cols`` without a single-task global sort.

    Rows are hashed into a fixed number of buckets, numbered inside each
    bucket by a window, and offset by the running total of the bucket sizes
    (at most ``buckets`` rows per numbering group, so that window and its
    broadcast stay small).  With ``partition_cols`` each group of those
    columns is numbered from 0 on its own.  The numbering depends only on
    the data, so retries reproduce it; ``order_cols`` must identify a row
    within its group.  ``df`` is read twice (numbering and bucket sizes), so
    pass a written or checkpointed input when it is expensive to compute.
    """
    parts = partition_cols or []
    bucket = F.pmod(F.xxhash64(*order_cols), F.lit(buckets))
    tagged = df.withColumn("__bucket", bucket)
    within = Window.partitionBy(*parts, "__bucket").orderBy(*order_cols)
    numbered = tagged.withColumn("__within", F.row_number().over(within) - 1)
    sizes = tagged.groupBy(*parts, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    running = Window.partitionBy(*parts).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "__bucket", F.sum("__size").over(running).alias("__offset"))
    return (numbered.join(F.broadcast(offsets), [*parts, "__bucket"])
            .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__within"))
            .drop("__bucket", "__within", "__offset"))


def run_bucket(keys: list[str]) -> Column:
    """The hash bucket in which ``number_in_run`` numbers a row."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << (RUN_SHIFT - BUCKET_SHIFT)))


def number_in_run(df: DataFrame, keys: list[str], run_cols: list[str] | None = None) -> DataFrame:
    """``seq``: a number for each row, unique within its run and the same on every retry.

    It joins a hash bucket of ``keys`` and the row's position in that bucket,
    so one pass over ``df`` is enough.  ``keys`` must identify a row of a run.
    Rows that were dealt out by their ``run_bucket`` bring it as ``__bucket``.
    """
    if "__bucket" not in df.columns:
        df = df.withColumn("__bucket", run_bucket(keys))
    place = F.row_number().over(
        Window.partitionBy(*(run_cols or []), "__bucket").orderBy(*keys)) - 1
    fits = F.when(F.col("__place") < (1 << BUCKET_SHIFT), F.col("__place")).otherwise(
        F.raise_error(F.lit("too many ledger rows for one run")).cast("int"))
    return (df.withColumn("__place", place)
            .withColumn("seq", F.shiftleft(F.col("__bucket").cast("long"), BUCKET_SHIFT) + fits)
            .drop("__bucket", "__place"))


def run_base_col(run_ts: Column) -> Column:
    """Column form of ``run_base_id`` for rows that carry their own run time."""
    seconds = F.floor((F.unix_micros(run_ts) - F.lit(int(_EPOCH.timestamp()) * 1_000_000))
                      / F.lit(1_000_000))
    return F.shiftleft(seconds.cast("long"), RUN_SHIFT)


def run_id_col(run_ts: Column) -> Column:
    """Column form of ``run_id``, rendered in UTC whatever the session time zone."""
    secs = F.floor(F.unix_micros(run_ts) / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    tod = F.pmod(secs, F.lit(86_400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyyMMdd"), F.lit("T"), two(F.floor(tod / 3600)),
                    two(F.floor(F.pmod(tod, F.lit(3600)) / 60)), two(F.pmod(tod, F.lit(60))))


def run_ts_from_id(run_id_column: Column) -> Column:
    """The UTC run time named by a ``run_id`` value (null if it is not one)."""
    def part(start: int, length: int) -> Column:
        return F.substring(run_id_column, start, length).cast("int")

    return F.make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
                            part(14, 2).cast("decimal(8,6)"), F.lit("UTC"))


def ledger_rows(offers: DataFrame, run_ts: dt.datetime, text_col: str = "message",
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Three unconverted ledger rows per offer (one per channel) for one run.

    ``offers`` carries ``user_id, product_id, final_discount_pct,
    message_type`` and the message text in ``text_col``.  Rows are recorded
    whatever the delivery outcome (the delivery log holds that).
    """
    base = run_base_id(run_ts)
    ts = F.lit(run_ts).cast("timestamp")
    fanned = offers.select(
        "user_id", "product_id",
        F.col("final_discount_pct").cast("decimal(5,2)").alias("discount_applied"),
        "message_type", F.explode(F.array(*[F.lit(c) for c in policy.channels])).alias("channel"),
        F.col(text_col).alias("message_text"))
    numbered = number_in_run(fanned, ["user_id", "product_id", "channel"])
    return numbered.select(
        (F.lit(base) + F.col("seq")).cast("long").alias("offer_id"),
        "user_id", "product_id", "discount_applied", "message_type", "channel",
        "message_text", ts.alias("sent_at"), F.lit(False).alias("converted"),
        F.lit(None).cast("timestamp").alias("conversion_timestamp"))


def multi_run_ledger_rows(offers: DataFrame, run_times: Column, partitions: int,
                          text_col: str = "message", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ledger rows, with ``run_id``, for offers made by several runs each, at ``run_times`` (an array).

    Ids are numbered within each run exactly as ``ledger_rows`` numbers a
    single run, so re-running one day alone reproduces that day's ids.

    An offer is shuffled once per channel and repeated for its runs after
    that.  ``partitions`` bounds what a task then sorts.  Rows come out run by
    run, as a table partitioned by ``run_id`` stores them.
    """
    keys = ["user_id", "product_id", "channel"]
    run_array = "__run_times"
    fanned = offers.select(
        *offers.columns, F.explode(F.array(*[F.lit(c) for c in policy.channels])).alias("channel"))
    dealt = fanned.withColumn("__bucket", run_bucket(keys)).repartition(partitions, "__bucket")
    repeated = dealt.withColumn(run_array, run_times).select(
        "__bucket", F.explode(run_array).alias("run_ts"), *keys,
        F.col("final_discount_pct").cast("decimal(5,2)").alias("discount_applied"),
        "message_type", F.col(text_col).alias("message_text"))
    # A partition value that may be null would be replaced on writing, and the rows sorted again.
    named = repeated.withColumn("run_id", F.coalesce(run_id_col(F.col("run_ts")), F.lit("")))
    numbered = number_in_run(named, keys, ["run_id"])
    return numbered.select(
        (run_base_col(F.col("run_ts")) + F.col("seq")).cast("long").alias("offer_id"),
        "user_id", "product_id", "discount_applied", "message_type", "channel",
        "message_text", F.col("run_ts").alias("sent_at"), F.lit(False).alias("converted"),
        F.lit(None).cast("timestamp").alias("conversion_timestamp"), "run_id")


def unique_ledger(ledger: DataFrame, *cols: str) -> DataFrame:
    """One row per offer id, with ``offer_id`` and ``cols`` (all columns if none).

    Retried appends wrote identical copies, so a hash ``distinct`` over just
    the needed columns removes them map-side first and shuffles no more than
    the report needs (message texts stay behind).
    """
    if not cols:
        return ledger.distinct()
    return ledger.select("offer_id", *[c for c in cols if c != "offer_id"]).distinct()


def pending_offers(ledger: DataFrame) -> DataFrame:
    """Unconverted ledger rows: ``offer_id, user_id, product_id``."""
    return (ledger.where(~F.col("converted"))
            .select("offer_id", "user_id", "product_id")
            .distinct())


def earliest_conversions(conversions: DataFrame) -> DataFrame:
    """Earliest non-null observation per offer id (partial aggregation first)."""
    return (conversions.where(F.col("converted_at").isNotNull())
            .groupBy("offer_id").agg(F.min("converted_at").alias("first_converted_at")))


def conversion_transitions(ledger: DataFrame, conversions: DataFrame) -> DataFrame:
    """The ledger snapshot after conversions, with a ``newly_converted`` flag.

    Pending rows with an observation become converted at the earliest
    observed time; converted rows keep their values; observations of
    unknown offers or without a time are ignored.  Re-applying the same
    observations changes nothing.
    """
    # Dealt out by offer id, the rows are in place for both the distinct and the join.
    joined = unique_ledger(ledger.repartition("offer_id")).join(earliest_conversions(conversions), "offer_id", "left")
    newly = ~F.col("converted") & F.col("first_converted_at").isNotNull()
    return (joined.withColumn("newly_converted", newly)
            .withColumn("converted", F.col("converted") | F.col("newly_converted"))
            .withColumn("conversion_timestamp",
                        F.when(F.col("newly_converted"), F.col("first_converted_at"))
                        .otherwise(F.col("conversion_timestamp")))
            .select(*LEDGER_COLUMNS, "newly_converted"))


def apply_conversions(ledger: DataFrame, conversions: DataFrame) -> DataFrame:
    """The new ledger snapshot (one row per offer id)."""
    return conversion_transitions(ledger, conversions).select(*LEDGER_COLUMNS)


EVENT_COLUMNS = ["event_id", "user_id", "session_id", "product_id", "event_type",
                 "timestamp", "product_price", "product_category"]


def conversion_events(transitions: DataFrame, products: DataFrame,
                      events: DataFrame) -> DataFrame:
    """One purchase event per newly converted ledger row, at catalogue price.

    New event ids continue after the largest id in ``events`` (a one-row
    aggregate) and are numbered by offer id, so a rerun reproduces them.
    """
    newly = transitions.where(F.col("newly_converted")).select(
        "offer_id", "user_id", "product_id", F.col("conversion_timestamp").alias("timestamp"))
    priced = newly.join(products.select("product_id", F.col("selling_price").alias("product_price"),
                                        F.col("category").alias("product_category")),
                        "product_id")
    top = events.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("__max_event_id"))
    numbered = broadcast_one_row(dense_sequence(priced, ["offer_id"]), top)
    return (numbered
            .select((F.col("__max_event_id") + F.lit(1) + F.col("seq")).alias("event_id"),
                    "user_id",
                    F.concat(F.lit("conv-"), F.col("offer_id").cast("string")).alias("session_id"),
                    "product_id", F.lit(PURCHASE).alias("event_type"), "timestamp",
                    "product_price", "product_category"))


def offer_repeat_counts(ledger: DataFrame) -> DataFrame:
    """Per ledger pair: runs (distinct send days), messages, first/last send, converted."""
    from winback.operators.events import utc_day
    return (unique_ledger(ledger, "user_id", "product_id", "sent_at", "converted")
            .groupBy("user_id", "product_id")
            .agg(F.count_distinct(utc_day("sent_at")).alias("runs"),
                 F.count(F.lit(1)).alias("messages"),
                 F.min("sent_at").alias("first_sent"),
                 F.max("sent_at").alias("last_sent"),
                 F.bool_or("converted").alias("converted")))
