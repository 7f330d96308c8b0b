"""Funnel stage counts and headline KPIs kept current from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from winback.functions import py_round, safe_ratio
from winback.operators.events import CART, PURCHASE
from winback.operators.frames import unpivot_row
from winback.policy import DEFAULT_POLICY, Policy
from winback.streaming.common import overwrite_path, read_optional
from winback.streaming.current import CurrentTable


def start_funnel_counts(events: DataFrame, counts_path: str, checkpoint: str,
                        policy: Policy = DEFAULT_POLICY) -> StreamingQuery:
    """Keep ``stage, users`` current in ``counts_path``.

    First-seen (stage, user) pairs are de-duplicated in state, counted per
    stage by a second stateful aggregation, and each micro-batch overwrites
    the small counts table with the complete current counts.
    """
    stages = list(policy.stages)
    reached = (events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(*stages))
               .select(F.col("event_type").alias("stage"), "user_id")
               .dropDuplicates(["stage", "user_id"]))
    counts = reached.groupBy("stage").agg(F.count(F.lit(1)).alias("users"))
    return (counts.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _: overwrite_path(batch, counts_path))
            .trigger(availableNow=True).start())


COUNTS_SCHEMA = T.StructType([T.StructField("stage", T.StringType()),
                              T.StructField("users", T.LongType())])


def read_funnel_counts(spark: SparkSession, counts_path: str,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Four stage rows in order, zero for stages not yet seen."""
    counts = read_optional(spark, counts_path, COUNTS_SCHEMA)
    wide = counts.agg(*[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("users"))),
                                   F.lit(0)).alias(f"s{i}")
                        for i, s in enumerate(policy.stages)])
    items = [([s, i + 1], F.col(f"s{i}")) for i, s in enumerate(policy.stages)]
    out = unpivot_row(wide, items, ["stage", "stage_order", "users"])
    return out.withColumn("stage_order", F.col("stage_order").cast("int")).orderBy("stage_order")


TOTAL_SCHEMA = T.StructType([T.StructField("kind", T.StringType()),
                             T.StructField("n", T.LongType()),
                             T.StructField("amount", T.DecimalType(30, 2)),
                             T.StructField("batch_id", T.LongType())])


def kpi_facts(events: DataFrame) -> DataFrame:
    """First-seen facts behind the KPIs.

    Each event expands to at most five ``(kind, key, amount)`` facts: the
    user was seen, carted, bought, carted-or-bought, and (keyed by event id)
    a purchase price.  Facts are de-duplicated on ``(kind, key)`` in state,
    so each fact is emitted exactly once, in the batch where it first
    appears.  Abandoners are then ``carted-or-bought - bought`` users, so
    every KPI is a running total per kind of fact.
    """
    user, etype = F.col("user_id"), F.col("event_type")
    no_amount = F.lit(None).cast("decimal(10,2)")

    def fact(kind: str, key, amount):
        return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"),
                        amount.alias("amount"))

    facts = F.array(
        F.when(user.isNotNull(), fact("user", user, no_amount)),
        F.when(user.isNotNull() & (etype == CART), fact("cart", user, no_amount)),
        F.when(user.isNotNull() & (etype == PURCHASE), fact("purchase", user, no_amount)),
        F.when(user.isNotNull() & etype.isin(CART, PURCHASE),
               fact("cart_or_purchase", user, no_amount)),
        F.when(etype == PURCHASE, fact("revenue", F.col("event_id"), F.col("product_price"))))
    return (events.select(F.inline(F.filter(facts, lambda f: f.isNotNull())))
            .dropDuplicates(["kind", "key"]))


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """The core KPI row from the total of each kind of fact."""
    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    row = totals.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "revenue", F.col("amount"))).cast("double"),
                   F.lit(0.0)).alias("revenue"),
        total("user").alias("total_users"), total("purchase").alias("purchasers"),
        total("cart").alias("carters"),
        (total("cart_or_purchase") - total("purchase")).alias("abandoners"))
    abandonment = py_round(safe_ratio("abandoners", "carters", 100.0), 2)
    return row.select("revenue", "total_users", "purchasers", "carters", "abandoners",
                      py_round(safe_ratio("purchasers", "total_users", 100.0), 2).alias("cvr"),
                      abandonment.alias("abandonment_rate"),
                      py_round(F.lit(100.0) - abandonment, 2).alias("retention_rate"))


def fact_totals(spark: SparkSession, folder: str) -> CurrentTable:
    return CurrentTable(spark, f"{folder}/totals", TOTAL_SCHEMA, ["kind"], buckets=1)


def add_counts(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """``totals`` plus one batch's ``counts``, unless they hold that batch already."""
    both = totals.select("kind", F.struct("n", "amount", "batch_id").alias("old")).join(
        counts.select("kind", F.struct("n", "amount", "batch_id").alias("new")), "kind", "full")
    counted = F.col("new").isNull() | F.coalesce(F.col("old.batch_id") >= F.col("new.batch_id"), F.lit(False))
    zero = F.lit(0)
    total = F.struct(
        (F.coalesce("old.n", zero) + F.coalesce("new.n", zero)).alias("n"),
        (F.coalesce("old.amount", zero) + F.coalesce("new.amount", zero)).cast("decimal(30,2)").alias("amount"),
        F.col("new.batch_id").alias("batch_id"))
    return both.select("kind", F.when(counted, F.col("old")).otherwise(total).alias("total")).select("kind", "total.*")


def start_core_kpis(events: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Add each batch's new facts to the running totals.

    Work per micro-batch is proportional to the batch, not to the history or
    the number of batches.  Totals remember their last batch, so a repeated
    batch is not counted twice.
    """
    table = fact_totals(events.sparkSession, folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.update(batch.groupBy("kind").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(30,2)").alias("amount"),
            F.lit(batch_id).cast("long").alias("batch_id")), add_counts)

    return (kpi_facts(events).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start())


def read_core_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI row after the latest batch."""
    return kpis_from_totals(fact_totals(spark, folder).read())
