"""Conversion observations applied to the offer ledger as they stream in.

The table of current offers has a row for every offer of the ledger and for every offer that was
observed, with its earliest observed time.  Each micro-batch merges the offers whose earliest time
changed.  A row that the ledger doesn't mark as converted takes the observed time; converted rows
keep their values.  An offer that is observed before the ledger has it waits for its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from winback.operators.ledger import LEDGER_COLUMNS, unique_ledger
from winback.sources.schemas import SENT_OFFERS
from winback.streaming.current import CurrentTable

OFFER_SCHEMA = T.StructType([*SENT_OFFERS.fields, T.StructField("in_ledger", T.BooleanType()),
                             T.StructField("observed_at", T.TimestampType())])


def current_offers(spark: SparkSession, folder: str) -> CurrentTable:
    return CurrentTable(spark, f"{folder}/offers", OFFER_SCHEMA, ["offer_id"])


def merge_observations(rows: DataFrame, observed: DataFrame) -> DataFrame:
    """``rows`` with the earliest of their own and the newly observed times."""
    times = observed.select("offer_id", F.col("converted_at").alias("__new"))
    kept = [c for c in OFFER_SCHEMA.names if c != "observed_at"]
    return rows.join(times, "offer_id", "full").select(
        *kept, F.least("observed_at", "__new").alias("observed_at"))


def merge_ledger(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """``rows`` with those of ``ledger``, which take over the times observed before."""
    times = rows.select("offer_id", "observed_at")
    new = ledger.select(*LEDGER_COLUMNS, F.lit(True).alias("in_ledger")).join(times, "offer_id", "left")
    return rows.join(ledger, "offer_id", "left_anti").unionByName(new)


def start_conversion_updates(conversions: DataFrame, ledger: DataFrame, folder: str,
                             checkpoint: str) -> StreamingQuery:
    """Take in the offers that ``ledger`` has gained since the last start, then stream observations."""
    table = current_offers(conversions.sparkSession, folder)
    known = table.read().where("in_ledger")
    table.update(unique_ledger(ledger).join(known, "offer_id", "left_anti"), merge_ledger)
    earliest = (conversions.where(F.col("converted_at").isNotNull())
                .groupBy("offer_id").agg(F.min("converted_at").alias("converted_at")))
    return (earliest.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda changed, _: table.update(changed, merge_observations))
            .trigger(availableNow=True).start())


def read_current_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per offer id of the ledger, with streamed conversions applied."""
    newly = ~F.col("converted") & F.col("observed_at").isNotNull()
    return current_offers(spark, folder).read().where("in_ledger").withColumns({
        "conversion_timestamp": F.when(newly, F.col("observed_at")).otherwise(F.col("conversion_timestamp")),
        "converted": F.col("converted") | newly}).select(*LEDGER_COLUMNS)
