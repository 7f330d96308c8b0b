"""Append each streamed event once to an event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from winback.sources.schemas import USER_EVENTS


def start_event_ingest(events: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start appending distinct events (by ``event_id``) to ``table_path``.

    Redelivered copies are dropped by streaming de-duplication (state per
    event id, no watermark, so days-late rows are still kept).  The Parquet
    sink commits each micro-batch through its own log, so after a restart
    no batch is lost or written twice.
    """
    writer = (events.dropDuplicates(["event_id"]).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start(table_path)


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table; only committed batches are visible."""
    return spark.read.schema(USER_EVENTS).parquet(table_path)
