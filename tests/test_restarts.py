"""Jobs that stop half-way, stores opened again, and tables stored as folders."""

from __future__ import annotations

import datetime as dt

import pytest
from winback.operators.delivery import send_outbox
from winback.plans import streams
from winback.operators.ledger import ledger_rows
from winback.plans.common import tables
from winback.session import work_dir
from winback.streaming.common import read_optional

RUN = dt.datetime(2026, 12, 1, 9, tzinfo=dt.timezone.utc)


def test_streams_read_tables_stored_as_folders(spark, small_dir):
    folder = work_dir(spark, "test_folders")
    for name in ("users", "products", "user_events", "sent_offers", "conversions"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.stream_funnel_counts_job, streams.stream_core_kpis_job):
        assert job(spark, folder).collect() == job(spark, small_dir).collect()
    events = spark.read.parquet(f"{small_dir}/user_events.parquet").distinct().count()
    assert streams.stream_ingest_events_job(spark, folder).count() == events


def test_damaged_results_are_not_read_as_empty(spark, tmp_path):
    assert read_optional(spark, str(tmp_path / "missing"), "a int").count() == 0
    with pytest.raises(Exception, match="PARSE|parse|syntax"):
        read_optional(spark, str(tmp_path), "not a schema ((").count()


def test_sender_that_cannot_be_built_fails_rows_not_the_job(spark):
    def no_sender():
        raise ConnectionError("no gateway")

    outbox = spark.createDataFrame([("u", "p", "sms", "+1", None, "text")],
                                   "user_id string, product_id string, channel string, recipient string, subject string, body string")
    row = send_outbox(outbox, RUN, no_sender, "run").first()
    assert not row.ok and "no gateway" in row.error
