"""Streams equal their batch jobs after stops and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from winback.operators.ledger import apply_conversions
from winback.plans.common import tables
from winback.operators.offers import actionable_offers
from winback.session import work_dir
from winback.streaming import conversions, funnel, offers
from winback.streaming.common import read_stream, run_until_caught_up


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    """The sample events split into three files that land one after another."""
    events = tables(spark, small_dir).user_events
    root = work_dir(spark, "test_landing")
    parts = events.withColumn("part", F.pmod(F.col("event_id"), F.lit(3)))
    for i in range(3):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(
            f"{root}/staged/part{i}")
    return root, events


def _land(root, i):
    src = f"{root}/staged/part{i}"
    os.makedirs(f"{root}/in", exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(f"{src}/{name}", f"{root}/in/part{i}-{name}")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_conversion_stream_takes_later_earlier_times(spark):
    root = work_dir(spark, "test_conv_stream")
    t1, t2, t3 = (dt.datetime(2026, 10, d) for d in (5, 6, 7))
    ledger = b.ledger(spark, [(1, "u", "p", 5, "discount", "email", False),
                              (2, "u", "p", 5, "discount", "sms", True, t3),
                              (3, "u", "p", 5, "discount", "sms", False)])
    batches = [[(1, t2), (2, t1), (9, t1)], [(1, t1), (3, None)], [(3, t3), (1, t3)]]
    all_rows = []
    for i, rows in enumerate(batches):
        all_rows += rows
        b.conversions(spark, rows).coalesce(1).write.parquet(f"{root}/in/batch{i}")
        stream = read_stream(spark, f"{root}/in/*", "conversions")
        run_until_caught_up(conversions.start_conversion_updates(
            stream, ledger, f"{root}/out", f"{root}/ck"))
    got = _sorted(conversions.read_current_ledger(spark, f"{root}/out"))
    assert got == _sorted(apply_conversions(ledger, b.conversions(spark, all_rows)))


def test_stream_results_before_any_batch_are_empty_or_zero(spark):
    folder = work_dir(spark, "test_no_batches")
    assert offers.read_current_offers(spark, folder).count() == 0
    kpis = funnel.read_core_kpis(spark, folder).first()
    assert (kpis.total_users, kpis.revenue, kpis.retention_rate) == (0, 0.0, 100.0)
    assert [r.users for r in funnel.read_funnel_counts(spark, f"{folder}/counts").collect()] == [
        0, 0, 0, 0]
