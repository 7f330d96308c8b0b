"""Ledger ids, run appends, conversions and their reruns."""

import datetime as dt

from pyspark.sql import functions as F

from tests import builders as b
from winback.operators import ledger as lg

RUN = dt.datetime(2026, 12, 1, 9, 0, 0)


def _offers(spark, n):
    rows = [(f"u{i % 7}", f"p{i}", 10.0 if i % 2 else 0.0, "discount" if i % 2 else "nudge",
             f"message {i}") for i in range(n)]
    return spark.createDataFrame(rows, "user_id string, product_id string, "
                                       "final_discount_pct double, message_type string, "
                                       "message string")


def test_ledger_rows_three_per_offer_with_stable_unique_ids(spark):
    rows = lg.ledger_rows(_offers(spark, 50), RUN).collect()
    assert len(rows) == 150
    assert len({r.offer_id for r in rows}) == 150
    assert {r.channel for r in rows} == {"email", "sms", "whatsapp"}
    assert all(not r.converted and r.conversion_timestamp is None for r in rows)
    again = {(r.user_id, r.product_id, r.channel): r.offer_id
             for r in lg.ledger_rows(_offers(spark, 50).repartition(7), RUN).collect()}
    assert again == {(r.user_id, r.product_id, r.channel): r.offer_id for r in rows}
    base = lg.run_base_id(RUN)
    assert all(0 <= r.offer_id - base < 1 << lg.RUN_SHIFT for r in rows)
    later = {r.offer_id for r in lg.ledger_rows(_offers(spark, 50), RUN + dt.timedelta(seconds=30)).collect()}
    assert not later & {r.offer_id for r in rows}


def test_dense_sequence_is_dense_per_group(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("string")
                                     .alias("k"))
    out = lg.dense_sequence(df, ["k"], buckets=16, partition_cols=["g"]).collect()
    for g in range(3):
        seqs = sorted(r.seq for r in out if r.g == g)
        assert seqs == list(range(len(seqs)))


def test_apply_conversions_earliest_time_and_idempotent(spark):
    t1, t2 = dt.datetime(2026, 10, 2), dt.datetime(2026, 10, 3)
    ledger = b.ledger(spark, [
        (1, "u", "p", 5, "discount", "email", False),
        (1, "u", "p", 5, "discount", "email", False),
        (2, "u", "p", 5, "discount", "sms", True, t2),
        (3, "u", "p", 5, "discount", "sms", False),
        (4, "u", "p", 5, "discount", "sms", True),
    ])
    conv = b.conversions(spark, [(1, t2), (1, t1), (2, t1), (3, None), (99, t1), (4, t1)])
    once = {r.offer_id: (r.converted, r.conversion_timestamp)
            for r in lg.apply_conversions(ledger, conv).collect()}
    assert once == {1: (True, t1), 2: (True, t2), 3: (False, None), 4: (True, None)}
    twice = {r.offer_id: (r.converted, r.conversion_timestamp)
             for r in lg.apply_conversions(lg.apply_conversions(ledger, conv), conv).collect()}
    assert twice == once
