"""Rounding helpers agree with round-half-even on the exact binary value."""

import random

from pyspark.sql import functions as F

from winback.functions import fixed_text, js_round, py_round, safe_ratio


def test_py_round_matches_exact_binary_rounding(spark):
    rng = random.Random(7)
    values = [i / 1000 for i in range(-3000, 3000, 7)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(500)]
    values += [2.675, 0.125, 0.375, 1.005, 19.999999999999996, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", py_round("x", 2).alias("r2"), py_round("x", 4).alias("r4")).collect()
    for row in got:
        assert row.r2 == round(row.x, 2), row
        assert row.r4 == round(row.x, 4), row


def test_py_round_normalises_negative_zero_and_keeps_null(spark):
    df = spark.createDataFrame([(-0.001,), (None,)], "x double")
    rows = df.select(py_round("x", 2).alias("r")).collect()
    assert str(rows[0].r) == "0.0"
    assert rows[1].r is None


def test_fixed_text_has_no_grouping_and_exact_digits(spark):
    df = spark.createDataFrame([(1234567.891,), (0.0,), (36.1111,)], "x double")
    got = [r.t for r in df.select(fixed_text("x", 2).alias("t")).collect()]
    assert got == ["1234567.89", "0.00", "36.11"]


def test_js_round_and_safe_ratio(spark):
    df = spark.createDataFrame([(1, 14, 0), (14, 15, 1)], "a long, b long, z long")
    rows = df.select(js_round(F.col("a") / F.col("b") * 100).alias("share"),
                     safe_ratio("a", "z", 100.0).alias("guarded")).collect()
    assert [r.share for r in rows] == [7, 93]
    assert rows[0].guarded == 0.0 and rows[1].guarded == 1400.0


def test_py_round_property_over_arbitrary_doubles(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=400, deadline=None)
    @given(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False))
    def collect(x):
        values.append(x)

    collect()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", *[py_round("x", d).alias(f"r{d}") for d in (0, 1, 2, 4)]).collect()
    for row in rows:
        for d in (0, 1, 2, 4):
            want = round(row.x, d) + 0.0
            assert row[f"r{d}"] == want, (row.x, d, row[f"r{d}"], want)
