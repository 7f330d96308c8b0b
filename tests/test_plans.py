"""Physical-plan properties and reader normalisation."""

import datetime as dt

from winback.operators import funnel as fn
from winback.plans import funnel as funnel_jobs
from winback.plans import kpis as kpi_jobs
from winback.plans import offers as offer_jobs
from winback.plans.common import tables
from winback.session import work_dir
from winback.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_jobs_stay_in_the_jvm_and_push_filters(spark, small_dir):
    for job in (offer_jobs.actionable_offers_job, offer_jobs.offer_decisions_job,
                funnel_jobs.top_abandoned_products_job, kpi_jobs.core_kpis_job,
                funnel_jobs.cart_abandoners_job):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, job.__name__
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    plan = _plan(funnel_jobs.cart_abandoners_job(spark, small_dir))
    assert "PushedFilters: [In(event_type, [add_to_cart,purchase]" in plan


def test_no_null_aware_anti_join(spark, small_dir):
    plan = _plan(fn.cart_abandoners(tables(spark, small_dir).user_events))
    assert "isNullAwareAntiJoin=true" not in plan


def test_funnel_analysis_side_outputs_equal_their_jobs(spark, odd_dir):
    t = tables(spark, odd_dir)
    analysis = funnel_jobs.funnel_analysis(spark, odd_dir)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(analysis.stage_counts()) == rows(fn.funnel_stage_counts(t.user_events))
    assert rows(analysis.dropoffs()) == rows(fn.funnel_dropoffs(t.user_events))
    assert rows(analysis.cart_abandoners()) == rows(fn.cart_abandoners(t.user_events))
    assert rows(analysis.pair_summary()) == rows(
        fn.user_product_summary(t.user_events, t.users, t.products))


def test_text_exports_of_either_dialect_read_typed(spark):
    folder = work_dir(spark, "test_readers")
    rows = [("1", "u", "p", "5", "discount", "email", "hi, there", "2026-10-01 09:00:00", "1",
             "2026-10-02T10:00:00"),
            ("2", "u", "p", "0", "nudge", "sms", None, "2026-10-01 09:00:00", "false", None)]
    text = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(10)))
    names = ["offer_id", "user_id", "product_id", "discount_applied", "message_type", "channel",
             "message_text", "sent_at", "converted", "conversion_timestamp"]
    text = text.toDF(*names)
    text.write.option("header", True).option("escape", '"').csv(f"{folder}/csv")
    text.write.json(f"{folder}/json")
    for fmt in ("csv", "json"):
        got = sorted(read_table(spark, f"{folder}/{fmt}", "sent_offers", fmt).collect())
        assert [(r.offer_id, float(r.discount_applied), r.converted) for r in got] == [
            (1, 5.0, True), (2, 0.0, False)]
        assert got[0].sent_at == dt.datetime(2026, 10, 1, 9)
        assert got[0].conversion_timestamp == dt.datetime(2026, 10, 2, 10)
        assert got[0].message_text == "hi, there" and got[1].message_text is None
