"""Report files (CSV) and the nested dashboard document (JSON).

Fixed-size reports (four stages, eleven KPI lines, at most five buckets) are
written as one file with ``coalesce(1)``; the per-pair segments report stays
partitioned.  Every writer returns the file read back with a declared
schema, so what a caller sees is what a reporting tool will load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.functions import fixed_text, js_round
from winback.operators import funnel as fn
from winback.operators import kpis
from winback.operators.frames import combine_rows
from winback.policy import DEFAULT_POLICY, Policy
from winback.session import reliable_checkpoint

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, single_file: bool) -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


FUNNEL_FILE_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("users", T.LongType()),
    T.StructField("dropoff_to_next_pct", T.DoubleType())])


def funnel_summary_rows(events: DataFrame, policy: Policy = DEFAULT_POLICY,
                        wide: DataFrame | None = None) -> DataFrame:
    """Stage, users and the drop-off to the next stage (null for the last)."""
    wide = fn.funnel_wide(events, policy) if wide is None else wide
    stages = fn.stage_counts_from_wide(wide, policy)
    drops = fn.dropoffs_from_wide(wide, policy).select(
        F.col("from_stage").alias("stage"), F.col("dropoff_pct").alias("dropoff_to_next_pct"))
    # Both sides have at most four rows.
    return (stages.join(F.broadcast(drops), "stage", "left")
            .orderBy("stage_order").select("stage", "users", "dropoff_to_next_pct"))


def export_funnel_summary(spark: SparkSession, events: DataFrame, out_dir: str,
                          wide: DataFrame | None = None) -> DataFrame:
    path = f"{out_dir}/funnel_summary.csv"
    write_csv(funnel_summary_rows(events, wide=wide), path, single_file=True)
    return read_csv(spark, path, FUNNEL_FILE_SCHEMA)


SEGMENT_COLUMNS = ["user_id", "name", "email", "product_name", "intent_tier", "view_count",
                   "cart_count", "checkout_count", "purchase_count"]
SEGMENT_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SEGMENT_COLUMNS[:5]]
    + [T.StructField(c, T.LongType()) for c in SEGMENT_COLUMNS[5:]])


def export_segments(spark: SparkSession, tiered_summary: DataFrame, out_dir: str,
                    skip_empty: bool = False) -> DataFrame | None:
    """Every tiered pair with contact, product and counts; partitioned CSV.

    With ``skip_empty`` the summary is read twice, so pass a stored one.
    """
    rows = tiered_summary.select(*SEGMENT_COLUMNS)
    if skip_empty and rows.isEmpty():
        return None
    path = f"{out_dir}/segments.csv"
    write_csv(rows, path, single_file=False)
    return read_csv(spark, path, SEGMENT_FILE_SCHEMA)


OFFER_FILE_SCHEMA = T.StructType([
    T.StructField("discount_tier", T.StringType()), T.StructField("messages_sent", T.LongType()),
    T.StructField("conversions", T.LongType()), T.StructField("conversion_rate", T.StringType())])


def offer_performance_rows(ledger: DataFrame) -> DataFrame:
    perf = kpis.offer_performance(ledger)
    return (perf.select("discount_tier", "messages_sent", "conversions",
                        fixed_text(F.col("conversions").cast("double")
                                   / F.col("messages_sent").cast("double") * F.lit(100.0), 2)
                        .alias("conversion_rate"))
            .orderBy("discount_tier"))


def export_offer_performance(spark: SparkSession, ledger: DataFrame, out_dir: str) -> DataFrame:
    path = f"{out_dir}/offer_performance.csv"
    write_csv(offer_performance_rows(ledger), path, single_file=True)
    return read_csv(spark, path, OFFER_FILE_SCHEMA)


KPI_FILE_SCHEMA = T.StructType([T.StructField("kpi", T.StringType()),
                                T.StructField("value", T.StringType())])


def export_kpi_summary(spark: SparkSession, events: DataFrame, ledger: DataFrame,
                       out_dir: str, policy: Policy = DEFAULT_POLICY,
                       inputs: DataFrame | None = None) -> DataFrame:
    path = f"{out_dir}/kpi_summary.csv"
    lines = kpis.kpi_summary_lines(events, ledger, policy, inputs).orderBy("row_order")
    write_csv(lines.select("kpi", "value"), path, single_file=True)
    order = F.create_map(*[x for i, name in enumerate(kpis.KPI_SUMMARY_ITEMS)
                           for x in (F.lit(name), F.lit(i + 1))])
    back = read_csv(spark, path, KPI_FILE_SCHEMA)
    return back.select(F.try_element_at(order, F.col("kpi")).cast("int").alias("row_order"),
                       "kpi", "value")


def export_all(spark: SparkSession, events: DataFrame, tiered_summary: DataFrame,
               ledger: DataFrame, out_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the four reports; the segments file is skipped with no pairs.

    Returns ``file_name, data_rows`` for each file written.  The funnel and
    KPI figures share one ``ShopSummary`` (two reads of the events).  Pass a
    stored ``tiered_summary``: it is read, not computed, for the segments.
    """
    from winback.operators.shop import ShopSummary
    shop = ShopSummary(events, policy)
    written = [("funnel_summary.csv",
                export_funnel_summary(spark, events, out_dir, wide=shop.funnel_wide()))]
    segments = export_segments(spark, tiered_summary, out_dir, skip_empty=True)
    if segments is not None:
        written.append(("segments.csv", segments))
    written.append(("offer_performance.csv", export_offer_performance(spark, ledger, out_dir)))
    written.append(("kpi_summary.csv", export_kpi_summary(spark, events, ledger, out_dir, policy,
                                                          inputs=shop.kpi_inputs())))
    parts = [df.agg(F.count(F.lit(1)).alias("data_rows"))
             .select(F.lit(name).alias("file_name"), "data_rows") for name, df in written]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_document(events: DataFrame, users: DataFrame, products: DataFrame,
                       ledger: DataFrame, generated_at, policy: Policy = DEFAULT_POLICY,
                       briefing: DataFrame | None = None) -> DataFrame:
    """The one-row nested dashboard document.

    Figures come from a ``ShopSummary`` (two reads of the events), the
    top-abandoned pass and the ledger; the KPI row (with the health score) is
    checkpointed because the ``kpis`` block, the channel costs and the
    briefing all use it.  Segment shares are whole percentages of all
    shoppers, as dashboards show them.  Every list has a size
    fixed by the policy (stages, tiers, top five, four insights, discount
    buckets) except category revenue, which has one entry per category.
    """
    from winback.operators.shop import ShopSummary
    shop = ShopSummary(events, policy)
    kpi_base = kpis.dashboard_kpis(events, ledger, policy, inputs=shop.kpi_inputs())
    health = kpis.health_cols(F.col("retention_rate"), F.col("revenue_achievement"), policy)
    kpi_row = reliable_checkpoint(
        kpi_base.select("*", *health)
        .withColumnRenamed("score", "health_score").withColumnRenamed("status", "health_status"))
    wide = shop.funnel_wide()
    funnel = fn.stage_counts_from_wide(wide, policy).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("stage_order", "stage", "users"))),
                    lambda s: F.struct(s["stage"].alias("stage"), s["users"].alias("users")))
        .alias("funnel"))
    dropoffs = fn.dropoffs_from_wide(wide, policy).agg(
        F.collect_list(F.struct("from_stage", "to_stage", "from_users", "to_users",
                                "dropoff_pct", "label")).alias("dropoffs"))
    offer_perf = kpis.offer_performance(ledger).agg(
        F.sort_array(F.collect_list(F.struct("discount_tier", "messages_sent", "conversions",
                                             "conversion_rate"))).alias("offer_performance"))
    seg = shop.segment_counts()
    total = F.sum("users").over(Window.partitionBy())
    # Four tier rows at most, so one window partition is fine.
    shares = seg.select("intent_tier", "users", F.when(total > 0, js_round(
        F.col("users").cast("double") / total.cast("double") * F.lit(100.0)))
        .otherwise(F.lit(0)).cast("long").alias("share_pct"))
    segments = shares.agg(
        F.map_from_entries(F.collect_list(F.struct("intent_tier", "users"))).alias("segments"),
        F.map_from_entries(F.collect_list(F.struct("intent_tier", "share_pct")))
        .alias("segment_shares"))
    channel_costs = kpi_row.select(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c if c != 'email' else 'emails'}_sent")
                 .alias("volume"), F.lit(float(u)).alias("unit_cost"),
                 (F.col(f"{c if c != 'email' else 'emails'}_sent").cast("double")
                  * F.lit(float(u))).alias("cost"))
        for c, u in policy.channel_costs]).alias("channel_costs"))
    categories = shop.revenue_by_category().agg(
        F.transform(F.sort_array(F.collect_list(F.struct(
            (-F.col("revenue")).alias("k"), F.col("category"), F.col("revenue")))),
            lambda s: F.struct(s["category"].alias("category"), s["revenue"].alias("revenue")))
        .alias("revenue_by_category"))
    top = fn.top_abandoned_products(events, products, k=5).agg(
        F.sort_array(F.collect_list(F.struct("rank", "product", "users")))
        .alias("top_abandoned_products"))
    brief = briefing if briefing is not None else kpis.briefing_from_kpis(kpi_row)
    brief_row = brief.agg(F.sort_array(F.collect_list(F.struct(
        *kpis.BRIEFING_COLUMNS))).alias("executive_briefing"))
    kpi_struct = kpi_row.select(F.struct(*kpi_row.columns).alias("kpis"))
    doc = combine_rows(kpi_struct, funnel, dropoffs, offer_perf, segments, channel_costs,
                       categories, top, brief_row)
    return doc.select(F.lit(generated_at).cast("timestamp").alias("generated_at"), "*")
