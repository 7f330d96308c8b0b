"""What offers and first purchases led to: profit, discount effect, cohorts and ledger faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.operators.events import (CART, CHECKOUT, PURCHASE, VIEW, is_type, unique_events,
                                      utc_day)
from winback.operators.frames import broadcast_one_row
from winback.operators.intent import tier_expr
from winback.operators.ledger import unique_ledger
from winback.policy import CONVERTED, DEFAULT_POLICY, Policy
from winback.session import reliable_checkpoint

SESSION_PREFIX = "conv-"


def offer_session() -> Column:
    """Session id of the purchase event that records an offer's conversion."""
    return F.concat(F.lit(SESSION_PREFIX), F.col("offer_id").cast("string"))


def buyer_cohorts(events: DataFrame) -> DataFrame:
    """Repeat purchases and spending of buyers, by the week of their first purchase.

    One row per cohort and week up to the latest purchase, quiet weeks included. Purchases
    are reduced to buyer and week first, so a heavy buyer is a few rows.
    """
    purchases = unique_events(
        events.where(is_type(PURCHASE) & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()),
        "user_id", "timestamp", "product_price")
    monday = F.date_sub(F.next_day(utc_day(), "Mon"), 7)
    weekly = purchases.groupBy("user_id", monday.alias("week")).agg(F.sum("product_price").alias("spent"))
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    # At most one row per pair of weeks, and read three times below.
    cells = reliable_checkpoint(weekly.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active"), F.sum("spent").alias("spent")))
    cohorts = cells.where("week = cohort_week").select("cohort_week", F.col("active").alias("buyers"))
    weeks = broadcast_one_row(cohorts, cells.agg(F.max("week").alias("last_week"))).select(
        "cohort_week", "buyers", F.explode(F.expr("sequence(cohort_week, last_week, interval 7 days)")).alias("week"))
    so_far = F.sum("spent").over(Window.partitionBy("cohort_week").orderBy("week"))
    active = F.coalesce("active", F.lit(0))
    return weeks.join(cells, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "buyers",
        active.alias("active"), (active / F.col("buyers") * 100.0).alias("active_pct"),
        F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("revenue"),
        (F.coalesce(so_far.cast("double"), F.lit(0.0)) / F.col("buyers")).alias("revenue_per_buyer"))


def campaign_profit(ledger: DataFrame, events: DataFrame, products: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per run day and channel: purchases that offers led to, after discount, product and messaging cost."""
    unit = F.lit(0.0)
    for channel, cost in policy.channel_costs:
        unit = F.when(F.col("channel") == channel, F.lit(float(cost))).otherwise(unit)
    offers = unique_ledger(ledger, "product_id", "discount_applied", "channel", "sent_at").withColumn("run_day", utc_day("sent_at"))
    messages = offers.groupBy("run_day", "channel").agg(F.count(F.lit(1)).alias("messages"))
    sales = (unique_events(events.where(is_type(PURCHASE) & F.col("session_id").startswith(SESSION_PREFIX)
                                        & F.col("product_price").isNotNull()), "session_id", "product_price")
             .groupBy("session_id").agg(F.count(F.lit(1)).alias("sold"), F.sum("product_price").cast("double").alias("listed")))
    earned = (offers.withColumn("session_id", offer_session()).join(sales, "session_id")
              .join(products.select("product_id", F.col("cost_price").cast("double").alias("cost")).distinct(), "product_id")
              .withColumn("paid", F.col("listed") * (1.0 - F.col("discount_applied").cast("double") / 100.0))
              .groupBy("run_day", "channel")
              .agg(F.sum("sold").alias("purchases"), F.sum("paid").alias("revenue"),
                   F.sum(F.col("paid") - F.col("sold") * F.col("cost")).alias("gross_margin")))
    # Both sides have one row per day and channel; a null channel is a channel of its own.
    same = F.col("m.run_day").eqNullSafe(F.col("e.run_day")) & F.col("m.channel").eqNullSafe(F.col("e.channel"))
    return (messages.alias("m").join(earned.alias("e"), same, "left")
            .select("m.run_day", "m.channel", "messages", *[
                F.coalesce(c, F.lit(0)).alias(c) for c in ("purchases", "revenue", "gross_margin")])
            .withColumn("messaging_cost", F.col("messages") * unit)
            .select("run_day", "channel", "messages", "messaging_cost", "purchases", "revenue", "gross_margin",
                    (F.col("gross_margin") - F.col("messaging_cost")).alias("profit")))


def conversion_reconciliation(ledger: DataFrame, conversions: DataFrame, events: DataFrame) -> DataFrame:
    """Offers whose ledger mark, observed conversion and purchase event disagree; one row per fault."""
    offers = unique_ledger(ledger, "user_id", "product_id", "converted", "conversion_timestamp").select(
        offer_session().alias("session_id"), "user_id", "product_id", "converted", "conversion_timestamp", F.lit(True).alias("known"))
    sold = (unique_events(events.where(is_type(PURCHASE) & F.col("session_id").startswith(SESSION_PREFIX)),
                          "session_id", "user_id", "product_id")
            .groupBy("session_id").agg(F.count(F.lit(1)).alias("purchases"), *[
                f(c).alias(f"{name}_{c}") for c in ("user_id", "product_id")
                for name, f in (("n", F.count), ("min", F.min), ("max", F.max))]))
    seen = (conversions.where(F.col("offer_id").isNotNull()).groupBy("offer_id")
            .agg(F.bool_or(F.col("converted_at").isNotNull()).alias("observed"))
            .select(offer_session().alias("session_id"), "observed"))
    joined = (offers.join(sold, "session_id", "full").join(seen, "session_id", "full")
              .fillna(0, ["purchases"]).fillna(False, ["known", "observed", "converted"]))
    bought, known, converted = F.col("purchases") > 0, F.col("known"), F.col("converted")

    def all_equal(column: str) -> Column:
        return F.coalesce((F.col(f"n_{column}") == F.col("purchases")) & (F.col(f"min_{column}") == F.col(column))
                          & (F.col(f"max_{column}") == F.col(column)), F.lit(False))

    faults = {
        "no_purchase": known & converted & ~bought,
        "repeated_purchase": known & (F.col("purchases") > 1),
        "not_marked": known & ~converted & (bought | F.col("observed")),
        "wrong_pair": known & bought & ~(all_equal("user_id") & all_equal("product_id")),
        "no_time": known & converted & F.col("conversion_timestamp").isNull(),
        "unknown_offer": ~known,
    }
    found = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in faults.items()]))
    return joined.select("session_id", F.explode(found).alias("fault"), "purchases")


def discount_effectiveness(ledger: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Conversion of discounted against nudged pairs of the same intent tier and run.

    A run is a day of the ledger and starts with its first message. Events are counted per
    pair and day before they meet the runs, so no pair's events are repeated for each run.
    """
    sent = unique_ledger(ledger, "user_id", "product_id", "message_type", "converted", "sent_at").withColumn("day", utc_day("sent_at"))
    starts = sent.groupBy("day").agg(F.min("sent_at").alias("start"))
    offered = sent.groupBy("user_id", "product_id", "day").agg(
        F.bool_or(F.coalesce(F.col("message_type") == "discount", F.lit(False))).alias("discounted"),
        F.coalesce(F.bool_or("converted"), F.lit(False)).alias("converted"))
    # An event from the start of its day's run on counts from the next day. One row per day is broadcast.
    dated = unique_events(events, "user_id", "product_id", "event_type", "timestamp").withColumn("day", utc_day())
    counted_from = F.when(F.col("timestamp") >= F.col("start"), F.date_add("day", 1)).otherwise(F.col("day"))
    types = {"views": VIEW, "carts": CART, "checkouts": CHECKOUT, "purchases": PURCHASE}
    daily = dated.join(F.broadcast(starts), "day", "left").groupBy("user_id", "product_id", counted_from.alias("day")).agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(is_type(t)).alias(name) for name, t in types.items()])
    until = Window.partitionBy("user_id", "product_id").orderBy("day")
    history = daily.unionByName(offered, allowMissingColumns=True).select(
        "user_id", "product_id", "day", "discounted", "converted", *[F.sum(c).over(until).alias(c) for c in ("events", *types)])
    tiered = (history.where("discounted is not null and events > 0 and user_id is not null and product_id is not null")
              .withColumn("intent_tier", tier_expr(*[F.col(c) for c in types], policy))
              .where(F.col("intent_tier") != CONVERTED))
    runs = tiered.groupBy("intent_tier", "day").agg(
        F.count_if("discounted").alias("discounted_pairs"), F.count_if(F.expr("discounted and converted")).alias("discounted_conversions"),
        F.count_if(F.expr("not discounted")).alias("nudged_pairs"), F.count_if(F.expr("not discounted and converted")).alias("nudged_conversions"),
    ).where("discounted_pairs > 0 and nudged_pairs > 0")
    sums = ["discounted_pairs", "discounted_conversions", "nudged_pairs", "nudged_conversions"]
    weighted = F.sum(F.col("nudged_conversions") / F.col("nudged_pairs") * 100.0 * F.col("discounted_pairs"))
    rates = runs.groupBy("intent_tier").agg(
        F.count(F.lit(1)).alias("runs"), *[F.sum(c).alias(c) for c in sums],
        (F.sum("discounted_conversions") / F.sum("discounted_pairs") * 100.0).alias("discounted_rate"),
        (weighted / F.sum("discounted_pairs")).alias("nudged_rate"))
    return rates.withColumn("lift", F.when(F.col("nudged_rate") > 0, F.col("discounted_rate") / F.col("nudged_rate")))


def offer_uplift_by_channel(ledger: DataFrame, events: DataFrame, days: int = 7, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Conversion of pairs offered on each channel against similar pairs not offered in the same run.

    A run is a day of the ledger and starts with its first message. Its candidates are the pairs with
    events but no purchase before. A candidate converts if it purchases within ``days`` of the start.
    Offered candidates are compared with those of the same run and intent tier without any offer.

    Candidates are never listed for each run: a pair adds one to its tier on the day it enters it and
    takes one away on the day it leaves, and running sums over the days count them. Only offered
    pairs, and pairs within ``days`` of their first purchase, are looked at run by run.
    """
    sent = unique_ledger(ledger, "user_id", "product_id", "channel", "sent_at").withColumn("day", utc_day("sent_at"))
    runs = reliable_checkpoint(sent.groupBy("day").agg(F.min("sent_at").alias("start")))  # one row per day
    pair = ["user_id", "product_id"]
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    offered = sent.where(known).groupBy(*pair, "day").agg(F.collect_set("channel").alias("channels"))

    dated = unique_events(events.where(known & F.col("timestamp").isNotNull()), *pair, "event_type", "timestamp").withColumn("day", utc_day())
    # An event from the start of its day's run on counts from the next day.
    counted_from = F.when(F.col("timestamp") >= F.col("start"), F.date_add("day", 1)).otherwise(F.col("day"))
    types = {"views": VIEW, "carts": CART, "checkouts": CHECKOUT, "purchases": PURCHASE}
    daily = dated.join(F.broadcast(runs), "day", "left").groupBy(*pair, counted_from.alias("day")).agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(is_type(t)).alias(name) for name, t in types.items()])

    first = events.where(known & is_type(PURCHASE)).groupBy(*pair).agg(F.min("timestamp").alias("bought_at"))
    in_time = (F.col("bought_at") >= F.col("start")) & (F.col("bought_at") < F.col("start") + F.expr(f"interval {days} days"))
    reach = F.sequence(F.date_sub(utc_day("bought_at"), days), utc_day("bought_at"))
    converting = (first.where("bought_at is not null").withColumn("day", F.explode(reach))
                  .join(F.broadcast(runs), "day").where(in_time).select(*pair, "day", F.lit(True).alias("converts")))

    timeline = Window.partitionBy(*pair).orderBy("day")
    states = (daily.unionByName(offered, allowMissingColumns=True).unionByName(converting, allowMissingColumns=True)
              .groupBy(*pair, "day").agg(*[F.sum(c).alias(c) for c in ("events", *types)], F.first("channels", ignorenulls=True).alias("channels"),
                                         F.coalesce(F.bool_or("converts"), F.lit(False)).alias("converts"))
              .select("day", "channels", "converts", F.lead("day").over(timeline).alias("until"),
                      *[F.coalesce(F.sum(c).over(timeline), F.lit(0)).alias(c) for c in ("events", *types)]))
    candidates = (states.withColumn("intent_tier", tier_expr(*[F.col(c) for c in types], policy))
                  .where((F.col("events") > 0) & (F.col("intent_tier") != CONVERTED)))

    # From here on there is one row per day, tier, channels and outcome at most, but for the offered pairs' channels.
    changes = F.array(F.struct("day", F.lit(1).alias("pairs")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("pairs")))
    entered = candidates.select("intent_tier", F.inline(changes)).where("day is not null").groupBy("intent_tier", "day").agg(F.sum("pairs").alias("entered"))
    seen = candidates.groupBy("intent_tier", "day").agg(
        F.count_if("converts").alias("converted"), F.count_if(F.col("channels").isNotNull()).alias("offered"),
        F.count_if(F.col("converts") & F.col("channels").isNotNull()).alias("offered_converted"))
    total = F.sum("entered").over(Window.partitionBy("intent_tier").orderBy("day"))
    others = (entered.join(seen, ["intent_tier", "day"], "left").withColumn("others", total - F.coalesce("offered", F.lit(0)))
              .where("offered > 0 and others > 0")
              .select("intent_tier", "day", ((F.col("converted") - F.col("offered_converted")) / F.col("others") * 100.0).alias("baseline")))
    per_run = candidates.where("channels is not null").select("intent_tier", "day", "converts", F.explode("channels").alias("channel")).groupBy(
        "intent_tier", "day", "channel").agg(F.count(F.lit(1)).alias("pairs"), F.count_if("converts").alias("conversions"))
    rates = per_run.join(others, ["intent_tier", "day"]).groupBy("channel").agg(
        F.sum("pairs").alias("pairs"), F.sum("conversions").alias("conversions"),
        (F.sum("conversions") / F.sum("pairs") * 100.0).alias("offered_rate"),
        (F.sum(F.col("baseline") * F.col("pairs")) / F.sum("pairs")).alias("baseline_rate"))
    return rates.withColumn("lift", F.when(F.col("baseline_rate") > 0, F.col("offered_rate") / F.col("baseline_rate")))
