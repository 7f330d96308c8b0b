"""Funnel stage counts, drop-offs, abandoners and the pair summary.

Stage reach is "distinct users with at least one event of the stage's exact
type", counted independently per stage (a later stage may be larger).  All
stage counts come from one grouped pass; partial aggregation collapses a hot
user or product on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions import py_round
from winback.operators.events import (CART, CHECKOUT, PURCHASE, VIEW, is_type,
                                      unique_events)
from winback.operators.frames import unpivot_row
from winback.policy import DEFAULT_POLICY, Policy
from winback.session import reliable_checkpoint


def _stage_col(i: int) -> str:
    return f"stage_{i + 1}_users"


def funnel_wide(events: DataFrame, policy: Policy = DEFAULT_POLICY,
                by: list[str] | None = None) -> DataFrame:
    """Distinct users per stage as columns ``stage_<n>_users`` (one row per ``by``)."""
    by = by or []
    stages = list(policy.stages)
    reached = (events
               .where(F.col("user_id").isNotNull() & F.col("event_type").isin(*stages))
               .select(*by, "event_type", "user_id")
               .distinct())
    aggs = [F.count_if(is_type(s)).alias(_stage_col(i)) for i, s in enumerate(stages)]
    return reached.groupBy(*by).agg(*aggs) if by else reached.agg(*aggs)


def stage_counts_from_wide(wide: DataFrame, policy: Policy = DEFAULT_POLICY,
                           by: list[str] | None = None) -> DataFrame:
    """One row per stage: ``stage, stage_order, users``."""
    items = [([s, i + 1], F.col(_stage_col(i))) for i, s in enumerate(policy.stages)]
    out = unpivot_row(wide, items, ["stage", "stage_order", "users"], keep=by)
    return out.withColumn("stage_order", F.col("stage_order").cast("int"))


def funnel_stage_counts(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exact distinct users at each funnel stage, in funnel order; absent stages are 0."""
    return stage_counts_from_wide(funnel_wide(events, policy), policy).orderBy("stage_order")


def daily_funnel_stage_counts(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stage counts per UTC day; every day with any event gets all four stages.

    One distinct pass over (day, type, user) keeps days whose events are all
    of other types or anonymous, so no second scan or join is needed to
    zero-fill them.
    """
    from winback.operators.events import utc_day

    seen = events.select(utc_day().alias("day"), "event_type", "user_id").distinct()
    known = F.col("user_id").isNotNull()
    wide = seen.groupBy("day").agg(*[F.count_if(is_type(s) & known).alias(_stage_col(i))
                                     for i, s in enumerate(policy.stages)])
    return stage_counts_from_wide(wide, policy, by=["day"])


def dropoffs_from_wide(wide: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adjacent-stage losses: ``(1 - to/from) * 100`` rounded, 0 when ``from`` is 0."""
    stages = list(policy.stages)
    structs = []
    for i in range(len(stages) - 1):
        frm, to = F.col(_stage_col(i)), F.col(_stage_col(i + 1))
        raw = (F.lit(1.0) - to.cast("double") / frm.cast("double")) * F.lit(100.0)
        pct = F.when(frm > 0, py_round(raw, 2)).otherwise(F.lit(0.0))
        structs.append(F.struct(
            F.lit(stages[i]).alias("from_stage"), F.lit(stages[i + 1]).alias("to_stage"),
            frm.alias("from_users"), to.alias("to_users"), pct.alias("dropoff_pct")))
    return (wide.select(F.inline(F.array(*structs)))
            .withColumn("label", F.when(F.col("dropoff_pct") < 0, F.lit("reactivation"))
                        .otherwise(F.lit("drop-off"))))


def funnel_dropoffs(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Percentage lost between adjacent stages; negative values are kept."""
    return dropoffs_from_wide(funnel_wide(events, policy), policy)


def user_flags(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per non-null user (and ``by`` keys): did they cart, and did they buy."""
    by = by or []
    return (events.where(F.col("user_id").isNotNull())
            .groupBy(*by, "user_id")
            .agg(F.bool_or(is_type(CART)).alias("carted"),
                 F.bool_or(is_type(PURCHASE)).alias("purchased")))


def cart_abandoners(events: DataFrame) -> DataFrame:
    """Users with an ``add_to_cart`` and no ``purchase`` of anything, ever."""
    relevant = events.where(F.col("event_type").isin(CART, PURCHASE))
    return (user_flags(relevant)
            .where(F.col("carted") & ~F.col("purchased"))
            .select("user_id"))


def pair_counts(events: DataFrame) -> DataFrame:
    """Per (user_id, product_id): view, cart, checkout and purchase counts.

    Copies of an event id count once; every event type (including
    ``remove_from_cart`` and unknown ones) creates the pair.
    """
    return (unique_events(events, "user_id", "product_id", "event_type")
            .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("user_id", "product_id")
            .agg(F.count_if(is_type(VIEW)).alias("view_count"),
                 F.count_if(is_type(CART)).alias("cart_count"),
                 F.count_if(is_type(CHECKOUT)).alias("checkout_count"),
                 F.count_if(is_type(PURCHASE)).alias("purchase_count")))


PAIR_SUMMARY_COLUMNS = ["user_id", "name", "email", "phone", "product_id", "product_name",
                        "cost_price", "selling_price", "category", "view_count",
                        "cart_count", "checkout_count", "purchase_count"]


def user_product_summary(events: DataFrame, users: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Pair counts joined to contact details and catalogue prices.

    Aggregates to the pair first, then joins, so the joins see one row per
    pair instead of one per event.  Inner joins drop orphan keys.  Neither
    dimension is forced into a broadcast: Spark broadcasts one only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution splits skewed join partitions (a crawler account).
    """
    people = users.select("user_id", "name", "email", "phone")
    catalogue = products.select("product_id", F.col("name").alias("product_name"),
                                "cost_price", "selling_price", "category")
    return (pair_counts(events)
            .join(people, "user_id")
            .join(catalogue, "product_id")
            .select(*PAIR_SUMMARY_COLUMNS))


def with_further_events(summary: DataFrame, added: DataFrame) -> DataFrame:
    """The pair summary once the events ``added`` have followed those it counts.

    The new events have ids of their own and belong to pairs of the summary,
    so only they are counted, not the whole history again.
    """
    counts = ["view_count", "cart_count", "checkout_count", "purchase_count"]
    more = pair_counts(added).withColumnsRenamed({c: f"more_{c}" for c in counts})
    return (summary.join(more, ["user_id", "product_id"], "left")
            .withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in counts})
            .select(*PAIR_SUMMARY_COLUMNS))


def top_abandoned_products(events: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names carted and never bought by the most distinct users.

    A pair is abandoned when it has a cart and no purchase of that product.
    Products sharing a name merge; ties break by name (code-point order).
    """
    abandoned = (events
                 .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("event_type").isin(CART, PURCHASE))
                 .groupBy("user_id", "product_id")
                 .agg(F.bool_or(is_type(CART)).alias("carted"),
                      F.bool_or(is_type(PURCHASE)).alias("purchased"))
                 .where(F.col("carted") & ~F.col("purchased")))
    per_name = (abandoned.join(products.select("product_id", F.col("name").alias("product")),
                               "product_id")
                .select("product", "user_id").distinct()
                .groupBy("product").agg(F.count(F.lit(1)).alias("users")))
    top = per_name.orderBy(F.desc("users"), F.asc("product")).limit(k)
    from pyspark.sql import Window
    # At most k rows reach this window, so one partition is fine.
    rank = F.row_number().over(Window.orderBy(F.desc("users"), F.asc("product")))
    return top.select(rank.cast("int").alias("rank"), "product", "users")


def approx_funnel_stage_counts(events: DataFrame, policy: Policy = DEFAULT_POLICY,
                               rsd: float = 0.01) -> DataFrame:
    """Stage reach estimated with HyperLogLog++ sketches (relative s.d. ``rsd``).

    No distinct set is shuffled: each task merges a fixed-size sketch per
    stage, so cost stays flat however many users there are.  A stage with no
    events has an empty sketch and reports exactly 0.
    """
    stages = list(policy.stages)
    wide = (events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(*stages))
            .agg(*[F.approx_count_distinct(F.when(is_type(s), F.col("user_id")), rsd)
                   .alias(_stage_col(i)) for i, s in enumerate(stages)]))
    return stage_counts_from_wide(wide, policy).orderBy("stage_order")


class FunnelAnalysis:
    """Stage counts, drop-offs, abandoners and the pair summary from one read.

    Events are read and de-duplicated once into a per (user, product)
    aggregate that keeps events without a product; that aggregate is
    checkpointed (written to the shared checkpoint folder), and all four
    results are derived from it without touching the events again.
    """

    def __init__(self, events: DataFrame, users: DataFrame, products: DataFrame,
                 policy: Policy = DEFAULT_POLICY):
        self.policy = policy
        stages = list(policy.stages)
        per_pair = (unique_events(events, "user_id", "product_id", "event_type")
                    .where(F.col("user_id").isNotNull())
                    .groupBy("user_id", "product_id")
                    .agg(*[F.count_if(is_type(s)).alias(_stage_col(i))
                           for i, s in enumerate(stages)]))
        self.per_pair = reliable_checkpoint(per_pair)
        self.users = users
        self.products = products

    def _per_user(self) -> DataFrame:
        n = len(self.policy.stages)
        return self.per_pair.groupBy("user_id").agg(
            *[F.sum(_stage_col(i)).alias(_stage_col(i)) for i in range(n)])

    def wide(self) -> DataFrame:
        n = len(self.policy.stages)
        return self._per_user().agg(*[F.count_if(F.col(_stage_col(i)) > 0).alias(_stage_col(i))
                                      for i in range(n)])

    def stage_counts(self) -> DataFrame:
        return stage_counts_from_wide(self.wide(), self.policy).orderBy("stage_order")

    def dropoffs(self) -> DataFrame:
        return dropoffs_from_wide(self.wide(), self.policy)

    def cart_abandoners(self) -> DataFrame:
        cart = _stage_col(self.policy.stages.index(CART))
        purchase = _stage_col(self.policy.stages.index(PURCHASE))
        return (self._per_user().where((F.col(cart) > 0) & (F.col(purchase) == 0))
                .select("user_id"))

    def pair_summary(self) -> DataFrame:
        cols = {VIEW: "view_count", CART: "cart_count", CHECKOUT: "checkout_count",
                PURCHASE: "purchase_count"}
        counts = self.per_pair.where(F.col("product_id").isNotNull()).select(
            "user_id", "product_id",
            *[F.col(_stage_col(self.policy.stages.index(t))).alias(c) for t, c in cols.items()])
        people = self.users.select("user_id", "name", "email", "phone")
        catalogue = self.products.select("product_id", F.col("name").alias("product_name"),
                                         "cost_price", "selling_price", "category")
        return (counts.join(people, "user_id").join(catalogue, "product_id")
                .select(*PAIR_SUMMARY_COLUMNS))
