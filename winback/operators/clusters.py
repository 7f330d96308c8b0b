"""Groups of shoppers who behave alike, found in the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.operators.events import CART, CHECKOUT, PURCHASE, VIEW, is_type, unique_events
from winback.session import reliable_checkpoint

COUNTS = {"views": VIEW, "carts": CART, "checkouts": CHECKOUT, "purchases": PURCHASE}
Centre = tuple[float, ...]

#: Share of shoppers who may be nearer to another group's centre when the search ends.
MAX_MISPLACED = 0.005


def behaviour_counts(events: DataFrame) -> DataFrame:
    """Per shopper: how many events of each funnel stage there are, for any or no product."""
    return (unique_events(events, "user_id", "event_type").where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(*[F.count_if(is_type(kind)).alias(name) for name, kind in COUNTS.items()]))


def distances(centres: list[Centre]) -> Column:
    """Squared distance of a shopper's point, the logarithms of the counts, to each centre."""
    return F.array(*[sum(((F.log1p(name) - F.lit(x)) ** 2 for name, x in zip(COUNTS, centre, strict=True)), F.lit(0.0))
                     for centre in centres])


def nearest(centres: list[Centre]) -> Column:
    """Number, from 1, of the nearest centre; the first among equals."""
    away = distances(centres)
    return F.array_position(away, F.array_min(away)).cast("int")


def spread_out(points: DataFrame, k: int) -> list[Centre]:
    """Up to ``k`` different points as first centres: the most common one, then always one that many shoppers are far from."""
    centres: list[Centre] = []
    while len(centres) < k:
        away = F.array_min(distances(centres)) if centres else F.lit(1.0)
        best = points.where(away > 0).orderBy(F.desc(away * F.col("users")), *COUNTS).select(*[F.log1p(c) for c in COUNTS]).first()
        if best is None:  # there are no more different points
            break
        centres.append(tuple(best))
    return centres


def find_centres(points: DataFrame, k: int) -> list[Centre]:
    """Centres whose groups' means are so near them that hardly anyone would change group.

    ``points`` has the different counts and the number of ``users`` with each. Every step assigns the
    points to the nearest centre and takes the means as new centres; only ``k`` rows leave Spark.
    """
    centres = spread_out(points, k)
    previous = None
    while centres:
        label, moved = nearest(centres), F.lit(0)
        if previous is not None:
            moved = F.when(nearest(previous) != label, F.col("users")).otherwise(0)
        means = [(F.sum(F.log1p(name) * F.col("users")) / F.sum("users")).alias(name) for name in COUNTS]
        groups = points.groupBy(label.alias("cluster")).agg(F.sum("users").alias("users"), F.sum(moved).alias("moved"), *means).collect()
        if previous is not None and sum(g.moved for g in groups) <= MAX_MISPLACED * sum(g.users for g in groups):
            return previous
        found = {g.cluster: tuple(g[name] for name in COUNTS) for g in groups}
        if len(found) < len(centres):  # a group lost its last member: start it again far from the others
            kept = [*found.values()]
            away = F.array_min(distances(kept))
            far = points.orderBy(F.desc(away), *COUNTS).select(*[F.log1p(c) for c in COUNTS]).first()
            previous, centres = None, [*kept, tuple(far)]
        else:
            previous, centres = centres, [found[i + 1] for i in range(len(centres))]
    return centres


def user_clusters(events: DataFrame, k: int = 4) -> DataFrame:
    """Per shopper: the four event counts and the ``cluster``, from 1 to ``k``, of similar shoppers.

    Shoppers are compared by ln(1 + count), so a few events more matter less the more there are. All
    shoppers with equal counts share a cluster. Clusters are found among the different counts, of
    which there are far fewer than shoppers.
    """
    counts = reliable_checkpoint(behaviour_counts(events))
    points = reliable_checkpoint(counts.groupBy(*COUNTS).agg(F.count(F.lit(1)).alias("users")))
    centres = find_centres(points, k)
    return counts.withColumn("cluster", nearest(centres) if centres else F.lit(1))
