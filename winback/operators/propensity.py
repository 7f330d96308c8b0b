"""Purchase probability learned from the shop's own history by logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.operators.events import CART, CHECKOUT, PURCHASE, VIEW, is_type, unique_events
from winback.session import reliable_checkpoint

PAIR = ["user_id", "product_id"]
COUNTS = {"views": VIEW, "carts": CART, "checkouts": CHECKOUT}


def pairs_before_purchase(events: DataFrame) -> DataFrame:
    """Per user and product: events before the first purchase, or all, and whether it was bought."""
    known = (unique_events(events, *PAIR, "event_type", "timestamp")
             .where("user_id is not null and product_id is not null"))
    first = known.where(is_type(PURCHASE)).groupBy(*PAIR).agg(F.min("timestamp").alias("first"))
    early = F.col("first").isNull() | (F.col("timestamp") < F.col("first"))
    return known.join(first, PAIR, "left").groupBy(*PAIR).agg(
        *[F.count_if(is_type(kind) & early).alias(name) for name, kind in COUNTS.items()],
        F.count_if(is_type(PURCHASE)).cast("boolean").alias("bought"))


def log_odds(weights: np.ndarray) -> Column:
    terms = [F.lit(float(w)) * F.log1p(name) for w, name in zip(weights[1:], COUNTS)]
    return sum(terms, F.lit(float(weights[0])))


def fit_weights(pairs: DataFrame, penalty: float) -> np.ndarray | None:
    """Intercept and weights with the least penalised mean log loss, by Newton's method.

    None if no pair or every pair was bought: then no finite intercept is best. Pairs with
    equal counts are summed up first, so each step reads far fewer rows than there are pairs.
    """
    points = reliable_checkpoint(pairs.groupBy(*COUNTS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("bought")))
    total, bought = points.agg(F.sum("n"), F.sum("bought")).first()
    if not bought or bought == total:
        return None
    x = [F.lit(1.0), *map(F.log1p, COUNTS)]
    size = len(x)
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * (size - 1))

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature."""
        z = log_odds(weights)
        p = 1 / (1 + F.exp(-z))
        loss = F.col("n") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))) - F.col("bought") * z
        sums = [loss, *[(F.col("n") * p - F.col("bought")) * a for a in x],
                *[F.col("n") * p * (1 - p) * a * b for a in x for b in x]]
        values = np.array(points.agg(*map(F.sum, sums)).first(), float) / total
        return (values[0] + weights @ ridge @ weights / 2, values[1:size + 1] + ridge @ weights,
                values[size + 1:].reshape(size, size) + ridge)

    weights = np.array([np.log(bought / (total - bought))] + [0.0] * (size - 1))
    loss, gradient, curvature = measure(weights)
    while np.abs(step := np.linalg.solve(curvature, gradient)).max() > 1e-6:
        following = measure(weights - step)
        while following[0] > loss + 1e-12:  # too far: the loss is convex, so a shorter step helps
            step = step / 2
            following = measure(weights - step)
        weights = weights - step
        loss, gradient, curvature = following
    return weights


def learned_purchase_probability(events: DataFrame, penalty: float = 0.005) -> DataFrame:
    """``purchase_probability`` of every pair that has not bought; 0 if no pair has."""
    pairs = reliable_checkpoint(pairs_before_purchase(events))
    weights = fit_weights(pairs, penalty)
    chance = F.lit(0.0) if weights is None else 1 / (1 + F.exp(-log_odds(weights)))
    return pairs.where(~F.col("bought")).select(*PAIR, chance.alias("purchase_probability"))
