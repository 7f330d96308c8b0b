"""The learned purchase probability is the minimiser of its penalised loss."""

import numpy as np

from tests import builders as b
from winback.operators.propensity import learned_purchase_probability


def test_learned_probability_is_optimal(spark):
    rows, points = [], []
    choose = np.random.default_rng(3)
    for user in range(150):
        v, c, k = (int(n) for n in choose.integers(0, 4, 3))
        bought = bool(choose.random() < (1 + c + k) / 10)
        v += v + c + k == 0
        rows += b.pair_events(spark, f"u{user}", "p", v, c, k, int(bought), start_id=len(rows) + 1)
        points.append((1, *np.log1p([v, c, k]), bought))
    rows.append((len(rows) + 1, "u0", None, "purchase"))
    events = b.events(spark, rows)
    found = {r.user_id: r.purchase_probability for r in learned_purchase_probability(events.union(events)).collect()}
    data = np.array(points, float)
    x, y = data[:, :4], data[:, 4]
    assert set(found) == {f"u{i}" for i in np.flatnonzero(y == 0)}
    p = np.array([found[f"u{i}"] for i in np.flatnonzero(y == 0)])
    weights = np.linalg.lstsq(x[y == 0], np.log(p / (1 - p)), rcond=None)[0]
    gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + 0.01 * weights * [0, 1, 1, 1]
    assert np.abs(gradient).max() < 1e-6


def test_no_purchase_means_no_chance(spark):
    events = b.events(spark, b.pair_events(spark, "u", "p", views=2))
    assert [r.purchase_probability for r in learned_purchase_probability(events).collect()] == [0.0]
    assert learned_purchase_probability(events.limit(0)).count() == 0
