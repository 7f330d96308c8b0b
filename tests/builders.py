"""Small hand-built tables for unit tests.

All rows here are made up for the tests: invented ids, names, addresses and
prices chosen to hit rule boundaries.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from winback.sources.schemas import CONVERSIONS, ORDER_LINES, PRODUCTS, SENT_OFFERS, USER_EVENTS, USERS

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def users(spark, rows):
    return spark.createDataFrame(rows, USERS)


def products(spark, rows):
    return spark.createDataFrame(
        [(pid, name, Decimal(str(cost)), Decimal(str(sell)), cat)
         for pid, name, cost, sell, cat in rows], PRODUCTS)


def events(spark, rows):
    """rows: (event_id, user_id, product_id, event_type[, minutes after T0, price, category])."""
    out = []
    for r in rows:
        eid, uid, pid, etype = r[:4]
        minutes = r[4] if len(r) > 4 else eid
        price = r[5] if len(r) > 5 else 10.0
        category = r[6] if len(r) > 6 else "Home"
        out.append((eid, uid, f"s-{uid}", pid, etype, T0 + dt.timedelta(minutes=minutes),
                    None if price is None else Decimal(str(price)), category))
    return spark.createDataFrame(out, USER_EVENTS)


def pair_events(spark, uid, pid, views=0, carts=0, checkouts=0, purchases=0, start_id=1):
    rows, eid = [], start_id
    for etype, n in (("product_view", views), ("add_to_cart", carts),
                     ("checkout_started", checkouts), ("purchase", purchases)):
        for _ in range(n):
            rows.append((eid, uid, pid, etype))
            eid += 1
    return rows


def ledger(spark, rows):
    """rows: (offer_id, user, product, discount, type, channel, converted[, conv_ts, sent_at])."""
    out = []
    for r in rows:
        oid, uid, pid, disc, mtype, channel, converted = r[:7]
        conv_ts = r[7] if len(r) > 7 else None
        sent = r[8] if len(r) > 8 else T0
        out.append((oid, uid, pid, Decimal(str(disc)), mtype, channel, "text", sent,
                    converted, conv_ts))
    return spark.createDataFrame(out, SENT_OFFERS)


def conversions(spark, rows):
    return spark.createDataFrame(rows, CONVERSIONS)


def order_lines(spark, rows):
    """rows: (line_id, order_id, user, product[, quantity, price, event_id, minutes after T0])."""
    out = []
    for line, order, user, product, *rest in rows:
        quantity, price, event, minutes = (*rest, *(1, 10, None, 0)[len(rest):])
        out.append((line, order, user, product, quantity, None if price is None else Decimal(str(price)),
                    T0 + dt.timedelta(minutes=minutes), event))
    return spark.createDataFrame(out, ORDER_LINES)
