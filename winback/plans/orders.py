"""Jobs on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import orders
from winback.plans.common import UNIQUE_EVENTS_SQL, tables


def order_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and basket size per day, for orders won back by an offer and all others."""
    t = tables(spark, tables_dir)
    return orders.order_report(t.order_lines, t.user_events)


def cart_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that others ordered together with what a shopper left in the cart."""
    t = tables(spark, tables_dir)
    return orders.cart_suggestions(t.user_events, t.order_lines, t.products)


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

ORDER_REPORT_SQL = f"""WITH {UNIQUE_EVENTS_SQL}, lines AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT order_id, CAST(timezone('UTC', min(ordered_at)) AS DATE) AS order_day,
             coalesce(bool_or(starts_with(session_id, 'conv-')), false) AS won_back,
             sum(quantity) AS items, coalesce(sum(quantity * unit_price), 0) AS revenue
      FROM lines LEFT JOIN ev USING (event_id) GROUP BY order_id)
SELECT order_day, won_back, count(*) AS orders, sum(items)::BIGINT AS items, sum(revenue)::DOUBLE AS revenue,
       sum(revenue)::DOUBLE / count(*) AS revenue_per_order, sum(items) / count(*) AS items_per_order
FROM o GROUP BY order_day, won_back"""

CART_SUGGESTIONS_SQL = """WITH carted AS (
  SELECT DISTINCT user_id, product_id FROM user_events
  WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL),
bought AS (SELECT DISTINCT user_id, product_id FROM user_events WHERE event_type = 'purchase'),
known AS (FROM carted UNION FROM bought UNION SELECT user_id, product_id FROM order_lines),
remaining AS (FROM carted ANTI JOIN bought USING (user_id, product_id)),
baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
pairs AS (SELECT a.product_id AS goes_with, b.product_id, count(*) AS score
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          WHERE b.product_id IN (SELECT product_id FROM products) GROUP BY ALL),
best AS (SELECT user_id, p.product_id, p.goes_with, score
         FROM remaining r JOIN pairs p ON p.goes_with = r.product_id
         QUALIFY row_number() OVER (PARTITION BY user_id, p.product_id ORDER BY score DESC, p.goes_with) = 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INTEGER AS rank, product_id, goes_with, score
FROM best ANTI JOIN known USING (user_id, product_id) QUALIFY rank <= 5"""
