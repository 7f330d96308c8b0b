"""Table reading and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import quality as q
from winback.plans.common import tables
from winback.session import work_dir
from winback.sources import register_views, table_row_counts
from winback.sources.schemas import USER_EVENTS


def read_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scan of the five tables (registered as views) and their row counts."""
    t = tables(spark, tables_dir)
    register_views(t)
    return table_row_counts(t)


def constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared not-null, key and reference rules, per check."""
    t = tables(spark, tables_dir)
    return q.constraint_violations(t.as_dict())


def validate_events(spark: SparkSession, events: DataFrame, users: DataFrame,
                    products: DataFrame, out_dir: str) -> DataFrame:
    """Write the checked events once, split by status; return the quarantine.

    ``<out_dir>/checked/status=clean`` is the clean event table (each event
    id once); the failing rows, usually few, are read back from
    ``status=quarantined`` and written one row per broken rule to
    ``<out_dir>/quarantine``.  One pass over the events, no extra copy.
    """
    from pyspark.sql import functions as F
    flagged = q.flag_events(events, users, products)
    status = F.when(F.size("broken_rules") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    flagged = flagged.withColumn("status", status)
    (flagged.write.mode("overwrite").partitionBy("status")
     .parquet(f"{out_dir}/checked"))
    checked = spark.read.schema(flagged.schema).parquet(f"{out_dir}/checked")
    failing = checked.where(F.col("status") == "quarantined")
    q.quarantine(failing).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def validate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of events that break a rule (with the rule); clean table written too."""
    t = tables(spark, tables_dir)
    return validate_events(spark, t.user_events, t.users, t.products,
                           work_dir(spark, "validate_events"))


def read_clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean event table written by ``validate_events``."""
    return spark.read.schema(USER_EVENTS).parquet(f"{out_dir}/checked/status=clean")


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

READ_TABLES_SQL = """SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'user_events', count(*) FROM user_events
UNION ALL SELECT 'sent_offers', count(*) FROM sent_offers
UNION ALL SELECT 'conversions', count(*) FROM conversions"""


def _not_null_sql(table: str, cols: tuple) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
        f'count(*) FILTER (WHERE "{c}" IS NULL) AS violations FROM {table}' for c in cols)


def _constraint_sql() -> str:
    from winback.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS
    parts = [_not_null_sql(t, cols) for t, cols in REQUIRED_COLUMNS.items()]
    parts += [f"SELECT '{t}', 'duplicate_key', '{k}', count({k}) - count(DISTINCT {k}) "
              f"FROM {t}" for t, k in PRIMARY_KEYS.items()]
    parts += [f"SELECT '{c}', 'orphan', '{col}', count(*) FROM {c} "
              f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} "
              f"WHERE {pk} IS NOT NULL)" for c, col, p, pk in FOREIGN_KEYS]
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

VALIDATE_EVENTS_SQL = """WITH ev AS (SELECT DISTINCT * FROM user_events),
r AS (
  SELECT event_id, user_id, product_id, event_type, "timestamp",
         unnest([
           CASE WHEN user_id IS NULL THEN 'null_user' END,
           CASE WHEN product_id IS NULL THEN 'null_product' END,
           CASE WHEN product_price IS NULL THEN 'null_price' END,
           CASE WHEN product_category IS NULL THEN 'null_category' END,
           CASE WHEN session_id IS NULL THEN 'null_session' END,
           CASE WHEN event_type NOT IN ('product_view', 'add_to_cart', 'remove_from_cart',
                                        'checkout_started', 'purchase') THEN 'bad_type' END,
           CASE WHEN user_id IS NOT NULL
                 AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
                THEN 'unknown_user' END,
           CASE WHEN product_id IS NOT NULL
                 AND product_id NOT IN (SELECT product_id FROM products
                                        WHERE product_id IS NOT NULL)
                THEN 'unknown_product' END]) AS rule
  FROM ev)
SELECT event_id, rule, user_id, product_id, event_type, "timestamp" FROM r
WHERE rule IS NOT NULL"""
