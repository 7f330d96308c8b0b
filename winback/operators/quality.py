"""Data-quality checks: declared constraints and event validation.

Files enforce no constraints, so these jobs report what a database would
have rejected.  Every check is a grouped aggregate or an anti-join on
pre-aggregated keys, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.operators.events import EVENT_TYPES_EXACT
from winback.operators.frames import splittable, unpivot_row
from winback.session import reliable_checkpoint
from winback.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS

CHECK_COLUMNS = ["table_name", "rule", "column_name", "violations"]


def not_null_violations(name: str, df: DataFrame) -> DataFrame:
    """Nulls per required column of one table, one pass over the table."""
    cols = REQUIRED_COLUMNS[name]
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    items = [([name, "not_null", c], F.col(c)) for c in cols]
    return unpivot_row(wide, items, CHECK_COLUMNS)


def duplicate_key_violations(name: str, df: DataFrame) -> DataFrame:
    """Rows with a non-null key minus distinct non-null keys."""
    key = PRIMARY_KEYS[name]
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
        F.lit(key).alias("column_name"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("violations"))


def orphan_violations(child_name: str, child: DataFrame, refs: list[tuple],
                      parents: dict[str, DataFrame]) -> list[DataFrame]:
    """Rows whose non-null reference has no exactly equal parent key.

    The child is read once and reduced to (reference values..., rows),
    checkpointed when several checks share it; each check then shuffles one
    row per distinct value, however skewed the references are.  ``refs``
    holds ``(column, parent table, parent key)``.
    """
    cols = [column for column, _, _ in refs]
    grouped = child.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    if len(refs) > 1:
        # Several checks read the compact pre-aggregate; write it once.
        grouped = reliable_checkpoint(grouped)
    out = []
    for column, parent_name, parent_key in refs:
        values = (grouped.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("__ref")).agg(F.sum("n").alias("n")))
        keys = (parents[parent_name].select(F.col(parent_key).alias("__ref"))
                .where(F.col("__ref").isNotNull()).distinct())
        missing = values.join(keys, "__ref", "left_anti")
        out.append(missing.agg(
            F.lit(child_name).alias("table_name"), F.lit("orphan").alias("rule"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))
    return out


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared checks, one row each, zero-filled."""
    parts = [not_null_violations(n, tables[n]) for n in REQUIRED_COLUMNS]
    parts += [duplicate_key_violations(n, tables[n]) for n in PRIMARY_KEYS]
    by_child: dict[str, list[tuple]] = {}
    for child, column, parent, parent_key in FOREIGN_KEYS:
        by_child.setdefault(child, []).append((column, parent, parent_key))
    for child, refs in by_child.items():
        parts += orphan_violations(child, tables[child], refs, tables)
    parts = [p.select(*CHECK_COLUMNS).withColumn("violations", F.col("violations").cast("long"))
             for p in parts]
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_COLUMNS = ["event_id", "rule", "user_id", "product_id", "event_type", "timestamp"]


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return splittable(df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True)))


def flag_events(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """One row per event id with an array of the rules it breaks."""
    unique = events.distinct()  # copies of an event id are identical rows
    joined = (unique.join(_known(users, "user_id", "__user_known"), "user_id", "left")
              .join(_known(products, "product_id", "__product_known"), "product_id", "left"))
    rules: list[tuple[str, Column]] = [
        ("null_user", F.col("user_id").isNull()),
        ("null_product", F.col("product_id").isNull()),
        ("null_price", F.col("product_price").isNull()),
        ("null_category", F.col("product_category").isNull()),
        ("null_session", F.col("session_id").isNull()),
        ("bad_type", ~F.col("event_type").isin(*EVENT_TYPES_EXACT)),
        ("unknown_user", F.col("user_id").isNotNull() & F.col("__user_known").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & F.col("__product_known").isNull()),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda r: r.isNotNull())
    return joined.withColumn("broken_rules", broken).drop("__user_known", "__product_known")


def quarantine(flagged: DataFrame) -> DataFrame:
    """One row per (event_id, broken rule)."""
    return (flagged.select("*", F.explode("broken_rules").alias("rule"))
            .select(*QUARANTINE_COLUMNS))


def clean_events(flagged: DataFrame) -> DataFrame:
    """Events that break no rule, each event id once, with the stored columns."""
    from winback.operators.ledger import EVENT_COLUMNS
    return flagged.where(F.size("broken_rules") == 0).select(*EVENT_COLUMNS)
