"""Small structural helpers used across operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_row(row: DataFrame, items: list[tuple[list, Column]], names: list[str],
                keep: list[str] | None = None) -> DataFrame:
    """Turn a wide aggregate into one output row per item.

    ``items`` pairs constant key values with the column that holds the item's
    value; ``names`` names the key columns followed by the value column.
    ``keep`` columns (group keys) are carried onto every output row.
    """
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(keys, names[:-1])],
                        value.alias(names[-1]))
               for keys, value in items]
    return row.select(*(keep or []), F.inline(F.array(*structs)))


def combine_rows(*frames: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Glue aggregates that share the group keys ``by`` (none: one row each).

    The inputs have disjoint value columns; they are unioned with missing
    columns null and collapsed with ``first(ignorenulls)``, which replaces a
    join of single-row (or per-key) results by one small aggregation.
    """
    by = by or []
    value_cols = []
    for frame in frames:
        value_cols += [c for c in frame.columns if c not in by and c not in value_cols]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    aggs = [F.first(c, ignorenulls=True).alias(c) for c in value_cols]
    if by:
        return merged.groupBy(*by).agg(*aggs)
    return merged.agg(*aggs)


def broadcast_one_row(frame: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``frame``.

    The right side is a global aggregate, so it has exactly one row and is
    safe to broadcast.
    """
    key = "__one__"
    return (frame.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))


def splittable(grouped: DataFrame) -> DataFrame:
    """``grouped``, to be joined with rows of which one key may hold a large part.

    A join on grouped keys reuses the grouping's shuffle, and Spark then leaves all rows of a hot key
    to one task. Dealing the groups out once more, which are far fewer, lets it split that key.
    """
    return grouped.hint("rebalance")
