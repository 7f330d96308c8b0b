"""Typed table readers.

Every read uses a declared schema: Parquet is read with it directly, text
formats (CSV, JSON) are read as strings and normalised (ISO text to
timestamp, 0/1 or true/false to boolean, money to decimal), so tables
exported by either SQL dialect of the shop's database load the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.sources.schemas import SCHEMAS, TABLE_NAMES

TEXT_FORMATS = ("csv", "json")


def _normalise(col: Column, dtype: T.DataType) -> Column:
    """Cast a text column to its declared type, accepting both dialects."""
    if isinstance(dtype, T.BooleanType):
        text = F.lower(F.trim(col))
        return (F.when(text.isin("1", "true", "t", "yes"), F.lit(True))
                .when(text.isin("0", "false", "f", "no"), F.lit(False)))
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(col)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast(dtype)


def read_table(spark: SparkSession, path: str, name: str,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read one stored table at ``path`` with the declared schema of ``name``."""
    schema = SCHEMAS[name]
    reader = spark.read.options(**(options or {}))
    if fmt == "parquet":
        return reader.schema(schema).parquet(path)
    if fmt not in TEXT_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    if fmt == "csv":
        raw = (reader.schema(text_schema).option("header", True)
               .option("escape", '"').option("multiLine", True).csv(path))
    else:
        raw = reader.schema(text_schema).json(path)
    return raw.select([_normalise(F.col(f.name), f.dataType).alias(f.name)
                       for f in schema.fields])


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


class Tables:
    """The shop's stored tables as typed DataFrames, read on first use."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self._spark, self._root, self._fmt = spark, root, fmt
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self._spark, table_path(self._root, name, self._fmt),
                                            name, self._fmt)
        return self._frames[name]

    users = property(lambda self: self._get("users"))
    products = property(lambda self: self._get("products"))
    user_events = property(lambda self: self._get("user_events"))
    sent_offers = property(lambda self: self._get("sent_offers"))
    conversions = property(lambda self: self._get("conversions"))
    order_lines = property(lambda self: self._get("order_lines"))

    def as_dict(self) -> dict:
        return {name: self._get(name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """The tables stored as ``<root>/<name>.<fmt>``."""
    return Tables(spark, root, fmt)


def register_views(tables: Tables) -> None:
    """Register every table as a temporary view under its own name."""
    for name, df in tables.as_dict().items():
        df.createOrReplaceTempView(name)


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table: ``table_name`` and stored ``row_count``.

    Each count is a column-free scan (Parquet answers it from footers); a
    global aggregate always yields one row, so empty tables report 0.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.as_dict().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_jdbc(spark: SparkSession, url: str, name: str, *,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict | None = None, table: str | None = None) -> DataFrame:
    """Read one table from a relational database in parallel ranges.

    ``partition_column`` must be numeric (``event_id``, ``offer_id``); with
    bounds given, Spark issues ``num_partitions`` range queries in parallel.
    Tables keyed by text (users, products) are read in one range unless the
    caller names a numeric column.  Columns are cast to the declared schema.
    """
    schema = SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    raw = reader.load()
    lower = {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = F.col(lower.get(field.name.lower(), field.name))
        if isinstance(field.dataType, T.BooleanType):
            src = F.when(src.cast("string").isin("1", "true", "TRUE"), True).when(
                src.cast("string").isin("0", "false", "FALSE"), False)
        elif isinstance(field.dataType, T.TimestampType):
            src = F.to_timestamp(src)
        else:
            src = src.cast(field.dataType)
        cols.append(src.alias(field.name))
    return raw.select(cols)
