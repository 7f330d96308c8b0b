"""Tables that a stream keeps current: one row per key, whatever the number of batches.

Rows lie in buckets by the hash of their key. A batch rewrites only the buckets it touches. Each
bucket has two places: the new rows go to the one not in use, and then one small file, written
last, says which place of every bucket counts. A reader sees the table as of the latest finished
batch, and a batch that fails halfway changes nothing. Storage stays below twice the table.

A table has one writer at a time. A reader has to finish before the second batch after the one
it began with ends, as that may write over the place it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.streaming.common import overwrite_path, read_optional

PLACES_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("buckets", T.IntegerType()),
                              T.StructField("bucket", T.IntegerType()), T.StructField("place", T.IntegerType())])
PARTITIONS = [T.StructField("place", T.IntegerType()), T.StructField("bucket", T.IntegerType())]


class CurrentTable:
    """The rows of ``schema`` under ``folder``, one for each value of ``keys``.

    ``buckets`` is fixed by the first batch; choose it so that a bucket stays below a few hundred MB.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str],
                 buckets: int = 64) -> None:
        self.spark, self.folder, self.schema, self.keys, self.buckets = spark, folder, schema, [*keys], buckets

    def _places(self) -> tuple[int, dict[int, int]]:
        """The latest version, and the place in use of every bucket that has rows."""
        rows = [row for turn in (0, 1)
                for row in read_optional(self.spark, f"{self.folder}/places{turn}", PLACES_SCHEMA).collect()]
        version = max((row.version for row in rows), default=0)
        latest = [row for row in rows if row.version == version]
        if latest:
            self.buckets = latest[0].buckets
        return version, {row.bucket: row.place for row in latest}

    def _rows(self, places: dict[int, int]) -> DataFrame:
        stored = read_optional(self.spark, f"{self.folder}/rows", T.StructType([*self.schema.fields, *PARTITIONS]))
        used = [[b for b, place in places.items() if place == turn] for turn in (0, 1)]
        in_use = [(F.col("place") == turn) & F.col("bucket").isin(own) for turn, own in enumerate(used)]
        return stored.where(in_use[0] | in_use[1]).select(*self.schema.names)

    def read(self) -> DataFrame:
        """The current rows; none before the first batch."""
        return self._rows(self._places()[1])

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the touched buckets by ``merge(their rows, changes)``, which must keep every key.

        ``changes`` has the key columns. Merging the same changes again must change nothing, as a
        batch is repeated if it fails after the switch.
        """
        version, places = self._places()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        changes = changes.persist()  # found out about twice
        try:
            touched = [row[0] for row in changes.select(bucket).distinct().collect()]
            if not touched:
                return
            new_places = {b: 1 - places.get(b, 1) for b in touched}
            merged = merge(self._rows({b: places[b] for b in touched if b in places}), changes)
            second = [b for b, place in new_places.items() if place]
            (merged.select(*self.schema.names, bucket.alias("bucket"))
             .withColumn("place", F.col("bucket").isin(second).cast("int"))
             .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("place", "bucket").parquet(f"{self.folder}/rows"))
            rows = [(version + 1, self.buckets, b, place) for b, place in {**places, **new_places}.items()]
            overwrite_path(self.spark.createDataFrame(rows, PLACES_SCHEMA).coalesce(1),
                           f"{self.folder}/places{(version + 1) % 2}")
        finally:
            changes.unpersist()


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which changed rows take the place of those with their key."""
    return lambda rows, changes: rows.join(changes.select(*keys), [*keys], "left_anti").unionByName(changes)
