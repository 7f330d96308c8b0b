"""Stream sources, sinks and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from winback.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, folder: str, name: str,
                file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    ``file_glob`` picks the table's files when several tables share a
    folder (e.g. ``user_events*.parquet``).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` of a tables folder, stored as one file or as a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isFile():  # a stream reads folders, so pick the file in its own
        return read_stream(spark, tables_dir, name, file_glob=f"{name}.parquet")
    return read_stream(spark, f"{tables_dir}/{name}.parquet", name)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def overwrite_path(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole content of ``path`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(path)


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table a stream has not written yet as empty."""
    from pyspark.errors import AnalysisException
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve the path now
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
