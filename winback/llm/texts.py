"""Helpers to run a function over every whole text of a table, a bounded slice at a time."""

from __future__ import annotations

import ctypes
import gc
import struct
import sys
from collections.abc import Callable, Iterator, Sequence
from sys import getsizeof

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one call of a text function gets.
SLICE = 128

TextFunction = Callable[[list[bytes]], Sequence[pa.Array]]


class Memo(dict):
    """Results of ``function`` by key; emptied at ``limit`` bytes, and long entries are never kept.

    Words of languages without spaces can be whole texts, so entries are not counted but measured.
    """

    #: Bytes that one kept entry may take, and those that a dictionary needs for each.
    LONGEST, OVERHEAD = 1 << 10, 100

    def __init__(self, function: Callable, limit: int = 1 << 26) -> None:
        super().__init__()
        self.function, self.limit, self.held = function, limit, 0

    def __missing__(self, key):
        value = self.function(key)
        size = getsizeof(key) + getsizeof(value)
        if size <= self.LONGEST:
            self.held += size + self.OVERHEAD
            if self.held > self.limit:
                self.clear()
                self.held = size + self.OVERHEAD
            self[key] = value
        return value


_model: dict = {}
#: The task that used the model last.
_user: list[int | None] = [None]


def current_task() -> int | None:
    context = TaskContext.get()
    return context.taskAttemptId() if context else None


def prepared(kind: Callable, argument):
    """``kind(argument)``, kept for the next task; only the latest, so that a worker holds one model."""
    key = kind, argument
    if key not in _model:
        forget_model()
        _model[key] = kind(argument)
    _user[0] = current_task()
    return _model[key]


def forget_model() -> None:
    """Frees the kept model; its caches refer back to it, so it takes a collection.

    Where the C library can, it also returns the memory to the system.
    """
    if _model:
        _model.clear()
        gc.collect()
        if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
            trim(0)


def packed(numbers: Sequence[int]) -> bytes:
    """Little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(numbers)}I", *numbers)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; a null is an empty text."""
    return column.fill_null("").cast(pa.large_binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch in copied parts of at most ``SLICE`` rows, so that none keeps its whole batch in memory.

    Workers live on between tasks, so what a task no longer needs is given back after each
    batch: Arrow's free memory, and the model of earlier tasks if this one uses none.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.take(pa.array(range(start, min(start + SLICE, batch.num_rows)), pa.int64()))
        del batch
        if _user[0] != current_task():
            forget_model()
        pool.release_unused()
    pool.release_unused()


def gathered(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts joined until they hold ``size`` bytes."""
    held, total = [], 0
    for part in parts:
        held.append(part)
        total += part.nbytes
        if total >= size:
            yield pa.concat_batches(held)
            held, total = [], 0
    if held:
        yield pa.concat_batches(held)


def annotate(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    function: TextFunction,
    fields: Sequence[T.StructField],
) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and the ``fields`` that ``function`` computes.

    ``function`` gets texts as UTF-8 and returns one Arrow array for each field. Other
    columns of ``docs`` are not read, so their names cannot clash with the results.
    """
    kept = docs.select(*keep)
    if text in keep and kept.schema[text].dataType == T.StringType():  # sent to the tasks once
        source, position = kept, list(keep).index(text)
    else:
        unique = "_".join([*keep, text])  # longer than each other name
        source, position = docs.select(*keep, F.col(text).cast("string").alias(unique)), len(keep)
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = function(utf8(part.column(position)))
            yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *columns], schema.names)

    return source.mapInArrow(run, schema)


def keep_where(docs: DataFrame, text: str, function: Callable[[list[bytes]], pa.Array]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose text ``function`` returns true."""
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(function(utf8(part.column(position))))

    return docs.mapInArrow(run, docs.schema)


def batch_of(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Row tuples as one Arrow batch."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)
