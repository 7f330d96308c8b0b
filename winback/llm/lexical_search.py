"""Ranked lexical search: the documents that score highest for each of many texts.

Documents are read once, for how often each contains the terms of the items. From these
postings, corpus counts give every term its weight. Then each task takes its own part of the
documents, sorts every term's postings by how much they add to a score, and answers all items by
the no-random-access method: it reads the lists of an item's terms from the top, side by side,
and knows for each document the score so far and the most it can still reach. It stops once no
other document can enter, tie with or reorder the best ones and their scores are complete. The
best of all parts are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from winback.llm.texts import batch_of, slices, utf8
from winback.session import work_dir

#: Turns bytes that separate terms into spaces, and A to Z into lower case. Letters outside ASCII stay.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Documents whose postings a task holds sorted at a time.
PART = 1 << 15


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A to Z in lower case; all characters outside ASCII count as letters."""
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, containing: int) -> int:
    """Rare terms weigh most; those in nearly all documents nothing."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * containing + 1)))


def best_scores(lists: Sequence[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the documents 0 to ``documents`` - 1 and all that tie with the last, with their scores.

    ``lists`` has for each term its documents and what it adds to their scores, largest first.
    Each round reads twice as far as the one before. The next unread entry limits what a list can
    still add to any document that it hasn't shown yet.
    """
    score = np.zeros(documents, np.int64)
    shown = np.zeros(documents, bool)
    done, depth = 0, 4 * k
    while True:
        for docs, added in lists:
            score[docs[done:depth]] += added[done:depth]  # a document occurs once in a list
        limits = np.array([added[depth] if depth < len(added) else 0 for _, added in lists], np.int64)
        possible = int(limits.sum())
        least = max(1, int(np.partition(score, -k)[-k])) if documents >= k else 1
        if possible < least:  # documents that no list has shown yet are out
            rivals = np.flatnonzero(score + possible >= least)
            missing = np.zeros(len(rivals), np.int64)
            for (docs, _), limit in zip(lists, limits.tolist(), strict=True):
                if limit:
                    shown[docs[:depth]] = True
                    missing += np.where(shown[rivals], 0, limit)
                    shown[docs[:depth]] = False
            if not missing[score[rivals] + missing >= least].any():
                final = rivals[(score[rivals] >= least) & (missing == 0)]
                return final, score[final]
        done, depth = depth, 2 * depth


class Part:
    """Postings of some documents, by term and falling contribution."""

    def __init__(self, batch: pa.Table, weights: np.ndarray, documents: int, all_terms: int) -> None:
        self.size = batch.num_rows
        self.names = batch.column(0).combine_chunks()
        size_factor = np.array([10 + 90 * n * documents // all_terms for n in batch["length"].to_pylist()])
        found = batch["terms"].combine_chunks()
        rows = np.repeat(np.arange(self.size), np.diff(found.offsets.to_numpy()))
        term, count = found.flatten().to_numpy(), batch["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        added = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * size_factor[rows]))
        order = np.lexsort((-added, term))
        self.docs, self.added = rows[order], added[order]
        self.begins = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.begins[term], self.begins[term + 1])
        return self.docs[own], self.added[own]

    def best(self, item_terms: Sequence[int], k: int) -> tuple[pa.Array, np.ndarray]:
        """Keys and scores of the ``k`` best documents; ties go to the smaller key."""
        found, scores = best_scores([self.list_of(t) for t in item_terms], self.size, k)
        keys = self.names.take(pa.array(found))
        first = pa.table({"score": scores, "key": keys})
        first = first.sort_by([("score", "descending"), ("key", "ascending")]).slice(0, k)
        return first["key"], first["score"]


def count_terms(docs: DataFrame, wanted: dict[bytes, int], key: str, text: str) -> DataFrame:
    """For every document with a term: ``length`` in terms, and ``counts`` of the wanted ``terms`` by number."""
    source = docs.select(F.col(key), F.col(text).cast("string"))
    number, ints = T.LongType(), T.ArrayType(T.IntegerType())
    schema = T.StructType([source.schema[0], T.StructField("length", number), T.StructField("terms", ints), T.StructField("counts", ints)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        for part in slices(batches):
            rows = []
            for name, words in zip(part.column(0).to_pylist(), map(terms, utf8(part.column(1))), strict=True):
                counts = Counter(map(wanted.__getitem__, filter(wanted.__contains__, words)))
                if words:
                    rows.append((name, len(words), [*counts], [*counts.values()]))
            yield batch_of(rows, types)

    return source.mapInArrow(run, schema)


def search(docs: DataFrame, items: list[tuple], schema: T.StructType, folder: str, k: int, text: str) -> DataFrame:
    """The ``k`` best documents for ``items`` (key and terms), in columns as in ``schema``."""
    item, rank, key, score = schema.names
    wanted = {term: i for i, term in enumerate(sorted({*chain(*(own for _, own in items))}))}
    count_terms(docs, wanted, key, text).write.parquet(folder)
    postings = docs.sparkSession.read.parquet(folder)
    documents, all_terms = postings.agg(F.count("*"), F.sum("length")).first()
    weights = np.zeros(len(wanted), np.int64)
    for term, containing in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = term_weight(documents, containing)
    numbered = [(name, [wanted[t] for t in own]) for name, own in items]
    types = to_arrow_schema(T.StructType([schema[item], schema[key], schema[score]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in parts(batches):
            part = Part(table, weights, documents, all_terms)
            for name, own in numbered:
                keys, scores = part.best(own, k)
                if len(keys):
                    columns = [pa.array([name] * len(keys), types[0].type), keys.combine_chunks(), scores.combine_chunks()]
                    yield pa.RecordBatch.from_arrays(columns, schema=types)

    found = postings.mapInArrow(run, T.StructType([schema[item], schema[key], schema[score]]))
    first = Window.partitionBy(item).orderBy(F.desc(score), F.asc(key))
    return found.withColumn(rank, F.row_number().over(first)).where(F.col(rank) <= k).select(*schema.names)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_terms: int = 1 << 20,
) -> DataFrame:
    """The ``k`` documents that score highest for each item's whole text, over all documents.

    Returns ``item``, ``rank`` (from 1), ``key`` and ``score`` (above 0); equal scores rank by
    ``key``. A term adds to a score the more, the rarer it is in the documents, the more often it
    occurs in the document and the shorter that is. Terms that an item repeats count once. Texts
    that are null or have no terms find nothing and aren't found. Repeated documents are ranked
    each for itself, items with the same ``item`` share their ranks, and an empty table gives an
    empty result. ``key`` and ``item`` need different names; other columns are ignored.

    Items are searched in blocks of about ``block_terms`` terms, which each task holds; the
    documents are read once for each block.
    """
    folder = work_dir(docs.sparkSession, "lexical_search")
    queries = items.select(F.col(item), F.col(item_text).cast("string").alias("item_text"))
    schema = T.StructType([queries.schema[0], T.StructField("rank", T.IntegerType()), docs.select(key).schema[0], T.StructField("score", T.LongType())])
    for number, block in enumerate(blocks(queries, block_terms)):
        search(docs, block, schema, f"{folder}/postings/{number}", k, text).write.mode("append").parquet(f"{folder}/ranks")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/ranks")


def blocks(queries: DataFrame, block_terms: int) -> Iterator[list[tuple]]:
    """Keys and distinct terms of the items, a bounded number at a time; at least one block."""
    block, held = [], 0
    for name, text in queries.toLocalIterator():
        own = sorted({*terms((text or "").encode())})
        if held and held + len(own) > block_terms:
            yield block
            block, held = [], 0
        block.append((name, own))
        held += len(own)
    yield block


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= PART:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)
