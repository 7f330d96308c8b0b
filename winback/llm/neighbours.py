"""Nearest neighbours by inner product, from a forest of random-projection trees.

The trees are grown on a bounded sample and split the space by random hyperplanes. Every
vector is filed under one leaf of each tree. A query searches all trees through one shared
queue that always opens the most promising branch next, until it has enough leaves. It is
then compared exactly with the vectors of those leaves, task by task.

Equal vectors are indexed once, and large leaves are split over tasks, so neither repeated
vectors nor dense regions gather in one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.session import reliable_checkpoint

#: Vectors of one leaf that a task holds at a time, and queries that it compares with them at once.
SPLIT_AT = 8192
QUERIES = 256
#: Vectors of the sample whose neighbours tell how many leaves a search must open.
TRIALS = 200


class Tree(NamedTuple):
    """Split ``i`` sends vectors above ``offsets[i]`` along ``normals[i]`` to ``right[i]``, others
    to ``left[i]``. Negative numbers are leaves: -1 is leaf 0."""

    normals: np.ndarray
    offsets: np.ndarray
    left: list[int]
    right: list[int]


def grow_tree(sample: np.ndarray, leaf_size: int, random: np.random.Generator) -> Tree:
    """Splits the sample at the median along the difference of two random members, until parts are small."""
    normals, offsets, left, right = [], [], [], []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_size:
            a, b = sample[random.choice(rows, 2, replace=False)]
            along = sample[rows] @ (a - b)
            middle = np.median(along)
            above = along > middle
            if above.any():
                place = len(normals)
                normals.append(a - b)
                offsets.append(middle)
                left.append(0)
                right.append(0)
                left[place], right[place] = grow(rows[~above]), grow(rows[above])
                return place
        leaves += 1
        return -leaves

    grow(np.arange(len(sample)))
    width = sample.shape[1]
    return Tree(np.array(normals).reshape(-1, width), np.array(offsets), left, right)


class Forest:
    def __init__(self, sample: np.ndarray, trees: int, leaf_size: int, largest: float) -> None:
        """``largest`` is the greatest squared length of any indexed vector."""
        self.largest = largest
        random = np.random.default_rng(0)
        raised = self.raised(sample)
        self.trees = [grow_tree(raised, leaf_size, random) for _ in range(trees)]
        self.size = sum(len(tree.left) + 1 for tree in self.trees)

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        """All vectors brought to one length by another dimension, so that the largest inner
        product with a query is the smallest angle."""
        rest = np.sqrt(np.maximum(self.largest - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        raised, found = self.raised(vectors), []
        for tree in self.trees:
            place = np.full(len(vectors), 0 if tree.left else -1)
            above = raised @ tree.normals.T > tree.offsets
            left, right = np.array(tree.left, int), np.array(tree.right, int)
            while (inner := np.flatnonzero(place >= 0)).size:
                at = place[inner]
                place[inner] = np.where(above[inner, at], right[at], left[at])
            found.append(-1 - place)
        return np.column_stack(found)

    def search(self, query: np.ndarray, count: int) -> list[tuple[int, int]]:
        """The ``count`` most promising (tree, leaf) pairs, over all trees together."""
        scaled = np.append(query, 0.0) * np.sqrt(self.largest) / np.linalg.norm(query)
        margins = [(tree.normals @ scaled - tree.offsets).tolist() for tree in self.trees]
        queue = [(-np.inf, t, 0 if tree.left else -1) for t, tree in enumerate(self.trees)]
        found: list[tuple[int, int]] = []
        while queue and len(found) < count:
            distance, t, place = heapq.heappop(queue)
            while place >= 0:
                margin, tree = margins[t][place], self.trees[t]
                near, far = (tree.right, tree.left) if margin > 0 else (tree.left, tree.right)
                heapq.heappush(queue, (max(distance, abs(margin)), t, far[place]))
                place = near[place]
            found.append((t, -1 - place))
        return found


def leaves_needed(forest: Forest, sample: np.ndarray, k: int, recall: float) -> int:
    """How many leaves a search must open to find the share ``recall`` of the ``k`` nearest in the sample."""
    filed = forest.leaves(sample)
    k = min(k, len(sample) - 1)
    opened = [0]
    for i, query in enumerate(sample[:TRIALS] if k else []):
        scores = sample @ query
        scores[i] = -np.inf
        turns = {leaf: turn for turn, leaf in enumerate(forest.search(query, forest.size))}
        for row in np.argpartition(-scores, k - 1)[:k]:
            opened.append(min(turns[leaf] for leaf in enumerate(filed[row].tolist())))
    return 1 + int(np.quantile(opened, recall, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not just zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(
    vectors: DataFrame,
    queries: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    trees: int = 8,
    sample_size: int = 20_000,
    leaves_per_tree: int = 64,
    recall: float = 0.95,
) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``queries`` selects, itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the inner product in
    double precision; ties go to the smaller ``key``. Rows without a key, and vectors that
    are null, zero, not finite or of an unusual length, take no part. A repeated key counts
    once, with the smallest of its vectors. An empty table gives an empty result.

    A search opens as many leaves as it takes to find the share ``recall`` of the nearest
    vectors within the sample. Among random vectors no index can rule out much, and that is
    most of the table; among vectors that form clusters it is a small part.
    """
    spark = vectors.sparkSession
    clean = vectors.select(
        F.col(key).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"), F.col(vector).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = clean.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    clean = clean.where(F.size("vector") == sizes["size"]).groupBy("id").agg(F.max("asks").alias("asks"), F.min("vector").alias("vector"))

    # A vector's k + 1 smallest ids are all that its copies can add to a result.
    copies = reliable_checkpoint(
        clean.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= k + 1)
    )
    distinct = copies.where("place = 1").select(F.col("id").alias("rep"), "vector")
    named = copies.select("id", "place", "vector").join(distinct, "vector").select("rep", "id")
    asking = clean.where("asks").select(F.col("id").alias("query_id"), "vector").join(distinct, "vector").select("query_id", "rep")

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    largest = distinct.agg(F.max(length)).first()[0]
    sample = distinct.orderBy(F.xxhash64("rep")).limit(sample_size).select("vector").toArrow()["vector"].combine_chunks()
    sample = matrix(sample)
    forest = Forest(sample, trees, max(64, len(sample) // leaves_per_tree), largest)
    searched_leaves = leaves_needed(forest, sample, k, recall)

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column(1))).astype(np.int32)
            for tree in range(trees):
                names = pa.array(np.full(len(leaves), tree, np.int32)), pa.array(np.ascontiguousarray(leaves[:, tree]))
                yield pa.RecordBatch.from_arrays([*names, *batch.columns], ["tree", "leaf", "rep", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(matrix(batch.column(1))):
                found = np.array(forest.search(query, searched_leaves), np.int32)
                row = pa.array(np.full(len(found), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy()), *(c.take(row) for c in batch.columns)], ["tree", "leaf", "rep", "vector"]
                )

    schema = "tree int, leaf int, rep long, vector array<double>"
    filed = distinct.mapInArrow(file_vectors, schema)
    asked = distinct.join(asking.select("rep").distinct(), "rep").select("rep", "vector").mapInArrow(search, schema)
    parts = filed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / SPLIT_AT).alias("parts"))
    spread = filed.withColumn("part", F.pmod(F.xxhash64("rep"), F.lit(1 << 20))).withColumn("asks", F.lit(False))
    spread = spread.join(parts, ["tree", "leaf"]).withColumn("part", F.pmod("part", "parts")).drop("parts")
    repeated = asked.join(parts, ["tree", "leaf"]).withColumn("asks", F.lit(True))
    repeated = repeated.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    together = (
        spread.unionByName(repeated)
        .select("tree", "leaf", "part", "asks", "rep", "vector")
        .repartition("tree", "leaf", "part")
        .sortWithinPartitions("tree", "leaf", "part", "asks")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the vectors of one leaf and part, and scores the queries that follow them."""
        group, ids, held = None, [], []
        for batch in batches:
            places = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]).astype(np.int64)
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1).tolist(), len(places)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                *place, asks = places[start].tolist()
                part = batch.slice(start, end - start)
                reps, values = part.column(4).to_numpy(), matrix(part.column(5))
                if place != group:
                    group, ids, held = place, [], []
                if not asks:
                    ids.append(reps)
                    held.append(values)
                    continue
                if len(held) > 1:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                for first in range(0, len(reps) if held else 0, QUERIES):
                    block = slice(first, first + QUERIES)
                    yield best_of(reps[block], values[block], ids[0], held[0], k + 1)

    pairs = together.mapInArrow(compare, "query long, rep long, score double")
    by_score = [F.desc("score"), F.col("rep")]
    top = (
        pairs.groupBy("query", "rep")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*by_score)))
        .where(F.col("place") <= k + 1)
        .select("query", "rep", "score")
    )
    found = (
        top.join(named, "rep")
        .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
        .where(F.col("place") <= k + 1)
        .select(F.col("query").alias("rep"), "id", "score")
    )
    ranked = asking.join(found, "rep").where("query_id <> id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
    )


def best_of(queries: np.ndarray, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pa.RecordBatch:
    """The ``count`` best vectors for each query; every pair's score is summed in the same order."""
    count = min(count, len(ids))
    best = np.argpartition(-(wanted @ vectors.T), count - 1, axis=1)[:, :count]
    scores = (wanted[:, None, :] * vectors[best]).sum(axis=2)
    columns = [np.repeat(queries, count), ids[best].ravel(), scores.ravel()]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "rep", "score"])
