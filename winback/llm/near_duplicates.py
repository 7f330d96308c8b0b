"""Near-duplicate documents: groups of texts that share at least 80% of their five-word shingles.

1. Equal texts are grouped by digest. Only one of each group goes on.
2. ProbMinHash gives every text a signature. Each weighted shingle reaches the signature's
   registers at exponentially distributed times, one register after another, and stops once
   it comes later than all registers' present winners. Two texts agree in a register with
   the probability Jaccard similarity of their shingles.
3. Texts with equal bands of the signature share a bucket. Each is compared with two members
   of the bucket, not with all: the one that shares most buckets with others, as an original
   among its copies does, and a random one that differs from bucket to bucket.
4. Exact Jaccard similarity of the shingle sets decides, and connected links form a class.
5. Where the other members of a bucket then belong to several classes, all pairs across these
   classes are compared as well, so no link between texts that share a bucket is lost.

Large buckets and classes are spread over tasks at every step, and no text or link goes to
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.llm.texts import annotate, batch_of, slices
from winback.operators.frames import splittable
from winback.session import reliable_checkpoint, work_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Two texts of similarity 0.8 miss each other in all 21 bands of 3 registers once in 3 million
#: pairs. If half of their shared shingles occur ten times in one text only, it is once in 560.
BANDS = 21
BAND_ROWS = 3
#: A power of two, so that odd steps reach every register; the bands leave one unused.
REGISTERS = 64
#: Members of a bucket that one task compares with the same text before the work is split.
SPLIT_AT = 500
#: Bytes of shingles that one task holds while it compares the classes of a bucket.
BLOCK_BYTES = 4 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def shingles(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, ascending, and how often each occurs.

    A text of fewer than five words is one shingle.
    """
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(words))
    joined = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        joined = joined * MIX + codes[i : len(codes) - length + 1 + i]
    return np.unique(mixed(joined), return_counts=True)


def pack_set(members: np.ndarray) -> bytes:
    """An ascending set as its gaps, all lowest bytes first and all highest last.

    Gaps are small numbers, so the high bytes are mostly zero and compress to almost nothing.
    """
    return np.diff(members.astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_set(data: bytes) -> np.ndarray:
    """The set that ``pack_set`` stored."""
    gaps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(gaps, dtype="<u4")


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """ProbMinHash signatures of ``count`` weighted sets; ``owners`` tells whose each element is."""
    earliest = np.full(count * REGISTERS, np.inf)
    winners = np.zeros(count * REGISTERS, np.uint64)
    register = elements % np.uint64(REGISTERS)
    step = mixed(elements) | np.uint64(1)  # odd, so that an element visits each register once
    time = np.zeros(len(elements))
    for left in range(REGISTERS, 0, -1):
        chance = (mixed(elements + np.uint64(left * int(MIX) % 2**64)) >> np.uint64(11)) * 2.0**-53
        time = time - np.log1p(-chance) / (weights * left)
        place = owners * REGISTERS + register.astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = time == earliest[place]
        winners[place[won]] = elements[won]
        active = time < earliest.reshape(count, REGISTERS).max(axis=1)[owners]
        if not active.any():
            break
        elements, weights, owners, time, step = (x[active] for x in (elements, weights, owners, time, step))
        register = (register[active] + step) % np.uint64(REGISTERS)
    return winners.reshape(count, REGISTERS)


def bands(signature: np.ndarray) -> np.ndarray:
    """One bucket number for each band of each signature."""
    grouped = signature[:, : BANDS * BAND_ROWS].reshape(len(signature), BANDS, BAND_ROWS)
    buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for i in range(BAND_ROWS):
        buckets = mixed(buckets * MIX + grouped[:, :, i])
    return buckets.view(np.int64)


FEATURES = [
    T.StructField("digest", T.BinaryType()),
    T.StructField("buckets", T.ArrayType(T.LongType())),
    T.StructField("shingles", T.BinaryType()),
]


def features(texts: list[bytes]) -> list[pa.Array]:
    """The columns of ``FEATURES``; all null for a text without words."""
    words = [t.lower().split() for t in texts]
    filled = [i for i, w in enumerate(words) if w]
    sets = [shingles(words[i]) for i in filled]
    digests: list = [None] * len(texts)
    buckets: list = [None] * len(texts)
    stored: list = [None] * len(texts)
    if filled:
        elements, times = (np.concatenate(x) for x in zip(*sets, strict=True))
        owners = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
        keys = bands(signatures(elements, 1 + np.log(times), owners, len(sets)))
        for i, (members, _), row in zip(filled, sets, keys, strict=True):
            digests[i] = xxhash.xxh3_128_digest(b" ".join(words[i]))
            buckets[i] = row
            stored[i] = pack_set(members >> np.uint64(32))
    return [pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64())), pa.array(stored, pa.binary())]


def rows_among(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``stored`` whose ``row`` is in ``wanted``, without a shuffle of ``stored``.

    Every task gets the wanted numbers as bitmaps, which take about one bit for each row of the table.
    """
    block, position = F.bitmap_bucket_number("row"), F.bitmap_bit_position("row")
    bitmaps = wanted.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(position, F.lit(8)).cast("int")) == 1
    return stored.join(F.broadcast(bitmaps), block == F.col("block")).where(marked).select(*stored.columns)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Members of each bucket of two or more: ``bucket``, ``row``, ``bytes`` and the bucket's two centres.

    ``texts`` has ``row``, ``buckets`` and ``bytes``, the size of the shingles.
    """
    placed = texts.select("row", "bytes", F.explode("buckets").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = placed.join(sizes, "bucket")
    known = shared.groupBy("row").agg(F.sum("size").alias("known"))
    ranked = shared.join(known, "row").select("bucket", "row", "bytes", "known")
    centres = ranked.groupBy("bucket").agg(
        F.max(F.struct("known", "row")).getField("row").alias("central"),
        F.min(F.struct(F.xxhash64("row", "bucket").alias("order"), "row")).getField("row").alias("random"),
    )
    return ranked.join(centres, "bucket").drop("known")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """(``centre``, ``row``) pairs to compare, from the members of shared buckets."""
    return members.select(F.explode(F.array("central", "random")).alias("centre"), "row").where("centre <> row").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets (``row``, ``shingles``) have a Jaccard similarity of at least 0.8."""
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / SPLIT_AT).alias("parts"))
    members = pairs.join(parts, "centre").select("row", "centre", F.pmod(F.xxhash64("row"), "parts").alias("part"))
    centres = parts.select(F.col("centre").alias("row"), "centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    sent = (
        sets.join(members.unionByName(centres), "row")
        .select("centre", "part", (F.col("row") != F.col("centre")).alias("member"), "row", "shingles")
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part", "member")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        own = np.empty(0, "<u4")
        for batch in slices(batches):
            links = []
            for centre, member, row, data in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                other = unpack_set(data)
                if not member:
                    own = other
                    continue
                if min(len(own), len(other)) >= MIN_SIMILARITY * max(len(own), len(other)):
                    common = len(np.intersect1d(own, other, assume_unique=True))
                    if common >= MIN_SIMILARITY * (len(own) + len(other) - common):
                        links.append((centre, row))
            yield batch_of(links, schema)

    return sent.mapInArrow(compare, "a long, b long")


def links_across(members: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between classes (``roots``) whose members share a bucket but are no centres of it.

    A bucket's largest class need not be compared with itself, so a huge group of copies with
    a few strangers costs one pass over its members. Both sides are cut into blocks of bounded
    size, and each pair of blocks is compared apart from the others.
    """
    others = members.where("row <> central and row <> random").join(roots, "row", "left")
    others = others.select("bucket", "row", "bytes", F.coalesce("root", "row").alias("root"))
    classes = others.groupBy("bucket", "root").agg(F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("row")).alias("code"))
    mixed = (
        classes.groupBy("bucket")
        .agg(F.count("*").alias("classes"), F.sum("bytes").alias("bytes"), F.bit_xor("code").alias("code"), F.max(F.struct("bytes", "root")).alias("main"))
        .where("classes > 1")
        .groupBy("classes", "bytes", "code")  # buckets of the same members count once
        .agg(F.min(F.struct("bucket", "main")).alias("first"))
        .select(
            "first.bucket",
            F.col("first.main.root").alias("main"),
            F.ceil(F.col("bytes") / BLOCK_BYTES).alias("across"),
            F.ceil((F.col("bytes") - F.col("first.main.bytes")) / BLOCK_BYTES).alias("down"),
        )
    )
    placed = others.join(mixed, "bucket")

    def blocks(rows: DataFrame, own: str, other: str, streamed: bool) -> DataFrame:
        number = {own: F.pmod(F.xxhash64("row"), own), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        return rows.select("bucket", number["across"].alias("x"), number["down"].alias("y"), F.lit(streamed).alias("streamed"), "row", "root")

    path = f"{work_dir(sets.sparkSession, 'near_duplicates')}/blocks"
    blocks(placed, "across", "down", True).unionByName(blocks(placed.where("root <> main"), "down", "across", False)).write.parquet(path)
    # Read back, its size is known, and Spark can tell whether the sets must be shuffled to it.
    sent = sets.join(sets.sparkSession.read.parquet(path), "row").select("bucket", "x", "y", "streamed", "root", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        cell, held, index = None, [], None
        for batch in slices(batches):
            links = set()
            for *place, streamed, root, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place != cell:
                    cell, held, index = place, [], None
                own = unpack_set(data)
                if not streamed:
                    held.append((root, own))
                    continue
                index = index or SetIndex(held)
                links.update((root, other) for other in index.similar(own, root))
            yield batch_of(sorted(links), schema)

    ordered = sent.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y", "streamed")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def rarest(sizes: np.ndarray) -> np.ndarray:
    """How many of its rarest members a set must show: similar sets have one of these in common."""
    return sizes - np.ceil(MIN_SIMILARITY * sizes - 1e-6).astype(np.int64) + 1


class SetIndex:
    """Finds the similar ones among some sets without going through them one by one.

    Sets are filed only under their rarest fifth. Texts made from one template share their
    common shingles, but each has rare ones of its own, so that most never meet.
    """

    def __init__(self, held: list[tuple[int, np.ndarray]]) -> None:
        self.roots = np.array([root for root, _ in held], np.int64)
        self.sizes = np.array([len(members) for _, members in held], np.int64)
        self.ends = np.cumsum(self.sizes)
        elements = np.concatenate([members for _, members in held]) if held else np.empty(0, "<u4")
        self.elements, places, counts = np.unique(elements, return_inverse=True, return_counts=True)
        self.rarity = np.empty(len(counts), np.int64)
        self.rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        owners = np.repeat(np.arange(len(held)), self.sizes)
        ranks = self.rarity[places]
        self.members = ranks[np.lexsort((ranks, owners))]  # set by set, the rarest first
        filed = np.arange(len(owners)) < np.repeat(self.ends - self.sizes + rarest(self.sizes), self.sizes)
        order = np.argsort(self.members[filed], kind="stable")
        self.filed, self.owners = self.members[filed][order], owners[filed][order]
        self.marked = np.zeros(len(counts), bool)

    def similar(self, own: np.ndarray, root: int) -> list[int]:
        """Other roots of the sets whose Jaccard similarity with ``own`` is at least 0.8."""
        place = np.searchsorted(self.elements, own)
        known = place < len(self.elements)
        known[known] = self.elements[place[known]] == own[known]
        ranks = np.sort(self.rarity[place[known]])
        shown = ranks[: max(0, int(rarest(np.int64(len(own)))) - len(own) + len(ranks))]  # members unknown here are the rarest
        found = np.unique(self.owners[spread(np.searchsorted(self.filed, shown), np.searchsorted(self.filed, shown, "right"))])
        sizes = self.sizes[found]
        found = found[(self.roots[found] != root) & (np.minimum(sizes, len(own)) >= MIN_SIMILARITY * np.maximum(sizes, len(own)))]
        if not len(found):
            return []
        sizes, ends = self.sizes[found], self.ends[found]
        self.marked[ranks] = True
        common = np.add.reduceat(self.marked[self.members[spread(ends - sizes, ends)]], np.cumsum(sizes) - sizes, dtype=np.int64)
        self.marked[ranks] = False
        return np.unique(self.roots[found[common >= MIN_SIMILARITY * (sizes + len(own) - common)]]).tolist()


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    counts = ends - starts
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of each linked row's connected component.

    Every round links the neighbours of each row to the smallest of them, first the larger
    neighbours, then the smaller ones, until nothing changes.
    """

    def to_smallest(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = to_smallest(larger).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = reliable_checkpoint(smaller.where("a <> b").distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("row"), F.col("b").alias("root"))


def identity_of(key: str, text: str) -> Column:
    """Tells rows apart by key and text; 96 bits, never null."""
    return F.struct(F.xxhash64(key, text).alias("long"), F.hash(text, key).alias("short"))


def classify(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``identity``, ``class_id`` and ``kept``.

    ``class_id`` is the ``key`` of the one row of the class that is ``kept``. A row whose text
    is null or has no word is a class of its own, and so is a text that nothing resembles.
    Rows are told apart by position, so nulls and repeats in ``key`` do no harm. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near_duplicates")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), identity_of(key, text).alias("identity"), F.col(text))
    annotate(source, ["row", "id", "identity"], text, features, FEATURES).write.parquet(f"{folder}/features")
    stored = spark.read.parquet(f"{folder}/features")
    repeated = stored.where("digest is not null").groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("size")).where("size > 1")
    copies = reliable_checkpoint(stored.join(splittable(repeated), "digest", "left").select("row", "id", "identity", F.coalesce("first", "row").alias("first")))
    distinct = copies.where("row = first").select("row")
    texts = stored.select("row", "buckets", F.length("shingles").alias("bytes")).join(distinct, "row")
    shared = reliable_checkpoint(shared_buckets(texts))
    # Most texts share no bucket. Only the others' shingles take part in what follows.
    rows_among(stored.select("row", "shingles"), shared).write.parquet(f"{folder}/compared")
    sets = spark.read.parquet(f"{folder}/compared")
    roots = connected(reliable_checkpoint(similar_pairs(reliable_checkpoint(candidate_pairs(shared)), sets)))
    merged = connected(reliable_checkpoint(links_across(shared, roots, sets))).toDF("root", "merged")
    members = (
        copies.join(roots.withColumnRenamed("row", "first"), "first", "left")
        .withColumn("root", F.coalesce("root", "first"))
        .join(merged, "root", "left")
        .select("row", "id", "identity", F.coalesce("merged", "root").alias("root"))
    )
    names = members.where("row = root").select("root", F.col("id").alias("class_id"))
    return members.join(names, "root").select(F.col("id").alias(key), "identity", "class_id", (F.col("row") == F.col("root")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class, with all columns of ``docs``."""
    prefix = "_".join(["identity", *docs.columns])  # longer than each other name
    parts = {f"{prefix}_{part}": part for part in ("long", "short")}
    kept = classify(docs, key, text).where("kept").select(*[F.col("identity")[part].alias(name) for name, part in parts.items()])
    marked = docs.withColumns({name: identity_of(key, text)[part] for name, part in parts.items()})
    # Repeated rows go first: that deals the texts out by identity, as the join needs them.
    return marked.dropDuplicates([*parts]).join(kept, [*parts], "left_semi").drop(*parts)
