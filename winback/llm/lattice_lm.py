"""Language-model scores that sum over every way to split a word into subword pieces.

The pieces and their probabilities come from a public vocabulary. A word's lattice
probability is the sum over all its segmentations, found by a forward recursion in log
space. It is mixed with the word's relative frequency in the training documents, so known
words are scored by the corpus and new ones by their pieces.

Words are counted, and new ones scored, once per distinct word. Frequent words, a bounded
number of them, go to every task as a table. The rest of each document joins the counts by
word, so no step needs the whole vocabulary in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from winback.llm.texts import annotate, batch_of, prepared, slices, utf8
from winback.llm.vocabulary import SPACE, log_probabilities
from winback.session import reliable_checkpoint

#: The token that ends each document. No word is empty, so it cannot clash with one.
END = b""
#: Share of tokens that end a document, as the lattice expects it.
END_LOG_PROBABILITY = math.log(0.001)


class Lattice:
    def __init__(self, model: bytes) -> None:
        scores, self.byte = log_probabilities(model)
        self.known = {piece for piece in scores if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def log_probability(self, word: bytes) -> float:
        """Natural log of the summed probability of all segmentations of ``word``."""
        if word == END:
            return END_LOG_PROBABILITY
        text = SPACE + word.decode()
        ways: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, way in self.automaton.iter(text):
            ways[last].append(way)
        total = [0.0]
        for last, char in enumerate(text):
            parts = [total[last + 1 - length] + score for length, score in ways[last]]
            if char not in self.known:
                parts.append(total[last] + len(char.encode()) * self.byte)
            top = max(parts)
            total.append(top + math.log(sum(math.exp(p - top) for p in parts)) if len(parts) > 1 else top)
        return total[-1]


def tokens(text: bytes) -> list[bytes]:
    """Words split at ASCII white space, A to Z in lower case, and the end token."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame, held_out: Column, text: str = "text", held_words: int = 200_000, held_bytes: int = 1 << 26) -> DataFrame:
    """Every token of ``docs`` with ``count``, how often documents not held out have it."""
    source = docs.select(F.col(text).cast("string"), F.coalesce(held_out, F.lit(False)))
    schema = pa.schema([("token", pa.string()), ("count", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        held = 0  # of the texts that were counted, which their words can't exceed
        for part in slices(batches):
            texts = utf8(part.column(0))
            for words, apart in zip(map(tokens, texts), part.column(1).to_pylist(), strict=True):
                counts.update(dict.fromkeys(words, 0) if apart else words)
            held += sum(map(len, texts))
            if len(counts) > held_words or held > held_bytes:
                yield batch_of([(w.decode(), n) for w, n in counts.items()], schema)
                counts.clear()
                held = 0
        yield batch_of([(w.decode(), n) for w, n in counts.items()], schema)

    return source.mapInArrow(run, "token string, count long").groupBy("token").agg(F.sum("count").alias("count"))


def frequent_from(words: DataFrame, limit: int) -> int:
    """The smallest count that at most ``limit`` tokens reach, from a histogram with few steps."""
    step = F.floor(8 * F.log2("count"))
    histogram = words.where("count > 0").groupBy(step.alias("step")).agg(F.count("*"), F.min("count")).collect()
    total, least = 0, 1 << 62
    for _, number, smallest in sorted(histogram, reverse=True):
        total += number
        if total > limit:
            break
        least = smallest
    return least


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: bytes,
    key: str = "doc_id",
    text: str = "text",
    frequent_words: int = 200_000,
) -> DataFrame:
    """Log10 probability of every whole text, learned from the documents not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` (with the end token), ``n_known`` (tokens
    that training documents have), ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score`` (the mixture of word frequency and lattice). A null or empty
    text is just its end token. Repeated rows count, and are scored, each for itself. A
    null ``held_out`` means false. An empty table gives an empty result.
    """
    apart = F.coalesce(held_out, F.lit(False))
    counted = count_words(docs, apart, text)
    lattice = annotate(
        counted,
        ["token", "count"],
        "token",
        lambda words: [pa.array(map(prepared(Lattice, model).log_probability, words), pa.float64())],
        [T.StructField("lattice", T.DoubleType())],
    )
    words = reliable_checkpoint(lattice)
    total, distinct = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    weight = total / (total + distinct) if total else 0.0
    mixed = weight * F.col("count") / F.lit(max(total, 1)) + (1 - weight) * F.exp("lattice")
    # exp() underflows for very long words, which then score by the lattice alone.
    by_lattice = (F.col("lattice") + math.log(1 - weight)) / math.log(10)
    scored = words.select(
        "token",
        (F.col("count") > 0).cast("double").alias("known"),
        F.log10(F.col("count") + 1).alias("base"),
        F.when(mixed > 1e-300, F.log10(mixed)).otherwise(by_lattice).alias("score"),
    )
    least = frequent_from(words, frequent_words)
    frequent = scored.join(words.where((F.col("count") >= least) & (F.length("token") <= 64)).select("token"), "token")
    table = {
        word.encode(): np.array(values, "<f8").tobytes()
        for word, *values in zip(*(c.to_pylist() for c in frequent.toArrow().columns), strict=True)
    }
    shared = docs.sparkSession.sparkContext.broadcast(table)

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key), apart.alias("held_out"), F.col(text).cast("string"))
    rare = T.ArrayType(T.StructType([T.StructField("token", T.StringType()), T.StructField("times", T.LongType())]))
    fields = [T.StructField(n, T.DoubleType()) for n in ("tokens", "known", "base", "score")] + [T.StructField("rare", rare)]

    def look_up(texts: list[bytes]) -> list[pa.Array]:
        found = shared.value
        sums, others = [], []
        for words in map(tokens, texts):
            values = list(map(found.get, words))
            data = np.frombuffer(b"".join(filter(None, values)), "<f8").reshape(-1, 3)
            sums.append([len(words), *data.sum(axis=0).tolist()])
            left = Counter(w.decode() for w, v in zip(words, values, strict=True) if v is None)
            others.append([{"token": w, "times": n} for w, n in left.items()])
        return [*(pa.array(c, pa.float64()) for c in zip(*sums, strict=True)), pa.array(others, to_arrow_type(rare))]

    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    looked_up = annotate(source, ["row", key, "held_out"], text, look_up, fields)
    parts = looked_up.select(
        "row", F.col(key), "held_out", *("tokens", "known", "base", "score"), F.posexplode_outer("rare").alias("place", "word")
    ).select(
        "row",
        F.col(key),
        "held_out",
        *(F.when(first, F.col(c)).otherwise(0.0).alias(f"{c}_found") for c in ("tokens", "known", "base", "score")),
        F.col("word.token").alias("token"),
        F.col("word.times").alias("times"),
    )
    joined = parts.join(scored, "token", "left")
    sums = {c: F.sum(F.col(f"{c}_found") + F.coalesce(F.col("times") * F.col(c), F.lit(0.0))) for c in ("known", "base", "score")}
    return (
        joined.groupBy("row", key, "held_out")
        .agg(F.sum("tokens_found").alias("n_tokens"), *(total.alias(name) for name, total in sums.items()))
        .select(
            F.col(key),
            "held_out",
            F.col("n_tokens").cast("long"),
            F.col("known").cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
            "score",
        )
    )
