"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of sample words. A text is parsed
greedily into the longest phrases that the automaton knows. The language that needs the
fewest phrases per letter explains the text best. Phrases end at word ends, so each distinct
word is parsed once per language and its phrase counts are reused.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.llm.texts import Memo, annotate, keep_where, packed, prepared

UNKNOWN = "und"

#: Words of each language that a model learned: (language, words) pairs.
Samples = tuple[tuple[str, tuple[str, ...]], ...]


def letters(word: str) -> str:
    """The word's letters in lower case behind a space that marks its start; empty without letters."""
    kept = "".join(filter(str.isalpha, word.lower()))
    return f" {kept}" if kept else ""


class SuffixAutomaton:
    """All substrings of the words given; ``phrases`` parses a word into the longest of them."""

    def __init__(self, words: tuple[str, ...]) -> None:
        self.steps: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        for word in words:
            state = 0
            for char in word:
                state = self._extend(state, char)

    def _new(self, steps: dict[str, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _split(self, state: int, char: str) -> int:
        """The state behind ``char``, holding only substrings as short as ``state`` leads to."""
        target = self.steps[state][char]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(dict(self.steps[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(char) == target:
            self.steps[state][char] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, char: str) -> int:
        if char in self.steps[state]:
            return self._split(state, char)
        new = self._new({}, 0, self.length[state] + 1)
        while state >= 0 and char not in self.steps[state]:
            self.steps[state][char] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, char)
        return new

    def phrases(self, word: str) -> int:
        steps, state, count = self.steps, 0, 0
        for char in word:
            following = steps[state].get(char) if state else None
            if following is None:  # a new phrase begins here
                count += 1
                following = steps[0].get(char, 0)
            state = following
        return count


class LanguageModel:
    def __init__(self, samples: Samples) -> None:
        self.languages = [language for language, _ in samples]
        self.automata = [SuffixAutomaton(words) for _, words in samples]
        self.counts = Memo(self._count, limit=1 << 25)

    def _count(self, word: bytes) -> bytes:
        """Letters of the word, then its phrases in each language."""
        if text := letters(word.decode()):
            return packed([len(text) - 1, *(a.phrases(text) for a in self.automata)])
        return bytes(4 * (len(self.automata) + 1))

    def predict(self, text: bytes) -> tuple[str, float]:
        """The best language, and by which share it needs fewer phrases than the next one."""
        data = b"".join(map(self.counts.__getitem__, text.split()))
        found, *phrases = np.frombuffer(data, "<u4").reshape(-1, len(self.automata) + 1).sum(axis=0).tolist()
        if not found or not phrases:
            return UNKNOWN, 0.0
        first, *others = sorted(range(len(phrases)), key=phrases.__getitem__)
        return self.languages[first], 1 - phrases[first] / phrases[others[0]] if others else 1.0


def learn_languages(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 100,
    letters_per_text: int = 100_000,
    letters_per_language: int = 60_000,
) -> Samples:
    """Sample words of each language in the column ``language``.

    Every label is learned, from a bounded sample: the ``texts_per_language`` texts with the smallest
    hashes, of longer texts a piece of ``letters_per_text`` characters from anywhere in them, and of
    their words the most frequent, up to ``letters_per_language`` letters. Equal texts count once.
    Null and empty texts and null labels are not learned from.
    """
    texts = (
        labelled.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("sample"))
        .where("language is not null and length(sample) > 0")
        .withColumn("order", F.xxhash64("sample"))
    )
    # Hashes are spread evenly, so a share of their range holds a few times as many texts as are needed.
    # Broadcasts hold one row per language, far less than the model that every task gets.
    distinct = texts.select("language", "order").distinct()
    share = F.least(F.lit(1.0), 4.0 * texts_per_language / F.count("*"))
    bounds = distinct.groupBy("language").agg((share * 2.0**64 - 2.0**63).alias("bound"))
    first = Window.partitionBy("language").orderBy("order")
    ranked = distinct.join(F.broadcast(bounds), "language").where(F.col("order") <= F.col("bound")).withColumn("place", F.row_number().over(first))
    last = ranked.where(F.col("place") <= texts_per_language).groupBy("language").agg(F.max("order").alias("last"))
    begin = (F.pmod("order", F.greatest(F.length("sample") - letters_per_text, F.lit(0)) + 1) + 1).cast("int")
    piece = F.substring("sample", begin, F.lit(letters_per_text)).alias("sample")
    rows = texts.join(F.broadcast(last), "language").where("order <= last").select("language", "order", piece).dropDuplicates(["language", "order"])
    words: dict[str, Counter[str]] = {}
    for row in rows.toLocalIterator():
        words.setdefault(row.language, Counter()).update(filter(None, map(letters, row.sample.split())))
    samples = []
    for name, counts in sorted(words.items()):
        ranked = sorted(counts, key=lambda w: (-counts[w], w))
        ends = np.cumsum([len(w) for w in ranked])
        samples.append((name, tuple(ranked[: int(np.searchsorted(ends, letters_per_language, "right"))])))
    return tuple(samples)


def identify_languages(docs: DataFrame, samples: Samples, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter gets ``und`` with score 0, as does every text if no
    language was learned. Between equals the alphabetically first language wins. Repeated
    rows are treated alike, and an empty table gives an empty result.
    """

    def run(texts: list[bytes]) -> list[pa.Array]:
        names, scores = zip(*map(prepared(LanguageModel, samples).predict, texts), strict=True)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return annotate(docs, keep, text, run, fields)


def keep_identified(docs: DataFrame, samples: Samples, text: str = "text", min_score: float = 0.02) -> DataFrame:
    """The rows, with all columns, whose text is clearly in one of the learned languages."""

    def clear(texts: list[bytes]) -> pa.Array:
        found = map(prepared(LanguageModel, samples).predict, texts)
        return pa.array([name != UNKNOWN and score >= min_score for name, score in found], pa.bool_())

    return keep_where(docs, text, clear)
