"""Token counts under a unigram vocabulary, without building the tokens.

The most probable segmentation is found by dynamic programming over the vocabulary matches
that an Aho-Corasick automaton lists. Each position carries the best score and the number
of pieces behind it, nothing else. Ties go to the segmentation whose last piece is longer,
as in the tokenizer libraries. A character without a piece costs ten less than the rarest
piece and counts as its UTF-8 bytes.
"""

from __future__ import annotations


import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from winback.llm.piece_codec import segments
from winback.llm.texts import Memo, annotate, prepared
from winback.llm.vocabulary import log_probabilities

#: How much less likely than the rarest piece an unknown character is (natural log).
UNKNOWN_PENALTY = 10.0


class TokenCounter:
    def __init__(self, model: bytes) -> None:
        scores, _ = log_probabilities(model)
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known = {piece for piece in scores if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.segment_count = Memo(self._count_segment)

    def _count_segment(self, segment: str) -> int:
        size = len(segment) + 1
        best, count, done = [0.0] + [float("-inf")] * (size - 1), [0] * size, 0

        def skip_unknown(end: int) -> None:
            """Steps over characters up to ``end`` that have no piece of their own."""
            for i in range(done, end):
                if segment[i] not in self.known and (score := best[i] + self.unknown) > best[i + 1]:
                    best[i + 1], count[i + 1] = score, count[i] + len(segment[i].encode())

        for last, (length, score) in self.automaton.iter(segment):
            if last > done:
                skip_unknown(last)
                done = last
            start = last + 1 - length
            if (score := best[start] + score) > best[last + 1]:
                best[last + 1], count[last + 1] = score, count[start] + 1
        skip_unknown(size - 1)
        return count[-1]

    def count(self, text: str) -> int:
        return sum(map(self.segment_count.__getitem__, segments(text)))


def count_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens`` of every whole text.

    A null or empty text has 0 tokens. Repeated rows are counted alike, and an empty table
    gives an empty result.
    """

    def run(texts: list[bytes]) -> list[pa.Array]:
        counter = prepared(TokenCounter, model)
        return [pa.array([counter.count(t.decode()) for t in texts], pa.int64())]

    return annotate(docs, [key], text, run, [T.StructField("n_tokens", T.LongType())])
