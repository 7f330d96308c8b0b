"""Exact encoding and decoding with a SentencePiece BPE vocabulary.

Encoding keeps, for every prefix of a text, the last token of that prefix's own encoding.
A token that ends at a position is that last token if it can follow the last token of the
prefix before it, which holds when merging the two tokens' joined text gives back just the
two. One such token exists per position, so the ids are read off backwards from the end.
An Aho-Corasick automaton lists the tokens ending at each position.

No vocabulary piece has a space after another character. So no merge crosses from a word
into the space behind it, and each run of spaces with its word is encoded once and reused.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from winback.llm.texts import Memo, annotate, packed, prepared
from winback.llm.vocabulary import SPACE, pieces_of

SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def segments(text: str) -> list[str]:
    """Runs of spaces, each with the word behind it, of a text with one space put before it."""
    return SEGMENT.findall(SPACE + text.replace(" ", SPACE)) if text else []


class PieceCodec:
    def __init__(self, model: bytes) -> None:
        self.pieces = pieces_of(model)
        self.follows = Memo(lambda pair: self.merge(pair[0] + pair[1]) == [*pair])
        self.segment_ids = Memo(self._encode_segment)
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces.ids:
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging as defined: the best-ranked pair first, the leftmost among equals."""
        parts, ranks = [*text], self.pieces.ranks
        while len(parts) > 1:
            options = [ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(options)
            if best == 1 << 40:
                break
            i = options.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _encode_segment(self, segment: str) -> bytes:
        last: list[str | None] = [None] * len(segment)
        follows = self.follows
        for end, token in self.automaton.iter(segment):
            if last[end] is None:
                start = end + 1 - len(token)
                before = last[start - 1] if start else None
                if before is None or follows[before, token]:
                    last[end] = token
        ids, end = [], len(segment) - 1
        while end >= 0:
            if (token := last[end]) is None:  # not in the vocabulary: its bytes are
                ids += [self.pieces.byte_ids[b] for b in reversed(segment[end].encode())]
                end -= 1
            else:
                ids.append(self.pieces.ids[token])
                end -= len(token)
        return packed(ids[::-1])

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.segment_ids.__getitem__, segments(text))), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space that encoding put before the text is taken off again."""
        data = b"".join(map(self.pieces.utf8.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode(errors="replace")


def encode_and_decode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text decoded from them again.

    Returns ``key``, ``ids`` (array of int) and ``decoded``. A null or empty text has no ids
    and decodes to an empty text. Rows with equal texts or keys are encoded alike, and an
    empty table gives an empty result.
    """

    def run(texts: list[bytes]) -> list[pa.Array]:
        codec = prepared(PieceCodec, model)
        ids = [codec.encode(t.decode()) for t in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(map(codec.decode, ids), pa.string())]

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return annotate(docs, [key], text, run, fields)
