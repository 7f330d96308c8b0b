"""Packing documents into training sequences by the sum-of-squares rule.

Each document goes, as it comes, into the open sequence (or a new one) that keeps the sum
over fill levels of the squared number of open sequences smallest. An array with the number
of open sequences at each level is all the choice needs. Every task packs its own part of
the table, so nothing is shuffled. When a task ends, or holds ``open_tokens`` tokens in open
sequences, the emptiest ones are cut up to fill the others. The rest goes into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from winback.llm.texts import batch_of, gathered, packed, prepared, slices
from winback.llm.word_tokens import WordTokenizer

#: Bytes of texts that are encoded together, each of their distinct words once.
GROUP_BYTES = 1 << 22


class Piece(NamedTuple):
    """Consecutive ids of a document: ``start`` counts the document's ids before them."""

    document: tuple
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.document, self.start, self.ids[: 4 * length]),
            Piece(self.document, self.start + length, self.ids[4 * length :]),
        )


class Packer:
    """Sum-of-squares packing; ``place`` and ``close`` yield finished sequences of pieces."""

    def __init__(self, size: int, open_tokens: int) -> None:
        self.size, self.open_tokens, self.held = size, open_tokens, 0
        self.open_at = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        if not piece.length:
            return
        level = self._best_level(piece.length)
        window = self.windows[level].pop() if level else []
        self.open_at[level] -= level > 0
        window.append(piece)
        if level + piece.length == self.size:
            self.held -= level
            yield window
            return
        self.windows[level + piece.length].append(window)
        self.open_at[level + piece.length] += 1
        self.held += piece.length
        if self.held > self.open_tokens:
            yield from self.close()

    def _best_level(self, length: int) -> int:
        """The level whose rise by ``length`` adds least to the sum of squares; 0 opens a sequence.

        Among equals the fullest result wins.
        """
        levels = np.flatnonzero(self.open_at[: self.size - length + 1])
        after = np.where(levels + length < self.size, 2 * self.open_at[levels + length] + 1, 0)
        change = after - 2 * self.open_at[levels] + 1
        fresh = 2 * self.open_at[length] + 1
        if not len(levels) or change.min() > fresh:
            return 0
        return int(levels[np.flatnonzero(change == change.min())[-1]])

    def close(self) -> Iterator[list[Piece]]:
        """Empties all open sequences: the emptiest fill up the others, cut where needed."""
        rest = deque(window for level in sorted(self.windows, reverse=True) for window in self.windows[level])
        self.windows.clear()
        self.open_at[:] = 0
        self.held = 0
        while rest:
            window = rest.popleft()
            room = self.size - sum(p.length for p in window)
            while room and rest:
                piece = rest[-1].pop()
                if piece.length > room:
                    piece, left = piece.cut(room)
                    rest[-1].append(left)
                if not rest[-1]:
                    rest.pop()
                window.append(piece)
                room -= piece.length
            if room:
                yield from self._powers_of_two(window)
            else:
                yield window

    def _powers_of_two(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        pieces, total = pieces[::-1], sum(p.length for p in pieces)
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            window = []
            while room:
                piece = pieces.pop()
                if piece.length > room:
                    piece, left = piece.cut(room)
                    pieces.append(left)
                window.append(piece)
                room -= piece.length
            yield window


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    size: int = 2048,
    open_tokens: int = 1 << 22,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Every document is its text's ids and then ``end_id``; a null or empty text is ``end_id``
    alone. Returns ``key``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    (position there, without gaps). Repeated rows are packed each for itself, and an empty
    table gives no pieces.
    """
    source = docs.select(key, F.col(text).cast("string"))
    schema = T.StructType(
        [
            source.schema[0],
            *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    end = packed([end_id])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = prepared(WordTokenizer, tokenizer)
        for part in gathered(slices(batches), GROUP_BYTES):
            for name, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1)), strict=True):
                yield Piece((name, len(ids) // 4 + 1), 0, ids + end)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = Packer(size, open_tokens)
        for document in documents(batches):
            yield from packer.place(document)
        yield from packer.close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        types = to_arrow_schema(schema)
        rows, held = [], 0
        for number, window in enumerate(sequences(batches)):
            offset = 0
            for piece in window:
                name, tokens = piece.document
                rows.append((name, piece.start, piece.length, tokens, first + number, offset, piece.ids))
                offset += piece.length
            held += offset
            if held > 1 << 20:
                yield batch_of(rows, types)
                rows, held = [], 0
        yield batch_of(rows, types)

    return source.mapInArrow(run, schema)
