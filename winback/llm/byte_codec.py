"""Exact encoding and decoding with a byte-level BPE vocabulary.

Texts are split into words first, each with the space before it. A word starts as one symbol
per byte, linked to its neighbours. A priority queue holds the rank and place of every pair
that can merge; the best-ranked pair merges first, the leftmost among equals. Entries whose
pair has changed meanwhile are skipped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from winback.llm.texts import Memo, annotate, packed, prepared

#: Characters with Unicode's White_Space property.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Words with the space before them; no token crosses their ends.
CHUNK = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")

#: A word of Latin letters, and what follows it up to the next word if that is plain punctuation.
PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")

#: Queue entries are rank << PLACE_BITS | place, so one number orders them; pairs of ids are one number too.
PLACE_BITS = 32
PLACE = (1 << PLACE_BITS) - 1
ID_BITS = 24
#: Marks a symbol that was merged into the one before it; no pair with it can merge.
GONE = (1 << ID_BITS) - 1


def byte_letters() -> dict[str, int]:
    """The byte that each letter of the vocabulary stands for.

    Printable bytes stand for themselves, the others are numbered from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteCodec:
    """Encoder and decoder of a tokenizer definition in JSON."""

    def __init__(self, definition: bytes) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        parsed = json.loads(definition)
        self.ids: dict[str, int] = parsed["model"]["vocab"]
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[self.ids[left] << ID_BITS | self.ids[right]] = rank << PLACE_BITS, self.ids[left + right]
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.split_added = re.compile("|".join(map(re.escape, self.added)) or "(?!)")

        letters = byte_letters()
        self.letters = {b: letter for letter, b in letters.items()}
        self.utf8 = {i: bytes(map(letters.__getitem__, token)) for token, i in self.ids.items()}
        self.utf8 |= {i: token.encode() for token, i in self.added.items()}

        self.split = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self.words = Memo(self._encode_word)
        self.chunks = Memo(self._encode_chunk)

    def _encode_chunk(self, chunk: str) -> bytes:
        if plain := PLAIN.fullmatch(chunk):
            words = [part.encode().decode("latin-1").translate(self.letters) for part in plain.groups() if part]
        else:
            words = [word for word, _ in self.split(chunk)]
        return b"".join([self.words[word] for word in words])

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word given in byte letters."""
        merges, size = self.merges, len(word)
        symbols = [*map(self.ids.__getitem__, word)]
        before, after = [*range(-1, size - 1)], [*range(1, size + 1)]
        queue = []
        for place in range(size - 1):
            if m := merges.get(symbols[place] << ID_BITS | symbols[place + 1]):
                queue.append(m[0] | place)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            place = entry & PLACE
            other = after[place]
            if other == size:
                continue
            merge = merges.get(symbols[place] << ID_BITS | symbols[other])
            if merge is None or merge[0] != entry - place:  # the pair at this place has changed
                continue
            symbol = symbols[place] = merge[1]
            symbols[other], following = GONE, after[other]
            after[place] = following
            if following < size:
                before[following] = place
                if m := merges.get(symbol << ID_BITS | symbols[following]):
                    heappush(queue, m[0] | place)
            previous = before[place]
            if previous >= 0 and (m := merges.get(symbols[previous] << ID_BITS | symbol)):
                heappush(queue, m[0] | previous)
        return packed([s for s in symbols if s != GONE])

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids; the strings of added tokens become those tokens."""
        parts, start = [], 0
        for found in self.split_added.finditer(text):
            parts += map(self.chunks.__getitem__, CHUNK.findall(text[start : found.start()]))
            parts.append(packed([self.added[found[0]]]))
            start = found.end()
        parts += map(self.chunks.__getitem__, CHUNK.findall(text[start:] if start else text))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.utf8.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encode_and_decode(docs: DataFrame, definition: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text decoded from them again.

    Returns ``key``, ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded``. A null or
    empty text has no ids and decodes to an empty text. Rows with equal texts or keys are
    encoded alike, other columns are ignored, and an empty table gives an empty result.
    """

    def run(texts: list[bytes]) -> list[pa.Array]:
        codec = prepared(ByteCodec, definition)
        ids = [codec.encode(t.decode()) for t in texts]
        return [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())]

    return annotate(docs, [key], text, run, [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
