"""Token ids of many texts at a time, for byte-pair vocabularies that mark the ends of words.

Texts are cut into pieces at white space and between a letter and punctuation. Each distinct
piece of a group of texts is encoded once. Words of Latin letters are merged here, all
together; the tokenizers library encodes the other pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from winback.llm.byte_codec import byte_letters
from winback.llm.texts import Memo, packed

#: Words that are merged here; with at most two bytes a letter, their places fit into PLACE_BITS.
PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]{1,40}$"
#: A pair is its merge's rank << PLACE_BITS | its place in the word, so the least one merges first.
PLACE_BITS = 8
#: From here on, a pair cannot merge.
NEVER = 1 << 30
#: Words that are merged together, few enough for the processor's caches.
TOGETHER = 1 << 14

SPACE, LETTER, MARK, OTHER = range(4)
#: UTF-8 of the letters À to ÿ starts with this byte; × and ÷ among them have these second bytes.
TWO_BYTES, SIGNS = 0xC3, (0x97, 0xB7)


class PairMerger:
    """Merges the symbols of many words, one pair of each word at a time.

    All words with equally many symbols stand side by side, a column each, between two rows of
    a symbol that never merges. A merge shortens a word by one, so the words that are one
    symbol shorter join them for the next step.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        """Ids of the pairs that can merge, best first, and of what they become."""
        self.merged = merged.astype(np.int32)
        self.border = int(max(left.max(), right.max(), merged.max())) + 1
        self._index(left, right)

    def _index(self, left: np.ndarray, right: np.ndarray) -> None:
        """Puts the pair (a, b) at ``shift[a] + b``; shifts are drawn until no two pairs meet."""
        room = 1 << (8 * len(left)).bit_length()
        self.shift = np.zeros(self.border + 1, np.int64)
        self.owner = np.full(room + self.border + 1, -1, np.int32)
        self.rank = np.full(len(self.owner), NEVER, np.int32)
        order = np.argsort(left, kind="stable")
        rows = np.split(order, np.flatnonzero(np.diff(left[order])) + 1)
        draw = np.random.default_rng(0)
        for ranks in sorted(rows, key=len, reverse=True):
            places = right[ranks]
            shift = 0
            while (self.owner[places + shift] >= 0).any():
                shift = int(draw.integers(room))
            self.shift[left[ranks[0]]] = shift
            self.owner[places + shift] = left[ranks[0]]
            self.rank[places + shift] = ranks << PLACE_BITS

    def _pairs(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        slot = self.shift[left] + right
        return np.where(self.owner[slot] == left, self.rank[slot], NEVER) + place.astype(np.int32)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        starts = np.cumsum(lengths) - lengths
        result, counts = np.full(len(symbols), -1, np.int32), np.zeros(len(lengths), np.int64)
        longest = int(lengths.max(initial=0))
        order = np.argsort(lengths, kind="stable")
        bounds = np.searchsorted(lengths[order], np.arange(longest + 2))
        words = order[:0]
        columns, pairs = np.empty((longest + 2, 0), np.int32), np.empty((longest + 1, 0), np.int32)
        for size in range(longest, 0, -1):
            rows = np.arange(size + 1)[:, None]
            joining = order[bounds[size] : bounds[size + 1]]
            new = np.full((size + 2, len(joining)), self.border, np.int32)
            new[1:-1] = symbols[starts[joining] + rows[:-1]]
            words = np.concatenate([words, joining])
            columns = np.hstack([columns, new])
            pairs = np.hstack([pairs, self._pairs(new[:-1], new[1:], rows)])

            best = pairs.min(axis=0)
            done = best >= NEVER
            result[starts[words[done]] + rows[:-1]] = columns[1:-1, done]
            counts[words[done]] = size
            going = np.flatnonzero(~done)
            words, best, columns, pairs = words[going], best[going], columns[:, going], pairs[:, going]

            place, every = (best & ((1 << PLACE_BITS) - 1)).astype(np.int64), np.arange(len(words))
            symbol = self.merged[best >> PLACE_BITS]
            kept = rows <= place
            columns = np.where(kept, columns[:-1], columns[1:])
            columns[place, every] = symbol
            pairs = np.where(kept[:-1], pairs[:-1], pairs[1:] - 1)
            pairs[place, every] = self._pairs(symbol, columns[place + 1, every], place)
            pairs[place - 1, every] = self._pairs(columns[place - 1, every], symbol, place - 1)
        return result[result >= 0], counts


class WordTokenizer:
    """Ids of texts under a tokenizer definition in JSON.

    For tokenizers that lower-case, split at white space and keep letters apart from
    punctuation.
    """

    def __init__(self, definition: bytes) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        parsed = json.loads(definition)
        model, added = parsed["model"], "".join(t["content"] for t in parsed["added_tokens"])
        ids, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        joined = [a + b for a, b in merges]
        self.merger = PairMerger(*(np.array([ids[t] for t in part]) for part in (*zip(*merges, strict=True), joined)))
        letters = sorted(byte_letters().items(), key=lambda item: item[1])
        self.inner = np.array([ids[letter] for letter, _ in letters], np.int32)
        self.last = np.array([ids[letter + end] for letter, _ in letters], np.int32)
        self.others = Memo(self._encode_other, limit=1 << 24)

        self.kinds = np.full(256, OTHER, np.uint8)
        self.kinds[[*b" \t\n\r\v\f"]] = SPACE
        for byte in range(0x21, 0x7F):
            if chr(byte).isalpha():
                self.kinds[byte] = LETTER
            elif not chr(byte).isdigit() and chr(byte) not in "'" + added:
                self.kinds[byte] = MARK

    def _encode_other(self, piece: str) -> bytes:
        return packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ends, text = flat(pc.utf8_lower(words))
        symbols = self.inner[text]
        symbols[ends[1:] - 1] = self.last[text[ends[1:] - 1]]
        return self.merger.merge(symbols, np.diff(ends))

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and where those of each text begin and end."""
        bounds, text = flat(texts)
        kinds = self.kinds[text]
        second = np.flatnonzero(text == TWO_BYTES) + 1
        kinds[second[~np.isin(text[second], SIGNS)]] = LETTER
        solid = kinds != SPACE
        first = np.ones(len(text) + 1, bool)
        first[1:-1] = (kinds[:-1] == SPACE) | ((kinds[:-1] == LETTER) & (kinds[1:] == MARK))
        first[bounds] = True
        first = first[:-1] & solid
        starts = np.append(np.flatnonzero(first[solid]), np.count_nonzero(solid))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(text[solid])])
        return pieces, np.cumsum([0, *(np.count_nonzero(first[a:b]) for a, b in pairwise(bounds))])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; a null is an empty text."""
        pieces, bounds = self._pieces(texts.fill_null(""))
        coded = pieces.dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary
        plain = pc.match_substring_regex(distinct, PLAIN)
        others = [self.others[piece] for piece in distinct.filter(pc.invert(plain)).to_pylist()]
        words = distinct.filter(plain)
        parts = [self._encode_plain(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        ids = np.concatenate([*(p[0] for p in parts), np.frombuffer(b"".join(others), "<i4")]).astype("<u4")
        is_plain = plain.to_numpy(zero_copy_only=False)
        counts, starts = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        order = np.concatenate([np.flatnonzero(is_plain), np.flatnonzero(~is_plain)])
        counts[order] = np.concatenate([*(p[1] for p in parts), np.array([len(o) // 4 for o in others], np.int64)])
        starts[order] = np.cumsum(counts[order]) - counts[order]
        for begin, end in pairwise(bounds):
            own = codes[begin:end]
            sizes = counts[own]
            ends = np.cumsum(sizes)
            yield ids[np.repeat(starts[own] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and ends, and the UTF-8 bytes of all; there must be no nulls."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1] or bytes(8), np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return bounds - bounds[0], text
