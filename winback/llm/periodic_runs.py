"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a stretch of words with a smallest period, long against that period, that no
neighbouring word extends. Texts are cut into blocks of 8, 16, 32, ... words. A run with a
period from B to 2B - 1 holds a whole block of B words and a copy of it one period later. So
for each block of B words, one convolution gives the squared differences to all places from B
to 2B - 1 words on. Where they add up to zero the block comes again, and the run is followed
from there to both sides. The convolutions are number-theoretic transforms, exact integers
modulo a prime. Stretches whose words don't come again soon enough are left out beforehand.

Many texts are searched together, one behind the other, with a separator of its own after each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from winback.llm.texts import annotate

#: A prime below 2**31 with roots of unity for transforms of up to 2**27 numbers, and one such root's base.
PRIME, GENERATOR = np.uint64(15 * 2**27 + 1), 31
#: Bases of the two checksums by which runs are followed.
BASES = (1_000_003, 1_618_033_989 % int(PRIME))

SMALLEST_BLOCK = 8
#: Numbers in one group of transforms, so that long texts don't multiply memory.
GROUP = 1 << 19


@lru_cache(maxsize=64)
def roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``half`` - 1 of a root of unity of order 2 * ``half``."""
    root = pow(GENERATOR, (int(PRIME) - 1) // (2 * half), int(PRIME))
    return powers(pow(root, -1, int(PRIME)) if inverse else root, half)


def powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        more = min(done, count - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, int(PRIME))) % PRIME
        done += more
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order. Row lengths are powers of two."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(first + second) % PRIME, (first + (PRIME - second)) * roots(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(count, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1] * roots(half, True) % PRIME
        rows = np.stack([(first + second) % PRIME, (first + (PRIME - second)) % PRIME], axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def repeats(words: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks come again: their starts, and distances from ``nearest`` to ``nearest + block - 1``.

    The squared differences of a block b and the words w after it are the sum of b*b, plus that
    of w*w, less twice that of b*w, which is the convolution of w with b read backwards.
    """
    found_starts, found_distances = [], []
    inside = np.arange(block)
    for part in np.array_split(starts, -(-len(starts) * 2 * block // GROUP)) if len(starts) else []:
        blocks = np.zeros((len(part), 2 * block), np.uint64)
        blocks[:, :block] = words[part[:, None] + inside[::-1]]
        after = np.zeros_like(blocks)
        after[:, :-1] = words[part[:, None] + nearest + np.arange(2 * block - 1)]
        products = restore(transform(blocks) * transform(after) % PRIME)[:, block - 1 : -1]
        squares = np.cumsum(after * after % PRIME, axis=1)
        squares = np.concatenate([squares[:, block - 1 : block], squares[:, block:-1] - squares[:, : block - 1]], axis=1)
        own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
        rows, columns = np.nonzero((own + squares + 2 * (PRIME - products)) % PRIME == 0)
        found_starts.append(part[rows])
        found_distances.append(columns + nearest)
    return (np.concatenate(found_starts), np.concatenate(found_distances)) if found_starts else (starts, starts)


class Matcher:
    """How far two places of a text agree, by checksums of its prefixes."""

    def __init__(self, words: np.ndarray) -> None:
        self.size = len(words)
        self.powers = [powers(base, self.size + 1) for base in BASES]
        self.sums = [np.concatenate([[np.uint64(0)], np.cumsum(words * p[:-1] % PRIME)]) for p in self.powers]

    def equal(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``first`` and from ``second`` on, which is not before it, are the same."""
        same = np.ones(len(first), bool)
        for power, total in zip(self.powers, self.sums, strict=True):
            left, right = (total[first + length] - total[first]) % PRIME, (total[second + length] - total[second]) % PRIME
            same &= left * power[second - first] % PRIME == right
        return same

    def reach(self, place: np.ndarray, distance: np.ndarray, forward: bool) -> np.ndarray:
        """Words from ``place`` on, or before it, that equal those ``distance`` further on."""
        least = np.zeros(len(place), np.int64)
        most = self.size - place - distance if forward else place.copy()
        while (open_ := least < most).any():
            middle = np.where(open_, (least + most + 1) // 2, least)
            start = place if forward else place - middle
            same = self.equal(start, start + distance, middle)
            least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
        return least


def find_runs(words: np.ndarray, min_length: int = 24, min_periods: int = 3) -> np.ndarray:
    """Start, length and period of every run, by start and then period.

    ``words`` are numbers from 0 to 2**31 - 2. Runs have at least ``min_length`` words, 24 or
    more, and ``min_periods`` periods, 3 or more.
    """
    if min_length < 3 * SMALLEST_BLOCK or min_periods < 3:
        raise ValueError("runs need at least 24 words and 3 periods")
    size = len(words)
    near = distance_to_same(words)
    padded = matcher = None
    run_end, run_period = np.zeros(size, np.int64), np.ones(size, np.int64)  # of one run that holds the word
    runs = [np.empty((0, 3), np.int64)]
    block, nearest = SMALLEST_BLOCK, 1
    while max(min_length, min_periods * nearest) <= size:
        # every word of a run with such a period has the same word so near, before or after it
        breaks = np.concatenate([[-1], np.flatnonzero(near >= nearest + block), [size]])
        shortest = max(min_length, min_periods * nearest)
        if np.diff(breaks).max() > shortest:
            if matcher is None:
                matcher = Matcher(words.astype(np.uint64) + np.uint64(1))
            starts = np.arange(0, size, block)
            following = np.searchsorted(breaks, starts)
            end = breaks[np.minimum(following, len(breaks) - 1)]
            fits = (end - starts >= block + nearest) & (end - breaks[following - 1] > shortest)
            if padded is None or len(padded) < size + nearest + 3 * block:
                padded = np.concatenate([words.astype(np.uint64), np.zeros(nearest + 3 * block, np.uint64)])
            start, distance = repeats(padded, starts[fits], block, nearest)
            # copies within a run, at a multiple of its period, lead to that run again
            new = (start + distance + block > run_end[start]) | (distance % run_period[start] > 0)
            new &= start + distance + block <= size
            start, distance = start[new], distance[new]
            first = start - matcher.reach(start, distance, forward=False)
            length = start + matcher.reach(start, distance, forward=True) + distance - first
            long = length >= np.maximum(min_length, min_periods * distance)
            runs.append(np.unique(np.stack([first, length, distance], axis=1)[long], axis=0))
            for begin, words_in_run, period in runs[-1][::-1].tolist():
                run_end[begin : begin + words_in_run] = begin + words_in_run
                run_period[begin : begin + words_in_run] = period
        nearest, block = (SMALLEST_BLOCK, block) if nearest == 1 else (2 * nearest, 2 * block)
    # multiples of a run's period give the same stretch; the smallest is its period
    found = np.unique(np.concatenate(runs), axis=0)
    first_of_stretch = np.ones(len(found), bool)
    first_of_stretch[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first_of_stretch]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def distance_to_same(words: np.ndarray) -> np.ndarray:
    """For each word, how far the nearest equal one is; the number of words if there is none."""
    order = np.argsort(words, kind="stable")
    gaps = np.where(words[order[1:]] == words[order[:-1]], np.diff(order), len(words))
    near = np.full(len(words), len(words), np.int64)
    near[order[1:]] = gaps
    near[order[:-1]] = np.minimum(near[order[:-1]], gaps)
    return near


def texts_with_runs(texts: list[bytes]) -> Iterator[tuple[list[dict], bytes]]:
    """Runs of each text, and the text without what its runs repeat."""
    words = [text.split() for text in texts]
    lengths = np.array([*map(len, words)])
    numbers: dict[bytes, int] = {}
    ids = np.empty(lengths.sum() + len(texts), np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    for begin, own in zip(begins.tolist(), words, strict=False):
        ids[begin : begin + len(own)] = [numbers.setdefault(word, len(numbers)) for word in own]
    ids[begins[1:] - 1] = np.arange(len(texts)) + len(numbers)
    runs = find_runs(ids)
    firsts = np.searchsorted(runs[:, 0], begins)
    for i, own in enumerate(words):
        mine = runs[firsts[i] : firsts[i + 1]] - [begins[i], 0, 0]
        if len(mine):
            changes = np.zeros(len(own) + 1, np.int64)
            np.add.at(changes, mine[:, 0] + mine[:, 2], 1)
            np.add.at(changes, mine[:, 0] + mine[:, 1], -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(changes[:-1]) == 0)]
        yield [{"start": s, "length": n, "period": p} for s, n, p in mine.tolist()], b" ".join(own)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All periodic runs of every whole text, and the text with each run cut to its first period.

    Words are what ASCII white space separates, numbered from 0. Returns ``key``, ``runs`` (array
    of ``start``, ``length`` and ``period``, by start and then period) and ``collapsed`` (the words
    that no run repeats, joined by one space). A null or empty text has no runs and stays empty.
    Repeated rows are treated alike, other columns are ignored, and an empty table gives an empty
    result.
    """
    run_type = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in run_type.names]))

    def run(texts: list[bytes]) -> list[pa.Array]:
        runs, collapsed = zip(*texts_with_runs(texts), strict=True)
        return [pa.array(runs, runs_type), pa.array([c.decode() for c in collapsed], pa.string())]

    return annotate(docs, [key], text, run, [T.StructField("runs", T.ArrayType(run_type)), T.StructField("collapsed", T.StringType())])
