"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the regular forms. A character-level tagger learns from the spans that
they label and adds forms that the patterns miss, such as phone numbers without a country
code. The tagger is a bidirectional LSTM whose scores a conditional random field (CRF)
turns into the best tag sequence.

Every kind contains a digit or an @, so the tagger only reads text near those characters.
It reads in overlapping windows. Each character takes its tag from the window in which it
lies furthest from an edge, so a span may cross windows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from winback.llm.texts import annotate, batch_of, slices, utf8
from winback.llm.tagger import Tagger, train_tagger
from winback.session import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBER = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

#: Characters in a window, and how far the next one starts from it.
WINDOW = 64
STRIDE = 32
#: Windows for training that one text gives for each kind, and as many without any span.
PER_TEXT = 3


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive); ``base`` if a fixed pattern found it."""

    kind: str
    start: int
    end: int
    base: bool


def digits(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def passes_luhn(number: str) -> bool:
    values = [int(c) for c in number if c in "0123456789"][::-1]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def addresses(text: str) -> list[tuple[int, int]]:
    found = []
    for run in DOTTED_NUMBER.finditer(text):
        parts = [m.span() for m in re.finditer("[0-9]+", run[0])]
        for i in range(0, len(parts) - 3, 4):
            values = [run[0][a:b].lstrip("0") or "0" for a, b in parts[i : i + 4]]
            if all(len(v) <= 3 and int(v) <= 255 for v in values):
                found.append((run.start() + parts[i][0], run.start() + parts[i + 3][1]))
    return found


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and then by position."""
    if not TRIGGER.search(text):
        return []
    cards = [m.span() for m in CARD.finditer(text) if 13 <= digits(m[0]) <= 19 and passes_luhn(m[0])]
    phones = [m.span() for m in PHONE.finditer(text) if 9 <= digits(m[0]) <= 15]
    by_kind = zip(KINDS, (emails(text), addresses(text), cards, phones), strict=True)
    return [Span(kind, start, end, True) for kind, places in by_kind for start, end in places]


def window_starts(text: str) -> list[int]:
    """Starts of the windows that cover every digit and @ with text around it."""
    starts: list[int] = []
    for match in TRIGGER.finditer(text):
        first = max(0, match.start() // STRIDE - 1) * STRIDE
        starts += [s for s in (first, first + STRIDE) if s < len(text) and (not starts or s > starts[-1])]
    return starts


def char_codes(text: str, start: int) -> np.ndarray:
    """Codes of one window: ASCII as it is, 1 for other characters, 0 behind the end."""
    codes = np.frombuffer(text[start : start + WINDOW].encode("utf-32-le", "replace"), "<u4")
    return np.pad(np.where(codes < 128, np.maximum(codes, 1), 1), (0, WINDOW - len(codes)))


def plausible(kind: str, text: str) -> bool:
    """Whether a span that only the tagger found can be of its kind at all."""
    count = digits(text)
    return {
        "email": "@" in text and len(text) >= 5,
        "ip": text.count(".") == 3 and 4 <= count <= 12,
        "card": 13 <= count <= 19 and passes_luhn(text),
        "phone": 9 <= count <= 15,
    }[kind]


def tagged_spans(text: str, starts: list[int], tags: np.ndarray) -> list[Span]:
    """Spans from the windows' tags, each character tagged by the window it is most central in."""
    quarter = (WINDOW - STRIDE) // 2
    known = set(starts)
    merged: dict[int, int] = {}
    for start, row in zip(starts, tags, strict=True):
        for i in np.flatnonzero(row).tolist():
            central = quarter <= i < WINDOW - quarter
            if central or (i < quarter and start - STRIDE not in known) or (i >= WINDOW - quarter and start + STRIDE not in known):
                merged[start + i] = int(row[i])
    spans: list[list[int]] = []
    for place in sorted(merged):
        if spans and spans[-1][2] == place and spans[-1][0] == merged[place]:
            spans[-1][2] += 1
        else:
            spans.append([merged[place], place, place + 1])
    found = []
    for tag, start, end in spans:
        inner = text[start:end].strip(" .,;:-\n")
        start += text[start:end].find(inner)
        if plausible(KINDS[tag - 1], inner):
            found.append(Span(KINDS[tag - 1], start, start + len(inner), False))
    return found


def find_spans(texts: list[str], tagger: Tagger | None) -> list[list[Span]]:
    """All spans of each text, by kind and position; tagged ones only where no pattern matched."""
    found = [pattern_spans(t) for t in texts]
    if tagger is None:
        return found
    starts = [window_starts(t) for t in texts]
    places = [(i, s) for i, own in enumerate(starts) for s in own]
    tags = np.zeros((len(places), WINDOW), np.int8)
    for first in range(0, len(places), 1024):
        tags[first : first + 1024] = tagger.tag(np.array([char_codes(texts[i], s) for i, s in places[first : first + 1024]]))
    first = 0
    for i, own in enumerate(starts):
        if own:
            taken = bytearray(len(texts[i]))
            for _, start, end, _ in found[i]:
                taken[start:end] = b"\1" * (end - start)
            added = tagged_spans(texts[i], own, tags[first : first + len(own)])
            found[i] += [span for span in added if 1 not in taken[span.start : span.end]]
            found[i].sort(key=lambda s: (KINDS.index(s.kind), s.start))
        first += len(own)
    return found


def variants(text: str, spans: list[Span]) -> list[tuple[str, list[Span]]]:
    """A labelled text as it is, and with its phone numbers written without a country code."""
    lost = np.zeros(len(text) + 1, np.int64)
    for span in spans:
        code = re.match(r"\+[0-9]+[ .-]*", text[span.start : span.end]) if span.kind == "phone" else None
        if code and digits(text[span.start + code.end() : span.end]) >= 6:
            lost[span.start + 1 : span.start + code.end() + 1] = 1
    if not lost.any():
        return [(text, spans)]
    local = "".join(c for c, gone in zip(text, lost[1:].tolist(), strict=True) if not gone)
    before = np.cumsum(lost).tolist()
    return [(text, spans), (local, [s._replace(start=s.start - before[s.start], end=s.end - before[s.end]) for s in spans])]


def examples(text: str) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Some windows (characters and their tags) for each tag that the text has, and for 0 some without spans."""
    found: dict[int, list] = {}
    for sample, spans in variants(text, pattern_spans(text)):
        labels = np.zeros(len(sample) + WINDOW, np.int8)
        for span in spans:
            labels[span.start : span.end] = 1 + KINDS.index(span.kind)
        places: dict[int, list[int]] = {}
        for start in window_starts(sample):
            for tag in {*labels[start : start + WINDOW].tolist()} - {0} or {0}:
                places.setdefault(tag, []).append(start)
        for tag, starts in places.items():
            chosen = random.Random(0).sample(starts, min(PER_TEXT, len(starts)))
            found.setdefault(tag, []).extend((char_codes(sample, s), labels[s : s + WINDOW]) for s in chosen)
    return found


def learn_tagger(docs: DataFrame, text: str = "text", sample_texts: int = 500, windows: int = 2000) -> Tagger | None:
    """A tagger trained on spans that the patterns label in a bounded sample.

    For each kind, the sample has the ``sample_texts`` texts with such a span that have the
    smallest hashes, each once, and as many of all texts with a digit or @ for windows without
    spans. Each text gives a few windows. Up to ``windows`` are used, from all kinds in turn, so
    neither a common kind nor texts full of other numbers displace a rare kind. Without any
    labelled span there is nothing to learn, and the result is None.
    """
    texts = docs.select(F.col(text).cast("string").alias("sample")).where(F.col("sample").rlike("[0-9@]"))
    texts = texts.select(F.xxhash64("sample").alias("order"), "sample")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("order", pa.int64()), ("tag", pa.int32())])
        for batch in slices(batches):
            spans = [pattern_spans(t.decode()) for t in utf8(batch.column(1))]
            orders = batch.column(0).to_pylist()
            yield batch_of([(o, tag) for o, own in zip(orders, spans, strict=True) for tag in {0, *(1 + KINDS.index(s.kind) for s in own)}], schema)

    marked = reliable_checkpoint(texts.mapInArrow(mark, "order long, tag int"))
    last = {}
    for tag in range(len(KINDS) + 1):
        first_texts = marked.where(F.col("tag") == tag).select("order").distinct().orderBy("order").limit(sample_texts)
        last[tag] = first_texts.agg(F.max("order")).first()[0]
    if all(last[tag] is None for tag in range(1, len(KINDS) + 1)):
        return None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("order", pa.int64()), ("tag", pa.int32()), ("codes", pa.binary()), ("tags", pa.binary())])
        for batch in slices(batches):
            rows = []
            for order, sample in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                for tag, found in examples(sample.decode()).items():
                    if last[tag] is not None and order <= last[tag]:
                        codes, tags = zip(*found, strict=True)
                        rows.append((order, tag, np.array(codes, np.uint8).tobytes(), np.array(tags, np.int8).tobytes()))
            yield batch_of(rows, schema)

    near = texts.where(F.col("order") <= max(o for o in last.values() if o is not None))
    rows = near.mapInArrow(cut, "order long, tag int, codes binary, tags binary").distinct().toArrow().to_pylist()
    by_tag: dict[int, list] = {tag: [] for tag in last}
    for row in sorted(rows, key=lambda r: (r["order"], r["tag"])):
        codes, tags = (np.frombuffer(row[name], np.uint8).reshape(-1, WINDOW) for name in ("codes", "tags"))
        by_tag[row["tag"]].extend(zip(codes, tags, strict=True))
    chosen = [pair for pair in chain.from_iterable(zip_longest(*by_tag.values())) if pair is not None][:windows]
    codes, tags = (np.array(x, np.int64) for x in zip(*chosen, strict=True))
    return train_tagger(codes, tags, len(KINDS) + 1)


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("base", T.BooleanType()),
        ]
    )
)


def find_personal_data(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end, base) of every whole text.

    Positions count characters. A null or empty text has no spans. Repeated rows are treated
    alike, and an empty table gives an empty result.
    """

    def run(texts: list[bytes]) -> list[pa.Array]:
        spans = find_spans([t.decode() for t in texts], tagger)
        return [pa.array([[s._asdict() for s in own] for own in spans], to_arrow_type(SPANS))]

    return annotate(docs, [key], text, run, [T.StructField("spans", SPANS)])


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as ``<email>``; overlapping spans as one."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with personal data in ``text`` replaced by its kind."""
    position = docs.columns.index(text)

    def run(batches):
        for part in slices(batches):
            column = part.column(position)
            texts = [t.decode() for t in utf8(column)]
            clean = [masked(t, s) for t, s in zip(texts, find_spans(texts, tagger), strict=True)]
            new = pa.array([c if known else None for c, known in zip(clean, column.is_valid().to_pylist(), strict=True)], column.type)
            yield part.set_column(position, part.schema.field(position), new)

    return docs.mapInArrow(run, docs.schema)
