"""Text quality rules: plain word and line counts, and how well a public tokenizer fits a text.

Good prose has a narrow range of letters per token, few characters that fall back to bytes,
and a varied mix of tokens. Repeated filler has low token entropy. Symbols stuck to words and
menus full of separators take tokens that hold no letters. Digits are left out, as good texts
hold long numbers too.

How many letters a token holds depends on the language, so the accepted range comes from the
texts themselves: their median, and how far they usually lie from it. The fewer tokens a text
has, the further it may lie from the median.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.llm.texts import Memo, annotate, packed, prepared
from winback.session import work_dir


class Limits(NamedTuple):
    """Fixed limits for one script."""

    max_byte_share: float
    #: In bits per token; a short text needs ``SHORT_ENTROPY`` of the most that it can have.
    min_entropy: float


#: By the first word of the Unicode names of a script's letters.
LIMITS = {
    "LATIN": Limits(0.1, 4.5),
    "CYRILLIC": Limits(0.1, 4.5),
    "GREEK": Limits(0.2, 4.0),
}
OTHER_SCRIPTS = Limits(0.9, 4.0)
SHORT_ENTROPY = 0.6

#: Standard deviations that a text's letters per token may lie from the median.
MAX_DEVIATIONS = 5
#: Deviations shrink with the root of the tokens, up to this many; longer texts differ by topic.
STEADY_TOKENS = 256
#: The least standard deviation of one token's letters, should most texts be copies of a few.
MIN_SPREAD = 0.5
#: A language with fewer different texts is judged by the texts of its script.
MIN_TEXTS = 50

#: Words in a window for repeats, and the limits of the base rules.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

FIELDS = {
    "n_words": T.LongType(),
    "word_chars": T.LongType(),
    "n_symbols": T.LongType(),
    "n_dup_lines": T.LongType(),
    "n_repeat_words": T.LongType(),
    "chars_per_token": T.DoubleType(),
    "n_letters": T.LongType(),
    "n_text_tokens": T.LongType(),
    "byte_share": T.DoubleType(),
    "token_entropy": T.DoubleType(),
    "script": T.StringType(),
    "base_failed": T.BooleanType(),
    "within_limits": T.BooleanType(),
}


def script_of(word: str) -> str:
    """The script of a word's first letter, or an empty text."""
    letter = next(filter(str.isalpha, word), None)
    return unicodedata.name(letter, "OTHER").split()[0] if letter else ""


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five that occurs more than once."""
    if len(words) <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - WINDOW + 1
    windows = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + count]
        windows ^= windows >> np.uint64(29)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


class QualityRules:
    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.processor.get_piece_size()
        self.byte_ids = np.array([i for i in range(self.size) if self.processor.is_byte(i)])
        pieces = map(self.processor.id_to_piece, range(self.size))
        self.digit_ids = np.array([i for i, piece in enumerate(pieces) if piece.strip("\u2581").isdigit()], int)
        self.facts = Memo(self._word_facts, limit=1 << 25)

    def _word_facts(self, word: bytes) -> tuple[bytes, str, int]:
        text = word.decode()
        return packed(self.processor.encode(text)), script_of(text), sum(map(str.isalpha, text))

    def judge(self, text: bytes) -> tuple:
        """The values of ``FIELDS`` for one text."""
        words = text.split()
        if not words:
            return 0, 0, 0, 0, 0, 0.0, 0, 0, 0.0, 0.0, "", True, False
        ids, scripts, letters = zip(*map(self.facts.__getitem__, words), strict=True)
        counts = np.bincount(np.frombuffer(b"".join(ids), "<i4"), minlength=self.size)
        total = int(counts.sum())
        shares = counts[counts > 0] / total
        entropy = -float(shares @ np.log2(shares))
        word_chars = len(text.translate(None, WHITE_SPACE).decode())
        byte_share = float(counts[self.byte_ids].sum()) / total
        named = Counter(scripts)
        named.pop("", None)
        script = min(named, key=lambda s: (-named[s], s)) if named else ""
        limits = LIMITS.get(script, OTHER_SCRIPTS)
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
        fits = (
            bool(script)
            and byte_share <= limits.max_byte_share
            and entropy >= min(limits.min_entropy, SHORT_ENTROPY * np.log2(total))
        )
        return (
            len(words),
            word_chars,
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeats,
            word_chars / total,
            sum(letters),
            total - int(counts[self.digit_ids].sum()),
            byte_share,
            entropy,
            script,
            failed,
            bool(fits),
        )


def letter_bands(figures: DataFrame) -> DataFrame:
    """The usual letters per token: ``centre`` and ``spread`` by ``script`` and ``lang``.

    A null ``lang`` stands for all texts of the script. Equal texts count once, so that copies
    have no weight. ``texts`` tells how many different ones there are.
    """
    groups = F.explode(F.array(F.struct("script", "lang"), F.struct("script", F.lit(None).cast("string").alias("lang"))))
    measured = (
        figures.where("within_limits and not base_failed and n_text_tokens > 0")
        .select("digest", "n_letters", "n_text_tokens", groups.alias("of"))
        .distinct()
        .select("of", F.round(F.col("n_letters") / F.col("n_text_tokens"), 3).alias("letters"), F.least("n_text_tokens", F.lit(STEADY_TOKENS)).alias("tokens"))
    )
    centres = measured.groupBy("of").agg(F.percentile("letters", 0.5).alias("centre"), F.count("*").alias("texts"))
    distance = F.round(F.abs(F.col("letters") - F.col("centre")) * F.sqrt("tokens"), 2)
    # Half of all normally distributed values lie within 1 / 1.4826 standard deviations.
    spread = F.greatest(F.lit(MIN_SPREAD), 1.4826 * F.percentile(distance, 0.5))
    spreads = measured.join(F.broadcast(centres), "of").groupBy("of", "centre", "texts").agg(spread.alias("spread"))
    return spreads.select("of.script", "of.lang", "centre", "spread", "texts")


def judged(docs: DataFrame, model: bytes, keep: list[str], text: str, lang: str | None) -> tuple[DataFrame, list[Column]]:
    """A table with the columns of ``FIELDS`` and the verdict ``kept``, and in it the columns ``keep``."""

    def run(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(column) for column in zip(*map(prepared(QualityRules, model).judge, texts), strict=True)]

    language = F.col(lang) if lang else F.lit(None)
    names = {name: f"row_{i}" for i, name in enumerate(dict.fromkeys([*keep, text]))}  # none clashes with a result
    source = docs.select(*[F.col(name).alias(own) for name, own in names.items()], language.cast("string").alias("lang"), F.xxhash64(text).alias("digest"))
    rows = [names[name] for name in keep]
    path = f"{work_dir(docs.sparkSession, 'text_quality')}/figures"
    annotate(source, [*rows, "lang", "digest"], names[text], run, [T.StructField(name, kind) for name, kind in FIELDS.items()]).write.parquet(path)
    figures = docs.sparkSession.read.parquet(path)
    bands_path = f"{work_dir(docs.sparkSession, 'text_quality')}/bands"
    letter_bands(figures).write.parquet(bands_path)
    bands = docs.sparkSession.read.parquet(bands_path)
    own = bands.where(F.col("lang").isNotNull() & (F.col("texts") >= MIN_TEXTS)).select("script", "lang", F.struct("centre", "spread").alias("own"))
    general = bands.where("lang is null").select("script", F.struct("centre", "spread").alias("general"))
    band = F.coalesce("own", "general")
    room = MAX_DEVIATIONS * band["spread"] / F.sqrt(F.least("n_text_tokens", F.lit(STEADY_TOKENS)))
    usual = F.abs(F.col("n_letters") / F.col("n_text_tokens") - band["centre"]) <= room
    good = F.when(F.col("within_limits") & ~F.col("base_failed") & (F.col("n_text_tokens") > 0), usual)
    placed = figures.join(F.broadcast(own), ["script", "lang"], "left").join(F.broadcast(general), "script", "left")
    verdicts = placed.select(*rows, *FIELDS, F.coalesce(good, F.lit(False)).alias("kept"))
    return verdicts, [F.col(names[name]).alias(name) for name in keep]


def judge_quality(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", lang: str | None = None) -> DataFrame:
    """``key``, the columns of ``FIELDS`` and the verdict ``kept`` for every whole text.

    ``lang`` names the column with the texts' languages, if there is one. A null, empty or
    blank text has no words and fails. Repeated rows are judged alike, and an empty table
    gives an empty result.
    """
    verdicts, row = judged(docs, model, [key], text, lang)
    return verdicts.select(*row, *FIELDS, "kept")


def keep_good(docs: DataFrame, model: bytes, text: str = "text", lang: str | None = None) -> DataFrame:
    """The rows whose text passes all rules, with all their columns."""
    verdicts, row = judged(docs, model, docs.columns, text, lang)
    return verdicts.where("kept").select(*row)
