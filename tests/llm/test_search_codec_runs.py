"""Byte-level codec, ranked search, periodic runs and caches against brute force and public libraries.

All texts here are made up for the tests, odd and damaged ones included.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.llm import byte_codec, lexical_search, periodic_runs, texts
from winback.llm.texts import Memo, prepared
from winback.llm.vocabulary import read_file

WORDS = "a the river stone grey winter noise little nobody listens".split()
ODD = [None, "", " \n\t ", "one", "é é 日本語 🤖", "a\x00b\x1fc", "<|endoftext|> it's  <|endoftext", "x" * 20_000, "1 " * 3000, "漢字" * 4000]


@pytest.fixture(scope="module")
def definition() -> bytes:
    return read_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, prose, repeated rows and ids, a null id, and columns named like results."""
    choose = random.Random(3)
    prose = [" ".join(choose.choices(WORDS, k=choose.randrange(1, 90))) for _ in range(60)]
    rows = [*enumerate(ODD), *((100 + i, t) for i, t in enumerate(prose)), (100, prose[0]), (101, "same id"), (None, "no id, river")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit("x") for n in ("score", "ids", "runs", "rank", "terms")})


def test_byte_codec_equals_the_library(docs, definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition.decode())
    coded = byte_codec.encode_and_decode(docs, definition, key="text").collect()
    assert len(coded) == docs.count()
    for row in coded:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_byte_codec_on_random_strings(definition):
    from tokenizers import Tokenizer

    library, codec, choose = Tokenizer.from_str(definition.decode()), byte_codec.ByteCodec(definition), random.Random(5)
    parts = ["a", "b", "'s", "'t", " ", "  ", "\n", "\t", " ", "　", "1", "٣", "é", "漢", "😀", ".", "<|endoftext|>", "<|", "\x1c", "\x85", "՘", "​", "\x00", "the", "ing", "é"]
    for _ in range(5000):
        text = "".join(choose.choices(parts, k=choose.randrange(14)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_broken_utf8_decodes_like_the_library(definition):
    from tokenizers import Tokenizer

    library, codec, choose = Tokenizer.from_str(definition.decode()), byte_codec.ByteCodec(definition), random.Random(6)
    for _ in range(500):
        ids = np.array(choose.choices(range(300), k=8), "<u4")
        assert codec.decode(ids.tobytes()) == library.decode(ids.tolist(), skip_special_tokens=False)


def plain_terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def plain_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(name, Counter(plain_terms(text))) for name, text in docs if plain_terms(text)]
    total = sum(sum(c.values()) for _, c in counted)
    ranks = []
    for item, text in items:
        found = []
        for name, counts in counted:
            size = 10 + 90 * sum(counts.values()) * len(counted) // total
            score = 0
            for term in {*plain_terms(text)} & {*counts}:
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * size))
            if score > 0:
                found.append((-score, name))
        ranks += [(item, rank, name, -score) for rank, (score, name) in enumerate(sorted(found)[:k], 1)]
    return ranks


@pytest.mark.parametrize("block_terms", [1 << 20, 3])
def test_ranks_equal_plain_scoring(spark, docs, block_terms):
    docs = docs.where("doc_id is not null")
    items = [(0, "The river, the STONE river"), (1, None), (2, "winter"), (3, "unheard of"), (4, " ".join(WORDS)), (5, "日本語 é")]
    table = spark.createDataFrame(items, "item_id int, text string").withColumn("score", F.lit(1))
    for k in (1, 4, 100):
        got = lexical_search.rank_documents(docs, table, k, block_terms=block_terms)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(docs.select("doc_id", "text").collect(), items, k))


def test_search_finds_documents_without_an_id_and_nothing_in_empty_tables(spark, docs):
    items = spark.createDataFrame([(0, "no id river")], "item_id int, text string")
    assert None in {r.doc_id for r in lexical_search.rank_documents(docs, items, 100).collect()}
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_reading_lists_from_the_top_gives_exact_scores():
    choose = np.random.default_rng(1)
    for _ in range(300):
        size, k = int(choose.integers(1, 400)), int(choose.integers(1, 12))
        total, lists = np.zeros(size, np.int64), []
        for _ in range(choose.integers(0, 7)):
            members = np.flatnonzero(choose.random(size) < choose.random())
            added = np.sort(choose.integers(0, choose.choice([2, 10, 10**6]), len(members)))[::-1]
            members = choose.permutation(members)
            total[members] += added
            lists.append((members, added))
        found, scores = lexical_search.best_scores(lists, size, k)
        least = max(1, np.sort(total)[-k] if size >= k else 1)
        assert sorted(found.tolist()) == np.flatnonzero(total >= least).tolist()
        assert (scores == total[found]).all()


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    runs: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            known = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in runs)
            if end > start and length >= max(24, 3 * period) and not known:
                runs.append((start, length, period))
            start = end + 1 if end == start else end
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    choose = random.Random(1)
    for _ in range(300):
        words: list[int] = []
        while len(words) < choose.choice([30, 80, 300]):
            pattern = [choose.randrange(choose.choice([2, 3, 50])) for _ in range(choose.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 31, 40]))]
            words += (pattern * 5)[: choose.randrange(1, 4 * len(pattern) + 20)]
            if choose.random() < 0.3:
                words += words[-choose.randrange(1, 60) :]
        assert [*map(tuple, periodic_runs.find_runs(np.array(words)).tolist())] == plain_runs(words)


def test_long_runs_and_many_equal_words():
    half = 30_000
    words = np.concatenate([np.zeros(half, int), [1], np.zeros(half, int)])
    assert periodic_runs.find_runs(words).tolist() == [[0, half, 1], [half + 1, half, 1]]
    pattern = np.random.default_rng(2).integers(0, 9, 7001)
    assert periodic_runs.find_runs(np.tile(pattern, 4)).tolist() == [[0, 4 * 7001, 7001]]


def test_runs_are_cut_to_their_first_period(spark, docs):
    menu = "home about contact " * 10
    texts = [(1, "start " + menu + "end"), (2, menu.replace(" ", "\n")), (3, "plain text"), (4, None)]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 30, 3)] and found[1].collapsed == "start home about contact end"
    assert found[2].collapsed == "home about contact" and found[3].runs == [] and found[3].collapsed == "plain text"
    assert found[4].runs == [] and found[4].collapsed == ""
    assert periodic_runs.collapse_runs(docs).count() == docs.count()
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_caches_are_bounded_by_size():
    memo = Memo(bytes, limit=100_000)
    for size in range(1, 5000):
        assert len(memo[size]) == size
    assert sum(map(len, memo.values())) <= 100_000 and max(map(len, memo.values())) < Memo.LONGEST
    assert memo[7] == bytes(7)


def test_a_replaced_model_is_freed():
    import weakref

    class Model:
        def __init__(self, name: str) -> None:
            self.memo = Memo(self.answer)

        def answer(self, key: str) -> str:
            return key

    first = weakref.ref(prepared(Model, "first"))
    assert first() is prepared(Model, "first")
    prepared(Model, "second")
    assert first() is None


def test_a_task_without_a_model_frees_that_of_earlier_tasks(spark):
    def use_model(batches):
        texts.prepared(str, "model")
        yield from texts.slices(batches)

    def models_left(batches):
        for _ in texts.slices(batches):
            pass
        yield pa.RecordBatch.from_pydict({"id": [len(texts._model)]})

    rows = spark.range(0, 10, 1, 1)
    assert rows.mapInArrow(use_model, "id long").count() == 10
    assert [r.id for r in rows.mapInArrow(models_left, "id long").collect()] == [0]


def test_free_memory_of_large_batches_is_given_back():
    def resident() -> int:
        return int(next(line for line in open("/proc/self/status") if line.startswith("RssAnon")).split()[1]) // 1024

    def batches():
        for _ in range(3):
            yield pa.RecordBatch.from_arrays([pa.array(["x" * 10_000] * 10_000)], ["text"])

    before = resident()
    for _ in texts.slices(batches()):
        pass
    assert resident() - before < 50


def test_kept_text_is_sent_to_tasks_once(spark):
    rows = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id int, text string")
    found = texts.annotate(rows, ["text", "doc_id"], "text", lambda own: [pa.array(map(len, own), pa.int64())], [T.StructField("size", T.LongType())])
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [("some text", 1, 9), (None, 2, 0)]
    plan = found._jdf.queryExecution().optimizedPlan()
    assert plan.children().head().output().size() == 2
