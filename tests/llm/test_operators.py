"""Text operators against brute force, exact round trips and held-out rows.

All texts, names and numbers here are made up for the tests, odd and damaged ones included.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from winback.llm import (
    archives,
    language,
    lattice_lm,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    piece_codec,
    quality,
    tagger,
    token_counts,
    word_tokens,
)
from winback.llm.vocabulary import SPACE, log_probabilities, read_file
from winback.session import work_dir

WORDS = "the river under stone makes little noise when winter comes and nobody listens to its slow grey water".split()
ODD = ["", None, "   \n\t ", "a  b", " x ", "é é 日本語 🤖", "a\x00b\x1fc", "▁a ▁", "<|endoftext|> <s>", "x" * 5000, "1 " * 3000]


@pytest.fixture(scope="module")
def pieces() -> bytes:
    return read_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def word_tokenizer() -> bytes:
    return read_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def prose(seed: int, words: int = 80) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + choose.choice(["", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, prose, repeated rows, null ids, and columns named like results."""
    rows = [*enumerate(ODD), *((100 + i, prose(i)) for i in range(20)), (100, prose(0)), (None, "no id"), (100, "same id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit("x") for n in ("score", "ids", "n_tokens", "row", "kept")})


def test_piece_codec_equals_the_library(docs, pieces):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    rows = piece_codec.encode_and_decode(docs.withColumn("doc_id", F.col("text")), pieces).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.doc_id or "")
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_token_counts_equal_a_unigram_tokenizer(docs, pieces):
    from tokenizers import Tokenizer, models, normalizers

    scores, _ = log_probabilities(pieces)
    byte_pieces = [(f"<0x{b:02X}>", min(scores.values())) for b in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, True))
    library.normalizer = normalizers.Sequence([normalizers.Replace(" ", SPACE), normalizers.Prepend(SPACE)])
    for row in token_counts.count_tokens(docs.withColumn("doc_id", F.col("text")), pieces).collect():
        assert row.n_tokens == len(library.encode(row.doc_id or "", add_special_tokens=False).ids)


def test_packing_places_each_id_once_without_padding(docs, word_tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(word_tokenizer.decode())
    pieces = packing.pack_documents(docs.withColumn("doc_id", F.coalesce("text", F.lit("null"))), word_tokenizer, size=128).toPandas()
    for text, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        expected = [*library.encode("" if text == "null" else text, add_special_tokens=False).ids, 1]
        copies = len(ids) // len(expected)
        assert sorted(ids) == sorted(expected * copies) and own.length.sum() == own.doc_tokens.iloc[0] * copies
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        total = int(sequence.length.sum())
        assert total <= 128 and total & (total - 1) == 0


def test_word_tokens_equal_the_library_and_plain_words_are_merged_together(word_tokenizer):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_str(word_tokenizer.decode()), word_tokens.WordTokenizer(word_tokenizer)

    def expected(texts):
        return [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]

    choose = random.Random(5)
    plain = [" ".join("".join(choose.choices("aeinrstéüßÀO", k=choose.randint(1, 40))) + choose.choice(["", "."]) for _ in range(50)) for _ in range(40)]
    assert list(encoder.encode(pa.array(plain))) == expected(plain)
    assert {*encoder.others} <= {"."}  # no word was handed to the library
    signs = [*"aest  \n\t'.,;!-<|>_/09AÉéß×ª«’\u0301\u0338\x00\x1f\x85\xa0日🤖Ω", "<|endoftext|>", "'s", "'RE", "</w>"]
    odd = [*ODD, "é" * 40, "é" * 41, *("".join(choose.choices(signs, k=choose.randint(0, 40))) for _ in range(3000))]
    assert list(encoder.encode(pa.array(odd))) == expected(odd)
    assert list(encoder.encode(pa.array(odd).slice(3, 9))) == expected(odd[3:12])


def test_sum_of_squares_choice_is_the_best_one():
    choose = random.Random(1)
    packer = packing.Packer(64, 1 << 30)
    for i in range(300):
        length = choose.randint(1, 40)
        before = packer.open_at.copy()

        def squares(level, length=length, before=before):
            after = before.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 64
            return int((after[1:64] ** 2).sum())

        options = {squares(level) for level in range(64 - length + 1) if level == 0 or before[level]}
        list(packer.place(packing.Piece((i, length), 0, bytes(4 * length))))
        assert int((packer.open_at[1:64] ** 2).sum()) == min(options)


def test_near_duplicates_equal_brute_force(spark):
    choose = random.Random(3)
    texts = []
    for group in range(12):
        words = prose(group, 120).split()
        for _ in range(choose.choice([1, 1, 3, 8])):
            changed = [w if choose.random() > 0.01 else f"new{choose.random()}" for w in words]
            texts.append(" ".join(changed))
    texts += [texts[0]] * 40 + [None, "", " ", "short one", "SHORT  one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    expected = {frozenset(i for i, r in enumerate(root) if r == group) for group in root}
    rows = near_duplicates.classify(docs).toPandas()
    assert {frozenset(ids) for _, ids in rows.groupby("class_id").doc_id} == expected
    assert rows[rows.kept].doc_id.tolist() == rows[rows.kept].class_id.tolist()
    assert near_duplicates.drop_near_duplicates(docs).count() == len(expected)


def test_only_the_wanted_rows_are_kept_and_the_others_not_shuffled(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, 32769, 65536, 1 << 33, (1 << 33) + 1, (5 << 33) + 40000]
    stored = spark.createDataFrame([(n, str(n)) for n in numbers], "row long, shingles string")
    for wanted in (numbers[::2], numbers[1::2], numbers, []):
        found = near_duplicates.rows_among(stored, spark.createDataFrame([(n,) for n in wanted * 2], "row long"))
        assert sorted(found.collect()) == sorted((n, str(n)) for n in wanted)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_duplicates_within_a_template(spark, monkeypatch):
    """Texts made from one template share buckets but resemble only their own copy."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    choose = random.Random(5)
    template = [f"{w}{i}" for i, w in enumerate(prose(1, 120).split())]
    texts = []
    for i in range(200):
        filled = list(template)
        for place in choose.sample(range(10, 110, 6), 3):
            filled[place] = f"field{i}"
        texts += [" ".join(filled), " ".join(filled[:-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.classify(docs).toPandas()
    assert {frozenset(ids) for _, ids in rows.groupby("class_id").doc_id} == {frozenset((i, i + 1)) for i in range(0, 400, 2)}


def test_links_far_from_the_centres_of_a_bucket(spark, monkeypatch):
    """Rows 2i and 2i + 1 are alike; 0 and 1 are the bucket's centres, 4 and 5 are linked already."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 500)
    sets = [(i, near_duplicates.pack_set(np.arange(i // 2 * 100 + i % 2, i // 2 * 100 + 40))) for i in range(60)]
    members = spark.createDataFrame([(b, i, len(s), 0, 1) for b in (7, 8) for i, s in sets], "bucket long, row long, bytes int, central long, random long")
    roots = spark.createDataFrame([(5, 4)], "row long, root long")
    links = near_duplicates.links_across(members, roots, spark.createDataFrame(sets, "row long, shingles binary")).collect()
    assert {(min(a, b), max(a, b)) for a, b in links} == {(i, i + 1) for i in range(2, 60, 2) if i != 4}


def test_set_index_equals_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(100):
        base = np.unique(draw.integers(0, 60, draw.integers(3, 40)))
        sets = [(int(root), np.union1d(base[draw.random(len(base)) > 0.05], draw.integers(0, 200, 1 + root % 3)).astype("<u4")) for root in draw.integers(0, 12, 30)]
        index = near_duplicates.SetIndex(sets[:20])
        for root, own in sets[20:]:
            near = {r for r, other in sets[:20] if len(np.intersect1d(own, other)) >= 0.8 * len(np.union1d(own, other))}
            assert index.similar(own, root) == sorted(near - {root})


def test_variants_of_a_template_are_not_compared_in_pairs(monkeypatch):
    """Each of 3,000 sets shares 300 members with all others and has 120 of its own."""
    draw = np.random.default_rng(2)
    common = draw.integers(0, 2**32, 300)
    sets = [(i, np.union1d(common, draw.integers(0, 2**32, 120)).astype("<u4")) for i in range(3000)]
    index = near_duplicates.SetIndex(sets)
    looked, gather = [], near_duplicates.spread
    monkeypatch.setattr(near_duplicates, "spread", lambda starts, ends: looked.append(int((ends - starts).sum())) or gather(starts, ends))
    assert not any(index.similar(own, root) for root, own in sets)
    assert sum(looked) < 100 * 3 * len(sets)


def test_texts_that_repeat_a_passage_differently_share_a_bucket():
    """Pairs of similarity 0.82, half of whose shared shingles occur ten times in one text only."""
    draw = np.random.default_rng(4)
    pairs, shared, own = 1000, 82, 9
    elements = draw.integers(0, 2**64, (pairs, shared + 2 * own), np.uint64)
    both = np.stack([elements[:, : shared + own], np.delete(elements, np.s_[shared : shared + own], axis=1)], axis=1)
    weights = np.ones(both.shape)
    weights[:, 0, : shared // 2] += np.log(10)
    owners = np.repeat(np.arange(2 * pairs), shared + own)
    buckets = near_duplicates.bands(near_duplicates.signatures(both.ravel(), weights.ravel(), owners, 2 * pairs))
    assert np.count_nonzero(~(buckets[::2] == buckets[1::2]).any(axis=1)) <= 5


def test_shingle_sets_survive_storage():
    for members in ([0], [2**32 - 1], [0, 1, 2**24, 2**31, 2**32 - 1], range(7, 10**7, 9999)):
        assert near_duplicates.unpack_set(near_duplicates.pack_set(np.array(members, np.uint64))).tolist() == list(members)


def test_near_duplicates_with_odd_rows(docs):
    assert near_duplicates.classify(docs).count() == docs.count()
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("text = 'no id' or text = 'same id'").count() == 2


def test_archives_round_trip(spark):
    rows = [(i, f"http://site/{i % 7}?q=a b\r\n", prose(i % 50, 40)) for i in range(200)]
    rows += [(5, rows[5][1], rows[5][2]), (900, None, None), (901, "u", ""), (None, "u", "without id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = work_dir(spark, "test_archives")
    manifest = archives.write_archives(pages, folder, shard_bytes=20_000, file_bytes=4_000)
    assert manifest.count() > 3 and manifest.agg(F.sum("records")).first()[0] == len(rows)
    first: dict = {}
    for page_id, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    found = archives.read_archives(spark, folder).collect()
    assert len(found) == len(rows)
    assert sum(r.record_type == "response" for r in found) == len(first) + 1
    for row in found:
        if row.record_type == "response":
            assert row.payload_digest == base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
            assert row.page_id is None or first[row.payload.decode()] == row.page_id
        else:
            assert row.payload is None and row.refers_to in first.values()


def test_archive_bytes_do_not_depend_on_partitions(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 50).alias("html"))
    contents = []
    for parts in (1, 5):
        folder = work_dir(spark, "test_same_archives")
        archives.write_archives(pages.repartition(parts), folder, shard_bytes=30_000)
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).collect()
        contents.append({os.path.basename(f.path): bytes(f.content) for f in files})
    assert contents[0] == contents[1]


def test_neighbours_are_found(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:10]
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len({*best} & {*own.vec_id})
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 600
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_among_repeated_rows(spark):
    """Key 1 comes 25 times; keys 1 to 6 share a vector, and key 7 has a second, larger one."""
    rows = [(1, [1.0, 0.0])] * 25 + [(i, [1.0, 0.0]) for i in range(2, 7)] + [(7, [0.5, 1.0]), (7, [9.0, 9.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") <= 2, k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        *((1, i, i + 1, 1.0) for i in range(1, 6)),
        (2, 1, 1, 1.0),
        *((2, i, i + 1, 1.0) for i in range(2, 6)),
    ]


def test_clusters_need_few_leaves():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(100, 32))
    clustered = centres[draw.integers(0, 100, 8000)] + 0.05 * draw.normal(size=(8000, 32))
    needed = []
    for vectors in (clustered, draw.normal(size=(8000, 32))):
        sample, rest = vectors[:4000], vectors[4000:]
        forest = neighbours.Forest(sample, 8, 64, (vectors**2).sum(axis=1).max())
        needed.append(neighbours.leaves_needed(forest, sample, 10, 0.95))
        filed, hits = forest.leaves(vectors), 0
        for query in rest[:100]:
            opened = {*forest.search(query, needed[-1])}
            hits += sum(any(leaf in opened for leaf in enumerate(filed[row].tolist())) for row in np.argsort(-(vectors @ query))[:10])
        assert hits >= 900
    assert needed[0] * 5 < needed[1]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
        "card": 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_personal_data_patterns_equal_plain_expressions():
    choose = random.Random(5)
    parts = ["1", "2", "0", "45", "6789", "4111111111111111", ".", "@", "a", "b-", " ", "-", "+", "(", ")", "\n", "é", "c.d", "12.3"]
    for _ in range(5000):
        text = "".join(choose.choice(parts) for _ in range(choose.randint(5, 40)))
        expected = [(k, m.start(), m.end(), True) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [tuple(s) for s in personal_data.pattern_spans(text)] == expected


def test_decoded_tags_are_the_best_sequence():
    draw = np.random.default_rng(3)
    scores, moves = draw.normal(size=(5, 4, 3)), draw.normal(size=(3, 3))
    model = tagger.Tagger({"moves": moves})
    model.scores = lambda codes: (scores, None, None)
    for row, tags in enumerate(model.tag(np.zeros((4, 5), int)).tolist()):
        worth = {
            path: sum(scores[i, row, t] for i, t in enumerate(path)) + sum(moves[a, b] for a, b in pairwise(path))
            for path in product(range(3), repeat=5)
        }
        assert tuple(tags) == max(worth, key=worth.get)


def test_windows_agree_on_spans_of_any_length():
    """Each window sees the right tags but for its edges, where its neighbours know better."""
    text = "call 555-0100-22 or " + "word " * 30 + "0123456789- then " + "x" * 70 + " 4111 1111 1111 1111."
    wanted = [(m.start(), m.end()) for m in re.finditer(r"555-0100-22|0123456789", text)]
    labels = np.zeros(len(text) + personal_data.WINDOW, np.int8)
    for start, end in wanted:
        labels[start:end] = 1 + personal_data.KINDS.index("phone")
    starts = personal_data.window_starts(text)
    tags = np.array([labels[s : s + personal_data.WINDOW] for s in starts])
    for s, row in zip(starts, tags, strict=True):
        row[:8] = 1 if s - personal_data.STRIDE in starts else row[:8]
        row[-8:] = 1 if s + personal_data.STRIDE in starts else row[-8:]
    assert [(s.start, s.end) for s in personal_data.tagged_spans(text, starts, tags)] == wanted


def test_added_spans_leave_those_of_patterns_alone():
    """A made-up tagger calls everything a phone number, also in a long text."""

    class Eager:
        def tag(self, windows):
            return np.where((windows >= ord("0")) & (windows <= ord("9")), 4, 0).astype(np.int8)

    text = "ann5551234567@example.org 5551234567 " * 5000
    (found,) = personal_data.find_spans([text], Eager())
    assert [(s.kind, s.base) for s in found] == [("email", True)] * 5000 + [("phone", False)] * 5000
    assert {text[s.start : s.end] for s in found} == {"ann5551234567@example.org", "5551234567"}


def test_tagger_finds_numbers_without_a_country_code(spark, docs):
    choose = random.Random(7)

    def text(number: str) -> str:
        return f"{prose(choose.randint(0, 9999), 12)} {number} {prose(choose.randint(0, 9999), 12)}"

    def local() -> str:
        return f"({choose.randint(200, 999)}) 555-{choose.randint(1000, 9999)}"

    labelled = spark.createDataFrame([(text(f"+1 {local()}"),) for _ in range(400)], "text string")
    learned = personal_data.learn_tagger(labelled)
    numbers = [local() for _ in range(50)]
    texts = [text(n) for n in numbers]
    found = personal_data.find_spans(texts, learned)
    hits = sum([t[s.start : s.end] for s in own] == [n] for t, n, own in zip(texts, numbers, found, strict=True))
    assert hits >= 40
    assert personal_data.find_personal_data(docs, learned).count() == docs.count()
    masked = personal_data.mask_personal_data(docs.withColumn("text", F.concat(F.lit("ann@example.org "), "text")), learned)
    assert masked.where("text like '%ann@%'").count() == 0 and masked.columns == docs.columns
    assert personal_data.learn_tagger(docs.limit(0)) is None


def test_tagger_learns_rare_spans_among_many_figures(spark):
    """Made-up price lists and addresses of machines outnumber the texts with a phone number."""
    choose = random.Random(8)

    def local() -> str:
        return f"({choose.randint(200, 999)}) 555-{choose.randint(1000, 9999)}"

    def text(number: str) -> str:
        return f"{prose(choose.randint(0, 9999), 12)} {number} {prose(choose.randint(0, 9999), 12)}"

    prices = [" ".join(f"{choose.choice(WORDS)} {choose.randint(1, 99)}.{choose.randint(10, 99)}" for _ in range(1500)) for _ in range(300)]
    machines = [" ".join(f"10.0.{choose.randint(0, 255)}.{choose.randint(0, 255)} {choose.choice(WORDS)}" for _ in range(200)) for _ in range(100)]
    rows = [*prices, *machines, *(text(f"+1 {local()}") for _ in range(200))]
    learned = personal_data.learn_tagger(spark.createDataFrame([(r,) for r in rows], "text string"))
    numbers = [local() for _ in range(50)]
    texts = [text(n) for n in numbers]
    found = personal_data.find_spans(texts, learned)
    assert sum([t[s.start : s.end] for s in own] == [n] for t, n, own in zip(texts, numbers, found, strict=True)) >= 40
    assert not any(personal_data.find_spans(prices[:5], learned))


def test_quality_figures_equal_plain_counting(docs, pieces):
    extra = docs.select("text").union(docs.select(F.concat_ws("\n", *["text"] * 3))).withColumn("doc_id", F.col("text"))
    for row in quality.judge_quality(extra, pieces).collect():
        text = row.doc_id or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
        repeated = {i + j for i, w in enumerate(windows) if w in twice for j in range(5)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_symbols_and_menus_are_told_from_prose(spark, pieces):
    """Made-up texts: symbols stuck to words and menus fail, long numbers in good texts do not."""

    def mixed(seed: int, words: int = 60) -> list[str]:
        choose = random.Random(seed)
        return ["".join(choose.choice(WORDS)[: choose.randint(2, 9)] for _ in range(2)) for _ in range(words)]

    rows = [(i, " ".join(mixed(i, 20 + i)), "good") for i in range(120)]
    rows += [(200 + i, " ".join(w + "%%%***"[i % 4 :][:3] for w in mixed(200 + i)), "symbols") for i in range(10)]
    rows += [(300 + i, " | ".join(mixed(300 + i)), "menu") for i in range(10)]
    rows += [(400 + i, " ".join([*mixed(400 + i, 14), "4501042323994846", "+1 (984) 555-5227"]), "good") for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kind string").withColumn("lang", F.lit("en"))
    for lang in (None, "lang"):
        kept = quality.keep_good(table, pieces, lang=lang)
        assert kept.columns == table.columns
        assert {r.kind: r["count"] for r in kept.groupBy("kind").count().collect()} == {"good": 130}
    assert quality.judge_quality(table, pieces).where("kept").count() == 130
    assert quality.keep_good(table.limit(0), pieces).count() == 0


def test_languages_of_held_out_texts(spark, docs):
    other = [(i, " ".join(w[::-1] for w in prose(i).split()), "mirrored") for i in range(40)]
    rows = spark.createDataFrame([*other, *((i, prose(i), "plain") for i in range(40, 80)), (80, None, "plain"), (81, "x", None)], "doc_id long, text string, lang string")
    samples = language.learn_languages(rows.where("doc_id % 2 = 0"))
    found = language.identify_languages(rows.where("text is not null and lang is not null"), samples, ["lang"])
    assert found.where("lang_pred = lang").count() == found.count() == 80
    odd = {r.doc_id: r for r in language.identify_languages(docs, samples).collect()}
    assert odd[0].lang_pred == odd[1].lang_pred == odd[10].lang_pred == "und" and odd[0].score == 0
    assert language.identify_languages(docs, language.learn_languages(rows.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_automaton_knows_all_substrings_and_no_others():
    words = (" abcbc", " abab", " bcabx", "cab")
    automaton = language.SuffixAutomaton(words)
    known = {w[i:j] for w in words for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    choose = random.Random(2)
    for _ in range(3000):
        text = "".join(choose.choice(" abcx") for _ in range(choose.randint(1, 5)))
        assert (automaton.phrases(text) == 1) == (text in known)


def test_lattice_sums_all_segmentations(pieces):
    scores, byte = log_probabilities(pieces)

    def total(text: str) -> float:
        if not text:
            return 1.0
        ways = sum(np.exp(scores[text[:i]]) * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in scores)
        return ways if text[0] in scores else ways + np.exp(byte * len(text[0].encode())) * total(text[1:])

    for word in ("water", "a", "stones", "né😀t"):
        assert np.isclose(lattice_lm.Lattice(pieces).log_probability(word.encode()), np.log(total(SPACE + word)))


@pytest.mark.parametrize("frequent_words", [0, 200_000])
def test_word_scores_equal_plain_counting(docs, pieces, frequent_words):
    held_out = F.col("doc_id") % 3 == 1
    rows = docs.select("doc_id", "text").collect()
    counts: dict[str, int] = {}
    for row in rows:
        if row.doc_id is None or row.doc_id % 3 != 1:
            for word in [*re.findall("[^\x20\x09-\x0d]+", (row.text or "").translate({c: c + 32 for c in range(65, 91)})), ""]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    scored = lattice_lm.score_documents(docs.withColumn("doc_id", F.col("text")), F.lit(False), pieces)
    assert scored.count() == len(rows)
    found = lattice_lm.score_documents(docs, held_out, pieces, frequent_words=frequent_words).where("doc_id = 101").first()
    text = [*re.findall("[^\x20\x09-\x0d]+", prose(1).lower()), ""]
    assert (found.n_tokens, found.n_known, found.train_tokens) == (len(text), sum(w in counts for w in text), total)
    assert np.isclose(found.base_score, sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in text))
    assert found.score < 0
