"""Jobs over a folder of tables, and the corpus pipeline, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from winback.llm import jobs
from winback.session import work_dir

ENGLISH = """the river under stone makes little noise when winter comes and nobody listens to its slow grey water
    some people walk along both sides until evening then turn home because rain falls over every street again
    after dinner children read old letters about ships that never reached their harbour while candles burn down""".split()
SPANISH = """el río bajo la piedra hace poco ruido cuando llega invierno y nadie escucha su agua gris tan lenta
    alguna gente camina por ambas orillas hasta tarde luego vuelve casa porque cae lluvia sobre cada calle
    después los niños leen cartas viejas de barcos que nunca llegaron al puerto mientras arden velas""".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(words: list[str], seed: int, count: int = 120) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(words) + choose.choice(["", "", "", ",", "."]) for _ in range(count))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [(prose(ENGLISH, i), "en") if i % 2 else (prose(SPANISH, i), "es") for i in range(60)]
    texts += [texts[0], (texts[1][0] + " again", "en"), (None, None), ("", "en"), ("12 34", None),
              (prose(ENGLISH, 99) + " ann@example.com and 10.0.0.1 and 4111 1111 1111 1111 and +1 555 010 0199", "en")]
    return [(i, text, lang, "made up", len(text or "")) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows) -> str:
    path = work_dir(spark, "test_text_jobs")
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(0, " ".join(rows[3][1].split()[:20])), (1, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark) -> str:
    path = work_dir(spark, "test_empty_text_jobs")
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_personal_data(spark, folder, rows):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    number, text = rows[-1][:2]
    spans = []
    for kind, value in (("email", "ann@example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 555 010 0199")):
        start = text.index(value)
        spans.append(f"{kind}:{start}:{start + len(value)}")
    last = found[number]
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone) == (1, 1, 1, 1)
    assert last.base_sha256 == sha256(",".join(spans)) and {*spans} <= {*last.spans.split(",")}
    assert found[number - 3].base_sha256 == sha256("") and len(found) == len(rows)


def test_packing_and_token_digests(spark, folder, rows):
    import sentencepiece
    from tokenizers import Tokenizer

    path = os.environ["TOKENIZER_DIR"]
    words, by_bytes = (Tokenizer.from_file(f"{path}/{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k"))
    library = sentencepiece.SentencePieceProcessor(model_file=f"{path}/piece_bpe_32k.model")
    pieces = jobs.sequence_packing(spark, folder).collect()
    places = {(p.sequence_id, p.offset + i) for p in pieces for i in range(p.length)}
    assert len(places) == sum(p.length for p in pieces)
    coded = {r.doc_id: r for r in jobs.token_round_trip(spark, folder).collect()}
    coded_bytes = {r.doc_id: r for r in jobs.byte_token_round_trip(spark, folder).collect()}
    for number, text, *_ in rows:
        ids = [*words.encode(text or "", add_special_tokens=False).ids, 1]
        own = [p for p in pieces if p.doc_id == number]
        assert sum(p.length for p in own) == len(ids) and {p.doc_tokens for p in own} == {len(ids)}
        for p in own:
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{p.length}I", *ids[p.start : p.start + p.length]))
        ids = library.encode(text or "")
        assert tuple(coded[number]) == (number, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        ids = by_bytes.encode(text or "", add_special_tokens=False).ids
        assert tuple(coded_bytes[number]) == (number, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text or ""))


def test_languages_and_probabilities(spark, folder, rows):
    def fold(number: int, parts: int) -> int:
        return zlib.crc32(str(number).encode()) % parts

    languages = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    tokens = {number: [*(text or "").lower().encode().split(), b"\n"] for number, text, *_ in rows}
    counts = Counter(t for number, own in tokens.items() if fold(number, 7) != 2 for t in own)
    total = sum(counts.values())
    for row in jobs.document_probabilities(spark, folder).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (fold(row.doc_id, 7) == 2, len(own), total)
        assert row.n_known == sum(t in counts for t in own) and math.isclose(row.base_score, base)
        assert row.score < 0 and (len(own) < 50 or row.score > base - 2 * len(own))
    for number, text, lang, *_ in rows:
        assert languages[number].held_out == (fold(number, 3) == 1)
        assert languages[number].lang_pred == (lang if any(map(str.isalpha, text or "")) else "und")


def test_benchmark_texts_lead_to_their_documents(spark, folder):
    ranks = jobs.benchmark_matches(spark, folder).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r.rank) for r in ranks] == [(0, i) for i in range(1, 11)]


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, folder, rows):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    good = {number for number, text, *_ in rows if len((text or "").split()) > 50}
    assert kept <= good and len(kept & {0, 60}) == 1 and len(kept & {1, 61}) == 1
    assert good - kept <= {0, 1, 60, 61}


def test_jobs_on_empty_tables(spark, empty_folder):
    for job in (jobs.personal_data_spans, jobs.sequence_packing, jobs.near_duplicate_classes, jobs.text_quality, jobs.document_languages,
                jobs.document_probabilities, jobs.token_round_trip, jobs.document_token_counts, jobs.byte_token_round_trip,
                jobs.benchmark_matches, corpus_pipeline.run):
        assert job(spark, empty_folder).count() == 0
