"""Jobs over a folder of tables: each reads a whole table and returns one row per result.

Vocabulary files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import (
    archives,
    byte_codec,
    language,
    lattice_lm,
    lexical_search,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    piece_codec,
    quality,
    token_counts,
)
from winback.llm.vocabulary import read_file
from winback.session import work_dir


def vocabulary(name: str) -> bytes:
    return read_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """A fixed pseudo-random fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_tagger(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back from them."""
    folder = work_dir(spark, "archives")
    archives.write_archives(table(spark, tables_dir, "pages"), folder)
    records = archives.read_archives(spark, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return near_duplicates.classify(table(spark, tables_dir, "documents")).drop("identity")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict for each document."""
    return quality.judge_quality(table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"), lang="lang")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    samples = language.learn_languages(docs.where(fold(3) != 1))
    held_out = docs.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "text")
    return language.identify_languages(held_out, samples, keep=["doc_id", "held_out"])


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of each document; one seventh of them is held out of training."""
    return lattice_lm.score_documents(table(spark, tables_dir, "documents"), fold(7) == 2, vocabulary("piece_bpe_32k.model"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = piece_codec.encode_and_decode(table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under the most probable segmentation."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def byte_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text decoded from them."""
    coded = byte_codec.encode_and_decode(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, such as those that contain its text."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
