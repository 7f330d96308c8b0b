"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a table that is
written before the next stage reads it, so a lost stage restarts from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.llm import jobs, language, near_duplicates, packing, personal_data, quality
from winback.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are clearly in one of the labelled languages."""
    return language.keep_identified(docs, language.learn_languages(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, jobs.vocabulary("piece_bpe_32k.model"), lang="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs, personal_data.learn_tagger(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = jobs.table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
