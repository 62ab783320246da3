"""From raw documents to training tokens.

Five stages, each a DataFrame in and out: drop texts in no language, keep those
that resemble good text, keep one text of each near-duplicate class, drop texts
that hold benchmark items, and encode the rest. Every stage is written as
Parquet and read again, so a lost executor repeats tasks of one stage only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm import bpe, decontamination, language_id, near_duplicates, resampling
from ethospark.llm.tables import read
from ethospark.session import checkpoint_dir


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts in a language; those without a letter, encoded data and random characters go."""
    return language_id.in_some_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts drawn to resemble those labelled good."""
    marked = resampling.mark_targets(docs, read(spark, folder, "labels"))
    return resampling.resample(marked, "is_target").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One text of each near-duplicate class, that with the least id; a repeated row stays once."""
    found = near_duplicates.near_duplicates(docs).groupBy("doc_id").agg(F.max(F.expr("doc_id = class_id")).alias("first"))
    kept = docs.join(found.filter("not first"), "doc_id", "left_anti")
    return kept.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"]).drop("_hash")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts that hold no benchmark item, neither copied nor edited."""
    found = decontamination.find_items(docs, read(spark, folder, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, with its id, language and source."""
    encoder = bpe.Bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = bpe.encode_texts(docs, encoder)
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language", in_a_language),
    ("quality", good_quality),
    ("near duplicates", without_copies),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; each result stays in the checkpoint folder."""
    docs = read(spark, folder, "documents")
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
