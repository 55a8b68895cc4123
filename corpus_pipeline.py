"""Prepare a corpus for training: tell languages, drop near-duplicates, mask secrets, mix sources and encode.

Each stage takes ``(spark, docs, base_dir)`` and returns a table. All but the
last return the columns of ``documents``, so stages can be left out or reordered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.llm import byte_bpe, languages, mixture, near_duplicates, secret_scan
from pegwatch.session import new_work_dir

SURE = 0.8  # score from which a predicted language replaces another label


def tell_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Fill in missing languages and replace those that a sure prediction contradicts; texts without any letter go.

    Each half of the documents is judged by a model of the other, so no wrong label confirms itself. A language that
    the model does not know stays. Without any labelled text there is no model, and texts keep the language they have.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    halves = []
    for own in (0, 1):
        model = languages.fit_languages(docs.where(half != own))
        if not model.families.names:
            model = languages.fit_languages(docs)
        if not model.families.names:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        known = [name for machines in model.languages for name in machines.names]
        told = docs.where(half == own).withColumn("_told", languages.predicted(F.col("text"), model))
        wrong = F.col("lang").isNull() | F.col("lang").isin(known) & (F.col("_told.score") >= SURE)
        told = told.where(F.col("_told.language") != languages.NO_LANGUAGE)
        halves.append(told.withColumn("lang", F.when(wrong, F.col("_told.language")).otherwise(F.col("lang"))).drop("_told"))
    return halves[0].union(halves[1])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Secrets make way for a mask."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents are left out or repeated until sources have their target weights."""
    return mixture.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts become token ids."""
    tokens = byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("languages", tell_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each one's result is written to the shared folder and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
