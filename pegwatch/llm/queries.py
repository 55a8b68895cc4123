"""One function of ``(spark, base_dir)`` for each job over a folder of landed corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.llm import (
    alignment, byte_bpe, edit_counts, languages, licenses, mixture, near_duplicates, quality, repeats, secret_scan, simhash, vector_search,
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count per document, with digests of its ids and of the bytes they decode to."""
    path = _tokenizer("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.encode_documents(_documents(spark, base_dir).select("doc_id", "text"), path)
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(F.col("ids"), F.col("ends"), path), 256).alias("decoded_sha256"),
    )


def masked_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count per document before and after personal data is masked; only what the masks touch is encoded again."""
    documents = _documents(spark, base_dir).select("doc_id", "text")
    counted = edit_counts.count_after_edits(
        documents, edit_counts.masking_edits(F.col("text")), _tokenizer("byte_bpe_50k.tiktoken")
    )
    return counted.drop("text")


def _names(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _held_out() -> Column:
    """A fixed quarter of the documents that no language model is trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document, from a model of the labelled documents that are not held out."""
    documents = _documents(spark, base_dir).select("doc_id", "text", "lang")
    model = languages.fit_languages(documents.where(~_held_out()))
    found = documents.select("doc_id", _held_out().alias("held_out"), languages.predicted(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated in each document: places of three plain phrases, and the labels of all signatures."""
    found = licenses.scan_licenses(_documents(spark, base_dir).select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p["start"])
    every = F.concat("phrases", "detections")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _names(F.transform("phrases", lambda p: p["label"])).alias("base_labels"),
        _names(F.transform(every, lambda p: p["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def secret_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: how many of each known shape, a digest of their places, and all places."""
    found = secret_scan.scan_secrets(_documents(spark, base_dir).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    known = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.SHAPES))
    return found.select(
        "doc_id", *map(count, secret_scan.SHAPES), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by target weight takes from each document."""
    return mixture.plan_mix(_documents(spark, base_dir)).drop("source")


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the same passage, and a digest of the rest."""
    left = repeats.remove_repeats(_documents(spark, base_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates of each document, with its number of links to different texts."""
    return near_duplicates.near_duplicate_classes(_documents(spark, base_dir))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 vectors of highest integer inner product for one in a hundred embeddings."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    vectors = vectors.select("vec_id", vector_search.quantized(F.col("embedding")).alias("embedding"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, line and tokenizer measures of each document, and whether it is fit for training."""
    return quality.judge_quality(_documents(spark, base_dir), _tokenizer("piece_bpe_32k.model"))


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers meet in each document, and how common their pairs are in the corpus."""
    documents = _documents(spark, base_dir).select("doc_id", "text")
    aligned = alignment.align_documents(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.support_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and the group of documents that it is linked to."""
    return simhash.fingerprint_components(_documents(spark, base_dir))
