"""One query per corpus job: each takes a session and a folder of tables,
applies its operator to the whole table and returns one row per input row
with counts and digests of the operator's output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm import (decontamination, language_id, license_scan, line_dedup, near_dedup, packing,
                              sentencepiece, substring_dedup, token_store, url_filter, vector_search, whitening)
from retail_spark.llm.sizing import bound_batches
from retail_spark.session import ensure_checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because their passage of 35 or more
    words occurs elsewhere, with a digest of the words that stay."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten-word windows of benchmark items."""
    docs = decontamination.with_benchmark_overlap(_table(spark, folder, "documents").select("doc_id", "text"),
                                                  _table(spark, folder, "benchmark"))
    hits = decontamination.hit_words(F.col("found"))
    return docs.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because at least five documents share
    them, with a digest of the text that stays."""
    docs = line_dedup.with_keep_runs(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "kept.n_lines", "kept.n_dropped",
                       F.sha2(line_dedup.kept_text(F.col("text"), F.col("kept")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is kept."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by fixed site rules or by what labels teach."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), _table(spark, folder, "labels"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = language_id.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), network).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.integer_vector(F.col("embedding")).alias("vector"))
    return vector_search.top_products(vectors.where(F.col("id") % 20 == 0), vectors)


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, with a digest of the text that
    they decode to and whether it is the normalised text."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", sentencepiece.encode(F.col("text")).alias("encoded")).select("doc_id", "encoded.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences whose notices every document contains."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", license_scan.find_licenses(F.col("text")).alias("licenses"))


def token_store_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token shards to the shared folder and read back
    where each document starts, how long it is and the checksum of its ids."""
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_store.write_tokens(_table(spark, folder, "documents"), path)
    return token_store.read_documents(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2048 tokens, with
    the checksum of every piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, a row for each."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", whitening.shifted_vector(F.col("embedding")).alias("vector"))
    white = whitening.whiten(vectors)
    return (white.select("*", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.col("explained")[F.col("place")].alias("explained"), "identity_error"))
