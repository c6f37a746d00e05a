"""Prepare a corpus of documents for language-model training.

Each stage takes what the stage before it kept, as a table, and its decisions
take effect: rejected documents go, repeated lines are cut from the text.
Between stages the documents are written as Parquet and read again, so a lost
executor costs at most the current stage. The last stage returns the language
and the token ids of every document that is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm import decontamination, language_id, line_dedup, near_dedup, sentencepiece
from retail_spark.llm.sizing import bound_batches
from retail_spark.session import ensure_checkpoint_dir


def keep_texts_with_letters(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letters, which have no language. Of all
    others, ``lang_pred`` and ``lang_score`` tell the predicted language, which
    also fills in a missing label. The model learns from the labelled documents
    of the input; without labels it knows no language, the prediction is
    ``und`` and labels stay missing."""
    bound_batches(spark)
    model = language_id.train(docs)
    found = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_found", language_id.predict(F.col("text"), model))
    known = F.nullif(F.col("_found.lang"), F.lit(language_id.UNDETERMINED))
    return (found.withColumn("lang", F.coalesce("lang", known)).withColumn("lang_pred", F.col("_found.lang"))
            .withColumn("lang_score", F.col("_found.score")).drop("_found"))


def cut_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep lines that many documents share in one of them only."""
    kept = line_dedup.with_keep_runs(docs, out_col="_kept")
    return _with_text(kept, line_dedup.kept_text(F.col("text"), F.col("_kept"))).drop("_kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and one row of it."""
    kept = near_dedup.near_duplicates(docs).where("kept").select("doc_id").distinct()
    named = docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.with_benchmark_overlap(docs, benchmark, found_col="_found")
    return found.where(F.size("_found.hits") == 0).drop("_found")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The languages and piece ids of every document, with a digest of the text
    that the ids decode to and whether it is the normalised text."""
    about = ["doc_id", "lang", "lang_pred", "lang_score"]
    return docs.select(*about, sentencepiece.encode(F.col("text")).alias("encoded")).select(*about, "encoded.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_texts_with_letters),
    ("line_dedup", cut_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text, and its length where the table carries one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    shared = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{shared}/{name}")
        docs = spark.read.parquet(f"{shared}/{name}")
    return STAGES[-1][1](spark, docs, folder)
