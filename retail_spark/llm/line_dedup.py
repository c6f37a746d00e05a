"""Drop lines that many documents share, keeping them in one document.

Texts are split once. The hashes of their lines are range-partitioned together
with the document id and written in order of document and position, each with
the number of its partition. All lines of one key in one document lie together,
so every partition reduces them to first occurrences by itself and counts each
document once; a key's counts are then added up over its partitions. What is to
be dropped is looked up by key and partition, so a line that fills a third of the
corpus is spread over as many tasks as it has partitions.

Instead of text, every document gets its keep bitmap, compressed as run
lengths: the ranges of lines that stay. Only DataFrame functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.session import ensure_checkpoint_dir

_BLANKS = " \t\n\x0b\f\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without blanks around it and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), ascii_uppercase, ascii_lowercase)


def with_keep_runs(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                   text_col: str = "text", out_col: str = "kept") -> DataFrame:
    """Add a struct column that says which lines of each document stay.

    Lines are equal when their keys are (see :func:`line_key`). A key of at
    least ``min_chars`` characters that at least ``min_docs`` different
    documents hold stays only in the largest document id holding it, with all
    its lines there. The struct holds n_lines, n_dropped and runs, an array of
    (start, length) ranges of the lines that stay, in order.

    Null and empty texts have one empty line, which stays. Repeated rows of a
    document count as one document and get the same answer. Rows with a null
    id hold nothing: they lose no line and count for none. An existing column
    named ``out_col`` is replaced; all other columns are passed on. An empty table
    stays empty. The hashes are written to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"))
    texts = rows.select(F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text")).where("id IS NOT NULL")
    keys = F.transform(text_lines(F.col("text")), lambda x: F.when(F.length(x) >= min_chars, line_key(x)))
    found = (texts.select("id", F.xxhash64("text").alias("version"), F.posexplode(keys))
             .where(F.length("col") >= min_chars)
             .select(F.xxhash64("col").alias("hash_1"), F.xxhash64(F.lit(1), "col").alias("hash_2"),
                     "id", "version", "pos").checkpoint())
    key = ["hash_1", "hash_2"]
    ordered = (found.repartitionByRange(*key, "id").sortWithinPartitions(*key, "id", "pos")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    runs = (ordered.select(*key, "part", "id").distinct().groupBy(*key, "part")
            .agg(F.count("*").alias("holders"), F.max("id").alias("last")))
    shared = (runs.groupBy(*key).agg(F.sum("holders").alias("holders"), F.max("last").alias("keeper"),
                                     F.collect_set("part").alias("parts"))
              .where(F.col("holders") >= min_docs).select(*key, "keeper", F.explode("parts").alias("part")))
    dropped = (ordered.join(shared, [*key, "part"]).where("id <> keeper").groupBy("id", "version")
               .agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    joined = (rows.withColumn("id", F.col("row")[id_col])
              .withColumn("version", F.xxhash64(F.col("row")[text_col]))
              .join(dropped.hint("shuffle_hash"), ["id", "version"], "left"))
    kept = _keep_struct(F.size(text_lines(F.col("row")[text_col])), F.col("dropped"))
    names = [name for name in docs.columns if name != out_col]
    return joined.select(*[F.col("row")[name].alias(name) for name in names], kept.alias(out_col))


def _keep_struct(n_lines: Column, dropped: Column) -> Column:
    """Turn sorted positions of dropped lines into the runs between them."""
    count = F.when(dropped.isNull(), 0).otherwise(F.size(dropped))

    def run(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.when(i == count, n_lines).otherwise(F.get(dropped, i))
        return F.struct(start.alias("start"), (end - start).alias("length"))

    runs = F.when(dropped.isNull(), F.array(F.struct(F.lit(0).alias("start"), n_lines.alias("length")))).otherwise(
        F.filter(F.transform(F.sequence(F.lit(0), count), run), lambda r: r["length"] > 0))
    return F.struct(n_lines.cast("long").alias("n_lines"), count.cast("long").alias("n_dropped"), runs.alias("runs"))


def kept_text(text: Column, kept: Column) -> Column:
    """The lines that stay, joined by line ends. A text that loses nothing is
    passed on unchanged, null as an empty text."""
    lines = text_lines(text)
    cut = F.array_join(F.flatten(F.transform(kept["runs"], lambda r: F.slice(lines, r["start"] + 1, r["length"]))), "\n")
    return F.when(kept["n_dropped"] == 0, F.coalesce(text, F.lit(""))).otherwise(cut)
