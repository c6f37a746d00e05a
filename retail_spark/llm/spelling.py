"""Group the spellings of a word by following each rare one to a frequent one.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Near words are found with asymmetric chunks: one word gives two
disjoint chunks of half its length, the other gives all its substrings of that
length with their positions. A single edit touches at most one of the chunks and
moves the other by at most one place, so joining chunks with substrings at most
one place apart finds every near pair, and each found pair is verified. Only
words that share half of their characters ever meet.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.session import ensure_checkpoint_dir


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of a text, with A-Z lower-cased; none
    for a null text. Letters are A to Z and the block from U+00C0 to U+00FF."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words of a table of distinct words (word, n), each pair
    once: word, other, n and other_n. Words need at least two characters."""
    size, half = F.length("word"), F.floor(F.col("size") / 2).cast("int")
    chunks = (words.withColumn("size", size).withColumn("half", half)
              .select("word", "n", "size", "half", F.explode(F.array(F.lit(0), F.col("size") - F.col("half"))).alias("at"))
              .withColumn("chunk", F.substring(F.col("word"), F.col("at") + 1, F.col("half")))
              .withColumn("place", F.explode(F.array(F.col("at") - 1, F.col("at"), F.col("at") + 1))))
    grams = (words.select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                          F.explode(F.array(size - 1, size, size + 1)).alias("size"))
             .withColumn("half", half).where("half > 0")
             .withColumn("place", F.explode(F.sequence(F.lit(0), F.length("other") - F.col("half"))))
             .withColumn("chunk", F.substring(F.col("other"), F.col("place") + 1, F.col("half"))))
    return (chunks.join(grams, ["size", "place", "chunk"]).where("word < other")
            .where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "other", "n", "other_n").distinct())


def _last_forms(links: DataFrame) -> DataFrame:
    """The last word (word, root) of every chain of links (word, form). Each pass
    doubles the distance covered."""
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root")
        if not longer.limit(1).count():
            return roots
        roots = (roots.join(further, "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root")).checkpoint())


def group_spellings(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5,
                    ratio: int = 5) -> DataFrame:
    """Lead every word of a corpus to its most usual spelling.

    ``words`` holds one row per occurrence. Words of at least ``min_length``
    characters (two or more) and ``min_count`` occurrences count. A word's form
    is its most frequent near word, if that occurs at least ``ratio`` times as
    often (two or more); of equally frequent ones, the first in code-point order.
    Returns per word: word, form (or null), root (the last word on the way from
    form to form, or the word itself), n (its occurrences), n_near (its near
    words) and form_n (the form's occurrences, or null).

    Null and empty words are no words, very long ones are words like others, and
    an empty table gives no rows.
    """
    ensure_checkpoint_dir(words.sparkSession)
    counted = (words.select(F.col(word_col).alias("word")).where(F.length("word") >= max(min_length, 2))
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint())
    pairs = near_words(counted)
    both = pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    named = counted.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = _last_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
