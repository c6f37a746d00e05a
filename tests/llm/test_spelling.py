"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from helpers import LOWER

from pyspark.sql import functions as F
from retail_spark.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b))) and len(b) - len(a) == 1


def _plain_groups(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if other != word and _near(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    found = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return found


def test_groups_equal_all_pairs(spark):
    rng = random.Random(8)  # made-up words over few letters, so that many are near each other
    counts = Counter({"".join(rng.choices("abé", k=rng.randrange(4, 8))): rng.choice([1, 2, 5, 11, 60]) for _ in range(260)})
    counts |= {"aaaaaaaa": 7, "aaaaaaab": 40, "aaaaaabb": 900, "aaaaabbb": 4600, "x" * 3000: 5, "x" * 2999 + "y": 30, "": 9}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)] * 9
    table = spark.createDataFrame(rows, "word string").selectExpr("*", "1 AS n", "2 AS size", "3 AS root")
    found = {tuple(row) for row in spelling.group_spellings(table, min_length=4, min_count=2).collect()}
    assert found == _plain_groups({word: n for word, n in counts.items() if len(word) >= 4 and n >= 2})
    assert ("aaaaaaaa", "aaaaaaab") in {row[:2] for row in found}
    assert spelling.group_spellings(table.where(F.lit(False))).count() == 0


def test_letter_runs(spark):
    texts = ["Ünï-CODE×x 12a_B", None, "", "漢字 ÀÿŸ", "ſt K"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(spelling.letter_runs(F.col("t")).alias("r"))
    assert [row.r for row in found.collect()] == [
        [run.translate(LOWER) for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")] for text in texts]
