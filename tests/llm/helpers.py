"""Small tables of texts, and the texts' words as plain Python sees them."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, count: int, vocabulary: int = 500) -> str:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(count))


def table(spark, rows, schema="doc_id long, text string"):
    """A table with extra columns that carry names the jobs use themselves."""
    return spark.createDataFrame(rows, schema).selectExpr("*", "'x' AS id", "1 AS chunk", "2 AS label", "3 AS pos")


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
