"""Block URLs by fixed rules and by token combinations learned from labels.

Fixed rules name a host, with its subdomains, and the start of a path. URLs
that no fixed rule covers are judged by association rules: FP-growth mines
which combinations of URL tokens go with badly labelled pages, weak rules are
pruned by confidence, lift and support, and an inverted index from token to
rule finds the rules whose tokens a URL holds in full. Only DataFrame
functions and Spark's own FP-growth are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_BAD = "label:bad"

#: Host and path start of every fixed rule, and what it says.
SITE_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block"))


def url_host(url: Column) -> Column:
    """The part between ``://`` and the path, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = SITE_RULES) -> Column:
    """The longest fixed rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments and query keys.
    Segments of digits only are dropped, as they name single pages."""
    host = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.split(url_path(url), "/"), lambda x: F.concat(F.lit("path:"), x))
    query = F.transform(F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), "&"),
                        lambda x: F.concat(F.lit("query:"), F.substring_index(x, "=", 1)))
    return F.array_distinct(F.filter(F.concat(host, path, query), lambda x: ~x.rlike(r"^\w+:\d*(\.\w+)?$")))


def page_document(url: Column) -> Column:
    """The number of the document that a URL shows: the last part of its path that
    is a number, or null. Labels are looked up by it."""
    return F.regexp_extract(url_path(url), r"(?s)^.*/([0-9]+)(?:/|$)", 1).try_cast("long")


def learn_rules(urls: DataFrame, min_support: float = 0.002, min_pages: int = 20, min_confidence: float = 0.6,
                min_lift: float = 1.5) -> DataFrame:
    """Token combinations that go with bad pages, from a table (url, bad).

    Returns (rule, tokens). A combination needs to occur, with the bad label,
    in a share of ``min_support`` of the labelled pages and on ``min_pages`` of
    them, to be bad in a share of
    ``min_confidence`` of its own pages, and to be so ``min_lift`` times as often
    as all pages. The support bounds the number of rules, whatever the input.
    """
    baskets = urls.where("bad IS NOT NULL AND url IS NOT NULL").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(
            F.array().cast("array<string>"))).alias("items"))
    support = min(1.0, max(min_support, min_pages / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules.where(F.col("consequent")[0] == _BAD).where(F.col("lift") >= min_lift)
            .select(F.xxhash64("antecedent").alias("rule"), F.col("antecedent").alias("tokens")))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES,
               page_col: str = "page_id", url_col: str = "url", label_id_col: str = "doc_id") -> DataFrame:
    """Host, path, fixed rule and verdict of every page.

    A page is bad when the document that its URL names is labelled toxic or of low
    quality. Returns page_id,
    host, path, rule (null if no fixed rule fits) and verdict (allow or block).
    URLs that are null or lack ``://`` have an empty host and path and are
    allowed. Repeated rows are judged alike; without labels nothing is learned
    and all pages beyond the fixed rules are allowed.
    """
    rows = pages.select(F.col(page_col).alias("page_id"), F.col(url_col).alias("url"))
    marks = labels.groupBy(F.col(label_id_col).alias("doc")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    learned = learn_rules(rows.withColumn("doc", page_document(F.col("url"))).join(marks, "doc"))
    index = learned.select("rule", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    judged = (rows.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
              .withColumn("site", site_rule(F.col("host"), F.col("path"), rules)))
    blocked = (judged.where("site IS NULL AND url IS NOT NULL").select("url").distinct()
               .select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
               .join(index, "token").groupBy("url", "rule", "needed").count()
               .where("count = needed").select("url").distinct().withColumn("blocked", F.lit(True)))
    learned_verdict = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.join(blocked, "url", "left").select(
        "page_id", "host", "path", F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", learned_verdict).alias("verdict"))
