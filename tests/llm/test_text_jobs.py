"""Text jobs against brute force, with null, empty, long and repeated texts."""

import collections
import random
import re

import pyarrow as pa
import pytest
from helpers import LOWER, prose, spaced, table

from pyspark.sql import functions as F
from retail_spark.llm import decontamination, license_scan, line_dedup, near_dedup, substring_dedup

PASSAGE = prose(1, 50)
#: Made-up documents: a shared passage, copies, near copies and odd texts.
ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, PASSAGE), (5, f"{prose(2, 90)}\n{PASSAGE} {prose(3, 20)}"),
        (6, prose(4, 400)), (7, prose(4, 400)), (8, prose(4, 400) + " tail"), (9, "Two words"), (10, "two WORDS"),
        (11, prose(5, 60_000, 10 ** 9)), (12, "a " * 200), (7, prose(4, 400)), (None, "no id here")]


def test_repeated_passages(spark):
    got = {(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated_passages(
        table(spark, ROWS), chunk_bytes=100_000).collect()}
    seen = collections.Counter(tuple(w[i:i + 35]) for w in (spaced(t) for _, t in ROWS) for i in range(len(w) - 34))
    want = set()
    for doc, text in ROWS:
        words = spaced(text)
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        want.add((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == want


def test_near_duplicates(spark):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(
        table(spark, ROWS)).collect()}
    assert got[6][1:] == (6, True) and got[7][1:] == got[8][1:] == (6, False)
    assert got[9] == (1, 9, True) and got[10] == (1, 9, False)
    assert got[1] == (0, 1, True) and got[2] == (0, 2, True) and got[None][1:] == (None, True)
    assert got[12][0] == 1 and all(got[i][1] == i for i in (4, 5, 11, 12))


def test_near_duplicates_link_whole_groups(spark):
    # Made-up near copies: each changes other words of one text, so that many
    # pairs are linked only through a third document.
    base = prose(9, 300).split()
    rows = []
    for doc in range(60):
        words = list(base)
        for i in range(doc % 12):
            words[(doc * 37 + i * 23) % 300] = f"x{doc}"
        rows.append((doc, " ".join(words)))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table(spark, rows)).collect()}
    assert got == dict(enumerate(group))


def test_near_duplicates_read_small_tables_in_few_tasks(spark):
    # Shuffles have a fixed number of partitions here, far more than the rows need.
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    context, group = spark.sparkContext, "near-duplicates of few texts"
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        context.setJobGroup(group, group)
        near_dedup.near_duplicates(table(spark, ROWS))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks < 1400


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_benchmark_overlap(spark, part_bytes):
    items = [(1, prose(4, 30)), (2, "Two-words!"), (3, None), (4, "..."), (5, PASSAGE), (5, PASSAGE)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_benchmark_overlap(table(spark, ROWS), bench, part_bytes=part_bytes)
    got = {r.doc_id: r.found for r in found.collect()}
    assert got[6]["items"] == ["1"] and [tuple(x) for x in got[6]["hits"]] == [(0, 30)]
    assert got[9]["items"] == got[10]["items"] == ["2"]
    assert [tuple(x) for x in got[5]["hits"]] == [(90, 140)] and got[5]["items"] == ["5"]
    assert got[1] == got[2] == (0, [], []) and not got[11]["hits"]


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_benchmark_words_equal_a_plain_search(spark, part_bytes):
    rng = random.Random(8)
    source = [rng.choice(["Ab", "ba", "é", "c3"]) for _ in range(400)]
    pick = lambda most: source[(at := rng.randrange(390)):at + rng.randrange(most)]
    items = [(f"i{i}", "-".join(pick(14))) for i in range(30)]
    texts = [(i, " ".join(pick(60) + [rng.choice(["own", "ba"])] + pick(9))) for i in range(50)] + [(50, None)]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    want = {}
    for doc, text in texts:
        mine, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(4, len(item))
            for window in {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else ():
                places = [i for i in range(len(mine) - size + 1) if tuple(mine[i:i + size]) == window]
                hit.update(i + k for i in places for k in range(size))
                found.update([name] if places else [])
        want[doc] = (len(mine), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.with_benchmark_overlap(table(spark, texts), bench, window=4, part_bytes=part_bytes).select(
        "doc_id", "found.n_words", decontamination.hit_words(F.col("found")).alias("n_hit"), "found.items")
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want


def test_shared_lines_stay_in_the_largest_document(spark):
    line, short = "Share this line with all of your friends, please", "short"
    rows = [(i, f"{short}\n  {line.upper()}\t\nown {i}\n{line}") for i in range(6)] + [(9, None), (None, line), (3, f"{short}\n  {line.upper()}\t\nown 3\n{line}")]
    docs = line_dedup.with_keep_runs(table(spark, rows))
    got = {r.doc_id: (r.kept.n_lines, r.kept.n_dropped, r.new) for r in docs.withColumn(
        "new", line_dedup.kept_text(F.col("text"), F.col("kept"))).collect()}
    assert {k: v for k, v in got.items() if k is not None and k < 5} == {
        i: (4, 2, f"{short}\nown {i}") for i in range(5)}
    assert got[5] == (4, 0, rows[5][1]) and got[9] == (1, 0, "") and got[None] == (1, 0, line)
    assert line.translate(LOWER) == line.lower()


def test_shared_lines_equal_a_loop(spark):
    rng = random.Random(6)
    pool = [f"{' ' * (i % 3)}Line {i} {'that many of the documents share' if i % 4 else 'É' * 40}\t" for i in range(12)]
    texts = [(i, "\n".join(rng.choices(pool, k=rng.randrange(9)))) for i in range(60)] + [(60, None), (7, pool[1])]
    holders: dict[str, set[int]] = {}
    for doc, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(" \t\n\x0b\f\r").translate(LOWER), set()).add(doc)

    def kept(doc, text):
        lines = [(line, line.strip(" \t\n\x0b\f\r").translate(LOWER)) for line in (text or "").split("\n")]
        return "\n".join(line for line, key in lines
                         if len(key) < 40 or len(holders[key]) < 20 or max(holders[key]) == doc)

    docs = line_dedup.with_keep_runs(table(spark, texts), min_docs=20)
    got = docs.select("doc_id", line_dedup.kept_text(F.col("text"), F.col("kept")).alias("new")).collect()
    assert sorted(map(tuple, got)) == sorted((doc, kept(doc, text)) for doc, text in texts)
    assert any(len(x) >= 20 for key, x in holders.items() if len(key) >= 40)


def test_licenses(spark):
    rows = [(1, "x " * 999 + "Released under the MIT License. " + "y " * 99), (2, "the MIT License"), (3, None),
            (4, "(c) me\nLicensed under the\nAPACHE License, Version 2.0 (the License);")]
    got = {r.doc_id: [(x.license, x.word) for x in r.found] for r in table(spark, rows).select(
        "doc_id", license_scan.find_licenses(F.col("text")).alias("found")).collect()}
    assert got == {1: [("MIT", 999)], 2: [], 3: [], 4: [("Apache-2.0", 2)]}


@pytest.mark.parametrize("text,want", [
    ("Licensed under the MIT License", ["MIT"]), ("// SPDX-License-Identifier: ISC", ["ISC"]),
    ("licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("under the terms of the GNU General Public License", []),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
     "version 2.1 of the License, or (at your option) any later version", ["LGPL-2.1"]),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
     "version 3 of the License", ["AGPL-3.0"]),
    ("Licensed under the GNU GPL version 2. Licensed under the GNU GPL version 3.", ["GPL-2.0", "GPL-3.0"]),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]),
    (license_scan._BSD_CLAUSES + license_scan._BSD_END, ["BSD-2-Clause"]),
    (license_scan._BSD_CLAUSES + "3. " + license_scan._BSD_NAMES + license_scan._BSD_END, ["BSD-3-Clause"])])
def test_related_licenses_are_told_apart(text, want):
    templates = license_scan._templates(license_scan.NOTICES, 5)
    for before in (0, 3, 500):
        found = license_scan._scan(pa.array(["x " * before + text + " y" * 70, text]), templates, 0.75)
        assert [[x["license"] for x in row] for row in found] == [want, want]


def test_every_notice_is_found_as_its_own_license():
    rows = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    templates = license_scan._templates(license_scan.NOTICES, 5)
    found = license_scan._scan(pa.array([text for _, text in rows]), templates, 0.75)
    assert [[x["license"] for x in row] for row in found] == [[name] for name, _ in rows]


def test_empty_tables(spark):
    none = table(spark, ROWS).limit(0)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert line_dedup.with_keep_runs(none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.with_benchmark_overlap(table(spark, ROWS), bench)
    assert found.where("size(found.hits) > 0").count() == 0
