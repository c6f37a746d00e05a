"""Group documents whose texts are nearly the same.

Documents are sets of five-word shingles; two are linked when their Jaccard
similarity reaches a threshold. Candidates come from fast similarity
sketches: every shingle is thrown into bins for as many rounds as it takes to
fill all of them, so short texts have full sketches too, and the share of
equal coordinates is an unbiased estimate with tight concentration. Sketches
are cut into bands; documents that share a band are candidates, and every
link is confirmed on the full shingle sets.

Groups of copies can be very large, so pairs within a group are never listed:

1. Texts with equal sets are one class from the start.
2. Each class is compared with the smallest class of each of its bands.
3. Loosely similar classes form families. What the links of a family leave
   apart is searched together: the family's sets are dealt into blocks, each
   class outside its largest component visits every block, and one confirmed
   link per visit and component is enough. Classes that share a band across
   families visit each other's family in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from retail_spark.llm.scratch import scratch_folder, stored
from retail_spark.llm.sizing import parts_for
from retail_spark.llm.textbytes import mix, run_hashes, slices, split_words

BANDS, ROWS = 32, 4
_COORDINATES = BANDS * ROWS
#: Share of equal coordinates below which two sets are not compared. A pair at
#: a similarity of 0.75 falls below it with a chance of about 1e-8.
_LEAST_ESTIMATE = 0.5
#: Share of equal coordinates that puts two classes into one family. It only
#: decides which sets are searched together, not which links are found.
_FAMILY_ESTIMATE = 0.35
_BLOCK = 1024


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``size`` words. A shorter
    text is one shingle, a text without words has none."""
    sets: list[np.ndarray] = []
    for low, high in slices(texts):
        words = split_words(texts[low:high], fold_case=True)
        runs = run_hashes(words.hashes, size)
        for start, end in zip(words.first[:-1], words.first[1:], strict=True):
            if end - start >= size:
                sets.append(np.unique(runs[start:end - size + 1]))
            elif end > start:
                sets.append(run_hashes(words.hashes[start:end], int(end - start)))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


def similarity_sketches(sets: list[np.ndarray], size: int = _COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates per set; empty sets have zeros.

    In each round every element falls into one bin, and a bin keeps its
    smallest (round, hash). The second half of the rounds aims at one bin
    each, which fills every bin of any non-empty set.
    """
    counts = np.array([len(x) for x in sets], dtype=np.int64)
    table = np.full((len(sets), size), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = table.ravel()
    open_rows = np.flatnonzero(counts)
    elements = np.concatenate([sets[i] for i in open_rows]) if len(open_rows) else np.zeros(0, np.uint64)
    owner = np.repeat(open_rows, counts[open_rows])
    for step in range(2 * size):
        if not len(elements):
            break
        values = mix(elements + np.uint64(0x9E3779B97F4A7C15 * (step + 1) % (1 << 64)))
        bins = (values % np.uint64(size)).astype(np.int64) if step < size else step - size
        np.minimum.at(flat, owner * size + bins, (values >> np.uint64(10)) | np.uint64(step << 54))
        full = (table[open_rows] != np.iinfo(np.uint64).max).all(axis=1)
        if full.any():
            stays = np.ones(len(sets), dtype=bool)
            stays[open_rows[full]] = False
            open_rows, keep = open_rows[~full], stays[owner]
            elements, owner = elements[keep], owner[keep]
    return np.where(counts[:, None] > 0, mix(table), np.uint64(0))


def _signer(size: int):
    @F.arrow_udf("struct<n: long, class_1: long, class_2: long, sketch: binary, bands: array<long>>")
    def sign(texts: pa.Array) -> pa.Array:
        parts = [_signatures(texts[low:high], size) for low, high in slices(texts)] or [_signatures(texts, size)]
        return pa.concat_arrays(parts)
    return sign


def _signatures(texts: pa.Array, size: int) -> pa.StructArray:
    sets = shingle_sets(texts, size)
    sketch = similarity_sketches(sets)
    keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys + sketch[:, row::ROWS])
    keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
    sums = [np.array([mix(x ^ np.uint64(salt)).sum(dtype=np.uint64) for x in sets], np.uint64)
            for salt in (0, 0x5555555555555555)]
    offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
    return pa.StructArray.from_arrays(
        [pa.array([len(x) for x in sets], pa.int64()), *(pa.array(x.view(np.int64)) for x in sums),
         pa.array([x.tobytes() for x in (sketch & np.uint64(0xFFFF)).astype(np.uint16)], pa.binary()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))],
        names=["n", "class_1", "class_2", "sketch", "bands"])


@F.arrow_udf(DoubleType())
def _estimate(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of equal coordinates of two sketches."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(len(x), _COORDINATES) for x in (left, right))
    return pa.array((a == b).mean(axis=1) if len(a) else np.zeros(0))


def _set_maker(size: int):
    @F.arrow_udf("binary")
    def make(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in shingle_sets(texts, size)], pa.binary())
    return make


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from every node of a table of links (a, b).

    Labels spread along the links and then take their label's own label,
    until none changes. Every round is stored in the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), folder)
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("label")), folder)
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        spread = labels.join(near, "node").select(
            "node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        spread = stored(spread.join(above, "label", "left")
                        .select("node", F.least("label", "up").alias("label"), "old"), folder)
        changed = spread.where("label <> old").limit(1).count()
        labels = spread.select("node", "label")
        if not changed:
            return labels


def _visit(percent: int):
    """Find, for every visitor of a block, one member of each other component
    that it is linked to."""
    def visit(visitors: pa.Table, members: pa.Table) -> pa.Table:
        found_a, found_b = [], []
        groups: dict[tuple, list[int]] = {}
        for i, unit in enumerate(zip(*(members[c].to_pylist() for c in ("target", "row", "col")), strict=True)):
            groups.setdefault(unit, []).append(i)
        calls: dict[tuple, list[int]] = {}
        for i, unit in enumerate(zip(*(visitors[c].to_pylist() for c in ("target", "row", "col")), strict=True)):
            calls.setdefault(unit, []).append(i)
        member_ids, visitor_ids = members["id"].to_pylist(), visitors["id"].to_pylist()
        member_labels, visitor_labels = members["label"].to_numpy(), visitors["label"].to_numpy()
        for unit, callers in calls.items():
            sets = [np.frombuffer(members["set"][i].as_buffer(), np.uint64) for i in groups.get(unit, [])]
            if not sets:
                continue
            sizes, labels = np.array([len(x) for x in sets]), member_labels[groups[unit]]
            values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            for i in callers:
                own = np.frombuffer(visitors["set"][i].as_buffer(), np.uint64)
                low = np.searchsorted(values, own)
                count = np.searchsorted(values, own, side="right") - low
                at = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
                common = np.bincount(owner[at], minlength=len(sets))
                linked = np.flatnonzero((100 * common >= percent * (sizes + len(own) - common))
                                        & (labels != visitor_labels[i]))
                for place in linked[np.unique(labels[linked], return_index=True)[1]]:
                    found_a.append(visitor_ids[i])
                    found_b.append(member_ids[groups[unit][place]])
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})
    return visit


def _confirm(visits: DataFrame, members: DataFrame, sets: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Links between visitors and members (id, target, label) of one target
    that have different labels.

    The visitors and members of one target are cut into blocks of bounded
    size, and each pair of blocks is a unit of work of its own.
    """
    sizes = (visits.groupBy("target").agg(F.count("*").alias("n_visits"))
             .join(members.groupBy("target").agg(F.count("*").alias("n_members")), "target")
             .select("target", F.ceil(F.col("n_members") / _BLOCK).cast("int").alias("rows"),
                     F.ceil(F.col("n_visits") / _BLOCK).cast("int").alias("cols")))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    dealt = (members.join(sizes, "target").withColumn("row", (place % F.col("rows")).cast("int"))
             .withColumn("col", F.explode(F.sequence(F.lit(0), F.col("cols") - 1))))
    calls = (visits.join(sizes, "target").withColumn("col", (place % F.col("cols")).cast("int"))
             .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))))
    task = F.pmod(F.xxhash64("target", "row", "col"), F.lit(tasks)).cast("int").alias("task")
    left, right = (side.select("id", "target", "label", "row", "col", task).join(sets, "id")
                   .select(*[F.col(c).alias(c) for c in ("task", "target", "label", "row", "col", "id", "set")])
                   for side in (calls, dealt))
    return left.groupBy("task").cogroup(right.groupBy("task")).applyInArrow(_visit(percent), "a long, b long")


def _across(banded: DataFrame, placed: DataFrame, cores: DataFrame, estimated, folder: str) -> DataFrame:
    """Visits (id, target, label) of other families that share a band. A family
    of one class is visited only if the sketches do not rule out the link."""
    rows = banded.select("band", "id").join(placed, "id")
    mixed = rows.groupBy("band").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    rows = rows.join(mixed.select("band"), "band")
    hosts = rows.select("band", F.col("family").alias("target")).distinct()
    visits = stored(rows.join(hosts, "band").where("target < family").select("id", "target", "label").distinct()
                    .join(cores.select(F.col("family").alias("target"), "n"), "target"), folder)
    single = estimated(visits.where("n = 1")).where(F.col("estimate") >= _LEAST_ESTIMATE)
    return visits.where("n > 1").select("id", "target", "label").union(single.select("id", "target", "label"))


def _named_classes(texts: DataFrame, signed: DataFrame, percent: int, shingle: int, tasks: int,
                   folder: str) -> DataFrame:
    """The component of every class of equal sets (class_1, class_2)."""
    classes = stored(signed.where("n > 0 AND id IS NOT NULL").groupBy("class_1", "class_2")
                     .agg(F.min("id").alias("class")), folder)
    sketches = (signed.join(classes, ["class_1", "class_2"]).where("id = class")
                .dropDuplicates(["class"]).select(F.col("class").alias("id"), "sketch", "bands"))
    banded = sketches.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    banded = stored(banded.join(shared.select("band", "first"), "band"), folder)
    needed = stored(banded.select("id").distinct(), folder)
    sketches = stored(sketches.select("id", "sketch").join(needed, "id", "left_semi"), folder)

    def estimated(pairs: DataFrame) -> DataFrame:
        """Pairs (id, target) with the similarity that their sketches suggest."""
        other = sketches.select(F.col("id").alias("target"), F.col("sketch").alias("other"))
        return (pairs.join(sketches, "id").join(other, "target")
                .withColumn("estimate", _estimate(F.col("sketch"), F.col("other"))).drop("sketch", "other"))

    sets = (texts.join(needed.hint("shuffle_hash"), "id").dropDuplicates(["id"])
            .select("id", _set_maker(shingle)(F.col("text")).alias("set")).checkpoint())
    near = stored(estimated(banded.where("id <> first").select("id", F.col("first").alias("target")).distinct())
                  .where(F.col("estimate") >= _FAMILY_ESTIMATE), folder)
    visits = near.where(F.col("estimate") >= _LEAST_ESTIMATE).select("id", "target", F.col("id").alias("label"))
    members = visits.select(F.col("target").alias("id"), "target", F.col("target").alias("label")).distinct()
    links = stored(_confirm(visits, members, sets, percent, tasks), folder)
    labels = components(links, folder)

    families = components(near.select(F.col("id").alias("a"), F.col("target").alias("b")), folder)
    placed = stored(needed.join(labels.withColumnRenamed("node", "id"), "id", "left")
                    .join(families.select(F.col("node").alias("id"), F.col("label").alias("family")), "id", "left")
                    .select("id", F.coalesce("label", "id").alias("label"), F.coalesce("family", "id").alias("family")),
                    folder)
    cores = (placed.groupBy("family", "label").agg(F.count("*").alias("n")).groupBy("family")
             .agg(F.max_by("label", F.struct("n", "label")).alias("core"), F.sum("n").alias("n")))
    inside = (placed.join(cores, "family").where("label <> core")
              .select("id", F.col("family").alias("target"), "label"))
    calls = stored(inside.union(_across(banded, placed, cores, estimated, folder)), folder)
    members = (placed.withColumnRenamed("family", "target")
               .join(calls.select("target").distinct(), "target", "left_semi"))
    more = stored(_confirm(calls, members, sets, percent, tasks), folder)
    if more.limit(1).count():
        labels = components(links.union(more), folder)
    return (classes.join(labels.withColumnRenamed("node", "class"), "class", "left")
            .select("class_1", "class_2", F.coalesce("label", "class").alias("component")))


def near_duplicates(docs: DataFrame, percent: int = 75, shingle: int = 5, id_col: str = "doc_id",
                    text_col: str = "text", part_bytes: int = 8 << 20) -> DataFrame:
    """The near-duplicate group of every document.

    Words are separated by blanks, tabs and line ends, with A-Z read as a-z.
    Two documents are linked when their common shingles make up at least
    ``percent`` percent of all their shingles. Returns per input row: doc_id,
    n_shingles, component_id (the smallest id reachable over links, or the
    document's own) and kept (whether it is that smallest document).

    Texts of fewer than ``shingle`` words are one shingle. Null and empty
    texts have none and are linked with nothing. Repeated rows are copies of
    each other and get the same answer. Rows with a null id take no part:
    their component is null and they are kept.
    """
    tasks = parts_for(docs, text_col, part_bytes)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with scratch_folder(docs.sparkSession) as folder:
        signed = texts.select("id", _signer(shingle)(F.col("text")).alias("s")).select("id", "s.*").checkpoint()
        named = _named_classes(texts, signed, percent, shingle, tasks, folder).checkpoint()
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return (signed.select("id", "n", "class_1", "class_2").join(named, ["class_1", "class_2"], "left")
            .withColumn("component", F.when(F.col("id").isNotNull(), component))
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.col("component").alias("component_id"),
                    F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept")))
