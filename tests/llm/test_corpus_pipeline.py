"""What the stages of the corpus pipeline keep, drop and change."""

import corpus_pipeline
from helpers import prose

SCHEMA = "doc_id long, text string, lang string"


def test_documents_stay_when_no_language_is_labelled(spark, scratch_dir):
    rows = [(1, "some words", None), (2, "漢字", None), (3, "12 $$", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_texts_with_letters(spark, docs, scratch_dir).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2]


def test_missing_labels_are_predicted(spark, scratch_dir):
    rows = [(i, f"the house and the garden {i}", "en") for i in range(40)]
    rows += [(i, f"дом и большой сад {i}", "ru") for i in range(40, 80)]
    rows += [(80, "the garden and the house", None), (81, "большой дом и сад", None), (82, "the house", "xx")]
    kept = corpus_pipeline.keep_texts_with_letters(spark, spark.createDataFrame(rows, SCHEMA), scratch_dir)
    langs = {r.doc_id: r.lang for r in kept.collect()}
    assert len(langs) == 83 and (langs[80], langs[81], langs[82]) == ("en", "ru", "xx")


LINE = "This line stands in every document of the test corpus"


def _corpus(spark, folder):
    """Made-up documents: a copy, a near copy, a benchmark passage, a shared line."""
    passage = prose(9, 12)
    texts = {1: prose(1, 80), 2: prose(1, 80), 3: prose(1, 80) + " end", 4: prose(4, 60) + " " + passage, 5: "12 34", 6: None}
    texts |= {i: f"{prose(i, 70)}\n{LINE}\n{prose(-i, 70)}" for i in range(10, 16)}
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                                 f"{SCHEMA}, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_every_stage_takes_effect(spark, scratch_dir):
    docs = _corpus(spark, scratch_dir)
    stages = dict(corpus_pipeline.STAGES)
    lines = {r.doc_id: r for r in stages["line_dedup"](spark, docs, scratch_dir).collect()}
    assert len(lines) == 12 and [i for i, r in lines.items() if LINE in (r.text or "")] == [15]
    assert all(r.n_chars == len(r.text or "") for r in lines.values())
    single = sorted(r.doc_id for r in stages["near_dedup"](spark, docs, scratch_dir).collect())
    assert single == [1, 4, 5, 6, *range(10, 16)]
    clean = sorted(r.doc_id for r in stages["decontamination"](spark, docs, scratch_dir).collect())
    assert clean == [1, 2, 3, 5, 6, *range(10, 16)]
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        assert set(docs.columns) <= set(stage(spark, docs, scratch_dir).columns), name


def test_run_returns_the_tokens_of_what_is_left(spark, scratch_dir):
    _corpus(spark, scratch_dir)
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(rows) == [1, *range(10, 16)]
    assert all(r.restored and r.n_tokens == len(r.input_ids) > 0 for r in rows.values())
