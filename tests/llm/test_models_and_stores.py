"""Round trips, held-out accuracy and exactness of tokens, languages, URLs and vectors."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from helpers import prose, table
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from pyspark.sql import functions as F
from retail_spark.llm import language_id, sentencepiece, token_store, url_filter, vector_search
from retail_spark.llm.wavelet import WaveletMatrix

ODD = [None, "", " ", "a  b\n\n c\t d", "Ünï — ▁ 漢字 🙂\n", "x" * 5000, prose(1, 3000), "\n", "  lead", "tail  ", "it's 3,000!"]


def test_wavelet_matrix_answers_like_the_sequence():
    values = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 6).to_bytes())
    assert (matrix.values() == values).all()
    assert all(matrix[i] == values[i] for i in range(0, 3000, 97))
    places = np.flatnonzero(values == 7)
    assert matrix.count(7) == len(places) and matrix.count(7, 100, 900) == (values[100:900] == 7).sum()
    assert [matrix.find(7, i) for i in range(len(places))] == places.tolist()
    assert WaveletMatrix.build(values[:0], 6).values().size == 0


def test_token_store_round_trip(spark, scratch_dir):
    token_store.write_tokens(table(spark, list(enumerate(ODD))), f"{scratch_dir}/tokens", shard_bytes=8000, shard_ids=2000)
    rows = token_store.read_documents(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(token_store.default_tokenizer_path()), 0
    for row, text in zip(rows, ODD, strict=True):
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row.start, row.n_tokens) == (start, size)
        start += size


def test_remembered_pieces_equal_whole_texts():
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\r", "\u3000", "\xa0", "\u2003", "▁", "a", "B", "é", "漢", "🙂", "'s", "1", "x y"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)] + ODD
    model = SentencePieceProcessor(model_file=sentencepiece.default_model_path())
    tokenizer = Tokenizer.from_file(token_store.default_tokenizer_path())
    encoder, _ = token_store._encoder(token_store.default_tokenizer_path())
    for encode, whole in [
            (sentencepiece.codec(sentencepiece.default_model_path()).encode, model.encode),
            (encoder.ids, lambda text: tokenizer.encode(text, add_special_tokens=False).ids)]:
        for _ in range(2):  # the second time, all pieces are known
            ids, counts = encode(pa.array(texts, pa.string()))
            found = np.split(ids, np.cumsum(counts)[:-1])
            assert [x.tolist() for x in found] == [whole(text or "") for text in texts]
    assert encoder.ids(pa.array([], pa.string()))[1].size == 0


def test_pieces_equal_sentencepiece_and_decode(spark):
    docs = table(spark, list(enumerate(ODD))).select("doc_id", "text", sentencepiece.encode(F.col("text")).alias("e"))
    rows = docs.withColumn("back", sentencepiece.decode(F.col("e.input_ids"))).orderBy("doc_id").collect()
    model = SentencePieceProcessor(model_file=sentencepiece.default_model_path())
    for row in rows:
        assert row.e.input_ids == model.encode(row.text or "")
        assert row.back == (row.text or "").replace("▁", " ")
        assert row.e.restored and row.e.decoded_sha256 == hashlib.sha256(row.back.encode()).hexdigest()


def test_a_faulty_rebuild_is_corrected_and_shows():
    codec = sentencepiece.PieceCodec(sentencepiece.default_model_path())
    texts = pa.array(["some words", "and more"])
    want = codec.reference.encode([" some words", " and more"])
    names = codec.tokenizer.get_vocab()
    codec.tokenizer.model = models.BPE(vocab=names, merges=[], unk_token="<unk>", byte_fallback=True)
    with pytest.warns(RuntimeWarning, match="pieces corrected"):
        ids, _ = codec.encode(texts)
    assert ids.tolist() == sum(want, []) and codec.corrected == 4


def test_the_rebuilt_tokenizer_needs_no_correction():
    codec = sentencepiece.PieceCodec(sentencepiece.default_model_path())
    codec.encode(pa.array(ODD, pa.string()))
    assert codec.corrected == 0


def test_decoding_equals_the_tokenizer():
    codec = sentencepiece.codec(sentencepiece.default_model_path())
    rng = np.random.default_rng(2)
    rows = [rng.integers(0, 32000, n) for n in (0, 1, 50, 2000)] + [rng.integers(0, 300, 9) for _ in range(300)]
    got = codec.decode(np.concatenate(rows), np.array([len(x) for x in rows]))
    assert got == codec.tokenizer.decode_batch([x.tolist() for x in rows], skip_special_tokens=False)


def test_languages_of_held_out_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path)
    network = language_id.train(docs.where("doc_id % 4 <> 2"))
    held = docs.where("doc_id % 4 = 2 AND lang IS NOT NULL").select(
        "lang", language_id.predict(F.col("text"), network).alias("p"))
    right, count = held.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int")), F.count("*")).first()
    assert count > 200 and right >= 0.97
    odd = language_id.classify(pa.array([None, "", "12 $$"]), network, network.pair_tables())
    assert odd.to_pylist() == [{"lang": "und", "score": 0.0}] * 3


def test_no_labels_teach_no_language(spark):
    network = language_id.train(spark.createDataFrame([(None, "text")], "lang string, text string"))
    assert language_id.classify(pa.array(["text"]), network, network.pair_tables()).to_pylist()[0]["lang"] == "und"


@pytest.mark.parametrize("url,want", [
    ("http://WWW.Example.com/en/x?q", ("www.example.com", "/en/x", "www.example.com/en/", "allow")),
    ("http://a.example.com/en/", ("a.example.com", "/en/", "example.com/en/", "block")),
    ("http://badexample.com/en/#t", ("badexample.com", "/en/", "com/", "allow")),
    ("x://a.net/fr/1", ("a.net", "/fr/1", "net/fr/", "block")),
    ("no scheme", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("http://a.com", ("a.com", "", None, "allow"))])
def test_site_rules(spark, url, want):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert tuple(url_filter.judge_urls(pages, labels).first())[1:] == want


def test_urls_name_their_document(spark):
    urls = {"http://a.com/en/825?page=2": 825, "x://b/7/en/25/#top": 25, "http://a.com/9x": None, "http://a.com?q=/3": None,
            "http://a.com/" + "9" * 30: None, "825": None, None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.doc for r in rows.select("url", url_filter.page_document(F.col("url")).alias("doc")).collect()} == urls


def test_learned_rules_block_what_labels_condemn(spark):
    # Made-up pages: those of one host section are labelled toxic.
    pages = spark.range(400).selectExpr(
        "1000 + id AS page_id", "concat('http://h', id % 4, '.org/', if(id % 8 < 4, 'spam', 'news'), '/', id) AS url")
    labels = spark.range(200).selectExpr("id AS doc_id", "1 AS quality", "int(id % 4 = 1 AND id % 8 < 4) AS toxic")
    got = url_filter.judge_urls(pages, labels).where("verdict = 'block'").select("page_id").collect()
    assert {r.page_id for r in got} == {1000 + i for i in range(400) if i % 8 == 1}


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(3)
    values = [rng.integers(-40, 40, 8).tolist() for _ in range(900)] + [[1] * 8] * 300 + [None]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, vector array<long>")
    got = vector_search.top_products(rows.where("id % 20 = 0"), rows, k=5, tree_rows=400, block_rows=25).collect()
    matrix = np.array(values[:-1])
    want = set()
    for query in range(0, 1200, 20):
        scores = matrix @ matrix[query]
        order = [i for i in np.lexsort((np.arange(1200), -scores)) if i != query][:5]
        want |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.top_products(rows.limit(0), rows).count() == 0
