"""URL filter, quality scores, vector search, token files and archives on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linepulse.llm import topk_search
from linepulse.llm.quality import fit_quality_model, score_quality
from linepulse.llm.queries import URL_RULES, document_quality
from linepulse.llm.token_files import read_token_files, write_token_files
from linepulse.llm.tokens import WordTokenizer, tokenizer_file
from linepulse.llm.topk_search import bit_slices, sliced_scores, top_products
from linepulse.llm.url_filter import fit_url_model, judge_urls
from linepulse.llm.warc import normalise_archives, read_archives, warc_records, write_monolithic
from linepulse.llm.wavelet import WaveletMatrix
from linepulse.session import scratch_path


def test_url_rules_and_model(spark):
    urls = {
        "http://a.example.org/es/1": "example.org/es/", "https://EXAMPLE.org/en/12?x=/de/": "example.org/en/1", "http://b.org/": "org/",
        "http://x.com/de/1": "com/de/", "http://x.com/fr/#a": "com/fr/", "http://x.com/en/1": None, "http://notexample.org": None,
        "no scheme": None, None: None, "": None, "http://casino.net/" + "9" * 5000: None,
    }
    got = {r.url: r for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), URL_RULES).collect()}
    assert {u: r.rule for u, r in got.items()} == urls
    assert got["http://x.com/de/1"].verdict == "block" and got["http://b.org/"].verdict == "allow"
    assert got[None].host == got[None].path == "" and {r.verdict for r in got.values()} <= {"allow", "block"}
    assert judge_urls(spark.createDataFrame([], "url string"), URL_RULES).count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = document_quality(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95


def test_quality_scores_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", None), (3, "word " * 9, 1)], "doc_id long, text string, quality int")
    same = score_quality(docs, fit_quality_model(docs)).collect()
    assert [r.predicted for r in same] == [1, 1, 1]
    none = score_quality(docs, fit_quality_model(docs.filter("quality = 0"))).collect()
    assert [r.score for r in none] == [0.5] * 3


def test_samples_of_repeated_texts_and_urls_hold_both_labels(spark):
    rows = [(i, ("good words here", "BAD ### 999")[i % 2], 1 - i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r.doc_id % 2: r.score for r in score_quality(docs, fit_quality_model(docs, max_rows=50)).collect()}
    assert scores[0] > scores[1]
    urls = docs.selectExpr("concat('http://h.org/', doc_id % 2) url", "quality blocked")
    assert fit_url_model(urls, max_rows=50).trees is not None


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(150, 6)).round(1).tolist()
    vectors[3:9] = [vectors[3]] * 6
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200, None), (201, [float("nan")] * 6), (202, [None] * 6), (203, [])]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), F.col("vec_id") % 10 == 0, k=7)
    whole = np.floor(64 * np.array(vectors)).astype(int)
    want = set()
    for q in range(0, 150, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != q][:7]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_scores_of_large_negative_vectors():
    values = np.full((3, 1000), -3200)
    slices, low = bit_slices(values)
    assert (sliced_scores(slices, low, 3, values) == 10_240_000_000).all()


def test_top_products_of_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "ROWS", 4)
    rows = [(0, [3.0, 1.0])] * 9 + [(1, [2.0, 0.0])] * 2 + [(i, [1.0 / i, 1.0]) for i in range(2, 8)]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=4)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 24576), (0, 2, 1, 24576), (0, 3, 2, 10240), (0, 4, 3, 8128)]


def test_wavelet_matrix_operations():
    ids = np.random.default_rng(4).integers(0, 40, 500).astype(np.uint16)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all() and [matrix.access(i) for i in range(500)] == ids.tolist()
    for value in range(42):
        at = np.flatnonzero(ids == value)
        assert matrix.rank(value) == len(at) and matrix.rank(value, 100) == (at < 100).sum()
        assert [matrix.select(value, k) for k in range(len(at))] == at.tolist()
    with pytest.raises(IndexError):
        matrix.select(41, 0)


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {5: "Hello  World it's\n12", 1: None, 3: "", 9: "É á ΣΑΣ Σ." * 3, 7: "tab\tword " * 50,
             11: "an <|endoftext|> and<|startoftext|>this", 13: " " * 1_000_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    files = write_token_files(docs, scratch_path(spark, "tokens"), tokenizer_file("word_bpe_49k.json"))
    start = 0
    for row in sorted(read_token_files(files).collect()):
        ids = [*library.encode(texts[row.id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_in_other_case_or_beside_other_signs_are_encoded_once():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    words, signs = ("anker", "Évora", "STRASSE", "straße"), (".", ",", "!!", "\nand", "12")
    texts = [" ".join(word + sign for word in words for sign in signs), "", "it's 'RE-read' x.'s 1½²a\xa0b", "ΣΑΣ e\u0301 <|endoftext|>Anker."]
    tokenizer, library = WordTokenizer(path), Tokenizer.from_file(path)
    encoded: list[str] = []
    whole, tokenizer._library = tokenizer._library, lambda texts: encoded.extend(texts) or whole(texts)
    assert len(tokenizer.encode(texts[:1])) == 1
    assert sorted(" ".join(encoded).split()) == sorted([*map(str.lower, words), ".", ",", "!!", "and", "1", "2"])
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_archives_round_trip(spark):
    long = "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>é" * 60
    rows = [(1, "http://a/ b\r\nX: 1", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long + "!")]
    folder = scratch_path(spark, "archives")
    write_monolithic(warc_records(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)), f"{folder}/whole")
    got = {r.page_id: r for r in read_archives(normalise_archives(f"{folder}/whole", f"{folder}/members", spark)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), **{i: ("response", None) for i in range(2, 7)}}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
