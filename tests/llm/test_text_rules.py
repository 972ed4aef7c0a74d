"""Rules for running text on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from linepulse.llm import text_rules
from linepulse.llm.hashing import shingle_sets
from linepulse.llm.queries import text_verdicts
from linepulse.llm.text_rules import fit_gram_weights, judge_texts

SCHEMA = "doc_id long, text string, n_words string"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \n\t", "é", "ab", "one", "a b c d e f g h i j", "x\n\nx\r\nx\n x", "#a *b $c %d &e |f <g >h    i j k"]
    texts += [" ".join(rng.choices(["red", "Red", "blue", "grün", "x|y"], k=rng.randrange(60))) for _ in range(60)]
    texts += ["\n".join(rng.choices(["a b", "c d e", "", "a b "], k=20)) for _ in range(10)]
    return texts + ["word " * 400_000, " " * 1_000_000, "z" * 600_000]


def test_counts_equal_plain_python(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, texts)), SCHEMA)
    got = {r.doc_id: r for r in judge_texts(docs, np.zeros(1 << text_rules.BUCKET_BITS, np.int64)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text), text and text[:50]
        assert r.score == 0 and r.kept == (not r.base_failed)


def test_score_is_the_mean_ratio_of_both_multinomials(spark):
    texts = ["good plain words", "plain good text", "$$$ ### %%%", "ab", None]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)] + [(None, "text without an id", "")], SCHEMA)
    trusted = spark.createDataFrame([(0,), (1,), (1,), (None,), (99,)], "doc_id long")
    scores = {r.doc_id: r.score for r in judge_texts(docs, fit_gram_weights(docs, trusted)).collect()}

    def grams(text):
        raw = (text or "").encode()
        return [raw[i:i + 3] for i in range(len(raw) - 2)]

    size = 1 << text_rules.BUCKET_BITS
    good, everything = Counter(g for t in texts[:2] for g in grams(t)), Counter(g for t in [*texts, "text without an id"] for g in grams(t))
    for i, text in enumerate(texts):
        ratios = [np.log((good[g] + 1) / (good.total() + size)) - np.log((everything[g] + 1) / (everything.total() + size)) for g in grams(text)]
        assert abs(scores[i] - (np.mean(ratios) if ratios else 0)) < 1e-5


def test_no_documents_and_no_trusted_ones(spark):
    docs, trusted = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long")
    assert judge_texts(docs, fit_gram_weights(docs, trusted)).count() == 0
    assert not fit_gram_weights(spark.createDataFrame([(1, "some text", "")], SCHEMA), trusted).any()


def test_verdicts_agree_with_labels(spark, sf001):
    verdicts = text_verdicts(spark, sf001).select("doc_id", "n_words", "kept").toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas().merge(verdicts, on="doc_id")
    long = labels[labels.n_words >= 10]
    assert long[long.quality == 1].kept.mean() > 0.99
    assert long[long.quality == 0].kept.mean() < 0.2


def test_windows_of_the_same_words_in_another_order_differ():
    texts = pa.array(["a b b b a", "b a b a b", "b b a b b a", "a b b a b b"])
    values, counts = shingle_sets(texts)
    assert counts.tolist() == [1, 1, 2, 2] and len(set(values.tolist())) == 6 - 1  # "b b a b b" stands in two texts
