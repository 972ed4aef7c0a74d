"""Rules for running text: counts of words, symbols and repetition, and likeness to trusted texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.hashing import (SEGMENT, characters_in_words, counts_by_text, slices_by_size, sums_by_text, text_bytes,
                                   window_hashes, word_hashes)
from linepulse.llm.storage import small_ids, stored

#: Bytes of an n-gram, and bits of the number of buckets that n-grams are hashed into.
GRAM, BUCKET_BITS = 3, 16
#: Least mean log-likelihood ratio of a text that stays. Text like the trusted one scores about 0, text
#: whose n-grams trusted documents lack scores below -1.
LEAST_SCORE = -0.5
#: Weights are whole multiples of this, so that a text's score does not depend on its neighbours.
_UNIT = 1 / (1 << 20)
SYMBOLS, BLANKS = "#*$%&|<>", " \t\n\v\f\r"
REPEATED_WINDOW, LEAST_WORDS, REPEATED_PERCENT = 5, 10, 20


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions at which an n-gram starts that ends inside its text, and the n-grams' buckets, part by part."""
    for start in range(0, len(data), SEGMENT):
        part = data[start:start + SEGMENT + GRAM - 1]
        code = np.zeros(max(0, len(part) - GRAM + 1), np.uint64)
        for i in range(GRAM):
            code = (code << np.uint64(8)) | part[i:i + len(code)].astype(np.uint64)
        inside = np.ones(len(code), bool)
        ends = offsets[np.searchsorted(offsets, start, "right"):np.searchsorted(offsets, start + len(part))] - start
        for back in range(1, GRAM):
            cut = ends - back
            inside[cut[(cut >= 0) & (cut < len(code))]] = False
        at = np.flatnonzero(inside)
        yield at + start, ((code[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in (part for whole in batches for part in slices_by_size(whole, "text")):
        data, offsets = text_bytes(batch["text"])
        trusted = np.repeat(batch["trusted"].to_numpy(zero_copy_only=False), np.diff(offsets))
        for at, buckets in gram_buckets(data, offsets):
            counts[0] += np.bincount(buckets, minlength=counts.shape[1])
            counts[1] += np.bincount(buckets[trusted[at]], minlength=counts.shape[1])
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], names=["bucket", "n", "n_trusted"])


def fit_gram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weight of each n-gram bucket: log of its share in trusted texts over its share in all texts.

    Both multinomials are counted over every document, with one added to each bucket. `trusted` holds the
    ids of the trusted documents; rows without an id are not trusted. Each task sends its sums by bucket, so
    what is shuffled and what reaches the driver (2^BUCKET_BITS rows) do not grow with the texts. Without
    trusted text all weights are 0.
    """
    good = small_ids(stored(trusted.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(good.withColumn("good", F.lit(True)), "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("trusted"))
    counts = marked.mapInArrow(_counted, "bucket long, n long, n_trusted long").groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted")).toPandas()
    size = 1 << BUCKET_BITS
    everywhere, in_trusted = np.ones(size), np.ones(size)
    everywhere[counts["bucket"]] += counts["n"]
    in_trusted[counts["bucket"]] += counts["n_trusted"]
    if in_trusted.sum() == size:
        return np.zeros(size, np.int64)
    ratio = np.log(in_trusted / in_trusted.sum()) - np.log(everywhere / everywhere.sum())
    return np.round(ratio / _UNIT).astype(np.int64)


def repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in five-word windows that the text holds more than once."""
    hashes, n_words = word_hashes(texts, lower=False)
    windows, doc, left = window_hashes(hashes, n_words, REPEATED_WINDOW)
    whole = np.flatnonzero(left >= REPEATED_WINDOW)
    order = whole[np.lexsort((windows[whole], doc[whole]))]
    equal = (windows[order][1:] == windows[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= equal
    twice[:-1] |= equal
    edge = np.zeros(len(hashes) + REPEATED_WINDOW + 1, np.int64)
    edge[order[twice]] += 1
    edge[order[twice] + REPEATED_WINDOW] -= 1
    covered = np.cumsum(edge)[:len(hashes)] > 0
    return n_words, sums_by_text(covered, np.concatenate([[0], np.cumsum(n_words)]))


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def judge_texts(docs: DataFrame, weights: np.ndarray, least: float = LEAST_SCORE, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Counts, score and verdict of every document.

    Returns one row per input row: the id, `n_words`, `word_chars` (characters in words), `n_symbols`,
    `n_dup_lines` (lines equal to an earlier one), `n_repeat_words` (words in repeated five-word windows),
    `base_failed` (under 10 words, or over 20 % of them repeated), `score` (mean weight of the text's
    n-grams, by `fit_gram_weights`) and `kept` (not failed, and a score of `least` or more). A null text has
    no words; a text shorter than an n-gram scores 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices_by_size(whole, "text")):
            data, offsets = text_bytes(batch["text"])
            n_words, n_repeat = repeated_words(batch["text"])
            value = np.zeros(len(data), np.int32)
            for at, buckets in gram_buckets(data, offsets):
                value[at] = weights[buckets]
            score = sums_by_text(value, offsets) * _UNIT / np.maximum(np.diff(offsets) - GRAM + 1, 1)
            failed = (n_words < LEAST_WORDS) | (100 * n_repeat > REPEATED_PERCENT * n_words)
            yield pa.RecordBatch.from_arrays([
                batch["id"], *map(pa.array, (n_words.astype(np.int64), characters_in_words(data, offsets), counts_by_text(data, offsets, SYMBOLS))),
                pa.array([repeated_lines(text) for text in batch["text"].to_pylist()], pa.int64()),
                *map(pa.array, (n_repeat, failed, score, ~failed & (score >= least)))],
                names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, score double, kept boolean").withColumnRenamed("id", id_col)
