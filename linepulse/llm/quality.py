"""Text quality: a factorisation machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.hashing import counts_by_text, text_bytes, word_hashes
from linepulse.llm.storage import stored

#: Labelled documents that a model is fitted on at most; chosen by hash.
MAX_LABELLED = 8_000
#: Width of the hashed word vector, and its length; below 1, single words weigh less than structure.
HASHED_WORDS, WORD_SCALE = 1024, 0.3
#: Texts turned into features at once.
BLOCK = 1_000


def text_features(texts: pa.Array, metadata: list[np.ndarray]) -> np.ndarray:
    """One row for each text: hashed word counts scaled to one length, structure shares, metadata.

    Null counts as empty, and an empty text has zeros but for its metadata.
    """
    data, offsets = text_bytes(texts)
    hashes, n_words = word_hashes(texts)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    cells = doc * HASHED_WORDS + (hashes % np.uint64(HASHED_WORDS)).astype(np.int64)
    words = np.bincount(cells, minlength=len(n_words) * HASHED_WORDS).reshape(-1, HASHED_WORDS).astype(np.float32)
    doubled = np.bincount(doc[1:][(hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])], minlength=len(n_words))
    size, n = np.maximum(np.diff(offsets), 1), np.maximum(n_words, 1)
    structure = [
        counts_by_text(data, offsets, string.ascii_uppercase) / size,
        np.minimum(counts_by_text(data, offsets, "#$%&*@^~=+<>\\_") / n, 1),
        counts_by_text(data, offsets, string.digits) / size,
        np.minimum(counts_by_text(data, offsets, "|") / n, 1),
        np.minimum(counts_by_text(data, offsets, "!?") / n, 1),
        doubled / n,
        np.minimum(size / n / 20, 2),
        (words > 0).sum(axis=1) / np.minimum(n, HASHED_WORDS),
        np.log1p(np.diff(offsets)) / 10,
    ]
    norm = np.sqrt(np.einsum("ij,ij->i", words, words))[:, None]
    words *= WORD_SCALE / np.maximum(norm, 1)
    extra = [np.log1p(np.maximum(np.nan_to_num(m.astype(float)), 0)) / 10 for m in metadata]
    return np.column_stack([words, *structure, *extra]).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    """Intercept, a weight for each feature, and a vector of factors for each feature."""

    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1. All pairwise interactions cost linear time: for each factor, half the
        difference between the square of the sum and the sum of the squares."""
        pairs = ((x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.intercept + x @ self.linear + pairs, -500, 500)))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their features; its columns are id or label, text, then metadata."""
    for at in range(0, batch.num_rows, BLOCK):
        part = batch.slice(at, BLOCK)
        yield part, text_features(part.column(1), [c.to_numpy(zero_copy_only=False) for c in part.columns[2:]])


def fit_quality_model(labelled: DataFrame, text: str = "text", label: str = "quality", metadata: tuple[str, ...] = (),
                      max_rows: int = MAX_LABELLED, factors: int = 4, steps: int = 60, seed: int = 3,
                      id_col: str = "doc_id") -> FactorisationMachine:
    """Fit on at most `max_rows` rows labelled 0 or 1, taken in hash order of their id.

    The id serves for sampling only. Copies of a text have ids of their own, so they enter by their share of
    the rows and cannot crowd out the others.
    If the labels are all alike or missing, the model gives every text the share of label 1, or 0.5.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    usable = labelled.filter(F.col(label).isin(0, 1))
    # The last hash to be taken is found from the ids alone, so that only chosen texts move.
    last = usable.select(draw.alias("draw")).orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    chosen = usable.filter(draw <= F.lit(last)).orderBy(draw, text).limit(max_rows).select(
        F.col(label).cast("double"), text, *[F.col(m).cast("double") for m in metadata])

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _blocks(batch):
                values = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel().astype(float)), x.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column(0), values], names=["label", "x"])

    ready = stored(chosen.repartition(4).mapInArrow(featured, "label double, x array<double>"))
    rows, share = ready.agg(F.count(F.lit(1)), F.avg("label")).first()
    width = HASHED_WORDS + 9 + len(metadata)
    if not rows or share in (0.0, 1.0):
        odds = {0.0: -50.0, 1.0: 50.0}.get(share, 0.0)
        return FactorisationMachine(odds, np.zeros(width), np.zeros((width, factors)))
    model = FMClassifier(labelCol="label", featuresCol="features", factorSize=factors, maxIter=steps, stepSize=0.1,
                         regParam=1e-4, seed=seed).fit(ready.select("label", array_to_vector("x").alias("features")))
    return FactorisationMachine(float(model.intercept), model.linear.toArray(), model.factors.toArray())


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text: str = "text",
                  metadata: tuple[str, ...] = (), threshold: float = 0.3) -> DataFrame:
    """(id, score, predicted) of each row over its whole text, empty and null texts too.

    `score` runs from 0 to 1, higher for better text; `predicted` is 1 from `threshold` on. Null
    metadata counts as 0; an empty table gives an empty result.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _blocks(batch):
                score = model.score(x)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score, pa.float64()), pa.array((score >= threshold).astype(np.int32))],
                    names=["id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text, *[F.col(m).cast("double") for m in metadata]).mapInArrow(
        scored, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def keep_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = (),
                 threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` whose score reaches `threshold`, with their own columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                extra = [part[m].cast(pa.float64()).to_numpy(zero_copy_only=False) for m in metadata]
                yield part.filter(pa.array(model.score(text_features(part[text], extra)) >= threshold))

    return docs.mapInArrow(kept, docs.schema)
