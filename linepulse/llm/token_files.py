"""Token-id files: whole texts encoded in id order, one wavelet matrix for each shard."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.files import open_input, open_output
from linepulse.llm.storage import stored
from linepulse.llm.tokens import WordTokenizer
from linepulse.llm.wavelet import WaveletMatrix, read_shard, write_shard

#: Tokens after which a shard is closed, and characters encoded at once.
SHARD_TOKENS, CHARACTERS = 1 << 23, 4_000_000


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, bits: int = 16,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts in ascending id order and return the list of files.

    Each text is followed by `end_id`; a null text counts as empty; null ids come first. `bits` is the
    width of a token id. A range of documents goes to one task, which writes a file whenever it holds
    SHARD_TOKENS ids. Files have fresh names and only those of finished tasks are listed, so a repeated
    task leaves no wrong file in the list. Returns (path, first_id, part, tokens, documents, start), where
    start is the number of ids in all files before.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = WordTokenizer.of_process(vocabulary), 0
        owners: list[pa.Array] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal part, owners, ids
            sizes = np.array([len(x) for x in ids], np.int64)
            documents = pa.RecordBatch.from_arrays([pa.concat_arrays(owners), pa.array(sizes)], names=["id", "tokens"])
            path = f"{folder}/tokens-{uuid.uuid4().hex}.wm"
            with open_output(path) as out:
                write_shard(out, documents, WaveletMatrix.build(np.concatenate(ids), bits))
            row = pa.RecordBatch.from_arrays(
                [pa.array([path]), documents["id"].slice(0, 1), pa.array([part], pa.int32()), pa.array([int(sizes.sum())]),
                 pa.array([len(sizes)])], names=["path", "first_id", "part", "tokens", "documents"])
            part, owners, ids = part + 1, [], []
            return row

        end, held = np.array([end_id], np.uint16 if bits <= 16 else np.uint32), 0
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            groups = np.cumsum([len(t) for t in texts]) // CHARACTERS
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(groups)) + 1):
                if not len(rows):
                    continue
                new = [np.concatenate([x.astype(end.dtype), end]) for x in tokenizer.encode([texts[i] for i in rows])]
                owners.append(batch["id"].slice(int(rows[0]), len(rows)))
                ids += new
                held += sum(map(len, new))
                if held >= SHARD_TOKENS:
                    held = 0
                    yield close()
        if ids:
            yield close()

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    files = stored(ordered.mapInArrow(write, f"path string, first_id {kind}, part int, tokens long, documents long"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in the listed files.

    `start` counts the ids of all documents before; the checksum is over the document's ids as
    little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with open_input(path) as source:
                    documents, matrix = read_shard(source)
                ids, sizes = matrix.decode(), documents["tokens"].to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n:e].astype("<u4").tobytes()) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [documents["id"], pa.array(ends - sizes + start), documents["tokens"], pa.array(sums, pa.int64())],
                    names=["id", "start", "n_tokens", "ids_crc32"])

    kind = files.schema["first_id"].dataType.simpleString()
    number = max(1, files.count())
    return files.select("path", "start").repartition(number).mapInArrow(
        read, f"id {kind}, start long, n_tokens long, ids_crc32 long")
