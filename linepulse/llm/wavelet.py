"""Wavelet matrix: a sequence of token ids as bit planes with access, counting and occurrence lookup."""

from __future__ import annotations

import io
import json

import numpy as np
import pyarrow as pa

MAGIC = b"WAVELET1"


class WaveletMatrix:
    """Bit planes of a sequence, highest bit first; each plane's order puts the zeros of the last one first."""

    def __init__(self, n: int, zeros: list[int], planes: list[np.ndarray]):
        self.n, self.zeros, self.planes = n, zeros, planes
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes = [], []
        for bit in reversed(range(bits)):
            ones = (ids >> ids.dtype.type(bit) & ids.dtype.type(1)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            low, high = ids[~ones], ids[ones]
            zeros.append(len(low))
            ids = np.concatenate([low, high])
        return cls(len(ids), zeros, planes)

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            before = np.empty(self.n, kind)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | kind(1 << bit)
            ids = before
        return ids

    def _rank1(self, level: int, i: int) -> int:
        """Ones before position i of a plane."""
        plane = self.planes[level]
        if level not in self._ones:
            self._ones[level] = np.concatenate([[0], np.cumsum(np.bitwise_count(plane), dtype=np.int64)])
        whole, rest = divmod(i, 8)
        return int(self._ones[level][whole]) + (int(plane[whole] & ((1 << rest) - 1)).bit_count() if rest else 0)

    def access(self, i: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            one = self.planes[level][i >> 3] >> (i & 7) & 1
            value = value << 1 | int(one)
            i = zeros + self._rank1(level, i) if one else i - self._rank1(level, i)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value before `end` lie below the last plane."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank1(level, start), self._rank1(level, end)
            one = value >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before position `end`."""
        if value >> len(self.planes):
            return 0
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """Position of occurrence number k (from 0) of a value."""
        if not 0 <= k < self.rank(value):
            raise IndexError(f"value {value} has no occurrence {k}")
        at = self._range(value, self.n)[0] + k
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.zeros) - 1 - level) & 1
            wanted = at - self.zeros[level] if one else at
            low, high = 0, self.n
            while low < high:  # the last position with `wanted` such bits before it
                middle = (low + high + 1) // 2
                ones = self._rank1(level, middle)
                if (ones if one else middle - ones) <= wanted:
                    low = middle
                else:
                    high = middle - 1
            at = low
        return at


def write_shard(out, documents: pa.RecordBatch, matrix: WaveletMatrix) -> None:
    """One file: a header, the table of documents in order, then the bit planes, each compressed."""
    table = io.BytesIO()
    with pa.ipc.new_stream(table, documents.schema) as stream:
        stream.write_batch(documents)
    codec = pa.Codec("zstd", compression_level=1)
    parts = [table.getvalue(), *(codec.compress(np.ascontiguousarray(p), asbytes=True) for p in matrix.planes)]
    header = json.dumps({"n": matrix.n, "zeros": matrix.zeros, "parts": [len(p) for p in parts]}).encode()
    for part in (MAGIC, len(header).to_bytes(8, "little"), header, *parts):
        out.write(part)


def read_shard(source) -> tuple[pa.RecordBatch, WaveletMatrix]:
    if source.read(8) != MAGIC:
        raise ValueError("not a token file")
    header = json.loads(source.read(int.from_bytes(source.read(8), "little")))
    table, *planes = [source.read(size) for size in header["parts"]]
    codec, size = pa.Codec("zstd"), -(-header["n"] // 8)
    documents = pa.ipc.open_stream(table).read_next_batch()
    return documents, WaveletMatrix(header["n"], header["zeros"], [
        np.frombuffer(codec.decompress(p, decompressed_size=size, asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
        for p in planes])
