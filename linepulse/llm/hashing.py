"""64-bit hashes of words and word shingles for a whole batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes hashed at once; texts are cut between words.
SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole result (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each, with the end; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices_by_size(batch: pa.RecordBatch, text: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about `size` bytes together; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(lengths + 64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the integers between each two offsets, the last of which is their number."""
    sums, filled = np.zeros(len(offsets) - 1, np.int64), np.diff(offsets) > 0
    if filled.any():
        sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.int64)
    return sums


def counts_by_text(data: np.ndarray, offsets: np.ndarray, characters: str) -> np.ndarray:
    """How many bytes of each text are one of the given ASCII characters."""
    chosen = np.zeros(256, np.uint8)
    chosen[list(characters.encode())] = 1
    return sums_by_text(chosen[data], offsets)


def characters_in_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many characters of each text belong to words: all but blanks, counted at their first byte."""
    return sums_by_text(~_SPACE[data] & ((data & 0xC0) != 0x80), offsets)


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text.

    With `lower`, A-Z count as lower case. A word's hash is a polynomial of its bytes, taken from running
    sums over the batch.
    """
    data, offsets = text_bytes(texts)
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    powers, inverse = _powers(_BASE, min(SEGMENT, len(data)) + 1), _powers(_INVERSE, min(SEGMENT, len(data)) + 1)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        if end < len(data):
            space = np.flatnonzero(_SPACE[data[at:end]])
            if len(space):
                end = at + int(space[-1]) + 1
            else:  # a word longer than a segment
                rest = np.flatnonzero(_SPACE[data[end:]] | edges[end:-1])
                end += int(rest[0]) if len(rest) else len(data) - end
                powers, inverse = _powers(_BASE, end - at + 1), _powers(_INVERSE, end - at + 1)
        part, cut = data[at:end], edges[at:end + 1]
        word = ~_SPACE[part]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1] | cut[1:-1]
        last[:-1] &= ~word[1:] | cut[1:-1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(((_LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)) * powers[:len(part)], out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    counts = np.diff(np.searchsorted(starts, offsets))
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def window_hashes(hashes: np.ndarray, n_words: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the hash of the `words` words from it on, its text's index, and the words left in its text.

    Near the end of a text a window holds only the words that are left.
    """
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    ends = np.cumsum(n_words)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    left = ends[doc] - np.arange(len(hashes))
    shingles = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        term = padded[i:i + len(hashes)] * np.uint64(pow(_BASE, i + 1, 1 << 64))
        shingles += np.where(left > i, term, np.uint64(0))
    return mixed(shingles), doc, left


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other; and their numbers.

    A text with fewer words than a shingle has its whole sequence as one; a text without words has none.
    """
    hashes, n_words = word_hashes(texts)
    shingles, doc, left = window_hashes(hashes, n_words, words)
    first = left == n_words[doc]
    keep = (left >= words) | first
    shingles, doc = shingles[keep], doc[keep]
    bounds = np.searchsorted(doc, np.arange(len(n_words) + 1))
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(sets) if sets else shingles), np.array([len(s) for s in sets], np.int64)
