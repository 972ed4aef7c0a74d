"""Token ids of whole texts from tokenizer files; a path is given by the caller."""

from __future__ import annotations

import base64
import itertools
import os
import re
import sys
import types
import unicodedata

import numpy as np

#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of words and their ids that a process remembers at most, before it starts anew; and those of a short word.
REMEMBERED_BYTES, WORD_BYTES = 200_000_000, 220
#: Characters of which the word vocabulary's cuts are known: blanks, letters, digits, apostrophes and other signs.
BLANKS, LETTERS, DIGITS, APOSTROPHE = "\n ", *("".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == x) for x in "LN"), "'"
SIGNS = "".join(c for c in map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x100)]) if c not in LETTERS + DIGITS + APOSTROPHE)
UNKNOWN = re.compile(f"[^{re.escape(BLANKS + LETTERS + DIGITS + APOSTROPHE + SIGNS)}]")
#: A piece that the vocabulary does not cut further; and how many of them the library encodes as one text.
PIECE, JOINED = re.compile("[{0}]+|[{1}]|[{2}]+".format(*map(re.escape, (LETTERS.lower(), DIGITS, SIGNS)))), 500
_KIND = np.zeros(256, np.uint8)
for _kind, _characters in enumerate((BLANKS, LETTERS, DIGITS, APOSTROPHE, SIGNS)):
    _KIND[list(_characters.encode("latin-1"))] = _kind
#: Whether a piece ends between two kinds of characters. What stands beside an apostrophe stays with it.
_CUT = np.array([[0, 0, 0, 0, 0], [0, 0, 1, 0, 1], [0, 1, 1, 0, 1], [0, 0, 0, 0, 0], [0, 1, 1, 0, 0]], bool).ravel()
_FOLDED = "".join(map(chr, range(256))).lower().replace("\n", " ").encode("latin-1")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Texts that may hold a special token, or blanks too long for the fast encoder.
UNUSUAL = re.compile(r"<\||\s{200}")


class ByteTokenizer:
    """Byte-level BPE from a file of merge ranks, with a `tokenizers` file of the same name beside it (.json).

    Ordinary texts go through the ranks, which is several times faster. The `tokenizers` file encodes those
    that may hold a special token, whose strings get that token's id, and those with very long blanks.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._library.encode(text, add_special_tokens=False).ids if UNUSUAL.search(text)
                         else self._encoding.encode_ordinary(text), np.uint32) for text in texts]


class _Codes(dict):
    """Numbers for strings in the order in which they are first asked for; `new` lists the latest ones."""

    new: list[str]

    def __missing__(self, chunk: str) -> int:
        self.new.append(chunk)
        self[chunk] = code = len(self)
        return code


def cut_pieces(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Lower-case pieces of texts of known characters, cut where the word vocabulary cuts; and how many each text has."""
    if not texts:
        return [], np.zeros(0, np.int64)
    data = np.frombuffer(" ".join(texts).encode("latin-1"), np.uint8)
    kind = _KIND[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _CUT[5 * kind[:-1] + kind[1:]]
    blanks = np.concatenate([[0], np.cumsum((kind == 0) | cut[:-1])])
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    pieces = np.insert(data, np.flatnonzero(cut), 32).tobytes().translate(_FOLDED).decode("latin-1").split(" ")
    return pieces, np.diff(blanks[ends] + 1, prepend=0)


class WordTokenizer:
    """The `tokenizers` file of the word vocabulary, whose splits never cross a space: repeated words are encoded once.

    Most new words are known ones in another case or with other signs around them. So texts of known characters
    are cut into the vocabulary's own pieces, of which far fewer are new. Strings of special tokens within a text
    get the ids of those tokens.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a piece
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    @classmethod
    def of_process(cls, path: str) -> WordTokenizer:
        """The tokenizer of this Python process, which keeps its words from one task to the next.

        Task functions are shipped by value, so this module's own variables do not outlive a task.
        """
        state = sys.modules.setdefault("linepulse_process_state", types.ModuleType("linepulse_process_state"))
        known = state.__dict__.setdefault("word_tokenizers", {})
        if path not in known:
            known[path] = cls(path)
        return known[path]

    def forget(self) -> None:
        self._codes = _Codes()
        self._ids, self._first, self._sizes = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._held = self._bytes = 0

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has."""
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in encoded], np.int64)
        return np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes

    def _learn(self, chunks: list[str]) -> None:
        whole = np.array([PIECE.fullmatch(chunk) is not None for chunk in chunks], bool)
        pieces, others = list(itertools.compress(chunks, whole)), list(itertools.compress(chunks, ~whole))
        piece_ids, _ = self._library([" ".join(pieces[i:i + JOINED]) for i in range(0, len(pieces), JOINED)])
        other_ids, other_sizes = self._library(others)
        sizes = np.zeros(len(chunks), np.int64)
        sizes[whole], sizes[~whole] = np.diff(np.flatnonzero(self._last[piece_ids]), prepend=-1), other_sizes
        ids, of_piece = np.zeros(int(sizes.sum()), np.uint32), np.repeat(whole, sizes)
        ids[of_piece], ids[~of_piece] = piece_ids, other_ids
        codes, held = len(self._codes), self._held + len(ids)
        self._bytes += WORD_BYTES * len(chunks) + sum(map(len, chunks)) + 4 * len(ids)
        if held > len(self._ids):
            self._ids = np.resize(self._ids, 2 * held)
        if codes > len(self._sizes):
            self._first, self._sizes = np.resize(self._first, 2 * codes), np.resize(self._sizes, 2 * codes)
        self._ids[self._held:held] = ids
        self._first[codes - len(chunks):codes] = self._held + np.cumsum(sizes) - sizes
        self._sizes[codes - len(chunks):codes] = sizes
        self._held = held

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if self._bytes > REMEMBERED_BYTES:
            self.forget()
        known = ["<|" not in text and not UNKNOWN.search(text) for text in texts]
        cut = iter(self._encode(*cut_pieces([text for text, is_known in zip(texts, known) if is_known])))
        words = [text.split(" ") for text, is_known in zip(texts, known) if not is_known]
        uncut = iter(self._encode(list(itertools.chain.from_iterable(words)), np.array([len(w) for w in words], np.int64)))
        return [next(cut if is_known else uncut) for is_known in known]

    def _encode(self, chunks: list[str], counts: np.ndarray) -> list[np.ndarray]:
        """Ids of texts of so many chunks each."""
        if not len(counts):
            return []
        self._codes.new = []
        codes = np.fromiter(map(self._codes.__getitem__, chunks), np.int64, len(chunks))
        if self._codes.new:
            self._learn(self._codes.new)
        length = self._sizes[codes]
        ends = np.cumsum(length)
        ids = self._ids[np.repeat(self._first[codes] - (ends - length), length) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum(counts)[:-1] - 1])
