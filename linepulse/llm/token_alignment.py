"""Alignment of two tokenizers over the same texts: which tokens of one stand for which of the other."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.hashing import slices_by_size
from linepulse.llm.storage import stored

#: A single space between two other characters starts a token in both vocabularies, so texts are cut there.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Bytes of text aligned at once, and different links whose counts are sent to every executor at most (40 MB).
SLICE_BYTES, BROADCAST_LINKS = 1 << 21, 1_000_000
#: Pieces encoded in one call.
TOGETHER = 2_000
ALIGNED = "row long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<long>"


def byte_level_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE file (a) and a SentencePiece model (b), with the bytes that each of their ids stands for."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a, self._b = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self._a.encode_special_tokens = True
        byte_of = byte_level_characters()
        self.bytes_a = pa.array([bytes(byte_of[c] for c in self._a.id_to_token(i)) for i in range(self._a.get_vocab_size())], pa.binary())
        self.bytes_b = pa.array([bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                                 for i, piece in ((i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size()))], pa.binary())

        self._sizes_a = pc.binary_length(self.bytes_a).to_numpy().astype(np.int64)

    def encode(self, pieces: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of a space and each piece, in both vocabularies (b adds the space itself)."""
        # pieces are encoded together, which is faster, and byte-level tokens are dealt back by their bytes
        together = [" " + " ".join(pieces[i:i + TOGETHER]) for i in range(0, len(pieces), TOGETHER)]
        a = np.concatenate([np.array(self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32) for text in together])
        ends = np.cumsum(pc.binary_length(pa.array(pieces, pa.string())).to_numpy() + 1, dtype=np.int64)
        bounds = np.searchsorted(np.cumsum(self._sizes_a[a]), ends, "right")
        b: list[int] = []
        sizes = [0]
        for i in range(0, len(pieces), TOGETHER):
            for ids in self._b.encode(pieces[i:i + TOGETHER], num_threads=1):
                b += ids
                sizes.append(len(b))
        return (pa.ListArray.from_arrays(pa.array(np.concatenate([[0], bounds]), pa.int32()), pa.array(a)),
                pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(b, pa.int32())))


def _spelled(ids: pa.ListArray, spelling: pa.Array, pieces: list[str]) -> np.ndarray:
    """Which pieces the bytes of their tokens give back, with a space before them."""
    tokens = pa.ListArray.from_arrays(ids.offsets, spelling.take(pc.list_flatten(ids)))
    want = pc.binary_join_element_wise(pa.scalar(b"", pa.binary()), pa.array(pieces, pa.string()).cast(pa.binary()), b" ")
    return pc.equal(pc.binary_join(tokens, pa.scalar(b"", pa.binary())), want).to_numpy(zero_copy_only=False)


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.ListArray:
    """Values that are sorted by owner as one list for each of `n` owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def align_pieces(tokenizers: TokenizerPair, pieces: list[str]) -> pa.Table:
    """For each piece of text: (good, n_a, n_b, n_groups, groups, pair, times).

    Tokens meet where both vocabularies end one at the same byte, which cuts them into groups. `groups` is
    their text, `pair` lists the different id pairs (a * 2^32 + b) that share a group and `times` how many
    pairs of tokens each stands for. A piece that its tokens do not spell is not `good` and has no tokens.
    """
    ids = tokenizers.encode(pieces)
    spelling = tokenizers.bytes_a, tokenizers.bytes_b
    good = _spelled(ids[0], spelling[0], pieces) & _spelled(ids[1], spelling[1], pieces)
    sides, flat = [], []
    for lists, tokens in zip(ids, spelling):
        lists = pc.if_else(pa.array(good), lists, pa.scalar([], lists.type))
        token, piece = pc.list_flatten(lists), pc.list_parent_indices(lists)
        total = pc.cumulative_sum(pc.binary_length(tokens.take(token)).cast(pa.int64())).to_numpy()
        sizes = pc.list_value_length(lists).to_numpy()
        first = np.cumsum(sizes) - sizes
        before = np.concatenate([[0], total])[first]
        flat.append((token, piece.to_numpy()))
        sides.append(pa.table({"piece": piece, "end": total - before[piece.to_numpy()], "place": np.arange(len(token))}))
    common = sides[0].join(sides[1], ["piece", "end"], join_type="inner", right_suffix="_b", use_threads=False)

    n, texts, counted = common.num_rows, [], []
    for place, name, (token, piece) in (("place", "a", flat[0]), ("place_b", "b", flat[1])):
        last = np.sort(common[place].to_numpy())
        bounds = np.concatenate([[0], last + 1])
        texts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), token.cast(pa.string())), ","))
        group = np.repeat(np.arange(n), np.diff(bounds))
        counted.append(pa.table({"group": group, name: token}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")]))
        owner = piece[last]
    joined = counted[0].join(counted[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
    pair = pc.add(pc.shift_left(joined["a"].cast(pa.int64()), 32), joined["b"].cast(pa.int64()))
    links = pa.table({"piece": owner[joined["group"].to_numpy()], "pair": pair, "n": pc.multiply(joined["count_all"], joined["count_all_b"])})
    links = links.group_by(["piece", "pair"], use_threads=False).aggregate([("n", "sum")]).sort_by("piece").combine_chunks()
    linked = links["piece"].to_numpy()
    groups = _lists(pc.binary_join_element_wise(*texts, "|"), owner, len(pieces))
    return pa.table({
        "good": good, "n_a": np.bincount(flat[0][1], minlength=len(pieces)), "n_b": np.bincount(flat[1][1], minlength=len(pieces)),
        "n_groups": np.bincount(owner, minlength=len(pieces)), "groups": pc.binary_join(groups, ";"),
        "pair": _lists(links["pair"].combine_chunks(), linked, len(pieces)), "times": _lists(links["n_sum"].combine_chunks(), linked, len(pieces))})


def _aligned(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, row = TokenizerPair(byte_file, piece_file), TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in slices_by_size(whole, "text", SLICE_BYTES)):
            cut = [CUT.split(text) if text else [] for text in batch["text"].to_pylist()]
            codes = pa.array([piece for pieces in cut for piece in pieces], pa.string()).dictionary_encode()
            found, code = align_pieces(tokenizers, codes.dictionary.to_pylist()), codes.indices.to_numpy()
            n, doc = len(cut), np.repeat(np.arange(len(cut)), [len(pieces) for pieces in cut])
            bad = np.bincount(doc, ~found["good"].to_numpy()[code], n) > 0
            doc, code = doc[~bad[doc]], code[~bad[doc]]
            sums = {name: np.bincount(doc, found[name].to_numpy()[code], n).astype(np.int64) for name in ("n_a", "n_b", "n_groups")}
            texts = pc.binary_join(_lists(found["groups"].combine_chunks().take(pa.array(code)), doc, n), ";").to_pylist()

            words = pa.table({"doc": doc, "code": code}).group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")])
            lists = found.select(["pair", "times"]).take(words["code"]).combine_chunks()
            pair, times = (lists[name].combine_chunks() for name in ("pair", "times"))
            parent = pc.list_parent_indices(pair)
            links = pa.table({"doc": words["doc"].take(parent), "pair": pc.list_flatten(pair),
                              "n": pc.multiply(words["count_all"].take(parent), pc.list_flatten(times))})
            links = links.group_by(["doc", "pair"], use_threads=False).aggregate([("n", "sum")]).sort_by("doc").combine_chunks()
            linked, pairs = links["doc"].to_numpy(), links["pair"].to_numpy()
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + n)), batch["id"], *map(pa.array, sums.values()), pa.array(_sums_of_lists(links["n_sum"].to_numpy(), linked, n)),
                pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]),
                _lists(pa.array((pairs >> 32).astype(np.int32)), linked, n), _lists(pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), linked, n),
                _lists(links["n_sum"].combine_chunks(), linked, n)],
                names=["row", "id", *sums, "n_links", "groups_sha256", "a", "b", "times"])
            row += n
    return run


def _sums_of_lists(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[np.searchsorted(owner, np.arange(n + 1))])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = pa.table({"a": pc.list_flatten(batch["a"]), "b": pc.list_flatten(batch["b"])})
        found = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["a", "b", "n"])
        yield from found.combine_chunks().to_batches()


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies stand for each other in every document.

    A text is encoded with a space before it, by the byte-level BPE in `byte_file` (a) and the SentencePiece
    model in `piece_file` (b). Strings of special tokens are ordinary text. Places where both end a token cut
    the text into groups, and each a token links with each b token of its group. A pair of ids counts for as
    many documents as hold it linked.

    Returns one row per input row: the id, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links whose count is
    the highest of their a id), `count_sum` (over links), `groups_sha256` (of `a1,a2|b1;a3|b2,b3`). Null and
    empty texts, and those whose bytes the tokens don't give back, have zeros and an empty digest.

    Texts are cut at single spaces, where both vocabularies start a token, and each different piece of a
    slice is aligned once. A document keeps its different id pairs with their numbers. Their counts are a
    table bounded by the vocabularies; it is broadcast if it is short, else Spark joins by shuffling.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = stored(texts.mapInArrow(_aligned(byte_file, piece_file), ALIGNED.format(kind=docs.schema[id_col].dataType.simpleString())))
    counts = aligned.select("a", "b").mapInArrow(_document_counts, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    counts = stored(counts)
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = stored(counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))
    if counts.count() <= BROADCAST_LINKS:
        counts = F.broadcast(counts)
    sums = (aligned.select("row", F.inline(F.arrays_zip("a", "b", "times"))).join(counts, ["a", "b"])
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return aligned.drop("a", "b", "times").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
