"""Deduplication, mixing and packing of small document tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import training_sequences
from linepulse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from linepulse.llm.line_dedup import drop_site_boilerplate, html_lines
from linepulse.llm.packing import pack_lengths, pack_pieces, token_pieces
from linepulse.llm.source_mix import mix_sources, mixed_documents
from linepulse.llm.tokens import ByteTokenizer, tokenizer_file

DOCS = "doc_id long, text string, keep_id string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=3)) for _ in range(n)]


def test_exact_duplicates(spark):
    rows = [(1, "Same Text", "x"), (2, "same text", "x"), (3, "ÄB", "x"), (4, "äb", "x"), (5, None, "x"), (6, "", "x"), (7, " ", "x")]
    got = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows, DOCS), keep="largest").collect()}
    assert {i: r.keep_id for i, r in got.items()} == {1: 2, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7}
    assert got[1].group_size == 2 and not got[1].kept and got[2].kept
    assert got[1].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    assert got[3].text_sha256 == hashlib.sha256("Äb".encode()).hexdigest()


def test_drop_exact_duplicates_keeps_one_of_repeated_and_unnamed_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "A", "y"), (None, "a", "z"), (None, "a", "z"), (None, None, None)]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(r.doc_id for r in kept) == {1: 1, None: 2}
    assert drop_exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def brute_components(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_site_boilerplate(spark):
    rows = [(i, "h", f"menu\nbody {i}\n\n footer ") for i in range(4)] + [(9, "lone", "menu\nbody"), (10, None, None)]
    got = {r.page_id: r for r in drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()}
    assert got[2].text == "body 2\n" and got[2].dropped_lines == 2 and got[2].n_lines == 4
    assert got[9].text == "menu\nbody" and got[10].text is None and got[10].n_lines == 0
    page = "<html><script>var a='</p>';</script><div>One <b>two</b></div><p>three<br>four</p><!-- x --></html>"
    assert spark.range(1).select(html_lines(F.lit(page))).first()[0] == "One two\nthree\nfour"
    blanks = spark.createDataFrame([("a" + " " * 300_000 + "b" + "\t \n" * 50_000 + " c ",), (None,)], "html string")
    assert [r[0] for r in blanks.select(html_lines(F.col("html"))).collect()] == ["a" + " " * 300_000 + "b\nc", None]


def test_rotating_boilerplate_of_a_large_site(spark):
    rows = [(i, "h", f"advert {i % 8}\nbody {i}\nquote {i // 2}\nfooter {i % 12}") for i in range(120)]
    got = drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"body {i}\nquote {i // 2}" for i in range(120)}


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 60)) for i in range(4000)] + [(5000, "tiny", 30), (5001, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mix_sources(docs)
    got = mix.collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(docs).collect())
    total, taken, target = sum(r.size for r in got), Counter(), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target["tiny"] == 90 and sum(target.values()) == pytest.approx(total)
    assert target["b"] == pytest.approx(2 * target["a"]) and target[None] == pytest.approx(2 * target["a"])
    assert all(abs(taken[s] - target[s]) < 60 for s in target)
    assert mixed_documents(docs, mix).agg(F.sum("size")).first()[0] == sum(taken.values())
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_takes_from_a_source_far_smaller_than_a_block(spark):
    rows = [(i, "large", 1_000_000) for i in range(1000)] + [(2000 + i, "small", 100) for i in range(100)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
    target = {r.source: r.target for r in got}
    assert target["small"] == 30_000 and abs(taken["small"] - 30_000) <= 100
    assert abs(taken["large"] - target["large"]) <= 1_000_000


def test_pack_lengths_places_every_piece_once():
    rng = random.Random(5)
    for _ in range(500):
        size = rng.choice([5, 17, 64])
        numbers = {rng.randint(1, size): rng.randint(1, 9) for _ in range(rng.randint(0, 12))}
        runs, used = pack_lengths(numbers, size)
        sequences, placed = defaultdict(list), Counter()
        for run in runs:
            placed[run.length] += run.count
            for i in range(run.count):
                sequences[run.sequence + i].append((run.offset, run.length))
        assert placed == numbers and len(sequences) == used
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= size


def test_token_pieces_match_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Hello  world\n\n it's 12", "", None, "é" * 9, "a b " * 60, " \t ", "x" * 5000, "an <|endoftext|> inside <|other|>", "a" + " " * 3000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = pack_pieces(token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), size=32), size=32).collect()
    for i, text in enumerate(texts):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert zlib.crc32(b"".join(p.ids for p in pieces)) == zlib.crc32(want)
        assert all(p.length == 32 for p in pieces[1:]) and [p.start for p in pieces[1:]] == [sum(q.length for q in pieces[:k]) for k in range(1, len(pieces))]


def test_a_million_blanks_are_encoded():
    assert len(ByteTokenizer(tokenizer_file("byte_bpe_50k.tiktoken")).encode([" " * 1_000_000])[0]) == 1_000_000


def test_training_sequences_hold_the_tokens_of_every_document(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one two three", "", "word " * 3000, "x y z"]
    rows = training_sequences(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "").collect()
    for i, text in enumerate(texts):
        held = b"".join(r.ids for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i)
        assert np.frombuffer(held, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]
    assert all(len(r.ids) == 4 * r.length and r.offset + r.length <= 2048 for r in rows)
