"""Alignment of two tokenizers on texts made up for the tests, against plain Python on whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from linepulse.llm.token_alignment import align_tokens
from linepulse.llm.tokens import tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def byte_of(character: str) -> int:
    """GPT-style byte characters: the 68 bytes that don't print follow from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in plain]
    return ord(character) if ord(character) < 256 else hidden[ord(character) - 256]


def groups_of(text: str | None, a_file: Tokenizer, b_file: sentencepiece.SentencePieceProcessor) -> list[tuple[list, list]]:
    if not text:
        return []
    a = [(i, bytes(map(byte_of, a_file.id_to_token(i)))) for i in a_file.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(b_file.id_to_piece(i)[3:5], 16)]) if b_file.is_byte(i) else b_file.id_to_piece(i).replace("▁", " ").encode())
         for i in b_file.encode(text)]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
        return []
    ends = []
    for side in (a, b):
        at, found = 0, []
        for i, x in side:
            at += len(x)
            found.append((at, i))
        ends.append(found)
    groups, common = defaultdict(lambda: ([], [])), sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    for side in (0, 1):
        k = 0
        for end, i in ends[side]:
            groups[k][side].append(i)
            k += end == common[k]
    return [groups[k] for k in range(len(common))]


def test_alignment_equals_plain_python(spark):
    a_file, b_file = Tokenizer.from_file(tokenizer_file(A)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    a_file.encode_special_tokens = True
    rng = random.Random(2)
    texts = [None, "", " ", "a", " a  b ", "the the the", "tab\there\n\nand\r\n there", "x y z w", "▁ is lost", "a▁", "<|endoftext|> <s> </s> <0x41>",
             "日本語のテキスト 中文", "naïve ﬁne Ⅷ é", "🙂🙃 👩‍👩‍👧", "don't 'tis it's ' s", "\x00\x1c \x1f x", "= " * 30, "=" * 500 + "a" * 700, "1234567890 3.14"]
    texts += ["".join(rng.choices("ab  \n'sé.1T語", k=80)) for _ in range(60)]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)] + [(5, "the the the", "x")], "doc_id long, text string, n_a string")
    got = defaultdict(list)
    for r in align_tokens(docs.repartition(3), tokenizer_file(A), tokenizer_file(B)).collect():
        got[r.doc_id].append(tuple(r)[1:])

    texts.append("the the the")
    groups = [groups_of(t, a_file, b_file) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    held = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = defaultdict(list)
    for i, (g, found) in enumerate(zip(groups, links)):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want[5 if i == len(texts) - 1 else i or None].append((
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(),
            sum(n for p, n in found.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in found.items()),
            hashlib.sha256(spelled.encode()).hexdigest() if g else ""))
    assert got == want
    assert sum(1 for g in groups if g) > 60


def test_long_runs_and_no_documents(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "=" * 300_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in align_tokens(docs, tokenizer_file(A), tokenizer_file(B)).collect()}
    assert got[1].n_a == 1_000_001 and got[1].n_links >= got[1].n_a and got[2].n_groups >= 1
    assert align_tokens(docs.limit(0), tokenizer_file(A), tokenizer_file(B)).count() == 0
