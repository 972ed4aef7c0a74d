"""The prefix tree of small conversations made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from linepulse.llm.conversation_tree import TurnTree, conversation_tree, middle_first

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in found if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        rows.add((found[0], len(node), members[node[:-1]][0] if node else None, len(found),
                  sum(1 for n in members if n and n[:-1] == node), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 18])
def test_tree_equals_plain_python_however_it_is_cut(spark, shard_turns):
    rng = random.Random(shard_turns)
    said = [("user", "a b c"), ("assistant", "a b c"), ("user", ""), ("", "b"), ("user", "one two")]
    conversations = {c: rng.choices(said, k=rng.choice([0, 1, 2, 3, 3, 9])) for c in range(1, 120)}
    conversations |= {c: [said[0], said[3], said[1]] for c in range(200, 280)}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "left out", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    names = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = [tuple(r) for r in conversation_tree(turns, names, shard_turns).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert len(got) == len(set(got)) and set(got) == plain_tree(conversations)


def test_no_conversations_give_no_tree(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sorted_sequences_make_shallow_search_trees():
    tree = TurnTree()
    for i in middle_first(1023):
        tree.add([i], [1])

    def height(node: int) -> int:
        return 1 + max(height(tree.lower[node]), height(tree.higher[node])) if node else 0

    assert height(tree.below[0]) == 10
