"""A prefix tree of conversations: which share their first turns, and what storing those once saves."""

from __future__ import annotations

import hashlib
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.storage import stored
from linepulse.llm.text import word_count

#: Turns after which a shard's tree is closed, and ids in one piece of the text that a digest is taken of.
SHARD_TURNS, PIECE_IDS = 1 << 18, 2_000
NODE = ("shard long, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string, ends array<string>, first_end long, "
        "first_path array<binary>, last_path array<binary>, words_before array<long>")


class TurnTree:
    """Ternary search tree over turn codes; node 0 is the root, a node stands for one sequence of turns.

    The turns that may follow a sequence form a binary tree (`lower`, `higher`) below it (`below`). A node
    has a larger number than the node of the sequence without its last turn (`parent`).
    """

    def __init__(self) -> None:
        self.code, self.lower, self.higher, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [0], [0], [0]

    def add(self, codes: list[int], words: list[int]) -> int:
        """The node of a sequence, made if it is new."""
        code_of, node = self.code, 0
        for code, n_words in zip(codes, words):
            links, slot = self.below, node
            at = links[slot]
            while at and code_of[at] != code:
                links, slot = (self.lower if code < code_of[at] else self.higher), at
                at = links[slot]
            if not at:
                links[slot] = at = len(code_of)
                for column, value in ((code_of, code), (self.lower, 0), (self.higher, 0), (self.below, 0),
                                      (self.parent, node), (self.depth, self.depth[node] + 1), (self.words, n_words)):
                    column.append(value)
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """Nodes from the root to `node`."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle before the middles of both halves: sorted entries then make balanced trees."""
    parts = deque([(0, n)])
    while parts:
        a, b = parts.popleft()
        if a < b:
            middle = (a + b) // 2
            yield middle
            parts += [(a, middle), (middle + 1, b)]


def _piece_texts(ids: list[int], size: int) -> list[str]:
    return [",".join(map(str, ids[i:i + size])) for i in range(0, len(ids), size)]


def shard_nodes(shard: int, rows: pa.Table, piece_ids: int = PIECE_IDS) -> pa.RecordBatch:
    """All nodes of the tree of `rows` (conv_id, keys, words), which are sorted by keys and conv_id.

    Nodes on the paths of the first and the last conversation may go on in the shards beside this one. They
    carry a `key` that is equal in all shards, and their children name it as `parent_key`.
    """
    rows = rows.combine_chunks()
    lists = rows["keys"].combine_chunks() if isinstance(rows["keys"], pa.ChunkedArray) else rows["keys"]
    turns = pc.dictionary_encode(pc.list_flatten(lists))
    turns = turns.combine_chunks() if isinstance(turns, pa.ChunkedArray) else turns
    rank = pc.sort_indices(pc.sort_indices(turns.dictionary))
    codes = rank.take(turns.indices).to_pylist()
    names = turns.dictionary.take(pc.sort_indices(turns.dictionary)).to_pylist()
    words, ids = pc.list_flatten(rows["words"]).to_pylist(), rows["conv_id"].to_pylist()
    bounds = [0]
    for size in pc.list_value_length(lists).to_pylist():
        bounds.append(bounds[-1] + size)

    tree, end = TurnTree(), [0] * len(ids)
    for i in middle_first(len(ids)):
        end[i] = tree.add(codes[bounds[i]:bounds[i + 1]], words[bounds[i]:bounds[i + 1]])
    ends: dict[int, list[int]] = defaultdict(list)
    for node, conversation in zip(end, ids):
        ends[node].append(conversation)

    size = len(tree.code)
    members, least = [len(ends.get(i, ())) for i in range(size)], [ends[i][0] if i in ends else None for i in range(size)]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for i in range(size - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        saved[i] += (members[i] - 1) * tree.words[i]
        if i:
            above = tree.parent[i]
            members[above] += members[i]
            children[above] += 1
            leaves[above] += leaves[i]
            saved[above] += saved[i]
            least[above] = least[i] if least[above] is None else min(least[above], least[i])

    keys: dict[int, bytes] = {}
    first, last = tree.path(end[0]), tree.path(end[-1])
    for path in (first, last):
        name = b""
        for node in path:
            name = keys[node] = hashlib.md5(name + (names[tree.code[node]] if node else b"")).digest()
    before = [0]
    for node in last:
        before.append(before[-1] + tree.words[node])
    root_only = [None] * (size - 1)
    inner = [i not in keys for i in range(size)]
    columns = [
        [shard] * size, [keys.get(i) for i in range(size)], [keys.get(p) if i else None for i, p in enumerate(tree.parent)], tree.depth,
        least, [None if p in keys else least[p] for p in tree.parent], members, children, leaves, saved,
        [hashlib.sha256(",".join(map(str, ends.get(i, ()))).encode()).hexdigest() if inner[i] else None for i in range(size)],
        [None if inner[i] or i not in ends else _piece_texts(ends[i], piece_ids) for i in range(size)],
        [ends[i][0] if i in ends else None for i in range(size)],
        [[keys[i] for i in first], *root_only], [[keys[i] for i in last], *root_only], [before, *root_only]]
    kinds = [pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.list_(pa.string()), pa.int64(),
             pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in NODE.split(", ")])


def _trees(shard_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        held, turns = [], 0

        def nodes() -> pa.RecordBatch:
            return shard_nodes(shard, pa.Table.from_batches(held), min(PIECE_IDS, shard_turns))

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                turns += batch.num_rows + len(pc.list_flatten(batch["words"]))
            if turns >= shard_turns:
                yield nodes()
                held, turns, shard = [], 0, shard + 1
        if held:
            yield nodes()
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, joined by commas; a key's rows follow each other."""
    key, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for name, piece in zip(batch["key"].to_pylist(), batch["piece"].to_pylist()):
            if name != key:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = name, hashlib.sha256()
                state.update(piece.encode())
            else:
                state.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                         names=["key", "digest"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], names=["key", "digest"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Nodes of the prefix tree of all conversations.

    `turns` has (conv_id, turn, role, text); a conversation's turns are ordered by `turn`, null first, and
    turns with one number by a hash of their content. `conversations` may name more conv_ids, which have no
    turns if `turns` lacks them. Null roles and texts count as empty; rows without a conv_id are left out.

    Each distinct sequence of first turns is a node, from the root (none) on. Returns conv_id (the smallest
    that starts with the sequence), depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes below it or the node itself), saved_tokens (words that need not be stored or computed
    again below it and in its last turn) and ends_sha256 (digest of the conv_ids that end there, ascending
    and comma-joined).

    Conversations are sorted by their turns over all tasks, and each task builds ternary search trees of
    about `shard_turns` turns. Only nodes on a shard's first and last path can go on in another shard. Their sums
    are added, less what both sides of a border counted. A conversation has to fit in memory, by 24 bytes a
    turn; a group of equal ones doesn't, but its ids pass through one task for their digest.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))).alias("key"),
                    word_count(text).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("path"))
    paths = stored(paths.select("conv_id", F.col("path.key").alias("keys"), F.col("path.words").alias("words")))
    nodes = stored(paths.orderBy("keys", "conv_id").mapInArrow(_trees(shard_turns), NODE))

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    border = nodes.filter("last_path is not null").select(  # one row a shard
        "last_path", "words_before", F.lead("first_path").over(Window.orderBy("shard")).alias("next_path"))
    twice = border.withColumn("common", F.array_intersect("last_path", "next_path")).select(
        F.posexplode("common").alias("at", "key"), F.size("common").alias("shared"), F.size("last_path").alias("length"), "words_before")
    twice = twice.select(
        "key", F.lit(0).alias("n_convs"), F.when(F.col("at") + 1 < F.col("shared"), -1).otherwise(0).alias("n_children"),
        F.when(F.col("length") == F.col("shared"), -1).otherwise(0).alias("n_leaves"),
        (F.get("words_before", "shared") - F.get("words_before", "at")).alias("saved_tokens"))
    open_nodes = nodes.filter("key is not null")
    merged = open_nodes.select("key", "parent_key", "depth", "conv_id", *sums).unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in sums])
    digests = (open_nodes.filter("ends is not null").select("key", "first_end", F.posexplode("ends").alias("at", "piece"))
               .repartition("key").sortWithinPartitions("key", "first_end", "at").select("key", "piece").mapInArrow(_digests, "key binary, digest string"))
    merged = stored(merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))))

    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    named = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named"))
    beside = open_nodes.select("shard", F.col("key").alias("parent_key")).join(named, "parent_key")
    inner = nodes.filter("key is null")
    return (
        inner.filter("parent_key is null").select(columns)
        .unionByName(inner.filter("parent_key is not null").join(beside, ["shard", "parent_key"]).withColumn("parent_conv_id", F.col("named")).select(columns))
        .unionByName(merged.join(named, "parent_key", "left").withColumn("parent_conv_id", F.col("named")).select(columns)))
