"""The trie of conversations that start with the same turns, with totals for each node.

Equal conversations are counted first, so a text that is copied a million times is one
row. The distinct ones are sorted and dealt over tasks as ranges. Each task packs its
range into a double-array trie: turns get dense numbers, a node's child for turn ``c``
lies at ``base[node] + c``, and ``check`` there names the node. Walking all
conversations through it yields the nodes and their totals.

Only prefixes of a range's first or last conversation can go on in another range. Their
totals are left open and merged over all ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.work import joined_digests, saved

#: Ids of equal conversations that are joined to one string before they are hashed.
RUN = 4096
EMPTY = hashlib.sha256(b"").hexdigest()

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, words long, name string, parent string")


class DoubleArray:
    """Nodes packed into two arrays; slot 0 is the root."""

    def __init__(self):
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.free = 1  # no slot below is free
        self.top = 1  # no slot from here on is taken

    def add(self, node: int, turns: np.ndarray) -> None:
        """Gives ``node`` a child for each of ``turns`` (sorted)."""
        at = self.free
        for _ in range(8):
            while at < self.top and self.check[at] >= 0:
                at += 1
            slots = turns + (at - turns[0])
            if slots[-1] >= len(self.check):
                more = max(len(self.check), int(slots[-1]) + 1)
                self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
                self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
            if (self.check[slots] < 0).all():
                break
            at += 1
        else:
            return self._append(node, turns)
        self._take(node, turns, slots)

    def _append(self, node: int, turns: np.ndarray) -> None:
        self.free, kept = self.top, self.free
        self.add(node, turns)
        self.free = kept

    def _take(self, node: int, turns: np.ndarray, slots: np.ndarray) -> None:
        self.base[node] = slots[0] - turns[0]
        self.check[slots] = node
        self.top = max(self.top, int(slots[-1]) + 1)
        while self.free < self.top and self.check[self.free] >= 0:
            self.free += 1

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node for the turn beside it, which must exist."""
        found = self.base[nodes] + turns
        assert (self.check[found] == nodes).all()
        return found


def _ragged(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct conversations, sorted, to the nodes of their trie."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    turns, start = _ragged(rows.column("path"))
    words = _ragged(rows.column("words"))[0].astype(np.int64)
    least, weight = rows.column("conv_id").to_numpy(), rows.column("n").to_numpy()
    length = np.diff(start)
    known, turns = np.unique(turns, return_inverse=True)
    number, given = np.full(len(known), -1, np.int64), 0

    trie = DoubleArray()
    slot = np.zeros(len(length), np.int64)
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]  # nodes, and the first conversation of each
    edge = [[0], [0]]  # the nodes along the first and the last conversation
    for depth in range(int(length.max())):
        active = np.flatnonzero(length > depth)
        turn = turns[start[active] + depth]
        # Numbers follow the order of first use, so a node's children lie close together.
        new, first = np.unique(turn[number[turn] < 0], return_index=True)
        number[new[np.argsort(first)]] = given + np.arange(len(new))
        given += len(new)
        turn = number[turn]
        parent = slot[active]
        head = np.ones(len(active), bool)
        head[1:] = (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])
        own = np.flatnonzero(head)
        cut = np.flatnonzero(np.concatenate([[True], parent[own][1:] != parent[own][:-1]]))
        for a, b in zip(cut, [*cut[1:], len(own)]):
            trie.add(int(parent[own[a]]), np.sort(turn[own[a:b]]))
        slot[active] = trie.child(parent, turn)
        levels.append((slot[active[own]], active[own]))
        for k, row in enumerate((0, len(length) - 1)):
            if length[row] > depth:
                edge[k].append(int(slot[row]))

    size = trie.top
    n, members, size_of, depth_of = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64)
    children, leaves, tokens = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    np.add.at(n, slot, weight)
    np.minimum.at(members, slot, least)
    ends = np.full(size, -1, np.int64)
    ends[slot] = np.arange(len(slot))
    is_open = np.zeros(size, bool)
    is_open[edge[0] + edge[1]] = True
    for depth in range(len(levels) - 1, -1, -1):  # from the leaves up
        nodes, row = levels[depth]
        depth_of[nodes] = depth
        if not depth:
            break
        size_of[nodes] = words[start[row] + depth - 1]
        up = trie.check[nodes]
        np.add.at(n, up, n[nodes])
        np.minimum.at(members, up, members[nodes])
        closed = ~is_open[nodes]
        nodes, up = nodes[closed], up[closed]
        tokens[nodes] += (n[nodes] - 1) * size_of[nodes]
        leaves[nodes] += children[nodes] == 0
        np.add.at(tokens, up, tokens[nodes])
        np.add.at(leaves, up, leaves[nodes])
        np.add.at(children, up, 1)

    names = {}
    for row, nodes in zip((0, len(length) - 1), edge):
        digest = hashlib.blake2b(digest_size=16)
        for i, node in enumerate(nodes):
            if i:
                digest.update(known[turns[start[row] + i - 1]].tobytes())
            names[node] = digest.hexdigest()
    nodes = np.concatenate([v for v, _ in levels])
    up = trie.check[nodes]
    root = nodes == 0
    hashes = rows.column("sha256").combine_chunks()
    yield pa.record_batch([
        pa.array(members[nodes]), pa.array(depth_of[nodes]), pa.array(members[up], mask=is_open[up] | root),
        pa.array(n[nodes]), pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(tokens[nodes]),
        hashes.take(pa.array(ends[nodes], mask=ends[nodes] < 0)), pa.array(size_of[nodes]),
        pa.array([names.get(v) for v in nodes.tolist()], pa.string()),
        pa.array([None if r else names.get(v) for v, r in zip(up.tolist(), root)], pa.string()),
    ], names=[f.split()[0] for f in _NODES.split(", ")])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open nodes of all ranges, one row for each."""
    found = pa.Table.from_batches(list(batches)).to_pandas() if (batches := [b for b in batches if b.num_rows]) else None
    if found is None:
        return
    nodes = found.groupby("name").agg({
        "conv_id": "min", "depth": "first", "n_convs": "sum", "n_children": "sum", "n_leaves": "sum",
        "saved_tokens": "sum", "ends_sha256": "first", "words": "first", "parent": "first"}).sort_values("depth", ascending=False)
    rows = {name: row for name, row in zip(nodes.index, nodes.to_dict("records"))}
    for row in rows.values():  # deepest first
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        row["n_leaves"] += row["n_children"] == 0
        up = rows.get(row["parent"])
        row["parent_conv_id"] = up and up["conv_id"]
        if up:
            up["n_children"] += 1
            up["n_leaves"] += row["n_leaves"]
            up["saved_tokens"] += row["saved_tokens"]
        row["name"] = None
    for name, row in rows.items():
        row["name"] = name
    columns = [f.split() for f in _NODES.split(", ")]
    yield pa.record_batch([pa.array([r[c] if r[c] == r[c] else None for r in rows.values()], pa.int64() if t == "long" else pa.string()) for c, t in columns],
                          names=[c for c, _ in columns])


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns: ``conv_id`` (the smallest that starts
    with it), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words that storing each node once saves in its subtree) and
    ``ends_sha256`` (of the ids of the conversations that end there, comma-joined).

    ``turns`` has ``conv_id, turn, role, text``; a conversation is its turns by ``turn``,
    null first, and ties in a fixed order. A null role or text is empty; rows without a
    ``conv_id`` belong to no conversation. ``ids`` names conversations that may have no
    turn; they end at the root. Without any conversation there is no node. Other columns
    are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", F.xxhash64(role, text).alias("h"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    convs = (
        turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select("conv_id", F.col("t.h").alias("path"), F.col("t.words").alias("words"))
    )
    if ids is not None:
        every = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        none = every.join(convs.select("conv_id"), "conv_id", "left_anti")
        convs = convs.union(none.select("conv_id", F.expr("cast(array() AS array<bigint>)"), F.expr("cast(array() AS array<int>)")))
    # Two hashes of the whole sequence stand for it.
    convs = saved(convs.withColumn("same", F.concat_ws(":", F.xxhash64("path"), F.xxhash64(F.lit(1), "path"))), "conversations")

    runs = convs.groupBy("same", F.floor(F.col("conv_id") / RUN).alias("run")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    distinct = convs.groupBy("same").agg(F.min_by(F.struct("path", "words"), "conv_id").alias("one"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    distinct = distinct.join(joined_digests(runs, "same", "run", "ids", ","), "same").select("one.*", "conv_id", "n", "sha256")
    parts = int(convs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = saved(distinct.repartitionByRange(parts, "path").sortWithinPartitions("path").mapInArrow(_shard, _NODES), "nodes")

    # At most two conversations' nodes for each range.
    merged = saved(nodes.where("name IS NOT NULL").coalesce(1).mapInArrow(_merge, _NODES), "merged")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    closed = nodes.where("name IS NULL")
    below = closed.where("parent IS NOT NULL").drop("parent_conv_id").join(merged.select(F.col("name").alias("of"), F.col("conv_id").alias("parent_conv_id")), F.col("parent") == F.col("of"))
    found = closed.where("parent IS NULL").select(columns).union(below.select(columns)).union(merged.select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY)))
