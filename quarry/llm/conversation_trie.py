"""Which beginnings conversations share, as the nodes of a prefix trie with figures for each.

A conversation is a row of turn digests. Equal conversations count as one with a weight. In
sorted order, conversations with the same beginning stand side by side, so they are numbered
in that order and cut into shards of equal size. Each shard packs its turns into a
double-array trie (Aoe, An Efficient Digital Search Algorithm by Using a Double-Array
Structure, 1989): the child of a node for a turn lies in cell BASE[node] + turn, and CHECK
of that cell names the node.

Only nodes on the border between two shards can belong to several of them, at most one path
for each border. A shard looks up the last conversation before it in its own trie, which tells
the nodes that were already counted. So the figures of all shards add up, and the shared
nodes are merged by their digests, while all others are ready.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import small_side
from quarry.llm.words import mix
from quarry.operators.rows import with_row_number
from quarry.tables import written

WORD = r"[^\x20\x09-\x0D]+"
#: Different conversations in a shard, and bytes of a turn's digest.
SHARD, DIGEST = 4096, 16
#: Conversation ids that are put in order at once, by their lowest bits.
ID_BITS = 16
#: Shared nodes that are sent to every executor (about 10 MB).
BROADCAST_NODES = 300_000
NODE = ("a long, b long, parent_a long, parent_b long, conv_id long, parent_conv_id long, depth long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends string, shared boolean, parent_shared boolean")


class DoubleArray:
    """A trie in two arrays. Cell 0 is the root; free cells have a negative ``check``."""

    def __init__(self, size: int) -> None:
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1)
        self.check[0] = 0

    def free(self, more: int) -> np.ndarray:
        """Free cells in order, ``more`` of them at least at the end of the arrays."""
        free = np.flatnonzero(self.check < 0)
        used = np.flatnonzero(self.check >= 0)[-1] + 1
        if (missing := used + more - len(self.check)) > 0:
            free = np.append(free, np.arange(len(self.check), len(self.check) + missing + len(self.check)))
            self.base = np.append(self.base, np.zeros(missing + len(self.base), np.int64))
            self.check = np.append(self.check, np.full(missing + len(self.check), -1))
        return free

    def add_children(self, node: int, turns: np.ndarray) -> None:
        """Give ``node`` a child for each of the sorted ``turns``, in the first cells where all of them fit."""
        spread = turns - turns[0]
        free = self.free(int(spread[-1]) + 1)
        for lo in range(0, len(free), 64):
            some = free[lo:lo + 64]
            some = some[some + spread[-1] < len(self.check)]
            fits = (self.check[some[:, None] + spread] < 0).all(axis=1)
            if fits.any():
                break
        first = some[fits.argmax()]
        self.base[node] = first - turns[0]
        self.check[first + spread] = node

    def add_level(self, nodes: np.ndarray, turns: np.ndarray) -> None:
        """Children for all ``nodes`` (with repeats), sorted by node and turn. An only child fits anywhere."""
        at = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        count = np.diff(np.append(at, len(nodes)))
        for i in np.flatnonzero(count > 1).tolist():
            self.add_children(int(nodes[at[i]]), turns[at[i]:at[i] + count[i]])
        alone = at[count == 1]
        cells = self.free(len(alone))[:len(alone)]
        self.base[nodes[alone]] = cells - turns[alone]
        self.check[cells] = nodes[alone]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node for a turn, -1 if it has none."""
        cells = self.base[nodes] + turns
        inside = (cells > 0) & (cells < len(self.check))
        return np.where(inside & (self.check[np.where(inside, cells, 0)] == nodes), cells, -1)


def shard_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one shard: its conversations and, if it isn't the first, the last one before it (``before``)."""
    table = table.sort_by("path").combine_chunks()
    kind = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[c.split()[1]]) for c in NODE.split(", ")])
    skip = int(table["before"][0].as_py())
    if table.num_rows == skip:
        return kind.empty_table()
    paths = table["path"].to_pylist()
    first = np.cumsum([0, *(len(p) // DIGEST for p in paths)])
    size = np.diff(first)
    lanes = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    code, seen, turn = np.unique(mix(lanes[:, 0]) ^ lanes[:, 1], return_index=True, return_inverse=True)
    level_of = np.arange(len(lanes)) - np.repeat(first[:-1], size)
    number = np.empty(len(code), np.int64)  # turns that follow the same one get numbers side by side
    number[np.lexsort((seen, level_of[seen]))] = np.arange(len(code))
    turn = number[turn]
    words = table["words"].combine_chunks().flatten().to_numpy()
    weight, ids = table["n_convs"].to_numpy(), table["conv_id"].to_numpy()

    trie, state = DoubleArray(2 * len(lanes) + 2), np.zeros(len(size), np.int64)
    own = np.arange(len(size)) >= skip
    levels, passed = [np.zeros(1, np.int64)], [(state[own], np.flatnonzero(own))]
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(int(size[own].max())):
        going = np.flatnonzero(own & (size > depth))
        place = first[going] + depth
        edges, at = np.unique(np.stack([state[going], turn[place]], axis=1), axis=0, return_index=True)
        trie.add_level(edges[:, 0], edges[:, 1])
        state[going] = trie.step(state[going], turn[place])
        levels.append(trie.step(edges[:, 0], edges[:, 1]))
        links.append((levels[-1], place[at]))
        passed.append((state[going], going))

    cells = len(trie.check)
    n, least = np.zeros(cells, np.int64), np.full(cells, np.iinfo(np.int64).max)
    for cell, row in passed:
        np.add.at(n, cell, weight[row])
        np.minimum.at(least, cell, ids[row])
    counted, shared = np.zeros(cells, bool), np.zeros(cells, bool)
    goes_on = False  # whether the conversation before this shard is the beginning of one in it
    if skip:
        node = np.zeros(1, np.int64)
        counted[0] = goes_on = True
        for t in turn[:size[0]]:
            node = trie.step(node, t)
            if goes_on := bool(node[0] >= 0):
                counted[node] = True
            else:
                break
        walked = np.flatnonzero(counted)
    shared |= counted
    node = np.zeros(1, np.int64)
    shared[0] = True
    for t in turn[first[-2]:]:
        node = trie.step(node, t)
        shared[node] = True

    key, depth_of, length = np.zeros((cells, 2), np.uint64), np.zeros(cells, np.int64), np.zeros(cells, np.int64)
    for depth, (cell, place) in enumerate(links, 1):
        key[cell] = mix(key[trie.check[cell]] * np.uint64(0x9E3779B97F4A7C15) + lanes[place] + np.uint64(depth))
        depth_of[cell], length[cell] = depth, words[place]
    children, leaves, saved = np.zeros(cells, np.int64), np.zeros(cells, np.int64), (n - ~counted) * length
    for cell in reversed(levels[1:]):
        parent = trie.check[cell]
        leaves[cell[leaves[cell] == 0]] = 1
        np.add.at(children, parent, ~counted[cell])
        np.add.at(leaves, parent, leaves[cell])
        np.add.at(saved, parent, saved[cell])
    leaves[0] = max(leaves[0], 1)
    if goes_on:  # it was taken for a leaf
        leaves[walked] -= 1
    ends = np.full(cells, None, object)
    ends[state[own]] = np.array(table["ends"].to_pylist(), object)[own]
    cell = np.concatenate(levels)
    parent = trie.check[cell]
    root = cell == 0
    column = lambda values, missing=None: pa.array(values, mask=missing)
    return pa.table([
        column(key[cell, 0].view(np.int64)), column(key[cell, 1].view(np.int64)), column(key[parent, 0].view(np.int64), root),
        column(key[parent, 1].view(np.int64), root), column(least[cell]), column(least[parent], root | shared[parent]), column(depth_of[cell]),
        column(n[cell]), column(children[cell]), column(leaves[cell]), column(saved[cell]), pa.array(ends[cell], pa.string()),
        column(shared[cell]), column(shared[parent])], schema=kind)


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """Different conversations: path, words of each turn, conv_id (smallest), n_convs and ends, a digest of all their ids in order.

    The ids of copies are put in order by ranges, which tasks then read as a stream, so a
    conversation with any number of copies needs little memory.
    """
    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    digest = lambda t: F.md5(F.concat(F.length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")).cast("binary"))
    turns = F.coalesce("turns", F.array())
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t, "text"), F.lit(WORD)).cast("long")).alias("words"))
    ranges = rows.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("range")).agg(
        F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now, ids = [], None, None
        for row in (r for b in batches for r in b.to_pylist()):
            if now and row["path"] == now["path"]:
                now["n_convs"] += row["n_convs"]
                ids.update(b"," + row["ids"].encode())
                continue
            if now:
                done.append(now | {"ends": ids.hexdigest()})
            now, ids = row, hashlib.sha256(row.pop("ids").encode())
            if len(done) == SHARD:
                yield pa.RecordBatch.from_pylist(done, kind)
                done = []
        if now:
            yield pa.RecordBatch.from_pylist([*done, now | {"ends": ids.hexdigest()}], kind)

    kind = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int64())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])
    return ranges.repartition("path").sortWithinPartitions("path", "range").drop("range").mapInArrow(
        digest_ids, "path binary, words array<long>, conv_id long, n_convs long, ends string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of ``conversations`` (conv_id and turns, an array of structs with role and text).

    A node is a sequence of turns with which a conversation begins; the root is the empty
    one. Turns are equal if role and text are; null counts as empty there, and null turns as
    none. Rows without conv_id are left out, and so are other columns and fields. A repeated
    row counts as another conversation. An empty table has no nodes.

    Returns for each node conv_id (the smallest of its conversations), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without children
    below it or itself), saved_tokens (words that needn't be read again if all conversations
    share its and the following turns) and ends_sha256, the SHA-256 of the ids of the
    conversations that end there, in order and joined by commas.
    """
    rows = with_row_number(distinct_paths(conversations), ["path"], "place")
    shard = F.expr(f"(place - 1) div {SHARD}")
    last = F.col("place") % SHARD == 0
    rows = rows.withColumn("shard", F.explode(F.when(last, F.array(shard, shard + 1)).otherwise(F.array(shard))))
    rows = rows.withColumn("before", F.col("shard") > shard).drop("place")
    nodes = written(rows.groupBy("shard").applyInArrow(shard_nodes, NODE), "trie-nodes")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = written(nodes.where("shared").groupBy("a", "b").agg(
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), *total, F.max("ends").alias("ends")), "shared-nodes")
    parents = small_side(written(upper.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")),
                                 "parents"), BROADCAST_NODES)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    below = nodes.where("not shared and parent_shared").drop("parent_conv_id").unionByName(upper, allowMissingColumns=True)
    found = nodes.where("not shared and not parent_shared").select(columns).unionAll(
        below.join(parents, ["parent_a", "parent_b"], "left").select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))).drop("ends")
