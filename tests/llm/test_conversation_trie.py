"""The prefix trie of conversations against plain dictionaries, with shards of few conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import conversation_trie
from quarry.llm.conversation_trie import DoubleArray, prefix_trie

KIND = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain_trie(conversations: list) -> list[tuple]:
    """All nodes, by walking every conversation."""
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    children: dict[tuple, list] = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        own = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        saved[p] = own + sum(saved[c] for c in children[p])
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()) for p, m in members.items())


def found(df) -> list[tuple]:
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"],
                   r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in df.collect())


@pytest.mark.parametrize("shard", [1, 3, 50, 4096])
def test_nodes_whatever_the_shards(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    draw = random.Random(shard)
    turns = [("user", "hello"), ("bot", "hello"), ("user", "tell me more"), ("bot", ""), (None, "x"), ("user", None), ("", "")]  # made-up chat turns
    rows = [(i * 40_000, draw.choices(turns, k=draw.randint(0, 5))) for i in range(120)]
    rows += [(-7, None), (1, []), (2, [("user", "alone")] * 30)] + [(10 + i, turns[:3]) for i in range(40)]
    docs = spark.createDataFrame([(c, t, "own") for c, t in rows] + [(None, turns[:1], "own")], KIND).repartition(4)
    assert found(prefix_trie(docs)) == plain_trie(rows)


def test_empty_table_and_single_conversation(spark):
    assert prefix_trie(spark.createDataFrame([], KIND)).collect() == []
    rows = [(5, [("user", "a very long turn " * 50_000)])]  # made up
    assert found(prefix_trie(spark.createDataFrame([(*r, None) for r in rows], KIND))) == plain_trie(rows)


def test_double_array_finds_only_what_was_added():
    draw = random.Random(1)
    trie, level, known = DoubleArray(4), [0], {}
    for _ in range(4):
        edges = sorted({(node, draw.randrange(60)) for node in level for _ in range(draw.randint(1, 6))})
        trie.add_level(*np.array(edges).T)
        cells = trie.step(*np.array(edges).T)
        known |= dict(zip(edges, cells.tolist()))
        level = cells.tolist()
    assert len(set(known.values())) == len(known) and 0 not in known.values()
    for node in [0, *known.values()]:
        got = trie.step(np.full(60, node), np.arange(60)).tolist()
        assert got == [known.get((node, t), -1) for t in range(60)]
