"""The prefix trie against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import conversation_trie
from shelfwise.llm.double_array import ROOT, DoubleArrayTrie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


def _expected(conversations):
    """Nodes by brute force from ``{id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, held in members.items():
        own = (len(held) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += own
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.mark.parametrize("at_once", [1, 20, 1_000_000])
def test_nodes_equal_brute_force(spark, monkeypatch, at_once):
    random.seed(at_once)
    # Invented chats: few different turns, so that beginnings and whole conversations repeat.
    chats = {
        c: [(random.choice(["user", ""]), random.choice(["hi", "hi there", "", "a  b\tc"])) for _ in range(random.choice([0, 1, 1, 2, 3, 9]))]
        for c in range(-5, 300)
    }
    chats[400] = [("user", "hi")] * 500
    rows = [(c, t - 1 if t else None, r or None, x or None, "d", "p") for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    random.shuffle(rows)
    rows.append((None, 0, "user", "nobody's", "d", "p"))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")

    # Shards of any size must give the same nodes.
    walk = conversation_trie.shard_nodes

    def shards(stream):
        held = [b for b in stream if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            for i in range(0, len(table), at_once):
                yield walk(table.slice(i, at_once))

    monkeypatch.setattr(conversation_trie, "_shards", shards)
    found = conversation_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _expected(chats)


def test_no_conversations(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_keeps_every_child():
    random.seed(3)
    trie, edges = DoubleArrayTrie(), {}
    level = [ROOT]
    for _ in range(6):
        pairs = sorted({(p, random.randrange(50)) for p in level for _ in range(random.choice([0, 1, 1, 5, 30]))})
        if not pairs:
            break
        parents, numbers = np.array(pairs).T
        trie.add(parents, numbers)
        level = trie.step(parents, numbers).tolist()
        assert len(set(level)) == len(pairs) and min(level) > ROOT
        edges |= dict(zip(pairs, level))
    for p in {ROOT, *edges.values()}:
        found = trie.step(np.full(50, p), np.arange(50)).tolist()
        assert found == [edges.get((p, c), -1) for c in range(50)]
