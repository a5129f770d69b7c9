"""The prefix trie of conversations: what they share from their first turn on.

Conversations become sequences of turn hashes. Equal ones are counted together, and the
distinct ones are sorted and dealt in ranges, so that no first turn is too common for a task.
Within a shard of a range, turns get dense ids and the sequences are packed into a double-array
trie, which is then walked for all of them at once, turn by turn.

A node can lie in several shards only if it is on the path of a shard's first or last
sequence. All other nodes are complete where they are. Aggregates of the nodes on these two
paths are merged over all shards; there are few, as a shard holds about a million turns.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.double_array import ROOT, DoubleArrayTrie
from shelfwise.llm.perfect_hash import mix
from shelfwise.llm.scratch import new_folder, written

_TURNS_AT_ONCE = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
SEQUENCE = ["seq_a", "seq_b"]  # two hashes of a sequence of turns
NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]
_COUNTS = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = (
    ", ".join(f"{c} long" for c in [*NODE, *PARENT, *_COUNTS, "parent_conv_id", "n_tokens"])
    + ", ends_sha256 string, is_shared boolean"
)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each sequence as text, some thousands at a time."""
    for batch in batches:
        a, b, ids = (batch[c].to_numpy() for c in [*SEQUENCE, "id"])
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))[: len(a)]
        bounds = np.append(starts, len(a)).tolist()
        texts = [",".join(map(str, ids[x:y].tolist())) for x, y in zip(bounds, bounds[1:])]
        columns = [a[starts], b[starts], ids[starts], np.diff(bounds)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(texts, pa.string())], [*SEQUENCE, "id", "n", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from its sorted stretches of ids, which are hashed as they come."""
    names = [*SEQUENCE, "conv_id", "n_convs", "ends_sha256"]
    current, smallest, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, first, count, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) == current:
                digest.update(b",")
            else:
                if current:
                    done.append((*current, smallest, n, digest.hexdigest()))
                current, smallest, n, digest = (a, b), first, 0, hashlib.sha256()
            digest.update(ids.encode())
            n += count
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*current, smallest, n, digest.hexdigest())], names)


def _dense(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct pairs."""
    order = np.lexsort((b, a))
    new = np.zeros(len(a), np.int64)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    out = np.empty(len(a), np.int64)
    out[order] = np.cumsum(new)
    return out


def shard_nodes(shard: pa.Table) -> pa.RecordBatch:
    """All nodes of the sorted distinct sequences in ``shard``."""
    path = shard["path"].combine_chunks()
    bounds = path.offsets.to_numpy().astype(np.int64) - path.offsets[0].as_py()
    turns = path.flatten()
    a, b = (turns.field(c).to_numpy().view(np.uint64) for c in ("a", "b"))
    words = turns.field("n_tokens").to_numpy()
    ids, starts, lengths = _dense(a, b), bounds[:-1], np.diff(bounds)

    trie, here = DoubleArrayTrie(), np.full(len(shard), ROOT)
    levels, active = [np.array([ROOT])], np.flatnonzero(lengths)
    while len(active):
        at = starts[active] + len(levels) - 1
        edges = np.unique(here[active] * (len(ids) + 1) + ids[at])
        trie.add(edges // (len(ids) + 1), edges % (len(ids) + 1))
        here[active] = trie.step(here[active], ids[at])
        levels.append(np.unique(here[active]))
        active = active[lengths[active] > len(levels) - 1]

    # Walk all sequences again, now that the size is known, and add up what passes each node.
    size = len(trie)
    smallest = np.full(size, np.iinfo(np.int64).max)
    members, tokens, depth = (np.zeros(size, np.int64) for _ in range(3))
    key_a, key_b = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
    shared = np.zeros(size, bool)
    conv, n = shard["conv_id"].to_numpy(), shard["n_convs"].to_numpy()
    walk, active = np.full(len(shard), ROOT), np.arange(len(shard))
    for d in range(len(levels)):
        if d:
            active = active[lengths[active] >= d]
            at, before = starts[active] + d - 1, walk[active]
            nodes = walk[active] = trie.step(before, ids[at])
            tokens[nodes], depth[nodes] = words[at], d
            key_a[nodes] = mix(key_a[before] * _STEP + a[at] + np.uint64(1))
            key_b[nodes] = mix(key_b[before] * _STEP + b[at] + np.uint64(1))
        np.minimum.at(smallest, walk[active], conv[active])
        np.add.at(members, walk[active], n[active])
        shared[walk[active[(active == 0) | (active == len(shard) - 1)]]] = True

    parent = trie.check
    children, leaves = np.zeros(size, np.int64), np.zeros(size, np.int64)
    saved = np.where(shared[:size], 0, (members - 1) * tokens)
    for nodes in reversed(levels):
        own = nodes[~shared[nodes]]
        leaves[own] += children[own] == 0
        for total, part in ((children, np.ones(len(own), np.int64)), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, parent[own], part)

    nodes = np.concatenate(levels)
    up = parent[nodes]
    known = ~shared[up]
    ends = np.full(size, -1)
    ends[walk] = np.arange(len(shard))
    ending = pa.array(ends[nodes], mask=ends[nodes] < 0)
    columns = [key_a[nodes].view(np.int64), key_b[nodes].view(np.int64), key_a[up].view(np.int64), key_b[up].view(np.int64)]
    columns += [x[nodes] for x in (smallest, depth, members, children, leaves, saved)]
    return pa.RecordBatch.from_arrays(
        [
            *map(pa.array, columns), pa.array(smallest[up], mask=~known), pa.array(tokens[nodes]),
            shard["ends_sha256"].combine_chunks().take(ending), pa.array(shared[nodes]),
        ],
        [*NODE, *PARENT, *_COUNTS, "parent_conv_id", "n_tokens", "ends_sha256", "is_shared"],
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch["path"].flatten())
        if turns >= _TURNS_AT_ONCE:
            yield shard_nodes(pa.Table.from_batches(held))
            held, turns = [], 0
    if held:
        yield shard_nodes(pa.Table.from_batches(held))


def _complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the merged shared nodes from the deepest up: their children, leaves and savings."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    a, b, up_a, up_b = (table[c].to_pylist() for c in [*NODE, *PARENT])
    conv, depth, members, children, leaves, saved, tokens = (table[c].to_numpy().copy() for c in [*_COUNTS, "n_tokens"])
    place = {key: i for i, key in enumerate(zip(depth.tolist(), a, b))}
    parents = [place.get((d - 1, *key), -1) for d, key in zip(depth.tolist(), zip(up_a, up_b))]
    saved += (members - 1) * tokens
    for i in np.argsort(-depth, kind="stable").tolist():
        leaves[i] += children[i] == 0
        if parents[i] >= 0:
            children[parents[i]] += 1
            leaves[parents[i]] += leaves[i]
            saved[parents[i]] += saved[i]
    up = np.array(parents)
    columns = [table[NODE[0]], table[NODE[1]], *map(pa.array, (conv, depth, members, children, leaves, saved))]
    columns += [pa.array(conv[up], mask=up < 0), table["ends_sha256"]]
    yield from pa.table(columns, names=[*NODE, *_COUNTS, "parent_conv_id", "ends_sha256"]).to_batches()


def prefix_nodes(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per distinct beginning of a conversation, from the root, which has no turns.

    ``conv_id`` is the smallest conversation that begins so and ``n_convs`` their number;
    together with ``depth``, the number of turns, it names the node, as ``parent_conv_id`` names
    the node above. ``n_leaves`` counts nodes without children in the subtree, and
    ``saved_tokens`` the words that need no second reading if each beginning is read once.
    ``ends_sha256`` is a digest of the ascending, comma-joined ids of the conversations that end here.

    Keys are whole numbers; turns with a null key belong to no conversation. ``conversations``
    may list keys of conversations that have no turns. Turns are ordered by ``turn``, null first,
    and equal numbers by content; repeated rows are repeated turns. A null role or text is empty.
    Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    folder = new_folder(spark, "conversation-trie")
    content = [F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))]
    rows = turns.select(
        F.col(key).cast("long").alias("id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.xxhash64(*content).alias("a"),
            F.xxhash64(F.lit(1), *content).alias("b"),
            F.regexp_count(content[1], F.lit(r"[^ \t-\r]+")).cast("long").alias("n_tokens"),
        ).alias("t"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("id")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("t"))
    path = F.transform(ordered, lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["n_tokens"].alias("n_tokens")))
    paths = rows.where("id is not null").groupBy("id").agg(path.alias("path"))
    paths = paths.select("id", F.xxhash64("path").alias("seq_a"), F.xxhash64(F.lit(1), "path").alias("seq_b"), "path")
    paths = written(paths, os.path.join(folder, "paths"))

    # Ids are joined to text in many tasks, even those of one very common conversation.
    ids = paths.select(*SEQUENCE, "id").repartitionByRange(*SEQUENCE, "id").sortWithinPartitions(*SEQUENCE, "id")
    stretches = ids.mapInArrow(_joined_ids, "seq_a long, seq_b long, id long, n long, ids string")
    ends = stretches.repartition(*SEQUENCE).sortWithinPartitions(*SEQUENCE, "id")
    ends = ends.mapInArrow(_digests, "seq_a long, seq_b long, conv_id long, n_convs long, ends_sha256 string")

    distinct = paths.groupBy(*SEQUENCE).agg(F.first("path").alias("path")).join(ends, SEQUENCE).drop(*SEQUENCE)
    distinct = written(distinct, os.path.join(folder, "distinct"))
    nodes = distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_shards, _NODES)
    nodes = written(nodes, os.path.join(folder, "nodes"))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(c).alias(c) for c in [*PARENT, "n_tokens"]]
    merged = nodes.where("is_shared").groupBy("depth", *NODE).agg(
        F.min("conv_id").alias("conv_id"), *sums, *same, F.max("ends_sha256").alias("ends_sha256")
    )
    counts = ", ".join(f"{c} long" for c in [*NODE, *_COUNTS, "parent_conv_id"])
    shared = merged.repartition(1).mapInArrow(_complete, f"{counts}, ends_sha256 string")
    shared = written(shared, os.path.join(folder, "shared"))

    # Few rows: two paths for each shard of about a million turns.
    above = shared.select(F.col(NODE[0]).alias(PARENT[0]), F.col(NODE[1]).alias(PARENT[1]), F.col("depth") + 1, F.col("conv_id"))
    above = above.toDF(*PARENT, "depth", "above")
    own = nodes.where(~F.col("is_shared")).join(F.broadcast(above), [*PARENT, "depth"], "left")
    own = own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    both = own.select(*columns, "ends_sha256").unionByName(shared.select(*columns, "ends_sha256"))
    return both.select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
