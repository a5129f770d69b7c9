"""Passages that documents share, found by automata of repeated phrases and cut from all but the first.

A window is a run of consecutive words. Each has a key, the smallest hash of the short phrases
in it, so equal windows have equal keys and neighbours mostly share theirs. Windows that meet
under a key and occur in several documents are confirmed as repeated.

Documents are dealt to shards by a hash. A repeated passage is reported once to each shard that
has it, however many of its documents do. A shard compiles its passages into Aho-Corasick
automata over words, streams all its documents through them and so finds every occurrence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.perfect_hash import mix
from shelfwise.llm.scratch import new_folder, written
from shelfwise.llm.text_hashes import run_hashes, span_hashes, text_bytes, words

_SHARD_BYTES = 8 << 20
_PRINT = 6  # bytes kept of a window's hash; its key adds eight
_RUN = 1024  # most windows in a row
_GROUP_ROWS = 50_000  # a key with more rows is spread over many tasks, window by window
_BLOCKS = 20_000  # in one automaton
_LAST = (1 << 63) - 1

_RUNS = "key long, doc long, row long, start int, prints binary"
_FOUND = "window long, shard int, doc long, row long, start int, n int, first_doc long"


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row."""
    wide = 1
    while 2 * wide <= size:
        x, wide = np.minimum(x[:-wide], x[wide:]), 2 * wide
    rest = size - wide
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def _inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether a window of ``size`` words that starts at a word ends in the same text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + size <= ends


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for each start, as many as its count."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Marks the places from each start on."""
    marks = np.bincount(starts, minlength=size + 1)[: size + 1].astype(np.int64)
    ends = np.bincount(np.minimum(starts + length, size), minlength=size + 1)
    return np.cumsum(marks - ends)[:size] > 0


def _runs(size: int):
    """Rows of neighbouring windows with one key; each window is ``size`` words."""
    phrase = max(1, size // 5)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, row = batch["doc"].to_numpy(), batch["row"].to_numpy()
            for first, data, bounds in text_bytes(batch["text"]):
                starts, ends, of_text = words(data, bounds)
                if len(starts) < size:
                    continue
                hashes = span_hashes(data, starts, ends)
                keys = _sliding_min(run_hashes(hashes, phrase, 1), size - phrase + 1)
                prints = run_hashes(hashes, size)
                at = np.flatnonzero(_inside(of_text, size)[: len(prints)])
                if not len(at):
                    continue
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(at) > 1) | (keys[at[1:]] != keys[at[:-1]]) | (at[1:] % _RUN == 0)
                opens = np.flatnonzero(new)
                text = np.searchsorted(of_text, at[opens], "right") - 1
                held = np.ascontiguousarray(prints[at].view(np.uint8).reshape(-1, 8)[:, :_PRINT])
                places = pa.py_buffer((np.append(opens, len(at)) * _PRINT).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[at[opens]].view(np.int64)), pa.array(doc[first + text]), pa.array(row[first + text]),
                        pa.array((at[opens] - of_text[text]).astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(opens), [None, places, pa.py_buffer(held)]),
                    ],
                    ["key", "doc", "row", "start", "prints"],
                )

    return runs


def _windows(runs: pa.Table) -> list[np.ndarray]:
    """Hash, document, row and start of every window in ``runs``."""
    held = runs["prints"].combine_chunks()
    bounds = np.frombuffer(held.buffers()[1], np.int32)[held.offset :][: len(held) + 1].astype(np.int64)
    prints = np.zeros((int(bounds[-1] - bounds[0]) // _PRINT, 8), np.uint8)
    prints[:, :_PRINT] = np.frombuffer(held.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].reshape(-1, _PRINT)
    n = np.diff(bounds) // _PRINT
    key, doc, row = (np.repeat(runs[c].to_numpy(), n) for c in ("key", "doc", "row"))
    return [mix(key.view(np.uint64) + mix(prints.reshape(-1).view(np.uint64))), doc, row, _spread(runs["start"].to_numpy(), n)]


def _found(window: np.ndarray | None, shard, doc, row, start, n, first_doc) -> pa.RecordBatch:
    empty = pa.nulls(len(doc), pa.int64())
    columns = [pa.array(shard.astype(np.int32)), pa.array(doc), pa.array(row), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
    columns = [empty if window is None else pa.array(window.view(np.int64)), *columns, empty if first_doc is None else pa.array(first_doc)]
    return pa.RecordBatch.from_arrays(columns, ["window", "shard", "doc", "row", "start", "n", "first_doc"])


def repeated_runs(runs: pa.Table, n_shards: int) -> pa.RecordBatch:
    """Repeated windows of ``runs``, which hold all windows of their keys, once for each shard.

    A shard gets a window only if one of its documents isn't the first that has it.
    """
    window, doc, row, start = _windows(runs)
    shard = row % n_shards
    order = np.lexsort((start, row, doc, shard, window))
    window, doc, row, start, shard = (x[order] for x in (window, doc, row, start, shard))
    new = np.concatenate([[True], window[1:] != window[:-1]])
    new_shard = new | np.concatenate([[True], shard[1:] != shard[:-1]])
    opens, parts = np.flatnonzero(new), np.flatnonzero(new_shard)
    first = np.minimum.reduceat(doc, opens)[np.cumsum(new)[parts] - 1]
    again = doc[np.append(parts[1:], len(doc)) - 1] > first
    parts, first = parts[again], first[again]

    order = np.lexsort((start[parts], row[parts]))
    parts, first = parts[order], first[order]
    doc, row, start, shard = (x[parts] for x in (doc, row, start, shard))
    new = np.ones(len(parts), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(start) != 1) | (np.diff(first) != 0)
    opens = np.flatnonzero(new)
    n = np.diff(np.append(opens, len(parts)))
    return _found(None, shard[opens], doc[opens], row[opens], start[opens], n, first[opens])


def _confirm(n_shards: int):
    """Repeated windows from runs sorted by key; the windows of very common keys are passed on one by one."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, common = None, None

        def settled(runs: pa.Table) -> Iterator[pa.RecordBatch]:
            key = runs["key"].to_numpy()
            same = key[1:] == key[:-1]
            several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if len(key) and several.any():
                yield repeated_runs(runs.filter(pa.array(several)), n_shards)

        for batch in batches:
            runs = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if not len(runs):
                continue
            key = runs["key"].to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            head, held = runs.slice(0, last), runs.slice(last)
            if common is not None and len(head) and key[0] == common:
                cut = int(np.searchsorted(key[:last], common, "right"))
                window, doc, row, start = _windows(head.slice(0, cut))
                yield _found(window, row % n_shards, doc, row, start, np.ones(len(doc)), None)
                head = head.slice(cut)
            yield from settled(head)
            if len(held) > _GROUP_ROWS or common == key[-1]:
                window, doc, row, start = _windows(held)
                yield _found(window, row % n_shards, doc, row, start, np.ones(len(doc)), None)
                held, common = None, key[-1]
        if held is not None:
            yield from settled(held)

    return confirm


def _occurrences(hashes: np.ndarray, windows: np.ndarray, size: int, at_once: int) -> np.ndarray:
    """Where ``windows`` may occur among all words: at these starts and wherever else their phrases do.

    Passages are cut into blocks so that each window holds a whole one. Words become symbols of a
    string, and automata of ``at_once`` blocks each read it from end to end.
    """
    block = size // 2 + 1
    stride = size - block + 1
    passages = _covered(windows, size, len(hashes))
    known = np.unique(hashes[passages])
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    # More than a million words would share symbols, which only adds candidates.
    symbols = np.where(known[place] == hashes, place % 1_000_000 + 1, 0)
    text = (symbols + np.where(symbols >= 0xD800, 0x800, 0)).astype("<u4").tobytes().decode("utf-32-le")

    begins = windows[np.concatenate([[True], np.diff(windows) > 1])]
    ends = windows[np.concatenate([np.diff(windows) > 1, [True]])] + size
    blocks = _spread(np.zeros(len(begins), np.int64), (ends - begins - block) // stride + 1)
    blocks = np.repeat(begins, (ends - begins - block) // stride + 1) + blocks * stride
    found = np.zeros(len(hashes), bool)
    for i in range(0, len(blocks), at_once):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for b in blocks[i : i + at_once].tolist():
            automaton.add_word(text[b : b + block])
        automaton.make_automaton()
        found[np.fromiter((end for end, _ in automaton.iter(text)), np.int64) - block + 1] = True
    near = np.maximum(np.flatnonzero(found) - stride + 1, 0)
    return np.flatnonzero(_covered(near, stride, len(hashes)))


def _without_repeats(size: int):
    """Cut from a shard's documents every window that an earlier document has."""

    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        texts = docs["text"].combine_chunks()
        parts = [(data, *words(data, bounds)) for _, data, bounds in text_bytes(texts)]
        counts = np.concatenate([np.diff(p[3]) for p in parts])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        removed = np.zeros(bounds[-1], bool)
        if len(repeats):
            hashes = np.concatenate([span_hashes(*p[:3]) for p in parts])
            row = docs["row"].to_numpy()
            order = np.argsort(row, kind="stable")
            text = order[np.searchsorted(row[order], repeats["row"].to_numpy())]
            n = repeats["n"].to_numpy().astype(np.int64)
            windows = _spread(bounds[text] + repeats["start"].to_numpy(), n)
            first = np.repeat(repeats["first_doc"].to_numpy(), n)
            order = np.argsort(windows, kind="stable")
            windows, first = windows[order], first[order]

            prints = run_hashes(hashes, size)
            order = np.argsort(prints[windows], kind="stable")
            known, first = prints[windows][order], first[order]
            at = _occurrences(hashes, windows, size, _BLOCKS)
            at = at[_inside(bounds, size)[at]]
            place = np.minimum(np.searchsorted(known, prints[at]), len(known) - 1)
            doc = np.repeat(docs["doc"].to_numpy(), counts)
            removed = _covered(at[(known[place] == prints[at]) & (first[place] < doc[at])], size, len(hashes))

        kept, done = [], 0
        for data, starts, ends, of_text in parts:
            keep = ~removed[done : done + len(starts)]
            done += len(starts)
            kept.append(_joined(data, starts[keep], ends[keep], np.concatenate([[0], np.cumsum(keep)])[of_text]))
        gone = np.concatenate([[0], np.cumsum(removed)])
        return pa.table(
            [docs["key"], pa.array(counts), pa.array(np.diff(gone[bounds])), pa.chunked_array(kept, pa.string())],
            ["key", "n_words", "n_removed", "kept_text"],
        )

    return cut


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The words of each text between ``bounds``, joined by single spaces."""
    last = np.zeros(len(ends), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    length = ends - starts + ~last
    place = _spread(starts, length)
    out = np.append(data, np.uint8(32))[place]
    after = np.cumsum(length)
    out[after[~last] - 1] = 32
    offsets = np.concatenate([[0], after])[bounds]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])


def drop_repeated_passages(docs: DataFrame, min_words: int = 50, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_words``, ``n_removed`` and ``kept_text``.

    Words are parted by white space. A word goes if it lies in ``min_words`` consecutive words that
    also stand in a document with a smaller key, so the first document keeps a passage. What
    counts are the texts as they came, not what is left of them. Kept words are joined by single
    spaces.

    Keys are whole numbers. Rows with equal keys are one document: they take nothing from each
    other. A null key is larger than all others. A null text has no words.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_shards = size // _SHARD_BYTES + 1
    whole = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("doc"),
        F.shiftrightunsigned(F.xxhash64(key, text), 1).alias("row"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    runs = whole.select("doc", "row", "text").mapInArrow(_runs(min_words), _RUNS)
    found = runs.repartition("key").sortWithinPartitions("key").mapInArrow(_confirm(n_shards), _FOUND)
    found = written(found, os.path.join(new_folder(spark, "passages"), "repeated"))

    at = F.min(F.struct("doc", "row", "start")).alias("at")
    common = found.where("window is not null").groupBy("window", "shard").agg(at, F.max("doc").alias("last"))
    common = common.withColumn("first_doc", F.min("at.doc").over(Window.partitionBy("window"))).where("last > first_doc")
    columns = ["shard", "row", "start", "n", "first_doc"]
    repeats = found.where("window is null").select(columns).unionByName(
        common.select("shard", "at.row", "at.start", F.lit(1).alias("n"), "first_doc")
    )

    shards = whole.withColumn("shard", (F.col("row") % n_shards).cast("int"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return (
        shards.groupBy("shard")
        .cogroup(repeats.groupBy("shard"))
        .applyInArrow(_without_repeats(min_words), schema)
        .withColumnRenamed("key", key)
    )
