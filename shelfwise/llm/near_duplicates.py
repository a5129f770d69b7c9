"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles, hashed once; its sketch is the ``SKETCH``
smallest hashes. Documents with equal sets form a class, and one of each class goes on.

* **Meetings.** A document is entered in lists, each under the smallest hashes that its set has in
  a few random orders. Similar documents have all of them in common in some list, while others hardly
  ever do, however many documents there are and however common a shingle is.
* **Estimate.** For a pair, the smallest hashes of both sketches together are a sample of
  the union; the part of them found in both estimates the similarity.
* **Check.** Pairs that may reach the threshold are compared on their full shingle sets.

Lists are first joined as stars: all members are compared with one leader, the one that meets
others in most lists. Where this leaves a list in several components, members outside the largest
look for documents that share one of their rarest shingles. Similar documents always do, and how
many rarer shingles one of them has for itself limits how large the other can be. So a document
with too much of its own meets nobody, however many others share the rest of its text. A group of
n copies costs about n comparisons, and only texts of likely pairs move.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import component_of
from shelfwise.llm.perfect_hash import mix
from shelfwise.llm.scratch import lean, new_folder, written
from shelfwise.llm.text_hashes import shingle_sets

SKETCH = 128
_LISTS = 75  # lists that a document is entered in, at most
_APART = 1e-9  # the part of pairs at the threshold that may meet in no list
_SIZE_CLASSES = 50  # classes of set sizes for each factor of e, so sizes in a class differ by 2 %
_SIGMAS = 6  # a pair at the threshold is missed if its sketches are this far off: 3 in 100 million
_SKETCHED = "key bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>, lists array<bigint>"


def _set_sums(values: np.ndarray, bounds: np.ndarray, seed: int) -> pa.Array:
    """A hash of each set of hashes that doesn't depend on their order."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values ^ np.uint64(seed)), out=sums[1:])
    return pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))


def _orders(percent: int) -> tuple[int, int]:
    """The number of lists and of random orders for each, as many orders as ``_LISTS`` allows.

    Two sets have the same smallest hash in an order as often as their similarity says.
    """
    for orders in range(8, 0, -1):
        apart = 1 - (percent / 100) ** orders
        lists = math.ceil(math.log(_APART) / math.log(apart)) if apart else 1
        if lists <= _LISTS:
            break
    return lists, orders


def _list_names(values: np.ndarray, bounds: np.ndarray, lists: int, orders: int) -> pa.Array:
    """For each set of hashes, the names of the lists it is entered in; an empty set is in none."""
    full = np.diff(bounds) > 0
    starts, low = bounds[:-1][full], values.astype(np.uint32)
    factors = (mix(np.arange(1, lists * orders + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    names = np.empty((len(starts), lists), np.uint64)
    if len(starts):
        moved = np.empty_like(low)
        for i, own in enumerate(factors.reshape(lists, orders)):
            name = np.full(len(starts), i, np.uint64)
            for factor in own:
                np.multiply(low, factor, out=moved)
                name = mix(name ^ np.minimum.reduceat(moved, starts))
            names[:, i] = name
    ends = np.concatenate([[0], np.cumsum(full * lists)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names.ravel().view(np.int64)))


def _sketcher(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    lists, orders = _orders(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, bounds in shingle_sets(batch["text"], size):
                counts = np.diff(bounds)
                short = np.minimum(counts, SKETCH)
                ends = np.concatenate([[0], np.cumsum(short)])
                kept = values[np.repeat(bounds[:-1] - ends[:-1], short) + np.arange(ends[-1])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].slice(at, len(counts)),
                        pa.array(counts, pa.int64()),
                        _set_sums(values, bounds, 1),
                        _set_sums(values, bounds, 2),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(kept.view(np.int64))),
                        _list_names(values, bounds, lists, orders),
                    ],
                    ["key", "n_shingles", "set_a", "set_b", "sketch", "lists"],
                )
                at += len(counts)

    return sketch


def _similar(size: int, percent: int) -> Callable[[Column, Column], Column]:
    """Whether two texts' full shingle sets reach the similarity."""

    @F.arrow_udf(T.BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        def sets(texts: pa.Array) -> Iterator[np.ndarray]:
            for values, bounds in shingle_sets(texts, size):
                yield from (values[i:j] for i, j in zip(bounds[:-1], bounds[1:]))

        found = []
        for x, y in zip(sets(a), sets(b)):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())

    return similar


def _entries(classes: DataFrame) -> DataFrame:
    """``list``, ``node``, ``n_shingles`` and ``n_common`` for each class in a list with others.

    ``n_common`` is the number of such lists that the class is in.
    """
    entries = classes.select("node", "n_shingles", F.explode("lists").alias("list"))
    members, others = F.count("*").over(Window.partitionBy("list")), F.count("*").over(Window.partitionBy("node"))
    met = entries.withColumn("members", members).where(F.col("members") > 1)
    return met.select("list", "node", "n_shingles", others.alias("n_common"))


def _hashed_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, bounds in shingle_sets(batch["text"], size):
                hashes = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["node"].slice(at, len(hashes)), hashes], ["node", "hashes"])
                at += len(hashes)

    return hashed


def _rare_meetings(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that may be similar, where one of them ``asks``.

    Each set is ordered from rare to common hashes. Two sets have nothing in common before their
    first common hash, so at most what is ``left`` from there on. That gives the ``most`` hashes
    that the other set can have if the two are similar. No similar pair is left out.
    """
    hashes = sets.select("node", F.explode("hashes").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count("*").alias("holders")).where(F.col("holders") > 1)
    common_first = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("hash"))
    ordered = hashes.join(shared, "hash").select("node", "hash", F.row_number().over(common_first).alias("left"))
    fewest = F.ceil(F.col("n_shingles") * percent / 100)
    most = F.floor(F.col("left") * (100 + percent) / percent) - F.col("n_shingles")
    first = ordered.join(nodes, "node").withColumn("fewest", fewest).withColumn("most", most).where("fewest <= most")

    def size_class(n: str) -> Column:
        return F.floor(F.log(n) * _SIZE_CLASSES)

    def side(name: str, sizes: Column) -> DataFrame:
        own = [F.col(c).alias(f"{c}_{name}") for c in ("component", "n_shingles", "fewest", "most")]
        return first.where("asks" if name == "a" else "true").select("hash", F.col("node").alias(name), *own, sizes.alias("sizes"))

    asking = side("a", F.explode(F.sequence(size_class("fewest"), size_class("most"))))
    fits = F.col("n_shingles_b").between(F.col("fewest_a"), F.col("most_a"))
    fits &= F.col("n_shingles_a").between(F.col("fewest_b"), F.col("most_b"))
    met = asking.join(side("b", size_class("n_shingles")), ["hash", "sizes"])
    met = met.where(fits & (F.col("component_a") != F.col("component_b")))
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose shingle sets have a Jaccard similarity of at least ``percent`` are linked.
    ``component_id`` is the smallest key reachable over links, and the document with that key is
    kept. A text with fewer words than a shingle is one shingle; a text without words, or null, is
    linked with nothing. So are rows with a null key, which are all kept. Rows that repeat both key
    and text share one verdict.
    """
    folder = new_folder(docs.sparkSession, "near-duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        return written(df, os.path.join(folder, name))

    part = percent / 100
    least = max(part - _SIGMAS * (part * (1 - part) / SKETCH) ** 0.5, 1 / SKETCH)
    chosen = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    sketched = kept(chosen.mapInArrow(lean(_sketcher(shingle_words, percent)), _SKETCHED), "sketches")
    full = sketched.where((F.col("n_shingles") > 0) & F.col("key").isNotNull())
    classes = full.groupBy("set_a", "set_b")
    node, n_shingles = F.min("key").alias("node"), F.first("n_shingles").alias("n_shingles")
    entries = kept(_entries(classes.agg(node, n_shingles, F.first("lists").alias("lists"))), "entries")
    listed = kept(entries.select("node").distinct(), "listed")
    sketches = full.select(F.col("key").alias("node"), "sketch").join(listed, "node", "left_semi")
    sketches = kept(sketches.dropDuplicates(["node"]), "listed-sketches")

    texts = chosen.withColumnRenamed("key", "node").join(listed, "node", "left_semi")
    texts = kept(texts.dropDuplicates(["node"]), "listed-texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``a``, ``b`` that are similar, by estimate and then by their full sets."""

        def with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
            for side in ("a", "b"):
                own = values.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}"))
                pairs = pairs.join(own.hint("merge"), side)  # texts are too large to send to all machines
            return pairs

        union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
        shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
        likely = kept(
            with_both(pairs, sketches, "sketch").where(shared >= least * F.size(union)).select("a", "b"), f"{name}-likely"
        )
        same = _similar(shingle_words, percent)
        return kept(with_both(likely, texts, "text").where(same("text_a", "text_b")).select("a", "b"), f"{name}-links")

    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    members = entries.select("list", F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), "n_common")
    order = F.struct("n_common", F.xxhash64("a"), "a")
    leaders = members.groupBy("list").agg(F.max_by(F.struct("a", "n_a"), order).alias("leader"))
    stars = members.join(leaders, "list").select("a", "n_a", F.col("leader.a").alias("b"), F.col("leader.n_a").alias("n_b"))
    links = confirmed(stars.where(fits & (F.col("a") != F.col("b"))).select("a", "b").distinct(), "star")
    joined = component_of(links)

    components = listed.join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = components.groupBy("component").agg(F.count("*").alias("n"))
    ranked = components.join(sizes, "component").select("node", F.struct("n", "component").alias("rank"))
    placed = kept(entries.select("list", "node", "n_shingles").join(ranked, "node"), "placed")
    lists = placed.groupBy("list").agg(F.max("rank").alias("largest"), F.min("rank").alias("smallest"))
    mixed = placed.join(lists.where(F.col("largest") != F.col("smallest")), "list")
    # Of two members in different components, the one in the smaller component asks.
    asks = F.max(F.col("rank") != F.col("largest")).alias("asks")
    nodes = mixed.groupBy("node", "n_shingles", F.col("rank.component").alias("component")).agg(asks)
    nodes = kept(nodes, "unsettled")
    sets = texts.join(nodes, "node", "left_semi").mapInArrow(lean(_hashed_sets(shingle_words)), "node bigint, hashes array<bigint>")
    rest = confirmed(kept(_rare_meetings(nodes, kept(sets, "unsettled-sets"), percent), "rest"), "rest")
    links = links.unionByName(rest)

    found = classes.agg(node).join(component_of(links), "node", "left")
    found = found.select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    judged = sketched.drop("sketch", "lists").join(found, ["set_a", "set_b"], "left")
    linked = (F.col("n_shingles") > 0) & F.col("key").isNotNull()
    component = F.when(linked, F.col("component_id")).otherwise(F.col("key"))
    return judged.select("key", "n_shingles", component.alias("component_id")).select(
        F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept")
    )
