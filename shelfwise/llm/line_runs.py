"""Removing lines that many documents share, with a levelled store of line counts.

The store holds sorted runs of (line key, documents with it). A new batch of documents is
first merge-anti-joined with the keys already known to be common, which need no more
counting; what is left becomes a run of its own. When a level holds ``fanout`` runs they are
merged into one run of the next level, so a store fed with n batches keeps about
``fanout * log(n)`` runs and rewrites each key that often.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.scratch import lean, new_folder, written
from shelfwise.llm.text_hashes import line_keys

KEY = ["line_a", "line_b"]
TEXT = ["text_a", "text_b"]
_LINES = "text_a bigint, text_b bigint, line_no int, line_a bigint, line_b bigint, first boolean"


class LineRuns:
    """Counts of documents per line key, as sorted runs in levels."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int, fanout: int = 4):
        self._spark, self._folder, self._min, self._fanout = spark, folder, min_documents, fanout
        self._levels: list[list[DataFrame]] = []
        self._common: list[DataFrame] = []
        self._made = 0

    def _write(self, counts: DataFrame) -> DataFrame:
        self._made += 1
        return written(counts.sortWithinPartitions(*KEY), os.path.join(self._folder, f"run-{self._made:05d}"))

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("n_documents").alias("n_documents"))

    def add(self, counts: DataFrame) -> None:
        """Add a batch: ``line_a``, ``line_b`` and ``n_documents``, each key once."""
        for common in self._common:
            counts = counts.join(common.hint("merge"), KEY, "left_anti")
        self._insert(self._write(counts), 0)

    def _insert(self, run: DataFrame, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(run)
        if len(self._levels[level]) == self._fanout:
            merged = self._write(self._merged(self._levels[level]))
            self._levels[level] = []
            self._common = [r.where(F.col("n_documents") >= self._min) for runs in self._levels for r in runs]
            self._common.append(merged.where(F.col("n_documents") >= self._min))
            self._insert(merged, level + 1)

    def common(self) -> DataFrame:
        """The keys found in at least ``min_documents`` documents of all batches."""
        runs = [r for level in self._levels for r in level]
        return self._merged(runs).where(F.col("n_documents") >= self._min).select(*KEY)


def _text_key(*text: Column) -> list[Column]:
    return [F.xxhash64(*text).alias(TEXT[0]), F.xxhash64(F.lit(1), *text).alias(TEXT[1])]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, number, a, b in line_keys(batch["text"]):
            order = np.lexsort((number, b, a, text))
            same = [x[order][1:] == x[order][:-1] for x in (text, a, b)]
            first = np.ones(len(text), bool)
            first[order[1:]] = ~(same[0] & same[1] & same[2])
            at = pa.array(text)
            columns = [batch[TEXT[0]].take(at), batch[TEXT[1]].take(at), pa.array(number, pa.int32())]
            columns += [pa.array(x.view(np.int64)) for x in (a, b)] + [pa.array(first)]
            names = [*TEXT, "line_no", *KEY, "first"]
            if "rank" in batch.schema.names:
                columns, names = [*columns, batch["rank"].take(at)], [*names, "rank"]
            yield pa.RecordBatch.from_arrays(columns, names)


@F.arrow_udf(T.StringType())
def _without_lines(text: pa.Array, numbers: pa.Array) -> pa.Array:
    kept = []
    for t, drop in zip(text.to_pylist(), numbers.to_pylist()):
        gone = set(drop or ())
        kept.append(None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone))
    return pa.array(kept, pa.string())


def _but_in_first(shared: DataFrame, folder: str) -> DataFrame:
    """The occurrences of common lines outside the one document that keeps each."""
    shared = written(shared, os.path.join(folder, "shared"))
    order = F.struct(F.col("rank").isNull(), "rank", *TEXT)  # a null rank comes last
    keepers = shared.groupBy(*KEY).agg(F.min(order).alias("keeper"))
    elsewhere = (F.col(TEXT[0]) != F.col("keeper")[TEXT[0]]) | (F.col(TEXT[1]) != F.col("keeper")[TEXT[1]])
    return shared.join(keepers, KEY).where(elsewhere)


def drop_common_lines(
    docs: DataFrame,
    *,
    text: str = "text",
    min_documents: int = 10,
    keep_first_by: str | None = None,
    batches: int = 4,
    fanout: int = 2,
) -> DataFrame:
    """All rows and columns of ``docs`` in a struct ``row``, with their text less its common lines.

    A line is common if its key, the line without white space at its ends and with A-Z
    lower-cased, is in at least ``min_documents`` rows; blank lines never are. All of a common
    line's occurrences go, the first included; with ``keep_first_by``, the document with the
    smallest value in that column keeps the line, and rows equal in it and in text are one
    document. Adds ``kept_text``, ``n_lines`` (before) and ``n_dropped``. A null text counts as one
    empty line and becomes empty. Texts are told apart by a 128-bit hash, so repeated rows, null
    keys and any column names are fine.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "line-runs")
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    rank = [F.col("row")[keep_first_by].alias("rank")] if keep_first_by else []
    texts = docs.select(F.struct("*").alias("row")).select("row", *_text_key(whole, *rank))
    schema = _LINES + (f", rank {docs.schema[keep_first_by].dataType.simpleString()}" if keep_first_by else "")
    lines = texts.select(whole.alias("text"), *TEXT, *rank).mapInArrow(lean(_lines), schema)
    lines = written(lines, os.path.join(folder, "lines"))

    runs = LineRuns(spark, folder, min_documents, fanout)
    batch = F.pmod(F.col(TEXT[0]), F.lit(batches))
    for i in range(batches):
        runs.add(lines.where(F.col("first") & (batch == i)).groupBy(*KEY).agg(F.count("*").alias("n_documents")))

    shared = lines.join(runs.common(), KEY, "left_semi")
    if keep_first_by:
        shared = _but_in_first(shared, folder)
    dropped = shared.groupBy(*TEXT).agg(F.collect_set("line_no").alias("gone"))
    joined = texts.join(dropped.hint("shuffle_hash"), TEXT, "left")
    hit = F.col("gone").isNotNull()
    return joined.select(
        "row",
        F.when(hit, _without_lines(F.when(hit, whole), "gone")).otherwise(whole).alias("kept_text"),
        F.size(F.split(whole, "\n", -1)).cast("bigint").alias("n_lines"),
        F.when(hit, F.size("gone")).otherwise(0).cast("bigint").alias("n_dropped"),
    )
