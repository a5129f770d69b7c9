"""Cleaning and packing a document corpus for language-model training, stage by stage."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    language_codes,
    line_runs,
    near_duplicates,
    quality_cascade,
    sequence_packing,
)
from shelfwise.llm.queries import tokenizer_path
from shelfwise.llm.scratch import new_folder, written
from shelfwise.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that others are labelled with; null and letterless texts go.

    Without any labels to learn from, all others stay.
    """
    return docs.where(language_codes.train(docs).recognises(F.col("text")))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the length, repetition and character rules."""
    rules = quality_cascade.rule_order(docs, quality_cascade.BASE_RULES | quality_cascade.RULES)
    return docs.where(quality_cascade.passes(F.coalesce("text", F.lit("")), rules))


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave a line that ten or more documents share in the first of them; documents with nothing left go.

    So one copy of an often repeated text stays whole.
    """
    cleaned = line_runs.drop_common_lines(docs, min_documents=10, keep_first_by="doc_id")
    columns = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    kept = cleaned.where(F.col("kept_text").rlike(r"[^ \t-\r]"))
    return kept.select(*(columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    judged = near_duplicates.near_duplicates(docs, shingle_words=5, percent=80)
    dropped = judged.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048."""
    return sequence_packing.pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("line_dedup", without_common_lines),
    ("near_dedup", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; each starts from what the last one wrote."""
    docs, out = read_table(spark, folder, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), os.path.join(out, name))
    return docs
