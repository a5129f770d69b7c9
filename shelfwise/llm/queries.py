"""Corpus jobs over the tables of a folder: each applies one operator to the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    balanced_shards,
    language_codes,
    line_runs,
    near_duplicates,
    piece_tokenizer,
    quality_cascade,
    repeated_passages,
    sequence_packing,
    token_shards,
    url_cascade,
    vector_search,
    whitening,
)
from shelfwise.llm.scratch import new_folder
from shelfwise.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary shards and describe what the files hold.

    One row per document: its place in the whole run of ids, its length and a checksum.
    """
    shards = new_folder(spark, "token-shards")
    token_shards.write_token_shards(read_table(spark, folder, "documents"), shards, tokenizer_path())
    return token_shards.read_token_shards(spark, shards).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens; one row per piece of a document."""
    packed = sequence_packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that ten or more documents share and fingerprint what each document keeps."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_runs.drop_common_lines(docs, min_documents=10).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every run of 50 words that an earlier document has and fingerprint what each document keeps."""
    docs = read_table(spark, folder, "documents")
    return repeated_passages.drop_repeated_passages(docs, 50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes, words and rows."""
    placed = balanced_shards.assign_shards(read_table(spark, folder, "documents"), 8)
    return placed.select(
        "doc_id",
        F.col("n_bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and judge them, first by length and repetition, then by the rule cascade."""
    docs = read_table(spark, folder, "documents")
    rules = quality_cascade.rule_order(docs, quality_cascade.RULES)
    judged = quality_cascade.judge(F.coalesce("text", F.lit("")), rules)
    return docs.select("doc_id", judged.alias("judged")).select("doc_id", "judged.*")


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; the longest rule that fits decides."""
    return url_cascade.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in 1/256 steps."""
    rows = read_table(spark, folder, "embeddings").where(vector_search.is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return vector_search.top_products(rows.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, 5)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.near_duplicates(docs, shingle_words=2, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_codes.train(docs.where(~F.coalesce(held_out, F.lit(True))))
    judged = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("p"))
    return judged.select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous"
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a SentencePiece vocabulary and check that decoding restores it."""
    docs = read_table(spark, folder, "documents")
    return piece_tokenizer.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, in 1/64 steps.

    ``deviation`` is the squared distance from the mean, times the squared number of vectors: so
    it is a whole number and exact. It raises an error if that outgrows 64 bits.
    """
    rows = read_table(spark, folder, "embeddings").where(vector_search.is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: (F.floor(x.cast("double") * 64) + 1_000_000).cast("long"))
    rows = rows.select("vec_id", steps.alias("steps"))
    n = rows.count()
    sums = rows.select(F.posexplode("steps").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"))
    total = F.lit([r.s for r in sums.orderBy("i").collect()]).cast("array<long>")
    off = F.zip_with("steps", total, lambda x, s: x * F.lit(n).cast("long") - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda a, d: a + d * d)
    whole = rows.select(F.struct("vec_id", deviation.alias("deviation")).alias("row"), "steps")
    return whitening.whiten(whole, 32, key="row", vector="steps").select(
        "row.vec_id", "component", "n", "row.deviation", "whitened", "explained", "identity_error"
    )
