"""Book catalogue and corpus preparation jobs over ``book_lines``, ``chapter_lines`` and ``segment_dict``.

The corpus job keeps the current version of every item, segments its title into
words, joins it to the de-duplicated chapter keyword lines and emits one corpus
row per chapter line: title words first, then the chapter's keywords.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.catalogue import current_items, item_states, upsert_catalogue
from shelfwise.operators.chapters import chapter_profile, first_deliveries, redelivery_summary, unique_chapters
from shelfwise.operators.segment import segment_titles
from shelfwise.operators.word_index import token_occurrences, word_category_counts, word_category_index
from shelfwise.session import job_dir, read_table
from shelfwise.sources.chapters import chapter_quarantine, chapter_records, parse_chapter_lines
from shelfwise.sources.corpus import corpus_records
from shelfwise.sources.items import clean_tags, item_field_count, item_quarantine, item_records, second_tag
from shelfwise.sources.text_sink import corpus_line, word_index_line, write_lines


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_lines")


def _chapters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chapter_lines")


def item_records_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted item lines with the fields the corpus job uses."""
    return item_records(_items(spark, base_dir))


def item_line_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item lines and files per field count, to catch truncated or widened deliveries."""
    return (
        _items(spark, base_dir)
        .groupBy(item_field_count(F.col("line")).cast("int").alias("n_fields"))
        .agg(F.count("*").alias("n_lines"), F.count_distinct("file_name").alias("n_files"))
    )


def item_category_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second comma-separated tag of every accepted item line."""
    return item_records_parse(spark, base_dir).select(
        "line_id", "gid", "tags", second_tag(F.col("tags")).alias("category")
    )


def current_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current catalogue computed from all item lines: newest valid version per gid."""
    return current_items(item_records_parse(spark, base_dir))


def item_catalogue_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the item lines into the catalogue table under the job folder and return it.

    Rejected lines go to ``quarantine``; merging the same lines again changes nothing.
    """
    # Without an explicit folder, every run starts a new catalogue table.
    folder = job_dir(spark, f"item_catalogue-{uuid.uuid4().hex}", out_dir)
    lines = _items(spark, base_dir)
    item_quarantine(lines).write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
    return upsert_catalogue(spark, item_records(lines), os.path.join(folder, "catalogue"))


def book_tag_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags of current books without stray spaces, full-width commas and repeats, and the category they give.

    Where ``category`` differs from ``old_category``, the tags as delivered hide or split it.
    """
    pieces = clean_tags(F.col("tags"))
    return current_catalogue(spark, base_dir).select(
        "gid",
        F.col("category").alias("old_category"),
        F.coalesce(F.get(pieces, 1), F.lit("")).alias("category"),
        F.array_distinct(F.filter(pieces, lambda t: t != "")).alias("tags"),
    )


def item_catalogue_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past state of each book with the number of chapters that first arrived during it."""
    states = item_states(item_records_parse(spark, base_dir))
    chapters = parse_chapter_lines(first_deliveries(_chapters(spark, base_dir))).where("reason is null")
    during = (F.col("first_arrived_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("first_arrived_at") < F.col("valid_to"))
    )
    # A long serial has many chapters but few states, so adaptive execution can split its partition.
    arrived = chapters.select("gid", "first_arrived_at").join(states.select("gid", "valid_from", "valid_to"), "gid").where(during)
    counts = arrived.groupBy("gid", "valid_from").agg(F.count("*").alias("n_chapters"))
    return states.join(counts, ["gid", "valid_from"], "left").select(
        "gid", "valid_from", "valid_to", "title", "category", "fee_flag", F.coalesce("n_chapters", F.lit(0)).alias("n_chapters")
    )


def chapter_records_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted chapter lines: book id, chapter number, keyword list and publish time."""
    return chapter_records(_chapters(spark, base_dir))


def chapter_redelivery_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct chapter text: first line id, first arrival and number of copies."""
    return redelivery_summary(_chapters(spark, base_dir))


def hot_book_chapter_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chapters, keyword volume and largest arrival lag per book."""
    return chapter_profile(unique_chapters(_chapters(spark, base_dir)))


def title_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary words of every distinct title of accepted item lines."""
    return segment_titles(item_records_parse(spark, base_dir), read_table(spark, base_dir, "segment_dict"))


def items_chapters_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current items joined to their unique chapter lines on gid, keyword lists kept apart.

    The catalogue side has one row per gid; the chapter side is skewed towards a few
    long serials, which adaptive execution splits across tasks.
    """
    items = current_catalogue(spark, base_dir).select("gid", "fee_flag", "category")
    chapters = unique_chapters(_chapters(spark, base_dir)).select(
        F.col("line_id").alias("chapter_line_id"), "gid", "keywords"
    )
    return chapters.join(items, "gid").select("chapter_line_id", "gid", "fee_flag", "category", "keywords")


def join_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the item-chapter join loses on each side, as three measures."""
    items = current_catalogue(spark, base_dir).select("gid", F.lit(1).alias("is_item"))
    per_gid = (
        unique_chapters(_chapters(spark, base_dir)).groupBy("gid").agg(F.count("*").alias("n_ch"))
    )
    both = items.join(per_gid, "gid", "full_outer")
    agg = both.agg(
        F.count_if(F.col("is_item").isNotNull() & F.col("n_ch").isNull()).alias("items_without_chapters"),
        F.coalesce(F.sum(F.when(F.col("is_item").isNull(), F.col("n_ch"))), F.lit(0)).alias("chapters_without_item"),
        F.coalesce(F.sum(F.when(F.col("is_item").isNotNull(), F.col("n_ch"))), F.lit(0)).alias("matched_chapters"),
    )
    return agg.selectExpr(
        "stack(3, 'items_without_chapters', items_without_chapters, "
        "'chapters_without_item', chapters_without_item, 'matched_chapters', matched_chapters) as (measure, n)"
    ).select("measure", F.col("n").cast("bigint").alias("n"))


def corpus_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus rows: ``chapter_line_id, gid, fee_flag, category, tokens`` (title words, then keywords)."""
    items = current_catalogue(spark, base_dir)
    words = segment_titles(items.select("title"), read_table(spark, base_dir, "segment_dict"))
    items = items.join(words, "title").select("gid", "fee_flag", "category", F.col("tokens").alias("title_tokens"))
    chapters = unique_chapters(_chapters(spark, base_dir)).select(
        F.col("line_id").alias("chapter_line_id"), "gid", "keywords"
    )
    return chapters.join(items, "gid").select(
        "chapter_line_id", "gid", "fee_flag", "category", F.concat("title_tokens", "keywords").alias("tokens")
    )


def book_corpus_prepare(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole corpus job. Writes quarantines, the corpus text and the word index; returns the corpus.

    The corpus is materialised once under the job folder and every output reads
    that copy, so the join and segmentation run once and a rerun replaces all outputs.
    """
    folder = job_dir(spark, "book_corpus_prepare", out_dir)
    item_quarantine(_items(spark, base_dir)).write.mode("overwrite").parquet(
        os.path.join(folder, "quarantine_items")
    )
    chapter_quarantine(_chapters(spark, base_dir)).write.mode("overwrite").parquet(
        os.path.join(folder, "quarantine_chapters")
    )
    corpus_rows(spark, base_dir).write.mode("overwrite").parquet(os.path.join(folder, "corpus_rows"))
    corpus = spark.read.parquet(os.path.join(folder, "corpus_rows"))
    write_lines(
        corpus.select(corpus_line(F.col("gid"), F.col("fee_flag"), F.col("category"), F.col("tokens")).alias("text")),
        os.path.join(folder, "corpus_lines"),
    )
    index = word_category_index(
        word_category_counts(token_occurrences(corpus.withColumnRenamed("chapter_line_id", "line_id")))
    )
    write_lines(index.select(word_index_line(F.col("word"), F.col("categories")).alias("text")), os.path.join(folder, "word_index"))
    return corpus


def word_corpus_export(spark: SparkSession, base_dir: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """Write corpus rows as tab-separated lines (one file on request); return ``chapter_line_id, text``."""
    text = corpus_rows(spark, base_dir).select(
        "chapter_line_id", corpus_line(F.col("gid"), F.col("fee_flag"), F.col("category"), F.col("tokens")).alias("text")
    )
    write_lines(text, os.path.join(job_dir(spark, "word_corpus_export", out_dir), "corpus"), single_file=single_file)
    return text


def corpus_category_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category shares in the current catalogue against the corpus export."""
    catalogue = current_catalogue(spark, base_dir).groupBy("category").agg(F.count("*").alias("a"))
    corpus = corpus_records(read_table(spark, base_dir, "corpus_lines")).groupBy("category").agg(
        F.count("*").alias("b")
    )
    both = catalogue.join(corpus, "category", "full_outer").fillna(0, subset=["a", "b"])
    everything = Window.partitionBy()
    return both.select(
        "category",
        (F.col("a") / F.sum("a").over(everything)).alias("catalogue_share"),
        (F.col("b") / F.sum("b").over(everything)).alias("corpus_share"),
    ).fillna(0.0, subset=["catalogue_share", "corpus_share"])
