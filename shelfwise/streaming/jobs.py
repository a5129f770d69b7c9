"""Incremental versions of the batch jobs with Structured Streaming.

Every job reads Parquet files as they land in a folder, in the order they land
(one file per trigger when ``files_per_trigger`` is 1), keeps its progress in a
checkpoint folder and can be stopped and started again at any point: each
``run_*`` function processes what is available and returns. The final tables
equal what the batch jobs compute over all the lines delivered so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators.catalogue import SnapshotTable, public_view, upsert_catalogue
from shelfwise.operators.census_encode import encode_census
from shelfwise.operators.held_out import clean_words, distinct_buckets
from shelfwise.operators.nb import LabelledNB
from shelfwise.operators.word_index import token_occurrences, word_category_counts
from shelfwise.sources.census import CENSUS_COLUMNS, parse_census_lines
from shelfwise.sources.chapters import parse_chapter_lines
from shelfwise.sources.corpus import corpus_records
from shelfwise.sources.items import item_quarantine, item_records
from shelfwise.streaming.batches import latest_per_key, read_batches, table_exists, write_batch


def _source(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- census lines


def run_census_encode(
    spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Encode arriving census lines; append encoded rows and quarantined lines per batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_census_lines(batch).persist()
        write_batch(
            encode_census(parsed.where(F.col("reason").isNull()).select("line_id", *CENSUS_COLUMNS)),
            os.path.join(out_dir, "encoded"),
            batch_id,
        )
        write_batch(
            parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason"),
            os.path.join(out_dir, "quarantine"),
            batch_id,
        )
        parsed.unpersist()

    q = (
        _source(spark, source, schema, files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def census_encoded(spark: SparkSession, out_dir: str) -> DataFrame:
    """Encoded rows written so far: ``line_id, label, features``."""
    return read_batches(
        spark, os.path.join(out_dir, "encoded"), "line_id bigint, label double, features array<double>"
    ).select("line_id", "label", "features")


def census_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines written so far: ``line_id, file_name, reason``."""
    return read_batches(
        spark, os.path.join(out_dir, "quarantine"), "line_id bigint, file_name string, reason string"
    ).select("line_id", "file_name", "reason")


# ---------------------------------------------------------------- item snapshots


def run_item_upsert(
    spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Merge each batch of item lines into the catalogue; quarantine rejected lines.

    The catalogue remembers which lines it has counted, so a replayed batch, or
    the same lines delivered twice, leaves it unchanged; an older version never
    replaces a newer one.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(item_quarantine(batch), os.path.join(out_dir, "quarantine"), batch_id)
        upsert_catalogue(spark, item_records(batch), os.path.join(out_dir, "catalogue"))
        batch.unpersist()

    q = (
        _source(spark, source, schema, files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def item_catalogue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current catalogue table maintained by ``run_item_upsert``."""
    latest = SnapshotTable(spark, os.path.join(out_dir, "catalogue", "items")).latest()
    if latest is None:
        raise FileNotFoundError(os.path.join(out_dir, "catalogue"))
    return public_view(latest)


# ---------------------------------------------------------------- chapter lines to corpus rows


def run_chapter_corpus(
    spark: SparkSession,
    source: str,
    schema: StructType,
    items_with_tokens: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> None:
    """Turn arriving chapter lines into corpus rows, dropping redelivered copies.

    ``items_with_tokens`` holds ``gid, fee_flag, category, title_tokens`` for the
    current catalogue and is read once. Every line text processed is remembered
    as a SHA-256 key in a ``seen`` table; a batch keeps the first copy of each new
    text and anti-joins the keys of earlier batches, so a copy arriving any time
    later is dropped, and a replayed batch ignores its own earlier attempt.
    """
    seen_table = os.path.join(out_dir, "seen")
    corpus_table = os.path.join(out_dir, "corpus")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            batch.where(F.col("line") != "")
            .groupBy("line")
            .agg(F.min(F.struct("line_id", "arrived_at")).alias("f"))
            .select(F.col("f.line_id").alias("line_id"), F.col("f.arrived_at").alias("arrived_at"), "line")
            .withColumn("key", F.sha2(F.col("line"), 256))
        )
        if table_exists(spark, seen_table):
            earlier = read_batches(spark, seen_table).where(F.col("batch_id") < batch_id).select("key")
            firsts = firsts.join(earlier, "key", "left_anti")
        firsts = firsts.persist()
        write_batch(firsts.select("key"), seen_table, batch_id)
        chapters = parse_chapter_lines(firsts).where(F.col("reason").isNull())
        rows = chapters.join(items_with_tokens, "gid").select(
            F.col("line_id").alias("chapter_line_id"),
            "gid",
            "fee_flag",
            "category",
            F.concat("title_tokens", "keywords").alias("tokens"),
        )
        write_batch(rows, corpus_table, batch_id)
        firsts.unpersist()

    q = (
        _source(spark, source, schema, files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def chapter_corpus(spark: SparkSession, out_dir: str) -> DataFrame:
    """Corpus rows appended so far."""
    return read_batches(
        spark,
        os.path.join(out_dir, "corpus"),
        "chapter_line_id bigint, gid string, fee_flag string, category string, tokens array<string>",
    ).select("chapter_line_id", "gid", "fee_flag", "category", "tokens")


# ---------------------------------------------------------------- running word counts


def run_word_category_counts(
    spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Running ``(word, category)`` occurrence counts kept in the checkpointed state store.

    Each batch emits the counts it changed; they are appended to an update log,
    whose newest row per key is the current count.
    """
    counts = word_category_counts(token_occurrences(corpus_records(_source(spark, source, schema, files_per_trigger))))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, "updates"), batch_id)

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def current_word_category_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: the newest update of every ``(word, category)``."""
    updates = read_batches(spark, os.path.join(out_dir, "updates"), "word string, category string, n bigint")
    return latest_per_key(updates, ["word", "category"], ["n"])


# ---------------------------------------------------------------- chapters per book and day


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def run_daily_chapter_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out_dir: str,
    checkpoint: str,
    lateness: str = "7 days",
    files_per_trigger: int = 1,
) -> None:
    """Distinct chapter lines per book and publish day, counted as they arrive.

    A line counts if it arrives up to ``lateness`` after its publish time. The watermark follows
    ``arrived_at``, which no wrong publish time can push ahead. Copies of a text are dropped if they
    arrive within ``lateness`` of the first; then the text leaves the state store, and copies that
    come later no longer count. Counts stay there, one for each book and day.
    """
    lines = _source(spark, source, schema, files_per_trigger).where(F.col("line") != "")
    chapters = (
        parse_chapter_lines(lines)
        .where(F.col("reason").isNull() & F.col("published_at").isNotNull())
        .where(F.col("arrived_at") <= F.col("published_at") + F.expr(f"interval {lateness}"))
        .select("line", "gid", "published_at", "arrived_at")
        .withWatermark("arrived_at", lateness)
        .dropDuplicatesWithinWatermark(["line"])
    )
    counts = chapters.groupBy("gid", F.window("published_at", "1 day").alias("w")).agg(
        F.count("*").alias("n_chapters")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select("gid", utc_day(F.col("w.start")).alias("day"), "n_chapters"),
            os.path.join(out_dir, "updates"),
            batch_id,
        )

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def daily_chapter_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``gid, day, n_chapters``."""
    updates = read_batches(spark, os.path.join(out_dir, "updates"), "gid string, day date, n_chapters bigint")
    return latest_per_key(updates, ["gid", "day"], ["n_chapters"])


# ---------------------------------------------------------------- predicted category of each book


def run_book_categories(
    spark: SparkSession,
    source: str,
    schema: StructType,
    model: LabelledNB | None,
    categories: dict[float, str],
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> None:
    """Keep each book's most probable category current while its chapters arrive.

    A book's score for a category adds up over its chapters, so the state holds a sum for each
    category and book, and the order of arrival doesn't matter. Copies of a chapter line count
    once, however late they come: the state store keeps a digest of each line. Choose
    ``RocksDBStateStoreProvider`` for it where lines outgrow memory.

    ``categories`` names the model's labels. Without a model, chapters are counted only.
    """
    lines = _source(spark, source, schema, files_per_trigger).where(F.col("line") != "")
    chapters = parse_chapter_lines(lines.withColumn("digest", F.sha2("line", 256))).where("reason is null")
    buckets = F.array_sort(distinct_buckets(clean_words(F.col("keywords"))))
    features = chapters.dropDuplicates(["digest"]).select("gid", buckets.alias("indices"))
    labels, priors, gains = [], [], []
    if model is not None:
        labels, priors = model.labels, model.model.pi.toArray().tolist()
        ones = F.transform("indices", lambda _: F.lit(1.0))
        scored = model.model.transform(model.vectors(features.withColumn("values", ones)))
        features = scored.select("gid", F.unwrap_udt("rawPrediction")["values"].alias("scores"))
        gains = [F.sum(F.get("scores", i) - prior).alias(f"gain_{i}") for i, prior in enumerate(priors)]
    books = features.groupBy("gid").agg(F.count("*").alias("n_chapters"), *gains)
    # Labels ascend, so the first of equal scores is the lower one.
    scores = [F.round(F.col(f"gain_{i}") + prior, 6) for i, prior in enumerate(priors)]
    names = F.lit([categories[x] for x in labels]).cast("array<string>")
    best = F.get(names, (F.array_position(F.array(*scores), F.array_max(F.array(*scores))) - 1).cast("int")) if labels else F.lit(None)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("gid", "n_chapters", best.cast("string").alias("predicted_category"))
        write_batch(rows, os.path.join(out_dir, "updates"), batch_id)

    q = (
        books.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def book_categories(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``gid, n_chapters, predicted_category``."""
    schema = "gid string, n_chapters bigint, predicted_category string"
    updates = read_batches(spark, os.path.join(out_dir, "updates"), schema)
    return latest_per_key(updates, ["gid"], ["n_chapters", "predicted_category"])
