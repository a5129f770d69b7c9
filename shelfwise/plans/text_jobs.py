"""The income and book jobs on folders of plain text, each reading only what the one before it wrote.

Text files have no line ids. The training split therefore hashes a line's text, so equal lines
fall on one side, and neither the files' names and sizes nor the order of lines matters. Lines are
taken as they come: repeated lines and older versions of an item all count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.split import is_train
from shelfwise.functions.text import DEFAULT_WIDTH
from shelfwise.operators.census_encode import N_FEATURES, dense_libsvm_text
from shelfwise.operators.held_out import held_out_accuracy, held_out_predictions
from shelfwise.operators.labels import attach_labels, label_dictionary
from shelfwise.operators.metrics import split_accuracy
from shelfwise.operators.nb import class_counts, feature_sums, fit_nb
from shelfwise.operators.segment import segment_titles
from shelfwise.operators.text_features import with_term_counts, with_words
from shelfwise.session import checkpoint_root, job_dir
from shelfwise.sources.census import NUMERIC_COLUMNS, parse_census_lines
from shelfwise.sources.chapters import chapter_records
from shelfwise.sources.corpus import trainable_rows
from shelfwise.sources.items import item_records, second_tag
from shelfwise.sources.libsvm import labelled_rows
from shelfwise.sources.text_sink import binary_libsvm_line, corpus_line, write_lines


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder; a line's text is also its id. They have no time of arrival."""
    unknown = F.lit(None).cast("timestamp")
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("value").alias("line_id"), unknown.alias("loaded_at"), unknown.alias("arrived_at")
    )


def train_on_text(spark: SparkSession, vectors: str, width: int, out_dir: str) -> DataFrame:
    """Fit naive Bayes on a folder of LIBSVM lines, save the model and return its hold-out accuracy."""
    rows = labelled_rows(_lines(spark, vectors)).withColumn("indices", F.transform("indices", lambda i: i - 1))
    in_training = is_train(F.col("line_id"))
    train, test = rows.where(in_training), rows.where(~in_training)
    if train.isEmpty():
        return split_accuracy(train, test.withColumn("prediction", F.lit(None).cast("double")))
    model = fit_nb(train, width)
    model.save(os.path.join(out_dir, "model"))
    return split_accuracy(train, model.predict(test))


def train_on_presence(spark: SparkSession, vectors: str, width: int, out_dir: str) -> DataFrame:
    """Like ``train_on_text`` for lines whose values are all 1 and whose labels are ids of a dictionary.

    The model is saved as what scoring needs, training rows by label (``classes``) and by label and
    0-based index (``sums``), so its size never burdens the driver.
    """
    lines = labelled_rows(_lines(spark, vectors))
    in_training = is_train(F.col("line_id"))
    rows = lines.select(
        F.lit(0).alias("model"), (~in_training).cast("int").alias("part"), F.xxhash64("line_id").alias("row"),
        F.lpad(F.col("label").cast("bigint").cast("string"), 10, "0").alias("category"),  # sorted like the numbers
        in_training.alias("trains"), F.transform("indices", lambda i: i - 1).alias("buckets"),
    )
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    ones = F.transform("buckets", lambda _: F.lit(1.0)).alias("values")
    train = rows.where("trains").select(F.col("category").cast("double").alias("label"), F.col("buckets").alias("indices"), ones)
    for name, table in {"classes": class_counts(train), "sums": feature_sums(train)}.items():
        table.write.mode("overwrite").parquet(os.path.join(out_dir, "model", name))
    return held_out_accuracy(held_out_predictions(rows, width))


def _counted(result: DataFrame, **folders: str) -> DataFrame:
    """Put the number of lines in each folder before the columns of ``result``."""
    counts = [F.lit(result.sparkSession.read.text(path).count()).cast("bigint").alias(name) for name, path in folders.items()]
    return result.select(*counts, "*")


def census_job_from_text_files(spark: SparkSession, census_lines: str, out_dir: str | None = None) -> DataFrame:
    """The income job on the text folder ``census_lines``: write LIBSVM lines and train on them.

    Lines with a negative number are left out, as the model has no meaning for them.
    """
    folder = job_dir(spark, "census_text_job", out_dir)
    parsed = parse_census_lines(_lines(spark, census_lines))
    usable = parsed.where(F.col("reason").isNull() & (F.least(*NUMERIC_COLUMNS) >= 0))
    vectors = os.path.join(folder, "libsvm")
    write_lines(dense_libsvm_text(usable), vectors)
    return _counted(train_on_text(spark, vectors, N_FEATURES, folder), n_lines=census_lines, n_vectors=vectors)


def write_text_corpus(items: DataFrame, chapters: DataFrame, dictionary: DataFrame, path: str) -> None:
    """Write a corpus line for each pair of an item line and a chapter line of the same book."""
    titles = item_records(items).select("gid", "title", "fee_flag", "tags")
    titles = titles.join(segment_titles(titles, dictionary), "title").withColumnRenamed("tokens", "title_tokens")
    rows = chapter_records(chapters).select("gid", "keywords").join(titles, "gid")
    tokens = F.concat("title_tokens", "keywords")
    write_lines(rows.select(corpus_line(F.col("gid"), F.col("fee_flag"), second_tag(F.col("tags")), tokens).alias("text")), path)


def write_text_vectors(spark: SparkSession, corpus: str, path: str, labels: str) -> None:
    """Write a LIBSVM line for each trainable line of a corpus folder, and the dictionary of labels."""
    rows = trainable_rows(_lines(spark, corpus))
    label_dictionary(rows).write.mode("overwrite").parquet(labels)
    features = attach_labels(with_term_counts(with_words(rows)), spark.read.parquet(labels))
    write_lines(features.select(binary_libsvm_line(F.col("label"), F.col("buckets")).alias("text")), path)


def book_jobs_from_text_files(
    spark: SparkSession, book_lines: str, chapter_lines: str, dictionary: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Corpus preparation, vectorising and training, as three jobs that pass on text folders."""
    folder = job_dir(spark, "book_text_jobs", out_dir)
    corpus, vectors = (os.path.join(folder, name) for name in ("corpus_lines", "svm_lines"))
    write_text_corpus(_lines(spark, book_lines), _lines(spark, chapter_lines), dictionary, corpus)
    write_text_vectors(spark, corpus, vectors, os.path.join(folder, "labels"))
    return _counted(train_on_presence(spark, vectors, DEFAULT_WIDTH, folder), n_corpus=corpus, n_vectors=vectors)
