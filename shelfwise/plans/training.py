"""Text classifier jobs over LIBSVM presence vectors (``svm_lines``).

Rows are the valid LIBSVM lines whose label is known (not 9999). A seeded hash
of ``line_id`` puts about 60% of them into training; the width is fixed at
200,000 whatever the data holds, so models trained on different deliveries
line up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.split import is_train
from shelfwise.functions.text import DEFAULT_WIDTH
from shelfwise.operators.held_out import distinct_buckets, held_out_accuracy, held_out_predictions
from shelfwise.operators.logistic import LabelledLR, coefficient_rows, fit_logistic
from shelfwise.operators.metrics import accuracy_by_label, confusion, split_accuracy
from shelfwise.operators.nb import (
    LabelledNB,
    class_counts,
    feature_sums,
    fit_nb,
    nb_parameters,
)
from shelfwise.operators.text_features import with_words
from shelfwise.plans.books import corpus_rows
from shelfwise.session import checkpoint_root, job_dir, read_table
from shelfwise.sources.libsvm import labelled_rows, libsvm_quarantine, libsvm_records

WIDTH = DEFAULT_WIDTH


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "svm_lines")


def libsvm_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed LIBSVM lines: label, 1-based indices and values."""
    return libsvm_records(_lines(spark, base_dir))


def libsvm_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """LIBSVM lines that would break a load, with the first reason."""
    return libsvm_quarantine(_lines(spark, base_dir))


def libsvm_width(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest index, number of valid lines and number of distinct labels."""
    return libsvm_parse(spark, base_dir).agg(
        F.coalesce(F.max(F.array_max("indices")), F.lit(0)).cast("int").alias("width"),
        F.count("*").alias("n_rows"),
        F.count_distinct("label").alias("n_classes"),
    )


def key_hash_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training or test side of every valid line, from a seeded hash of its id."""
    return libsvm_parse(spark, base_dir).select("line_id", is_train(F.col("line_id")).alias("is_train"))


def distinct_label_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct known labels over all valid lines, with the smallest and largest."""
    return labelled_rows(_lines(spark, base_dir)).agg(
        F.count_distinct("label").alias("n_classes"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    )


def split_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows with 0-based ``indices``."""
    rows = labelled_rows(_lines(spark, base_dir)).select(
        "line_id", "label", F.transform("indices", lambda i: i - 1).alias("indices"), "values"
    )
    flag = is_train(F.col("line_id"))
    return rows.where(flag), rows.where(~flag)


def _nb(spark: SparkSession, base_dir: str) -> tuple[LabelledNB, DataFrame, DataFrame]:
    train, test = split_rows(spark, base_dir)
    return fit_nb(train, WIDTH), train, test


def nb_fit_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log prior and log likelihood per class and index held by some training row of the class."""
    train, _ = split_rows(spark, base_dir)
    return nb_parameters(feature_sums(train), class_counts(train), WIDTH)


def nb_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """NB predictions for the test rows, next to their true labels."""
    model, _, test = _nb(spark, base_dir)
    return model.predict(test).select("line_id", "label", "prediction")


def nb_class_posteriors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posterior probability of every training class for every test row."""
    model, _, test = _nb(spark, base_dir)
    return model.posteriors(test)


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows per (true label, prediction)."""
    return confusion(nb_predict(spark, base_dir))


def accuracy_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out accuracy of NB for each true label."""
    return accuracy_by_label(nb_predict(spark, base_dir))


def book_nb_training(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole text NB job: quarantine, key split, fit, hold-out accuracy, saved model."""
    folder = job_dir(spark, "book_nb_training", out_dir)
    libsvm_line_quarantine(spark, base_dir).write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
    model, train, test = _nb(spark, base_dir)
    model.save(os.path.join(folder, "model"))
    return split_accuracy(train, model.predict(test))


def nb_model_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the model with its labels, load it back and score the test rows with both copies."""
    folder = job_dir(spark, "nb_model_roundtrip", out_dir)
    model, _, test = _nb(spark, base_dir)
    model.save(os.path.join(folder, "model"))
    loaded = LabelledNB.load(spark, os.path.join(folder, "model"))
    first = model.predict(test).select("line_id", "prediction")
    second = loaded.predict(test).select("line_id", F.col("prediction").alias("prediction_reloaded"))
    return first.join(second, "line_id")


def _lr(spark: SparkSession, base_dir: str):
    train, test = split_rows(spark, base_dir)
    return fit_logistic(train, WIDTH), train, test


def lr_fit_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero weights of the K-class logistic regression: label, 1-based index, weight."""
    model, _, _ = _lr(spark, base_dir)
    return coefficient_rows(model)


def lr_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression predictions for the test rows, next to their true labels."""
    model, _, test = _lr(spark, base_dir)
    return model.predict(test).select("line_id", "label", "prediction")


def book_lr_training(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole text logistic regression job: quarantine, key split, class count, fit, accuracy, saved model."""
    folder = job_dir(spark, "book_lr_training", out_dir)
    libsvm_line_quarantine(spark, base_dir).write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
    model, train, test = _lr(spark, base_dir)
    model.save(folder)
    n_classes = distinct_label_count(spark, base_dir).first()["n_classes"]
    acc = split_accuracy(train, model.predict(test))
    return acc.select(
        "n_train", "n_test", F.lit(n_classes).cast("bigint").alias("n_classes"), "n_correct", "accuracy"
    )


def lr_model_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the logistic regression model, load it back and score the test rows with both copies."""
    folder = job_dir(spark, "lr_model_roundtrip", out_dir)
    model, _, test = _lr(spark, base_dir)
    model.save(folder)
    loaded = LabelledLR.load(spark, folder)
    first = model.predict(test).select("line_id", "label", "prediction")
    second = loaded.predict(test).select(
        "line_id", F.col("prediction").alias("prediction_reloaded")
    )
    return first.join(second, "line_id")


def book_category_nb_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw item and chapter lines to hold-out accuracy in one run, with no intermediate files.

    Trainable corpus rows are turned into presence vectors and split by chapter line id. The model
    stays spread out as sums by bucket and category, so the driver never holds it.
    """
    corpus = corpus_rows(spark, base_dir).where((F.col("fee_flag") == "1") & (F.col("category") != ""))
    words = with_words(corpus.withColumn("sentence", F.array_join("tokens", " ")))
    in_training = is_train(F.col("chapter_line_id"))
    rows = words.select(
        F.lit(0).alias("model"), (~in_training).cast("int").alias("part"), F.col("chapter_line_id").alias("row"), "category",
        in_training.alias("trains"), distinct_buckets(F.col("words"), WIDTH).alias("buckets"),
    )
    # Sums and scores both start from the corpus: cut its plan once in the shared
    # checkpoint folder instead of recomputing the join for each.
    checkpoint_root(spark)
    return held_out_accuracy(held_out_predictions(rows.checkpoint(eager=True), WIDTH))
