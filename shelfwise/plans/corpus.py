"""Word-corpus jobs over ``corpus_lines``: word statistics, hashed TF-IDF and presence vectors.

Trainable rows are paid rows (fee flag exactly '1') with a category. Their
sentences are lower-cased and split into words, words are hashed into a fixed
number of buckets, and each row becomes its category's label id plus the set
of buckets present: the features both text classifiers see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import DEFAULT_WIDTH
from shelfwise.operators.labels import attach_labels, label_dictionary
from shelfwise.operators.nb import LabelledNB, fit_nb
from shelfwise.operators.text_features import (
    bucket_collisions as collisions_of,
    document_frequency,
    term_count_rows,
    tfidf_rows,
    with_term_counts,
    with_tfidf_weights,
    with_words,
)
from shelfwise.operators.word_index import (
    remove_shared_tokens,
    shared_words,
    token_occurrences,
    top_words,
    word_category_counts as counts_of,
    word_category_index as index_of,
)
from shelfwise.operators.word_stats import frequent_words, token_lengths, vocabulary_per_category
from shelfwise.session import job_dir, read_table
from shelfwise.sources.corpus import corpus_records, trainable_rows
from shelfwise.sources.text_sink import binary_libsvm_line, tfidf_line, word_index_line, write_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "corpus_lines")


def word_corpus_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid corpus lines: book id, fee flag, category and token list."""
    return corpus_records(_lines(spark, base_dir))


def token_category_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per occurrence of a word of two or more characters, with its row's category."""
    return token_occurrences(word_corpus_parse(spark, base_dir))


def word_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per (word, category)."""
    return counts_of(token_category_explode(spark, base_dir))


def word_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word, the category of every occurrence, sorted."""
    return index_of(word_category_counts(spark, base_dir))


def word_index_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word index as ``(word,List(c1, c2))`` lines; return ``word, text``."""
    text = word_category_index(spark, base_dir).select(
        "word", word_index_line(F.col("word"), F.col("categories")).alias("text")
    )
    write_lines(text, os.path.join(job_dir(spark, "word_index_export", out_dir), "word_index"))
    return text


def shared_category_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words found under two or more non-empty categories."""
    return shared_words(word_category_counts(spark, base_dir))


def shared_word_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a category, without the tokens that occur under two or more categories."""
    return remove_shared_tokens(word_corpus_parse(spark, base_dir))


def top_words_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent words of every non-empty category."""
    return top_words(word_category_counts(spark, base_dir), 20)


def approx_vocabulary_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct words per non-empty category (HyperLogLog++, about 1% error)."""
    return vocabulary_per_category(token_category_explode(spark, base_dir))


def approx_frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all occurrences, with their counts."""
    return frequent_words(token_category_explode(spark, base_dir), share=0.001)


def corpus_token_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens the rows of each category have, to choose the width of hashed features."""
    return token_lengths(word_corpus_parse(spark, base_dir))


def trainable_corpus_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trainable rows with their tokens as one sentence."""
    return trainable_rows(_lines(spark, base_dir))


def sentence_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every trainable sentence."""
    return with_words(trainable_corpus_filter(spark, base_dir)).select("line_id", "words")


def _term_counts(spark: SparkSession, base_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    return with_term_counts(with_words(trainable_corpus_filter(spark, base_dir)), width=width)


def hashed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per trainable row and hash bucket."""
    return term_count_rows(_term_counts(spark, base_dir))


def bucket_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows holding each bucket and its inverse document frequency."""
    return document_frequency(_term_counts(spark, base_dir))


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts weighted by inverse document frequency, long form."""
    tf = _term_counts(spark, base_dir)
    return tfidf_rows(tf, document_frequency(tf))


def category_label_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label id of each trainable category, alphabetical from 0."""
    return label_dictionary(trainable_corpus_filter(spark, base_dir))


def category_label_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label id of every valid corpus row's category, 9999 when the dictionary lacks it."""
    rows = word_corpus_parse(spark, base_dir).select("line_id", "category")
    return attach_labels(rows, category_label_dictionary(spark, base_dir)).select("line_id", "category", "label")


def corpus_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trainable rows per category, with the category's label id."""
    counts = trainable_corpus_filter(spark, base_dir).groupBy("category").agg(F.count("*").alias("n"))
    return attach_labels(counts, category_label_dictionary(spark, base_dir)).select("category", "label", "n")


def presence_rows(spark: SparkSession, base_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``line_id, gid, category, label, buckets`` for every trainable row."""
    tf = _term_counts(spark, base_dir, width)
    labelled = attach_labels(tf, category_label_dictionary(spark, base_dir))
    return labelled.select("line_id", "gid", "category", "label", "buckets")


def binary_presence_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label id and sorted distinct buckets of every trainable row."""
    return presence_rows(spark, base_dir).select("line_id", "label", "buckets")


def bucket_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buckets shared by two or more distinct words."""
    return collisions_of(sentence_tokenize(spark, base_dir))


def book_libsvm_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write binary LIBSVM lines and the label dictionary beside them; return ``line_id, text``."""
    folder = job_dir(spark, "book_libsvm_export", out_dir)
    text = binary_presence_vectors(spark, base_dir).select(
        "line_id", binary_libsvm_line(F.col("label"), F.col("buckets")).alias("text")
    )
    write_lines(text, os.path.join(folder, "libsvm"))
    category_label_dictionary(spark, base_dir).write.mode("overwrite").parquet(os.path.join(folder, "labels"))
    return text


def _vectorized(spark: SparkSession, base_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    tf = _term_counts(spark, base_dir, width)
    weighted = with_tfidf_weights(tf, document_frequency(tf))
    return attach_labels(weighted, category_label_dictionary(spark, base_dir))


def tfidf_text_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each trainable row with its TF-IDF vector as one tab-separated line."""
    rows = _vectorized(spark, base_dir)
    text = rows.select(
        "line_id",
        tfidf_line(F.col("gid"), F.col("category"), F.col("sentence"), DEFAULT_WIDTH, F.col("buckets"), F.col("weights")).alias("text"),
    )
    write_lines(text, os.path.join(job_dir(spark, "tfidf_text_export", out_dir), "tfidf"))
    return text


def book_corpus_vectorize(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole vectorising job: TF-IDF dump, binary LIBSVM lines and the label dictionary.

    The weighted rows are materialised once under the job folder; both text outputs
    and the returned rows read that copy instead of recomputing the features.
    """
    folder = job_dir(spark, "book_corpus_vectorize", out_dir)
    label_dictionary_df = category_label_dictionary(spark, base_dir)
    label_dictionary_df.write.mode("overwrite").parquet(os.path.join(folder, "labels"))
    _vectorized(spark, base_dir).select(
        "line_id", "gid", "category", "sentence", "label", "buckets", "weights"
    ).write.mode("overwrite").parquet(os.path.join(folder, "vectors"))
    rows = spark.read.parquet(os.path.join(folder, "vectors"))
    write_lines(
        rows.select(tfidf_line(F.col("gid"), F.col("category"), F.col("sentence"), DEFAULT_WIDTH, F.col("buckets"), F.col("weights")).alias("text")),
        os.path.join(folder, "tfidf"),
    )
    write_lines(rows.select(binary_libsvm_line(F.col("label"), F.col("buckets")).alias("text")), os.path.join(folder, "svm_lines"))
    return rows.select("line_id", "gid", "category", "label", "buckets", "weights")


def saved_category_model(spark: SparkSession, base_dir: str, folder: str) -> tuple[LabelledNB, DataFrame]:
    """Train on every trainable row, save the model and its label dictionary, and load both back."""
    train = presence_rows(spark, base_dir).select(
        F.col("label").cast("double").alias("label"),
        F.col("buckets").alias("indices"),
        F.transform("buckets", lambda _: F.lit(1.0)).alias("values"),
    )
    fit_nb(train, width=DEFAULT_WIDTH).save(os.path.join(folder, "model"))
    category_label_dictionary(spark, base_dir).write.mode("overwrite").parquet(os.path.join(folder, "labels"))
    return LabelledNB.load(spark, os.path.join(folder, "model")), spark.read.parquet(os.path.join(folder, "labels"))


def book_score_saved_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on every trainable row, save model and label dictionary, reload both and
    predict a category for every valid row that cannot be trained on."""
    model, dictionary = saved_category_model(spark, base_dir, job_dir(spark, "book_score_saved_model", out_dir))
    others = (
        word_corpus_parse(spark, base_dir)
        .where((F.col("fee_flag") != "1") | (F.col("category") == ""))
        .select("line_id", "gid", F.array_join("tokens", " ").alias("sentence"))
    )
    tf = with_term_counts(with_words(others)).select(
        "line_id", "gid", F.col("buckets").alias("indices"), F.transform("buckets", lambda _: F.lit(1.0)).alias("values")
    )
    scored = model.predict(tf)
    return scored.join(
        F.broadcast(dictionary.select(F.col("label").cast("double").alias("prediction"), F.col("category").alias("predicted_category"))),
        "prediction",
        "left",
    ).select("line_id", "gid", "predicted_category")
