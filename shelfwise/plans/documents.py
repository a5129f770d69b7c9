"""Language of free text from its words: the text classifier applied to the ``documents`` table.

Each document's text is lower-cased and split on white space (empty words
dropped), words are hashed into presence buckets, the language codes get
alphabetical label ids, documents are split by a seeded hash of ``doc_id``, and
NB is fitted and scored. The result is per-language hold-out accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.split import is_train
from shelfwise.functions.text import DEFAULT_WIDTH
from shelfwise.operators.labels import attach_labels, label_dictionary
from shelfwise.operators.nb import fit_nb
from shelfwise.operators.text_features import with_term_counts, with_words
from shelfwise.session import read_table


def document_language_nb(spark: SparkSession, base_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``category, n_test, n_correct, accuracy`` per language of the held-out documents."""
    docs = read_table(spark, base_dir, "documents").select(
        F.col("doc_id").alias("line_id"), F.col("lang").alias("category"), F.col("text").alias("sentence")
    ).where(F.col("category").isNotNull() & F.col("sentence").isNotNull())
    words = with_words(docs).withColumn("words", F.filter("words", lambda w: w != ""))
    tf = with_term_counts(words, width=width)
    dictionary = label_dictionary(docs)
    rows = attach_labels(tf, dictionary).select(
        "line_id",
        "category",
        F.col("label").cast("double").alias("label"),
        F.col("buckets").alias("indices"),
        F.transform("buckets", lambda _: F.lit(1.0)).alias("values"),
    )
    flag = is_train(F.col("line_id"))
    model = fit_nb(rows.where(flag), width)
    scored = model.predict(rows.where(~flag))
    return scored.groupBy("category").agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
