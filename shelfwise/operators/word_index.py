"""Word-to-category statistics over corpus rows.

All of them start from one row per token occurrence and first reduce to
``(word, category, n)``, which combines map-side. Lists of categories are built
from those counts, so a frequent word never drags its occurrences through a
shuffle one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


MIN_WORD_CHARS = 2


def token_occurrences(corpus: DataFrame) -> DataFrame:
    """``line_id, position, word, category`` for tokens of at least two code points."""
    return corpus.select(
        "line_id", "category", F.posexplode("tokens").alias("position", "word")
    ).where(F.length("word") >= MIN_WORD_CHARS).select("line_id", "position", "word", "category")


def word_category_counts(occurrences: DataFrame) -> DataFrame:
    """``word, category, n`` occurrences per pair."""
    return occurrences.groupBy("word", "category").agg(F.count("*").alias("n"))


def word_category_index(counts: DataFrame) -> DataFrame:
    """``word, categories``: one category per occurrence, sorted by code point.

    Built from per-pair counts, so each word's group holds one entry per category.
    """
    grouped = counts.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("category", "n"))).alias("c"))
    return grouped.select(
        "word", F.flatten(F.transform("c", lambda x: F.array_repeat(x["category"], x["n"].cast("int")))).alias("categories")
    )


def shared_words(counts: DataFrame) -> DataFrame:
    """Words seen under two or more non-empty categories: ``word, n_categories, n_occurrences``."""
    return (
        counts.where(F.col("category") != "")
        .groupBy("word")
        .agg(F.count("*").alias("n_categories"), F.sum("n").alias("n_occurrences"))
        .where(F.col("n_categories") >= 2)
    )


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per non-empty category; ties by word.

    The rank filter becomes a group limit that also runs before the shuffle, so
    each task sends at most ``k`` rows per category.
    """
    w = Window.partitionBy("category").orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.where(F.col("category") != "")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def remove_shared_tokens(corpus: DataFrame) -> DataFrame:
    """Drop from rows with a category every token seen under two or more categories.

    Tokens of any length count; rows with an empty category neither count nor
    appear. Order and repeats of the kept tokens stay.
    """
    rows = corpus.where(F.col("category") != "")
    exploded = rows.select("line_id", "category", F.posexplode_outer("tokens").alias("pos", "token"))
    shared = (
        exploded.where(F.col("token").isNotNull())
        .groupBy("token", "category")
        .agg(F.lit(1).alias("one"))
        .groupBy("token")
        .agg(F.count("*").alias("k"))
        .where(F.col("k") >= 2)
        .select("token", F.lit(True).alias("is_shared"))
    )
    # Frequent tokens are skewed on the exploded side; the shared set has one row
    # per token, so adaptive execution can split the skewed partitions of the join.
    marked = exploded.join(shared, "token", "left")
    kept = marked.groupBy("line_id", "category").agg(
        F.sort_array(
            F.collect_list(
                F.when(F.col("token").isNotNull() & F.col("is_shared").isNull(), F.struct("pos", "token"))
            )
        ).alias("kept")
    )
    return kept.select("line_id", "category", F.transform("kept", lambda x: x["token"]).alias("tokens"))
