"""Cheap corpus statistics: distinct vocabulary per category and frequent words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def vocabulary_per_category(occurrences: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``category, distinct_words``: HyperLogLog++ estimate per non-empty category.

    Each task keeps one small sketch per category and only sketches are shuffled,
    so the cost does not depend on how many distinct words a category has.
    """
    return (
        occurrences.where(F.col("category") != "")
        .groupBy("category")
        .agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))
    )


def frequent_words(occurrences: DataFrame, share: float = 0.001) -> DataFrame:
    """``word, n_estimate`` for words making up at least ``share`` of all occurrences.

    Words are counted within each task first, so a frequent word moves as a few counts.
    """
    counted = occurrences.groupBy("word").agg(F.count("*").alias("n_estimate"))
    total = counted.agg(F.sum("n_estimate")).scalar()
    return counted.where(F.col("n_estimate") >= F.lit(share) * total)


def token_lengths(corpus: DataFrame) -> DataFrame:
    """Per category: rows, tokens, and smallest, mean, median, 95th percentile and largest tokens of a row.

    Percentiles are exact: the smallest length that so many rows do not exceed. They come from the
    number of rows of each length, so no category's rows meet in one task.
    """
    counts = corpus.groupBy("category", F.size("tokens").cast("bigint").alias("length")).agg(F.count("*").alias("n"))
    every = Window.partitionBy("category")
    up_to = F.sum("n").over(every.orderBy("length").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("up_to", up_to).withColumn("n_rows", F.sum("n").over(every))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("n_rows") * p, F.col("length")))

    n_rows, n_tokens = F.sum("n"), F.sum(F.col("n") * F.col("length"))
    return ranked.groupBy("category").agg(
        n_rows.alias("n_rows"), n_tokens.alias("n_tokens"), F.min("length").alias("min_tokens"),
        (n_tokens / n_rows).alias("mean_tokens"), percentile(50).alias("median_tokens"),
        percentile(95).alias("p95_tokens"), F.max("length").alias("max_tokens"),
    )
