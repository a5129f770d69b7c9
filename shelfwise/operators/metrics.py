"""Hold-out metrics computed as aggregations, never by collecting predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_accuracy(train: DataFrame, scored_test: DataFrame) -> DataFrame:
    """One row: ``n_train, n_test, n_correct, accuracy`` (null accuracy without test rows).

    Training rows join the scored test rows with a null prediction, so all four
    figures come from one aggregation.
    """
    rows = train.select(F.lit(True).alias("is_train"), F.lit(None).cast("double").alias("prediction"), "label")
    rows = rows.unionByName(scored_test.select(F.lit(False).alias("is_train"), "prediction", "label"))
    agg = rows.agg(
        F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        F.count_if(~F.col("is_train") & (F.col("prediction") == F.col("label"))).alias("n_correct"),
    )
    return agg.select(
        "n_train",
        "n_test",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
    )


def confusion(scored: DataFrame) -> DataFrame:
    """``label, prediction, n`` for every pair that occurs."""
    return scored.groupBy("label", "prediction").agg(F.count("*").alias("n"))


def accuracy_by_label(scored: DataFrame) -> DataFrame:
    """``label, n_test, n_correct, accuracy`` per true label."""
    return (
        scored.groupBy("label")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
    )
