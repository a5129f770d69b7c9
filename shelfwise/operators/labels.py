"""Category label ids: alphabetical, 0-based, saved with the models that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_LABEL_ID = 9999


def label_dictionary(rows: DataFrame, category_col: str = "category") -> DataFrame:
    """``category, label``: distinct categories sorted by code point, numbered from 0.

    Only the distinct categories reach the single ordering task.
    """
    distinct = rows.select(F.col(category_col).alias("category")).distinct()
    w = Window.orderBy("category")
    return distinct.select("category", (F.row_number().over(w) - 1).cast("int").alias("label"))


def attach_labels(rows: DataFrame, dictionary: DataFrame, category_col: str = "category") -> DataFrame:
    """Add ``label`` by exact category match, 9999 when the dictionary lacks the category."""
    d = dictionary.select(F.col("category").alias(category_col), "label")
    return rows.join(d, category_col, "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(UNKNOWN_LABEL_ID)).cast("int")
    )
