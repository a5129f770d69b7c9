"""K-class logistic regression without intercept or penalty, via ``pyspark.ml``.

Labels can be any numbers: the fit sees their ranks, and predictions come back as
the original labels. L-BFGS keeps a dense ``K x width`` coefficient
matrix on the driver, so ``width`` is a parameter, never inferred from the data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.vectors import sparse_vector


def with_vectors(rows: DataFrame, width: int) -> DataFrame:
    """Add ``features``: a sparse vector of ``width`` from 0-based ``indices`` and ``values``."""
    return rows.withColumn("features", sparse_vector(width, F.col("indices"), F.col("values")))


@dataclass(frozen=True)
class LabelledLR:
    """A fitted model with the original label of each class."""

    model: LogisticRegressionModel
    labels: list[float]
    width: int

    def predict(self, rows: DataFrame, margin: str | None = None) -> DataFrame:
        """Add ``prediction``: the label of the most probable class.

        With two classes, ``margin`` names a column for the log odds of the row's own label.
        """
        scored = self.model.transform(with_vectors(rows, self.width))
        if margin:
            own = F.array_position(F.lit(self.labels), F.col("label")).cast("int") - 1
            scored = scored.withColumn(margin, F.get(F.unwrap_udt("rawPrediction")["values"], own))
        label = F.get(F.lit(self.labels), F.col("prediction").cast("int"))
        return scored.withColumn("prediction", label).drop("features", "rawPrediction", "probability")

    def save(self, folder: str) -> None:
        self.model.write().overwrite().save(os.path.join(folder, "model"))
        spark = SparkSession.getActiveSession()
        saved = spark.createDataFrame([(self.labels, self.width)], "labels array<double>, width int")
        saved.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "labels"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LabelledLR:
        saved = spark.read.parquet(os.path.join(folder, "labels")).first()
        return cls(LogisticRegressionModel.load(os.path.join(folder, "model")), saved.labels, saved.width)


def few_partitions(rows: DataFrame, gradient: int, most: int = 256) -> DataFrame:
    """Deal ``rows`` to so few partitions that their gradients of ``gradient`` numbers fit in 128 MB together.

    They are shuffled and added in every iteration. Four partitions are always allowed.
    """
    allowed = max(4, min(most, 2**24 // gradient))
    return rows.repartition(allowed) if rows.rdd.getNumPartitions() > allowed else rows


def fit_logistic(
    rows: DataFrame, width: int, max_iter: int = 100, tol: float = 1e-6, max_partitions: int = 256
) -> LabelledLR:
    """Fit on ``label, indices, values`` rows: no intercept, no penalty, multinomial for K > 2.

    In every iteration each partition returns a dense gradient of K x ``width`` numbers, so the number
    of partitions depends on the size of the model, not on that of the data. All rows are learned from.
    """
    labels = sorted(r.label for r in rows.select("label").distinct().collect())
    rows = few_partitions(rows, max(len(labels), 1) * width, max_partitions)
    lr = LogisticRegression(
        labelCol="class_rank",
        maxIter=max_iter,
        tol=tol,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=False,
        standardization=True,
        family="auto",
        aggregationDepth=2,
    )
    rank = (F.array_position(F.lit(labels), F.col("label")) - 1).cast("double")
    return LabelledLR(lr.fit(with_vectors(rows.withColumn("class_rank", rank), width)), labels, width)


def coefficient_rows(fitted: LabelledLR) -> DataFrame:
    """``label, idx (1-based), weight`` for every non-zero coefficient.

    The matrix is the fitted model itself (classes x width, already on the
    driver); it is turned into rows in one vectorised step and shipped with Arrow.
    """
    import numpy as np
    import pandas as pd

    spark = SparkSession.getActiveSession()
    dense = fitted.model.coefficientMatrix.toArray()
    classes = np.array(fitted.labels[-dense.shape[0] :])  # two classes have one row, for the second
    r, j = np.nonzero(dense)
    frame = pd.DataFrame(
        {"label": classes[r], "idx": (j + 1).astype("int32"), "weight": dense[r, j].astype("float64")}
    )
    previous = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    try:
        return spark.createDataFrame(frame, "label double, idx int, weight double")
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", previous)
