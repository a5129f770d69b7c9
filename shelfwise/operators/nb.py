"""Multinomial NB with original labels, fitted from sparse sums.

Rows are ``label double`` plus 0-based ``indices`` and ``values`` arrays of a fixed
``width``. The fit needs only per-class row counts ``n_c`` and per-(class, index)
sums ``s_cj``:

    log_prior_c = ln((n_c + a) / (N + K a))
    log_theta_cj = ln((s_cj + a) / (S_c + D a)),   S_c = sum_j s_cj

Both sums are computed as a distributed aggregation over (class, index) keys,
which combines map-side and spreads even a class holding a third of the rows over
many reducers. The result is handed to ``pyspark.ml.classification.NaiveBayes``
as two weighted rows per class (the class's sum vector with weight 1, and an
empty vector carrying the remaining ``n_c - 1`` weight), which yields exactly the
model above. Scoring is then the model's own per-row transform (no shuffle) and
persistence is standard ML persistence.

``pyspark.ml`` numbers classes by rank; the sorted original labels are kept with
the model and predictions are mapped back through them, so a class missing from
training can never shift the others.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.functions.vectors import sparse_vector


def feature_sums(rows: DataFrame) -> DataFrame:
    """``label, idx (0-based), s``: sum of each feature over the rows of each class."""
    return (
        rows.select("label", F.explode(F.arrays_zip(F.col("indices").alias("idx"), F.col("values").alias("v"))).alias("e"))
        .groupBy("label", F.col("e.idx").alias("idx"))
        .agg(F.sum("e.v").alias("s"))
    )


def class_counts(rows: DataFrame) -> DataFrame:
    """``label, n_c``: training rows per class."""
    return rows.groupBy("label").agg(F.count("*").alias("n_c"))


def nb_parameters(sums: DataFrame, counts: DataFrame, width: int, smoothing: float = 1.0) -> DataFrame:
    """``label, idx (1-based), log_prior, log_theta`` for every (class, index) with a stored sum.

    Indices a class never holds have ``log_theta = ln(a / (S_c + D a))`` and are not listed.
    The per-class table has one row per class, so its windows are tiny.
    """
    totals = sums.groupBy("label").agg(F.sum("s").alias("S_c"))
    classes = counts.join(totals, "label", "left").fillna(0.0, subset=["S_c"])
    everything = Window.partitionBy()
    classes = classes.select(
        "label",
        "S_c",
        F.ln(
            (F.col("n_c") + smoothing)
            / (F.sum("n_c").over(everything) + F.count("*").over(everything) * smoothing)
        ).alias("log_prior"),
    )
    return sums.join(F.broadcast(classes), "label").select(
        "label",
        (F.col("idx") + 1).cast("int").alias("idx"),
        "log_prior",
        F.ln((F.col("s") + smoothing) / (F.col("S_c") + F.lit(float(width)) * smoothing)).alias("log_theta"),
    )


@dataclass
class LabelledNB:
    """A fitted ``NaiveBayesModel`` with the sorted original labels of its classes."""

    model: NaiveBayesModel
    labels: list[float]
    width: int

    def _label_of(self, index_col):
        return F.element_at(F.array(*[F.lit(float(x)) for x in self.labels]), index_col.cast("int") + 1)

    def vectors(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("features", sparse_vector(self.width, F.col("indices"), F.col("values")))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``: the original label of the best class, ties to the lower label."""
        scored = self.model.transform(self.vectors(rows))
        return scored.withColumn("prediction", self._label_of(F.col("prediction"))).drop(
            "features", "rawPrediction", "probability"
        )

    def posteriors(self, rows: DataFrame) -> DataFrame:
        """``line_id, label, probability`` for every row and training class."""
        scored = self.model.transform(self.vectors(rows))
        probs = F.unwrap_udt("probability")["values"]
        return scored.select(
            "line_id", F.posexplode(probs).alias("k", "probability")
        ).select("line_id", self._label_of(F.col("k")).alias("label"), "probability")

    def save(self, path: str) -> None:
        """Write the model and its label list under ``path``, replacing earlier output."""
        self.model.write().overwrite().save(os.path.join(path, "model"))
        spark = SparkSession.getActiveSession()
        schema = StructType([StructField("label", DoubleType(), False)])
        spark.createDataFrame([(float(x),) for x in self.labels], schema).coalesce(1).write.mode(
            "overwrite"
        ).parquet(os.path.join(path, "labels"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LabelledNB":
        model = NaiveBayesModel.load(os.path.join(path, "model"))
        labels = sorted(r["label"] for r in spark.read.parquet(os.path.join(path, "labels")).collect())
        return LabelledNB(model, labels, model.numFeatures)


def fit_nb(rows: DataFrame, width: int, smoothing: float = 1.0) -> LabelledNB:
    """Fit multinomial NB on ``label, indices, values`` rows of a fixed ``width``."""
    # The sufficient statistics are at most classes x width rows: keep them while
    # the estimator makes its passes, instead of re-deriving them from the rows.
    sums = feature_sums(rows).persist()
    counts = class_counts(rows).persist()
    labels = sorted(r["label"] for r in counts.select("label").collect())
    index_of = F.array_position(F.array(*[F.lit(float(x)) for x in labels]), F.col("label")) - 1

    # Per class at most ``width`` entries: the size of the model itself.
    per_class = sums.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("idx", "s"))).alias("e"))
    summed = counts.join(per_class, "label", "left").select(
        index_of.cast("double").alias("label_index"),
        F.coalesce(F.transform("e", lambda x: x["idx"]), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.transform("e", lambda x: x["s"]), F.array().cast("array<double>")).alias("values"),
        F.lit(1.0).alias("weight"),
        "n_c",
    )
    rest = summed.where(F.col("n_c") > 1).select(
        "label_index",
        F.array().cast("array<int>").alias("indices"),
        F.array().cast("array<double>").alias("values"),
        (F.col("n_c") - 1).cast("double").alias("weight"),
    )
    compact = summed.drop("n_c").unionByName(rest).withColumn(
        "features", sparse_vector(width, F.col("indices"), F.col("values"))
    )
    estimator = NaiveBayes(
        smoothing=smoothing,
        modelType="multinomial",
        labelCol="label_index",
        featuresCol="features",
        weightCol="weight",
    )
    model = estimator.fit(compact)
    sums.unpersist()
    counts.unpersist()
    return LabelledNB(model, [float(x) for x in labels], width)
