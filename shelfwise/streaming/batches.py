"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<table>/batch_id=<n>`` with overwrite.
Structured Streaming replays a batch with the same id and the same input after a
failure, so a replay replaces the earlier, possibly partial, attempt instead of
adding to it. Readers see the union of all batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``table``, replacing a replay."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def table_exists(spark: SparkSession, table: str) -> bool:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All batches of ``table`` with their ``batch_id``; empty (with ``schema``) before the first."""
    if not table_exists(spark, table):
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", table).parquet(table)


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Newest value of every key across batches (the state a stateful query last emitted)."""
    newest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("v")
    )
    return newest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])
