"""Session helpers: table loading, the shared checkpoint folder and output roots."""

from __future__ import annotations

import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.shelfwise.output.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``, or the text files in ``{base_dir}/{name}`` if there is no such table."""
    try:
        return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_text_lines(spark, os.path.join(base_dir, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file or folder with the columns of a table of delivered lines.

    ``line_id`` is a hash of file name, line and the number of the copy, so equal lines stay apart
    and ids don't depend on how the files are split. The time of arrival, under each name that a
    table of lines has for it, is the file's modification time.
    """
    name, arrived = F.col("_metadata.file_name"), F.col("_metadata.file_modification_time")
    lines = spark.read.text(path).select(name.alias("file_name"), arrived.alias("arrived_at"), F.col("value").alias("line"))
    # Copies are counted before they move, so a very common line is no burden.
    counted = lines.groupBy("file_name", "arrived_at", "line").agg(F.count("*").alias("n"))
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select(
        F.xxhash64("file_name", "line", "copy").alias("line_id"),
        "file_name",
        *(F.col("arrived_at").alias(c) for c in ("received_at", "loaded_at", "arrived_at")),
        "line",
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; it is
    read from the session and never replaced. Only a local-mode session without
    the setting gets a fresh private folder, so tests and single-machine runs work.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and outputs"
            )
        value = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd"))
    return value


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their files when no explicit path is given."""
    value = spark.conf.get(OUTPUT_CONF, None)
    if value:
        return value
    return os.path.join(checkpoint_root(spark), "outputs")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of one job: ``out_dir`` when given, else under ``output_root``."""
    return out_dir if out_dir else os.path.join(output_root(spark), job)
