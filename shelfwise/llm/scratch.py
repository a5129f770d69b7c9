"""What jobs leave behind: tables in the folder that all machines share, and memory of Python workers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import checkpoint_root


def new_folder(spark: SparkSession, job: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return os.path.join(checkpoint_root(spark), "llm", f"{job}-{uuid.uuid4().hex}")


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps start from the files, so a lost executor costs only its own tasks.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, followed by returning free memory, as workers live on into later stages."""

    def leaner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    return leaner
