"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Rows with equal texts form a group and stay together, unless the group alone is larger than
a shard; then it is split. Large groups are cells of their own, and the others are gathered
into a fixed number of cells by their hash. The cells, heaviest first, go to the shard where the dot product of the cell
and the shard's residual capacity is highest. Only the cells' sums, whose number doesn't
grow with the data, reach the driver.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.scratch import new_folder, written

MEASURES = ["n_bytes", "n_tokens", "n_rows"]
_CELLS = 4096
_PARTS = 1024  # a group with more than this part of everything is a cell of its own


def place_cells(cells: np.ndarray, n_shards: int) -> np.ndarray:
    """A shard for each cell; ``cells`` has a row of measures for each."""
    share = cells / np.maximum(cells.sum(0), 1)
    left = np.full((n_shards, cells.shape[1]), 1 / n_shards)
    shards = np.zeros(len(cells), np.int64)
    for i in np.argsort(-np.linalg.norm(share, axis=1), kind="stable"):
        shards[i] = np.argmax(left @ share[i])
        left[shards[i]] -= share[i]
    return shards


def assign_shards(docs: DataFrame, n_shards: int = 8, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, measures, text checksum, shard and slot.

    ``n_bytes`` is the text's UTF-8 length plus 1 for its separator, ``n_tokens`` its words; a null
    text has no bytes and no checksum but that of nothing. Slots number the rows of a shard from
    0 without gaps. Rows with null or repeated keys are placed like others.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("row_id"),
        F.xxhash64(whole).alias("text_a"),
        F.xxhash64(F.lit(1), whole).alias("text_b"),
        (F.octet_length(whole) + F.lit(1)).cast("bigint").alias("n_bytes"),
        F.regexp_count(whole, F.lit(r"[^ \t-\r]+")).cast("bigint").alias("n_tokens"),
        F.lit(1).cast("bigint").alias("n_rows"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
    )
    rows = written(rows, os.path.join(new_folder(spark, "shards"), "rows"))

    sums = [F.sum(m).alias(m) for m in MEASURES]
    total = rows.agg(*sums).first()
    part = F.greatest(*(F.col(m) * F.lit(_PARTS / max(total[m] or 0, 1)) for m in MEASURES))
    pieces = F.when(part > _PARTS / n_shards, F.ceil(part)).otherwise(1)
    heavy = (
        rows.groupBy("text_a", "text_b")
        .agg(*sums)
        .where((part > 1) & (F.col("n_rows") > 1))
        .select("text_a", "text_b", pieces.alias("parts"))
    )  # at most _PARTS groups for each measure
    hashed = F.pmod("text_a", F.lit(_CELLS)).cast("string")
    split = F.concat_ws(":", "text_a", "text_b", F.pmod(F.xxhash64("row_id"), F.col("parts")))
    dealt = rows.join(F.broadcast(heavy), ["text_a", "text_b"], "left").withColumn(
        "cell", F.when(F.col("parts").isNull(), hashed).otherwise(split)
    )

    cells = dealt.groupBy("cell").agg(*sums).orderBy("cell").collect()
    sizes = np.array([[c[m] for m in MEASURES] for c in cells], np.float64).reshape(-1, len(MEASURES))
    placed, filled = [], [0] * n_shards
    for cell, shard in zip(cells, place_cells(sizes, n_shards).tolist()):
        placed.append((cell.cell, shard, filled[shard]))
        filled[shard] += cell.n_rows
    placed = spark.createDataFrame(placed, "cell string, shard int, first_slot bigint")

    in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("key", "row_id"))
    return (
        dealt.withColumn("in_cell", in_cell)
        .join(F.broadcast(placed), "cell")
        .select(
            F.col("key").alias(key), *MEASURES, "text_crc32", "shard",
            (F.col("first_slot") + F.col("in_cell") - 1).alias("slot"),
        )
    )
