"""Token ids of documents as raw binary shards with constant-time access by document key.

A shard is two files. ``*.ids`` holds nothing but ids, document after document in
ascending key order, each document followed by an end id. ``*.index`` says where each
document lies and maps its key there through a minimal perfect hash with stored
fingerprints. The table ``manifest`` in the same folder lists the shards in key order;
files it doesn't name were left by tasks that failed, and are never read.

Null keys come first and are reached only by reading a shard through; documents with
equal keys follow each other, and a look-up finds all of a shard. A null text is empty.
"""

from __future__ import annotations

import bisect
import io
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.perfect_hash import PerfectHash
from shelfwise.llm.token_ids import binary_ids, text_encoder

_MANIFEST = "shard int, file string, n_documents bigint, n_tokens bigint, first_key bigint, last_key bigint"
_READ_AT_ONCE = 8 << 20


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Encode every text and write the shards, one for each range of keys that Spark deals out.

    ``tokenizer`` is the path of a tokenizers file that workers can read. Texts are moved
    to their range before they are encoded, so that each text is encoded once.
    """
    chosen = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        end = np.array([end_id], encoder.dtype).tobytes()
        keys, sizes, nulls = [], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                nulls += batch["key"].null_count
                keys.append(batch["key"].fill_null(0).to_numpy(zero_copy_only=False))
                for ids in encoder.encode(batch["text"].to_pylist()):
                    out.write(ids + end)
                    sizes.append(len(ids) + len(end))
        if not sizes:
            return
        keys = np.concatenate(keys)
        starts = np.concatenate([[0], np.cumsum(sizes)]) // encoder.dtype.itemsize
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(_index_bytes(keys, starts, nulls, encoder.dtype))
        known = keys[nulls:].tolist()
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard], pa.int32()),
                "file": [name],
                "n_documents": [len(keys)],
                "n_tokens": [int(starts[-1])],
                "first_key": pa.array([known[0] if known else None], pa.int64()),
                "last_key": pa.array([known[-1] if known else None], pa.int64()),
            }
        )

    dealt = chosen.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.mapInArrow(write, _MANIFEST).write.parquet(os.path.join(folder, "manifest"))


def _index_bytes(keys: np.ndarray, starts: np.ndarray, nulls: int, dtype: np.dtype) -> bytes:
    distinct, first, times = np.unique(keys[nulls:], return_index=True, return_counts=True)
    table = PerfectHash.build(distinct)
    slots = table.find(distinct)
    records, repeats = np.zeros(len(slots), np.uint32), np.zeros(len(slots), np.uint32)
    records[slots], repeats[slots] = first + nulls, times
    held = io.BytesIO()
    np.savez(
        held, keys=keys, starts=starts, nulls=nulls, width=dtype.itemsize, sizes=table.sizes,
        bits=np.packbits(table.bits), n_bits=len(table.bits), prints=table.prints, records=records, repeats=repeats,
    )
    return held.getvalue()


class TokenShard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, file: str):
        self._store, path = _open(folder)
        self._ids = f"{path}/{file}.ids"
        with self._store.open_input_file(f"{path}/{file}.index") as f:
            held = np.load(io.BytesIO(f.read()))
        self.keys, self.starts, self.nulls = held["keys"], held["starts"], int(held["nulls"])
        self.dtype = np.dtype(f"<u{int(held['width'])}")
        bits = np.unpackbits(held["bits"], count=int(held["n_bits"])).astype(bool)
        self._table = PerfectHash(held["sizes"], bits, held["prints"])
        self._records, self._repeats = held["records"], held["repeats"]

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first record of each key and how many follow with the same key; -1 and 0 if it has none."""
        slots = self._table.find(keys)
        if not len(self._records):
            return slots, np.zeros(len(slots), np.int64)
        found = slots >= 0
        return np.where(found, self._records[slots], -1), np.where(found, self._repeats[slots], 0)

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids of the records from ``first`` up to ``last``, which isn't included."""
        width, a, b = self.dtype.itemsize, int(self.starts[first]), int(self.starts[last])
        with self._store.open_input_file(self._ids) as f:
            return np.frombuffer(f.read_at((b - a) * width, a * width), self.dtype)

    def batches(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Records in order, as many at a time as fit in a few MB: first, last (not included), ids."""
        at, step = 0, _READ_AT_ONCE // self.dtype.itemsize
        while at < len(self.keys):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + step, "right")) - 1)
            yield at, to, self.read(at, to)
            at = to


def _manifest(spark: SparkSession, folder: str) -> list:
    """One row for each shard, in key order."""
    return spark.read.schema(_MANIFEST).parquet(os.path.join(folder, "manifest")).orderBy("shard").collect()


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the shards, a task for each shard.

    Returns ``key``, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit integers). Each key is looked up in its shard's index on the way, and a
    shard whose index leads elsewhere raises an error.
    """
    shards, start = [], 0
    for row in _manifest(spark, folder):
        shards.append((row.file, start))
        start += row.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            shard = TokenShard(folder, row["file"])
            for a, b, ids in shard.batches():
                null = np.arange(a, b) < shard.nulls
                first, times = shard.locate(shard.keys[a:b])
                if not np.all(null | ((first <= np.arange(a, b)) & (np.arange(a, b) < first + times))):
                    raise ValueError(f"the index of {row['file']} doesn't fit its records")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.keys[a:b], pa.int64(), mask=null),
                        pa.array(shard.starts[a:b] + row["start"], pa.int64()),
                        binary_ids(ids, shard.starts[a : b + 1] - shard.starts[a]),
                    ],
                    ["key", "start", "ids"],
                )

    listed = spark.createDataFrame(shards, "file string, start bigint").repartition(max(1, len(shards)))
    return listed.mapInArrow(read, "key bigint, start bigint, ids binary")


class TokenArchive:
    """Keyed access to a folder of shards from one process."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._rows = [r for r in _manifest(spark, folder) if r.first_key is not None]
        self._last = [r.last_key for r in self._rows]
        self._open: dict[str, TokenShard] = {}

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key; none if there is no such document."""
        found = []
        for row in self._rows[bisect.bisect_left(self._last, key) :]:
            if row.first_key > key:
                break
            if row.file not in self._open:
                self._open[row.file] = TokenShard(self._folder, row.file)
            shard = self._open[row.file]
            first, times = (int(x[0]) for x in shard.locate(np.array([key])))
            found += [shard.read(r, r + 1) for r in range(first, first + times)]
        return found
