"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of the
squared lengths of its pieces). A piece goes into an open sequence that can hold it under
all three; among those the one is taken that leaves the smallest weighted residual
(``residual_norm``), or whose residual points most in the piece's direction
(``dot_product``). A new sequence is opened only when none fits.

Each task packs its own rows, longest first within some thousand rows, and keeps sequences open
from one such part to the next, so no text moves between executors and at most the last sequences of
each task stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.scratch import lean
from shelfwise.llm.token_ids import binary_ids, text_encoder

_SEQUENCES_PER_TASK = 1 << 40
_ROWS_AT_ONCE = 2000
PACKED = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each part counts when choosing one.

    Left at ``None``, documents and attention cost are limited by the tokens alone.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "residual_norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


class OpenSequences:
    """The sequences of one task that can still take a piece."""

    def __init__(self, capacity: Capacity):
        if capacity.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown rule {capacity.rule}")
        self._limits = capacity.limits()
        self._scale = np.sqrt(np.array(capacity.weights)) / self._limits
        self._by_norm = capacity.rule == "residual_norm"
        self._left = np.zeros((3, 1024), np.int64)
        self._ids = np.zeros(1024, np.int64)
        self._n = self._made = 0

    def _choose(self, need: np.ndarray) -> int:
        left = self._left[:, : self._n]
        fits = np.flatnonzero((left[0] >= need[0]) & (left[1] >= need[1]) & (left[2] >= need[2]))
        if not len(fits):
            return self._open()
        room = left[:, fits] * self._scale[:, None]
        want = need * self._scale
        if self._by_norm:
            return int(fits[np.argmin(((room - want[:, None]) ** 2).sum(0))])
        return int(fits[np.argmax(want @ room)])

    def _open(self) -> int:
        if self._n == len(self._ids):
            self._left = np.concatenate([self._left, np.zeros_like(self._left)], 1)
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._left[:, self._n], self._ids[self._n] = self._limits, self._made
        self._made += 1
        self._n += 1
        return self._n - 1

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and its offset there."""
        ids, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        whole = lengths == self._limits[0]
        if self._limits[2] >= self._limits[0] ** 2:  # a full sequence has no room for others
            ids[whole] = self._made + np.arange(whole.sum())
            self._made += int(whole.sum())
        else:
            whole[:] = False
        for i in np.argsort(-lengths, kind="stable"):
            if whole[i]:
                continue
            need = np.array([lengths[i], 1, lengths[i] ** 2])
            if need[2] > self._limits[2]:
                raise ValueError(f"a piece of {lengths[i]} tokens exceeds the attention capacity")
            at = self._choose(need)
            ids[i], offsets[i] = self._ids[at], self._limits[0] - self._left[0, at]
            self._left[:, at] -= need
        open_ = np.flatnonzero((self._left[:, : self._n] > 0).all(0))
        self._left[:, : len(open_)], self._ids[: len(open_)] = self._left[:, open_], self._ids[open_]
        self._n = len(open_)
        return ids, offsets


def cut(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of at most ``most`` tokens: document, number, start and length. Only a first one is shorter."""
    pieces = -(-lengths // most)
    document = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = lengths - (pieces - 1) * most
    start = np.where(number > 0, first[document] + (number - 1) * most, 0)
    return document, number, start, np.where(number > 0, most, first[document])


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: Capacity = Capacity(),
    *,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Encode every text, add ``end_id``, cut what is longer than a sequence and pack all pieces.

    Returns the columns of ``PACKED``; ``ids`` are little-endian unsigned 32-bit integers. A null
    text is empty and still has its end id. Rows with equal or null keys are packed like others.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = text_encoder(tokenizer), OpenSequences(capacity)
        base = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in (b.slice(i, _ROWS_AT_ONCE) for b in batches for i in range(0, len(b), _ROWS_AT_ONCE)):
            ids = [x + end for x in encoder.encode(batch["text"].to_pylist())]
            lengths = np.array([len(x) for x in ids], np.int64) // encoder.dtype.itemsize
            document, number, start, length = cut(lengths, capacity.tokens)
            sequence, offset = bins.place(length)
            flat = np.frombuffer(b"".join(ids), encoder.dtype)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(document)),
                    pa.array(number, pa.int32()),
                    pa.array(start),
                    pa.array(length),
                    binary_ids(flat, np.concatenate([[0], np.cumsum(length)])),
                    pa.array(base + sequence),
                    pa.array(offset),
                ],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )
        encoder.forget()

    chosen = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(lean(pack), PACKED)
