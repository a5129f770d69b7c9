"""Hashes of words, lines and shingles, computed on the UTF-8 bytes of many texts at once.

A stretch of bytes gets a polynomial hash from prefix sums, so that all stretches of a
batch cost one pass over its bytes. White space is U+0020 and U+0009 to U+000D; only A-Z
are lower-cased. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfwise.llm.perfect_hash import mix

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_BYTES_AT_ONCE = 1 << 19
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The number of the first text, the bytes and the n + 1 bounds of some texts at a time.

    A null text is empty. A text is never cut, so a very long one comes alone.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset :][: len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _BYTES_AT_ONCE, "right")) - 1)
        yield at, data[bounds[at] : bounds[to]], (bounds[at : to + 1] - bounds[at]).astype(np.int64)
        at = to


@functools.lru_cache(maxsize=4)
def _powers(which: int, log_size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        for k in range(log_size):
            out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
        return out

    return table(_BASES[which]), table(pow(_BASES[which], -1, 1 << 64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``which`` picks one of two independent hashes."""
    up, down = _powers(which, max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each ``size`` values in a row; there are none in a shorter array."""
    n = len(values)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(which, max(10, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: n - size + 1])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 bounds of each text's words."""
    solid = ~IS_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    starts = np.flatnonzero(solid & (begins[:-1] | ~np.concatenate([[False], solid[:-1]])))
    ends = np.flatnonzero(solid & (begins[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def distinct_in_groups(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each group, and the groups' new bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct hashed shingles of ``size`` lower-cased words of each text, with bounds, some texts at a time.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    for _, data, bounds in text_bytes(texts):
        data = LOWER[data]
        starts, ends, of_text = words(data, bounds)
        hashes = span_hashes(data, starts, ends)
        counts = np.diff(of_text)
        length = np.minimum(counts, size)
        per_text = np.where(counts > 0, counts - length + 1, 0)
        new = np.concatenate([[0], np.cumsum(per_text)])
        text = np.repeat(np.arange(len(counts)), per_text)
        first = of_text[:-1][text] + np.arange(len(text)) - new[:-1][text]
        made = length[text].astype(np.uint64)
        for k in range(size):
            inside = k < length[text]
            made = np.where(inside, mix(made * np.uint64(_BASES[1]) + hashes[np.where(inside, first + k, 0)]), made) if len(text) else made
        yield distinct_in_groups(made, new)


def line_keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, line number and two hashes of every line that isn't blank.

    A line's key is the line without white space at its ends, with A-Z lower-cased.
    """
    for first, data, bounds in text_bytes(texts):
        data = LOWER[data]
        ends = np.flatnonzero(data == 10)
        text = np.concatenate([np.searchsorted(bounds, ends, "right") - 1, np.arange(len(bounds) - 1)])
        ends = np.concatenate([ends, bounds[1:]])  # a text's last line ends where the text does
        order = np.lexsort((ends, text))
        text, ends = text[order], ends[order]
        opens = np.concatenate([[True], text[1:] != text[:-1]])
        starts = np.where(opens, bounds[text], np.concatenate([[0], ends[:-1] + 1]))
        number = np.arange(len(text)) - np.flatnonzero(opens)[text]
        solid = np.flatnonzero(~IS_SPACE[data])
        a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        full = b > a
        starts, ends = solid[a[full]], solid[b[full] - 1] + 1
        yield text[full] + first, number[full], span_hashes(data, starts, ends), span_hashes(data, starts, ends, 1)
