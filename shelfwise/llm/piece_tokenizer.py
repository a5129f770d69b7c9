"""Encoding and decoding with a SentencePiece vocabulary by batched Viterbi search.

The best segmentation of a word is the one whose pieces have the largest sum of scores. Words
of equal length advance together, character by character: the hashes of all substrings that
end there are looked up in the sorted hashes of the pieces, and the best of them per word is
kept with its length as a backpointer. A space belongs to the word after it. Characters in no
piece become the byte pieces of their UTF-8 form, so decoding gives back every text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.token_ids import in_parts

_SPACE = "▁"
_LITERAL = "\ud800"  # stands for a U+2581 that is part of the text; no valid text has it
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PENALTY = 10.0  # how much worse than the worst piece an unknown character is
_MAX_REMEMBERED = 600_000
_MAX_WORD = 64


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PieceTokenizer:
    """Encodes and decodes texts with the pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        whole = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i) for i in whole]
        self.dtype = np.dtype("<u2" if len(ids) <= 1 << 16 else "<u4")
        self._text = {i: p.replace(_SPACE, " ").encode() for i, p in zip(whole, pieces)}
        self._text |= {i: bytes([b]) for b, i in self._bytes.items()}
        self._longest = max(map(len, pieces))
        keys = np.zeros(len(pieces), np.uint64)
        for n in {len(p) for p in pieces}:
            same = [k for k, p in enumerate(pieces) if len(p) == n]
            keys[same] = self._prefixes(_codes("".join(pieces[k] for k in same)).reshape(-1, n))[:, -1]
        order = np.argsort(keys)
        scores = np.array([model.get_score(i) for i in whole])
        self._keys, self._ids, self._scores = keys[order], np.array(whole)[order], scores[order]
        self._unknown = scores[scores > -1e8].min() - _PENALTY
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Hashes of the first 0, 1, ... characters of each row."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * _BASE + codes[:, i].astype(np.uint64) + np.uint64(1)
        return out

    def _segment(self, words: list[str]) -> list[bytes]:
        """The ids of words of equal length."""
        n, rows = len(words[0]), np.arange(len(words))
        codes = _codes("".join(words)).reshape(-1, n)
        hashes = self._prefixes(codes)
        best = np.zeros((len(words), n + 1))
        back = np.zeros((len(words), n + 1), np.int64)
        piece = np.zeros((len(words), n + 1), np.int64)
        powers = np.cumprod(np.full(self._longest, _BASE))
        for end in range(1, n + 1):
            sizes = np.arange(min(end, self._longest), 0, -1)
            keys = hashes[:, [end]] - hashes[:, end - sizes] * powers[sizes - 1]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            found = self._keys[at] == keys
            scores = best[:, end - sizes] + np.where(found, self._scores[at], -np.inf)
            scores[:, -1] = np.where(found[:, -1], scores[:, -1], best[:, end - 1] + self._unknown)
            top = scores.argmax(1)
            best[:, end], back[:, end] = scores[rows, top], sizes[top]
            piece[:, end] = np.where(found[rows, top], self._ids[at[rows, top]], -1)
        out: list[list[int]] = [[] for _ in words]
        end = np.full(len(words), n)
        while len(left := np.flatnonzero(end)):
            for w, p, e in zip(left.tolist(), piece[left, end[left]].tolist(), end[left].tolist()):
                if p >= 0:
                    out[w].append(p)
                else:
                    char = words[w][e - 1].replace(_LITERAL, _SPACE)
                    out[w].extend(self._bytes[b] for b in reversed(char.encode()))
            end[left] -= back[left, end[left]]
        return [np.array(ids[::-1], self.dtype).tobytes() for ids in out]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; a null or empty text has none."""
        return [ids for part in in_parts(texts, 1 << 20) for ids in self._encode(part)]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [t.replace(_SPACE, _LITERAL).replace("\n", " \n").split(" ") if t else [] for t in texts]
        known = self._known
        new = list(set(chain.from_iterable(cut)).difference(known))
        # A line end starts a word of its own, without a space before it.
        marked = {w: w if w[:1] == "\n" else _SPACE + w for w in new}
        by_length: dict[int, list[str]] = {}
        for w in new:
            by_length.setdefault(len(marked[w]), []).append(w)
        for words in by_length.values():
            for i in range(0, len(words), 20_000):
                part = words[i : i + 20_000]
                known.update(zip(part, self._segment([marked[w] for w in part])))
        ids = [b"".join(map(known.__getitem__, words)) for words in cut]
        full = len(known) > _MAX_REMEMBERED
        for w in new:
            if full or len(w) > _MAX_WORD:
                del known[w]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that ``encode`` gave, less the space that it puts before a text."""
        return b"".join(map(self._text.__getitem__, ids.tolist())).decode().removeprefix(" ")


@functools.lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker process and file."""
    return PieceTokenizer(path)


def encode_documents(docs: DataFrame, model: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` and ``restored`` (whether decoding gives the text back) for each row.

    ``model`` is the path of a SentencePiece model file that workers can read. A null text is empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [np.frombuffer(x, tokenizer.dtype) for x in tokenizer.encode(texts)]
            restored = [tokenizer.decode(ids) == (text or "") for ids, text in zip(found, texts)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])])
            flat = np.concatenate([*found, np.zeros(0, tokenizer.dtype)])
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["key"], ids, pa.array(restored, pa.bool_())], ["key", "ids", "restored"])

    chosen = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    encoded = chosen.mapInArrow(encode, "key bigint, ids array<int>, restored boolean")
    return encoded.withColumnRenamed("key", key)
