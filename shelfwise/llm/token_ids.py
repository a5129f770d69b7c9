"""Token ids of whole texts, with each distinct word encoded once.

A byte-level BPE tokenizer never lets a token run from a non-space character into
white space, so a text whose words are parted by single spaces or line ends may be
cut there and its words encoded on their own. Words repeat a lot, so a worker
remembers the ids of those it has met lately; what it remembers is bounded and can be
dropped at any time. Any other text is encoded as it stands.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_REMEMBERED = 200_000
_MAX_WORD = 64
_SPACE = "\u0120"  # how byte-level vocabularies write a space
_WORDS_AT_ONCE = 2000


def in_parts(texts: list[str | None], characters: int) -> Iterator[list[str | None]]:
    """Stretches of ``texts`` of about so many characters, as words take much more memory than text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    yield texts[start:]


class TextEncoder:
    """Encodes texts with a byte-level tokenizers file into little-endian unsigned ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        # The names of special tokens inside a text are ordinary text.
        self._tokenizer.encode_special_tokens = True
        self.dtype = id_dtype(self._tokenizer.get_vocab_size())
        self._line_end = self._ids("\n")[0]
        pieces = sorted((i, piece) for piece, i in self._tokenizer.get_vocab().items())
        self._opens_word = np.array([piece[0] == _SPACE for _, piece in pieces])
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        # The call for one text also works out where each token stands, which takes longer.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words, encoded as one text; each has a line end before it or else gets a space."""
        found, size = {}, self.dtype.itemsize
        after_line = [w for w in words if w[0] == "\n"]
        after_space = [w for w in words if w[0] != "\n"]
        for group, before in ((after_line, ""), (after_space, " ")):
            for i in range(0, len(group), _WORDS_AT_ONCE):
                part = group[i : i + _WORDS_AT_ONCE]
                ids = self._ids(before + before.join(part))
                at = np.flatnonzero(self._opens_word[ids] if before else ids == self._line_end) * size
                raw = ids.tobytes()
                for word, start, end in zip(part, at.tolist(), [*at[1:].tolist(), len(raw)], strict=True):
                    found[word] = raw[start:end]
        return found

    def forget(self) -> None:
        """Drop all remembered words, for a worker that goes on to other work."""
        self._known, self._older = {}, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text has none."""
        return [ids for part in in_parts(texts, 1 << 17) for ids in self._encode(part)]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [
            f"\n{t}".replace("\n", " \n").split(" ")[1:]
            if t and len(t.split()) == t.count(" ") + t.count("\n") + 1
            else None
            for t in texts
        ]
        known, size = self._known, self.dtype.itemsize
        new = set(chain.from_iterable(filter(None, cut))).difference(known)
        older = self._older
        again = {w: older[w] for w in new if w in older}
        known.update(again)
        known.update(self._learn([w for w in new if w not in again]))
        ids = [
            b"".join(map(known.__getitem__, words))[size:] if words else self._ids(t or "").tobytes()
            for words, t in zip(cut, texts)
        ]
        for word in new:
            if len(word) > _MAX_WORD:
                del known[word]
        if len(known) > _REMEMBERED:
            self._known, self._older = {}, known
        return ids


def id_dtype(vocabulary: int) -> np.dtype:
    """The smaller of two unsigned little-endian types that holds every id."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)


def binary_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value of little-endian unsigned 32-bit integers for each stretch between ``bounds``."""
    wide = ids.astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(wide)]
    )
