"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over hashed byte
trigrams tells the languages with a 1 there from those with a 0. A text's language is the one
whose codeword costs the least loss, where a bit counts by how well its classifier separates
the languages. If the runner-up is close, the answer is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.text_hashes import LOWER, text_bytes

WIDTH_BITS = 13
UNKNOWN = "und"
# A bit without evidence costs ln 2 = 0.69. Clean texts of a learned language stay below 0.4.
_MOST_LOSS = 0.55
PREDICTED = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ambiguous", T.BooleanType()),
        T.StructField("fits", T.BooleanType()),
    ]
)


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hashed trigram from every byte on; a text goes on with spaces."""
    data = LOWER[data].astype(np.uint32)
    second, third = np.append(data[1:], 32), np.append(data[2:], [32, 32])[: len(data)]
    ends = bounds[1:][np.diff(bounds) > 0]
    second[ends - 1] = third[ends - 1] = 32
    third[np.maximum(ends - 2, 0)] = 32
    mixed = (data + second * np.uint32(257) + third * np.uint32(66049)).astype(np.uint32) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - WIDTH_BITS)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to five languages get every way to part them in two. More get the random code, out of
    fifty, whose closest rows are farthest apart.
    """
    if n <= 5:
        splits = [[1 if k >> i & 1 else -1 for i in range(n)] for k in range(1, 1 << (n - 1))]
        return np.array(splits, np.int8).reshape(-1, n).T
    random, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(50):
        code = random.choice(np.array([-1, 1], np.int8), (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(0)) < n]
        near = (code.shape[1] - code.astype(int) @ code.T.astype(int)) // 2 + np.eye(n, dtype=int) * code.shape[1]
        if near.min() > apart:
            best, apart = code, near.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column for each bit; ``margins`` tells how well it separates the languages."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    margins: np.ndarray

    def _judge(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        for _, data, bounds in text_bytes(texts):
            grams, sizes = _trigrams(data, bounds), np.maximum(np.diff(bounds), 1)
            bits = np.zeros((len(sizes), self.code.shape[1]))
            for b in range(bits.shape[1]):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[grams, b], dtype=np.float64)])
                bits[:, b] = (sums[bounds[1:]] - sums[bounds[:-1]]) / sizes / self.margins[b]
            loss = np.log1p(np.exp(-4 * bits[:, None, :] * self.code[None])) @ (self.margins / self.margins.sum())
            chance = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
            chance /= chance.sum(1, keepdims=True)
            ranked = np.sort(chance, 1)
            second = ranked[:, -2] if ranked.shape[1] > 1 else np.zeros(len(ranked))
            yield chance.argmax(1), ranked[:, -1], ranked[:, -1] < 1.5 * second, loss.min(1) < _MOST_LOSS

    def predict(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (0 to 1), ``ambiguous`` and ``fits`` for each text.

        ``fits`` is false if even the nearest codeword is far from what the classifiers say.

        A null text and one without a letter are ``und`` with score 0, as is every text if no
        language was learned.
        """
        model = self

        @F.arrow_udf(PREDICTED)
        def language(texts: pa.Array) -> pa.Array:
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not model.languages or not len(texts):
                lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                return pa.StructArray.from_arrays(
                    [pa.array(lang, pa.string()), pa.array(score), pa.array(score > 0), pa.array(score > 0)], PREDICTED.names
                )
            best, score, close, fits = (np.concatenate(x) for x in zip(*model._judge(texts)))
            lang = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
            values = [pa.array(lang, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(close & lettered), pa.array(fits & lettered)]
            return pa.StructArray.from_arrays(values, PREDICTED.names)

        return language(text)

    def recognises(self, text: Column) -> Column:
        """Whether a text is in a learned language; if none was learned, every text with a letter may be."""
        if not self.languages:
            return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return self.predict(text)["fits"]


def train(docs: DataFrame, *, text: str = "text", lang: str = "lang", rows_per_language: int = 3000) -> LanguageModel:
    """Learn from about ``rows_per_language`` whole texts of each language.

    Rows without text or language are left out. The trigram counts, one row for each language and
    trigram, are all that reaches the driver.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text != ''")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {k: min(1.0, rows_per_language / n) for k, n in sizes.items()}, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["lang"].to_pylist(), object)
            for first, data, bounds in text_bytes(batch["text"]):
                grams = _trigrams(data, bounds)
                of_text = np.repeat(names[first : first + len(bounds) - 1], np.diff(bounds))
                for name in set(names[first : first + len(bounds) - 1]):
                    counts = np.bincount(grams[of_text == name], minlength=1 << WIDTH_BITS)
                    found[name] = found.get(name, 0) + counts
        for name, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "gram": pa.array(at, pa.int32()), "n": counts[at]})

    grams = sample.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams = grams.toPandas()
    languages = sorted(grams["lang"].unique())
    counts = np.ones((len(languages), 1 << WIDTH_BITS))
    np.add.at(counts, (np.searchsorted(languages, grams["lang"].to_numpy(str)) if languages else [], grams["gram"].to_numpy(int)), grams["n"].to_numpy(float))
    share = counts / counts.sum(1, keepdims=True)
    code = codewords(len(languages)) if languages else np.zeros((0, 0), np.int8)
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log(ones.T @ share / np.maximum(ones.sum(0), 1)[:, None]) - np.log(
        zeros.T @ share / np.maximum(zeros.sum(0), 1)[:, None]
    ) if len(languages) > 1 else np.zeros((code.shape[1], counts.shape[1]))
    margins = np.maximum(((share @ weights.T) * code).min(0), 1e-3) if len(languages) > 1 else np.ones(code.shape[1])
    return LanguageModel(languages, code, weights.T.astype(np.float32), margins)
