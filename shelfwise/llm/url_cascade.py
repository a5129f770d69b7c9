"""URL rules decided by a cascade of Bloom filters, without a join over the pages.

A Bloom filter of the listed keys also lets some other keys through. As all keys that can be
asked for are known, those false positives are listed too and go into a second filter, the
listed keys that the second wrongly holds go into a third, and so on until none is left. The
cascade then answers exactly for every key of the corpus. Its size follows the list, not the
corpus: the first filter is tuned to let about as many other keys through as are listed.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.scratch import new_folder, written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomFilter:
    """``words`` is a frame of one row with the filter's bits as an array of 64-bit numbers."""

    level: int
    hashes: int
    n_words: int
    words: DataFrame

    @staticmethod
    def _places(key: Column, level: int, hashes: int, n_words: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(64 * n_words)) for i in range(hashes)]

    @classmethod
    def build(cls, keys: DataFrame, n_keys: int, level: int, passing: float) -> BloomFilter:
        """A filter that lets a share of about ``passing`` of other keys through."""
        hashes = max(1, round(-math.log2(passing)))
        n_words = math.ceil(n_keys * hashes / math.log(2) / 64) + 1
        place = F.explode(F.array(*cls._places(F.col("key"), level, hashes, n_words)))
        bits = (
            keys.select(place.alias("place"))
            .groupBy(F.shiftright("place", 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        )
        held = {r.word: r.bits for r in bits.collect()}
        words = [held.get(i, 0) for i in range(n_words)]
        return cls(level, hashes, n_words, keys.sparkSession.createDataFrame([(words,)], "words array<bigint>"))

    def holds(self, key: Column) -> Column:
        words = self.words.scalar()
        hit = [
            F.call_function("getbit", F.get(words, F.shiftright(p, 6).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1
            for p in self._places(key, self.level, self.hashes, self.n_words)
        ]
        return reduce(lambda a, b: a & b, hit)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that together tell exactly which keys of ``universe`` are in ``listed``.

    Both have a column ``key`` without nulls; ``universe`` may repeat keys and hold listed ones.
    """
    folder = new_folder(listed.sparkSession, "url-cascade")
    inside = written(listed.select("key").distinct(), os.path.join(folder, "listed"))
    outside = universe.select("key").distinct().join(inside, "key", "left_anti")
    outside = written(outside, os.path.join(folder, "others"))
    n_inside, n_outside, filters = inside.count(), outside.count(), []
    while n_inside:
        passing = 0.5 if filters else min(0.5, n_inside / max(n_outside, 1))
        filters.append(BloomFilter.build(inside, n_inside, len(filters), passing))
        wrong = outside.where(filters[-1].holds(F.col("key")))
        wrong = written(wrong, os.path.join(folder, f"level-{len(filters)}"))
        inside, outside, n_inside = wrong, inside, wrong.count()
    return filters


def is_listed(filters: list[BloomFilter], key: Column) -> Column:
    """Whether ``key``, one of the universe, is a listed one."""
    return reduce(lambda rest, level: level.holds(key) & ~rest, reversed(filters), F.lit(False))


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], *, key: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """``key``, ``host``, ``path``, the deciding ``rule`` (or null) and its ``verdict`` for each row.

    ``rules`` maps a host and the start of a path, such as ``example.com/en/``, to ``allow`` or
    ``block``. A rule fits its host and all subdomains; the longest that fits decides, and
    ``otherwise`` where none fits. Null and malformed URLs have an empty host and path, which no
    rule fits. Rows with null or repeated keys are judged like others.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    # A rule can only equal what its own number of host labels and path characters cut from a URL.
    shapes = sorted({(r.partition("/")[0].count(".") + 1, len(r) - r.index("/")) for r in rules})
    keys = [
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes
    ]
    if not rules:
        return parts.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))

    universe = parts.select(F.explode(F.array_distinct(F.array(*keys))).alias("key"))
    universe = written(universe.distinct(), os.path.join(new_folder(spark, "url-keys"), "keys"))
    cascades = {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string")
        cascades[verdict] = build_cascade(listed, universe)

    found = [
        F.when(is_listed(filters, k), F.struct(F.length(k).alias("n"), k.alias("rule"), F.lit(verdict).alias("verdict")))
        for k in keys
        for verdict, filters in cascades.items()
    ]
    best = F.greatest(*found) if len(found) > 1 else found[0]
    judged = parts.select("*", best.alias("best"))
    return judged.select(
        F.col("key").alias(key), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
