"""Quality rules on texts as a short-circuit cascade of column expressions.

Each rule says whether it rejects a text. A document is kept if no rule rejects it, so the
order of the rules changes only the work: a text that an early rule rejects isn't looked at
by the later ones. ``rule_order`` measures every rule's time and rejections on a few rows
and puts the rules with most rejections per second first.

Words are runs of characters other than U+0020 and U+0009 to U+000D. A null text is empty.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^ \t-\r]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
Rule = Callable[[Column, Column], Column]


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    return given(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Equal windows become neighbours by sorting. The first sort is over single numbers, half
    hash and half place, and finds the places that can have an equal; only those are sorted
    again by their whole 64-bit hash.
    """

    def windows(word: Column) -> Column:
        count = F.greatest(F.size(word) - 2, F.lit(0))
        return F.transform(
            F.slice(word, 1, count), lambda x, i: F.xxhash64(x, F.get(word, i + 1), F.get(word, i + 2))
        )

    def with_equal_neighbour(x: Column, part: Callable[[Column], Column]) -> Column:
        return F.filter(x, lambda v, i: (part(v) == part(F.get(x, i - 1))) | (part(v) == part(F.get(x, i + 1))))

    def places(window: Column) -> Column:
        half = F.lit(-1 << 32)
        keys = F.transform(window, lambda v, i: v.bitwiseAND(half).bitwiseOR(i.cast("bigint")))
        likely = given(F.sort_array(keys), lambda x: with_equal_neighbour(x, lambda v: F.shiftright(v, 32)))
        whole = F.transform(likely, lambda v: _placed(window, v.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))
        same = given(F.sort_array(whole), lambda x: with_equal_neighbour(x, lambda v: v["window"]))
        return F.sort_array(F.transform(same, lambda v: v["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda v, i: F.least(F.coalesce(F.get(at, i + 1) - v, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return given(hashed, lambda word: given(windows(word), lambda window: given(places(window), covered)))


def _placed(window: Column, at: Column) -> Column:
    return F.struct(F.get(window, at).alias("window"), at.alias("at"))


def symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]"))


def word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


BASE_RULES: dict[str, Rule] = {
    "short": lambda text, words: F.size(words) < 50,
    "repetitive": lambda text, words: 100 * repeated_words(words) > 50 * F.size(words),
}

RULES: dict[str, Rule] = {
    "symbols": lambda text, words: 2 * symbols(text) > F.size(words),
    "word_length": lambda text, words: ~word_characters(words).between(2 * F.size(words), 15 * F.size(words)),
    "duplicate_lines": lambda text, words: 2 * duplicate_lines(text) > F.size(F.split(text, "\n", -1)),
    "few_letters": lambda text, words: 2 * F.regexp_count(text, F.lit(r"\p{L}")) < word_characters(words),
    "few_lower_case": lambda text, words: 2 * F.regexp_count(text, F.lit(r"\p{Lu}"))
    > F.regexp_count(text, F.lit(r"\p{L}")),
}


def _cascade(text: Column, words: Column, rules: dict[str, Rule]) -> Column:
    verdict = F.when(F.lit(False), False)
    for rule in rules.values():
        verdict = verdict.when(F.coalesce(rule(text, words), F.lit(False)), False)
    return verdict.otherwise(True)


def passes(text: Column, rules: dict[str, Rule]) -> Column:
    """True if none of the rules, tried in their order, rejects the text."""
    return given(words_of(text), lambda words: _cascade(text, words, rules))


def rule_order(docs: DataFrame, rules: dict[str, Rule], *, text: str = "text", sample_rows: int = 1000) -> dict[str, Rule]:
    """``rules`` with those that reject most per second on ``sample_rows`` rows first."""
    sample = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).limit(sample_rows).persist()
    rows = max(sample.count(), 1)
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        kept = sample.agg(F.count_if(passes(F.col("text"), {name: rule}))).first()[0]
        worth[name] = (rows - kept + 0.5) / (time.perf_counter() - began)
    sample.unpersist()
    return {name: rules[name] for name in sorted(rules, key=worth.get, reverse=True)}


def judge(text: Column, rules: dict[str, Rule]) -> Column:
    """Measures of a text, whether the base rules reject it, and whether it is kept, as a struct."""

    def verdict(words: Column, m: Column) -> Column:
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        return F.struct(
            *(m[name].cast("bigint").alias(name) for name in MEASURES),
            failed.alias("base_failed"),
            F.when(failed, False).otherwise(_cascade(text, words, rules)).alias("kept"),
        )

    def measured(words: Column) -> Column:
        values = (
            F.size(words), word_characters(words), symbols(text), duplicate_lines(text), repeated_words(words)
        )
        return F.struct(*(v.alias(name) for v, name in zip(values, MEASURES)))

    return given(words_of(text), lambda words: given(measured(words), lambda m: verdict(words, m)))
