"""Text outputs: LIBSVM lines, corpus lines, TF-IDF dumps and word-index lines.

Each ``*_line`` function is a Column expression, so formatting stays inside
whole-stage code generation; ``write_lines`` writes a ``text`` column with the
standard text sink, replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import join_tokens


def write_lines(df: DataFrame, path: str, text_col: str = "text", single_file: bool = False) -> None:
    """Write one text line per row to ``path``, overwriting; ``single_file`` serialises to one part."""
    out = df.select(F.col(text_col).alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").text(path)


def binary_libsvm_line(label: Column, buckets: Column) -> Column:
    """``label b1:1 b2:1 ...`` with 1-based ``b = bucket + 1`` ascending; the label alone when empty."""
    feats = F.array_join(F.transform(buckets, lambda b: F.format_string("%d:1", b + 1)), " ")
    return F.when(F.size(buckets) > 0, F.concat_ws(" ", label.cast("string"), feats)).otherwise(
        label.cast("string")
    )


def dense_libsvm_line(label: Column, feature_texts: list[Column]) -> Column:
    """``label 1:v1 2:v2 ...`` with every feature present, zeros included."""
    parts = [F.concat(F.lit(f"{i}:"), t) for i, t in enumerate(feature_texts, start=1)]
    return F.concat_ws(" ", label, *parts)


def corpus_line(gid: Column, fee_flag: Column, category: Column, tokens: Column) -> Column:
    """``gid \\t fee_flag \\t category \\t t1{]t2...``: the corpus export form."""
    return F.concat_ws("\t", gid, fee_flag, category, join_tokens(tokens))


def one_line(c: Column) -> Column:
    """Replace tabs and line breaks with spaces so a field cannot break a line-based format."""
    return F.regexp_replace(c, "[\\t\\n\\r\\u000B\\u000C\\u0085\\u2028\\u2029]", " ")


def tfidf_line(gid: Column, category: Column, sentence: Column, width: int, buckets: Column, weights: Column) -> Column:
    """``gid \\t category \\t sentence \\t (width,[b1,...],[w1,...])`` with aligned buckets and weights."""
    vector = F.format_string(
        "(%d,[%s],[%s])",
        F.lit(width),
        F.array_join(F.transform(buckets, lambda b: b.cast("string")), ","),
        F.array_join(F.transform(weights, lambda w: w.cast("string")), ","),
    )
    return F.concat_ws("\t", one_line(gid), one_line(category), one_line(sentence), vector)


def word_index_line(word: Column, categories: Column) -> Column:
    """``(word,List(c1, c2, ...))``: the word index's text form."""
    return F.format_string("(%s,List(%s))", word, F.array_join(categories, ", "))
