"""Word corpus export: ``gid, fee_flag, category, tokens`` by tabs, tokens joined by ``{]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.fields import split_fields
from shelfwise.functions.text import split_tokens, tokens_to_sentence

MIN_CORPUS_FIELDS = 4


def parse_corpus_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid`` and the four corpus fields; the token field is also kept raw."""
    staged = lines.withColumn("_f", split_fields(F.col(line_col), "\t"))
    return staged.select(
        "*",
        (F.size("_f") >= MIN_CORPUS_FIELDS).alias("valid"),
        F.get(F.col("_f"), 0).alias("gid"),
        F.get(F.col("_f"), 1).alias("fee_flag"),
        F.get(F.col("_f"), 2).alias("category"),
        F.get(F.col("_f"), 3).alias("token_text"),
    ).drop("_f")


def corpus_records(lines: DataFrame) -> DataFrame:
    """Valid corpus lines: ``line_id, gid, fee_flag, category, tokens``, repeats kept."""
    return (
        parse_corpus_lines(lines)
        .where("valid")
        .select("line_id", "gid", "fee_flag", "category", split_tokens(F.col("token_text")).alias("tokens"))
    )


def trainable_rows(lines: DataFrame) -> DataFrame:
    """Paid rows (fee flag exactly '1') with a category, their tokens as one sentence."""
    return (
        parse_corpus_lines(lines)
        .where(F.col("valid") & (F.col("fee_flag") == "1") & (F.col("category") != ""))
        .select("line_id", "gid", "category", tokens_to_sentence(F.col("token_text")).alias("sentence"))
    )
