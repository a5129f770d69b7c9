"""Item snapshot lines: one wide tab-separated line per item version.

Fields used: 0 book id, 4 normalised title, 5 author, 18 comma-separated tags,
25 update time and 30 fee flag. Text is kept exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.fields import is_blank, parse_utc_timestamp, split_fields

MIN_ITEM_FIELDS = 31
ITEM_FIELDS = {"gid": 0, "title": 4, "author": 5, "tags": 18, "updated_text": 25, "fee_flag": 30}


def item_field_count(line) -> F.Column:
    """Tab-separated field count after dropping trailing empty fields."""
    return F.size(split_fields(line, "\t"))


def parse_item_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null when accepted: blank, field_count or missing_field) and the used fields."""
    staged = lines.withColumn("_f", split_fields(F.col(line_col), "\t"))
    projected = staged.select(
        "*", *[F.get(F.col("_f"), i).alias(name) for name, i in ITEM_FIELDS.items()]
    )
    short = F.size("_f") < MIN_ITEM_FIELDS
    missing = (F.col("gid") == "") | (F.col("title") == "") | (F.col("tags") == "")
    reason = (
        F.when((short | missing) & is_blank(F.col(line_col)), F.lit("blank"))
        .when(short, F.lit("field_count"))
        .when(missing, F.lit("missing_field"))
    )
    return projected.withColumn("reason", reason).drop("_f")


def item_records(lines: DataFrame) -> DataFrame:
    """Accepted item lines with the fields the corpus job uses, repeats kept."""
    return (
        parse_item_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_id", "loaded_at", "gid", "title", "author", "tags", "fee_flag", "updated_text")
    )


def item_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected item lines with their reason."""
    return (
        parse_item_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "reason")
    )


def second_tag(tags) -> F.Column:
    """Second ASCII-comma-separated tag exactly as written, or '' when there is none."""
    return F.coalesce(F.get(split_fields(tags, ","), 1), F.lit(""))


def clean_tags(tags) -> F.Column:
    """Pieces between ASCII or full-width commas, without Unicode white space at their ends; empty ones stay."""
    return F.transform(F.split(tags, "[,\uFF0C]", -1), lambda t: F.regexp_replace(t, r"(?U)^\s+|\s+\z", ""))


def updated_at(updated_text) -> F.Column:
    """Field 25 read as a UTC ``yyyy-MM-dd HH:mm:ss`` time, null when it does not parse."""
    return parse_utc_timestamp(updated_text)
