"""Splitting and trimming of delimited text, as Column expressions.

Delivered lines are split the way ``java.lang.String.split`` splits them: trailing
empty fields are not fields, an empty string is one empty field, and a string made
only of separators has no fields. ``F.split`` alone keeps trailing empty fields, so
the trailing separators are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set the JVM's String.trim removes.
CONTROL_OR_SPACE = r"[\x00-\x20]"

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
DECIMAL_PATTERN = "^" + NUMBER + r"\z"


def _quote(separator: str) -> str:
    return "\\Q" + separator + "\\E"


def split_fields(col: Column | str, separator: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields."""
    c = F.col(col) if isinstance(col, str) else col
    return split_on_pattern(c, _quote(separator))


def split_on_pattern(c: Column, pattern: str) -> Column:
    """Split on a regular expression, dropping trailing empty pieces (Java split semantics)."""
    stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def field_count(col: Column | str, separator: str) -> Column:
    """Number of fields after dropping trailing empty ones; an empty line has one."""
    return F.size(split_fields(col, separator))


def strip_control(c: Column) -> Column:
    """Remove characters U+0000 to U+0020 at both ends; other spaces such as U+3000 stay."""
    return F.regexp_replace(c, f"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+\\z", "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or made only of characters U+0000 to U+0020."""
    return c.rlike(f"^{CONTROL_OR_SPACE}*\\z")


def is_decimal(c: Column) -> Column:
    """True for a plain decimal number such as ``41``, ``-3`` or ``0.5``."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_utc_timestamp(c: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Read a wall-clock text as UTC whatever the session time zone; null if it does not parse."""
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z"))
