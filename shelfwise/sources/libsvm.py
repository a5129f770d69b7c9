"""LIBSVM text: ``label i:v i:v ...`` with 1-based, strictly increasing indices.

Lines are validated with Catalyst expressions instead of failing a whole load:
``parse_libsvm_lines`` names the first broken rule of each line, so the valid
rows and the quarantine come from one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.fields import DECIMAL_PATTERN, NUMBER

UNKNOWN_LABEL = 9999.0
# One well-formed feature item with i >= 1, preceded by its single space and
# followed by another space or the end of the line.
_ITEM_PATTERN = " 0*[1-9][0-9]*:" + NUMBER + "(?= |\\z)"


def parse_libsvm_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null when valid), ``label``, ``indices`` (1-based) and ``values``.

    Validation is a handful of generated expressions with no lambdas: the feature
    part is well formed when deleting every well-formed item leaves nothing (short
    matches, so very long lines cost linear time), indices and values are extracted
    by pattern and cast as arrays, and "strictly increasing" is "sorted and distinct".
    """
    s = F.regexp_replace(F.col(line_col), r"^ +| +\z", "")
    staged = lines.withColumn("_s", s)
    idx = F.regexp_extract_all(F.col("_s"), F.lit(" ([0-9]+):"), 1).try_cast("array<int>")
    staged = staged.withColumn("_idx", idx)
    rest = F.substr(F.col("_s"), F.length(F.substring_index(F.col("_s"), " ", 1)) + 1)
    # An index beyond the integer range becomes a null element.
    whole = F.size(F.array_compact("_idx")) == F.size("_idx")
    ordered = (F.array_sort("_idx") == F.col("_idx")) & (F.size(F.array_distinct("_idx")) == F.size("_idx"))
    reason = (
        F.when(F.col("_s") == "", F.lit("blank"))
        .when(~F.substring_index(F.col("_s"), " ", 1).rlike(DECIMAL_PATTERN), F.lit("bad_label"))
        .when((F.regexp_replace(rest, _ITEM_PATTERN, "") != "") | ~F.coalesce(whole, F.lit(False)), F.lit("bad_feature"))
        .when(~ordered, F.lit("unordered"))
    )
    staged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return staged.select(
        *[F.col(c) for c in lines.columns],
        "reason",
        F.when(valid, F.substring_index(F.col("_s"), " ", 1).cast("double")).alias("label"),
        F.when(valid, F.col("_idx")).alias("indices"),
        F.when(
            valid, F.regexp_extract_all(F.col("_s"), F.lit(":([^ ]+)"), 1).cast("array<double>")
        ).alias("values"),
    )


def libsvm_records(lines: DataFrame) -> DataFrame:
    """Valid LIBSVM lines: ``line_id, label, indices (1-based), values``, repeats kept."""
    return (
        parse_libsvm_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_id", "label", "indices", "values")
    )


def libsvm_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid LIBSVM lines with the first reason: blank, bad_label, bad_feature or unordered."""
    return parse_libsvm_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "reason")


def labelled_rows(lines: DataFrame) -> DataFrame:
    """Valid lines whose label is known (not 9999), the rows the classifiers train and test on."""
    return libsvm_records(lines).where(F.col("label") != F.lit(UNKNOWN_LABEL))
