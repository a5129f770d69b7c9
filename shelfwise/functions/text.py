"""Text expressions: token lists, sentences, word splitting and hashed buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.fields import split_fields, split_on_pattern

# Separator of token lists inside delivered text fields.
TOKEN_SEPARATOR = "{]"

# Default number of hash buckets of the text features.
DEFAULT_WIDTH = 200_000

# The six white-space characters a word splitter breaks on (Java's \s).
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def split_tokens(c: Column) -> Column:
    """Split a ``{]``-joined token field; trailing empty pieces dropped, inner ones kept."""
    return split_fields(c, TOKEN_SEPARATOR)


def join_tokens(tokens: Column) -> Column:
    """Join a token list back into its ``{]`` text form."""
    return F.array_join(tokens, TOKEN_SEPARATOR)


def tokens_to_sentence(c: Column) -> Column:
    """Replace every literal ``{]`` with one space."""
    return F.replace(c, F.lit(TOKEN_SEPARATOR), F.lit(" "))


def tokenize(sentence: Column) -> Column:
    """Lower-case, then split at each single white-space character.

    Leading and inner empty pieces stay as empty words; trailing ones are dropped.
    U+3000 and the no-break space do not split.
    """
    return split_on_pattern(F.lower(sentence), WHITESPACE_CLASS)


def term_bucket(word: Column, width: int = DEFAULT_WIDTH) -> Column:
    """0-based hash bucket of a word: Spark's 32-bit Murmur3 ``hash`` taken modulo ``width``."""
    return F.pmod(F.hash(word), F.lit(width)).cast("int")
