"""String normalization and pattern matching for names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    like,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    transform,
    trim,
    when,
)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_name(name: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces, preserving accents; null if the result is empty."""
    return null_if_empty(trim(regexp_replace(lower(name), " {2,}", " ")))


def fold_case(text: Column) -> Column:
    """Case-fold ``text`` with a length-preserving, context-independent mapping.

    Plain lowercasing expands a dotted capital I to two characters and maps sigma according to its
    position in the word. Either would break substring matching.
    """
    lowered = lower(replace(text, lit("İ"), lit("i")))
    return replace(lowered, lit("ς"), lit("σ"))


def search_pattern(search: Column) -> Column:
    """Build a LIKE pattern that matches ``search`` anywhere in a case-folded name.

    ``%`` and ``_`` are wildcards and a backslash escapes the next character. Spark only allows
    those three characters to be escaped, so any other backslash is removed.
    """
    pattern = concat(lit("%"), fold_case(search), lit("%"))
    return regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def name_matches(name: Column, pattern: Column) -> Column:
    """Return whether ``name`` matches a :func:`search_pattern`; null if ``name`` is null."""
    return like(fold_case(name), pattern)


def extract_like_literals(pattern: Column) -> Column:
    """Extract the unescaped literal substrings between the wildcards of a LIKE pattern."""
    literals = regexp_extract_all(pattern, lit(r"(?s)(?:\\.|[^%_\\])++"), 0)
    return transform(
        literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )


def char_ngrams(text: Column, length: Column) -> Column:
    """Return all character n-grams of the given length; null if ``text`` is too short."""
    positions = sequence(lit(1), F.length(text) - length + 1)
    return when(
        F.length(text) >= length,
        transform(positions, lambda pos: text.substr(pos, length)),
    )
