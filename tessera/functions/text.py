"""Text predicates and repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def whole_word(col: Column, word: str) -> Column:
    """True when ``word`` occurs in ``col`` bounded by spaces or the ends, ignoring case.

    Punctuation is not a boundary, so 'love,' and 'gloves' do not match 'love'.
    """
    padded = F.concat(F.lit(" "), F.lower(col), F.lit(" "))
    return padded.contains(f" {word.lower()} ")


def contains_ignore_case(col: Column, text: str) -> Column:
    """True where ``col`` contains ``text``, ignoring case."""
    return F.lower(col).contains(text.lower())


def trim_whitespace(col: Column) -> Column:
    """``col`` with leading and trailing whitespace removed."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_decimal_text(col: Column, blank_value: float | None = 0.0) -> Column:
    """Parse text as a decimal number after trimming white space.

    Empty text gives ``blank_value``; text that is not a plain number gives NULL.
    """
    t = trim_whitespace(col)
    return (F.when(t == "", F.lit(blank_value).cast("double"))
            .when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))


def join_name(first: Column, last: Column, sep: str = " ") -> Column:
    """``first || sep || last`` with a NULL part read as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(sep), F.coalesce(last, F.lit("")))


def characters(col: Column) -> Column:
    """Array of the Unicode code points of ``col`` as one-character strings.

    One linear regex pass: ``.`` with DOTALL matches exactly one code point
    (a surrogate pair stays whole; line breaks are kept).
    """
    return F.regexp_extract_all(col, F.lit("(?s)."), 0)
