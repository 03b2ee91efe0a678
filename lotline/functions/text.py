"""Missing-value detection, cleaning and normalization for string columns."""

import re
import string
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

# Null markers written by spreadsheets and data tools. The entire untrimmed cell must match.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Null markers that also apply after whitespace is stripped.
PLACEHOLDERS = ("", "nan", "NaN", "None")

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Unicode blocks of combining diacritical marks, and the exclusive upper bound on the code points
# of letters precomposed with them.
COMBINING_MARKS_PATTERN = "[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\ufe20-\ufe2f]"
ACCENTED_LETTERS_END = 0x2200


def is_missing(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return cell.isNull() | cell.isin(*tokens)


def null_if_missing(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return when(~cell.isin(*tokens), cell)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def clean_text(cell: Column) -> Column:
    """Trim a cell and null out missing values: 'NA' and ' None ' become null, ' NA ' does not."""
    return null_if_missing(strip_whitespace(null_if_missing(cell)), PLACEHOLDERS)


def has_text(text: Column) -> Column:
    """Check whether text is non-null and non-empty. Spaces count as text."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces."""
    return ~has_text(trim(text))


def lower_ascii(text: Column) -> Column:
    """Lowercase only ASCII letters, preserving code point offsets."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_form(text: Column) -> Column:
    """Normalize text to lowercase letters and digits; return null if none remain."""
    # Strip other characters first, because lowercasing sigma depends on its neighbours.
    # Lowercasing U+0130 adds a combining dot, which is removed afterwards.
    lowercased = lower(regexp_replace(text, r"[^\p{L}\p{Nd}]+", ""))
    return nullif(replace(lowercased, lit("\N{COMBINING DOT ABOVE}")), lit(""))


def fold_case_and_accents(text: Column) -> Column:
    """Uppercase text and strip precomposed and combining accents, leaving the rest unchanged.

    Spark's accent-insensitive collations would also equate different kinds of space and ignore
    control characters, and they do not support hash aggregation.
    """
    unaccented = translate(
        regexp_replace(text, COMBINING_MARKS_PATTERN, ""), *_build_accent_translation()
    )
    is_ascii = octet_length(text) == length(text)
    return upper(when(is_ascii, text).otherwise(unaccented))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return all precomposed accented letters and their base letters as two aligned strings."""
    letters = filter(str.isalpha, map(chr, range(ACCENTED_LETTERS_END)))
    bases = {
        char: re.sub(COMBINING_MARKS_PATTERN, "", unicodedata.normalize("NFD", char))
        for char in letters
    }
    accent_map = {
        char: base for char, base in bases.items() if len(base) == 1 and base != char
    }
    return "".join(accent_map), "".join(accent_map.values())
