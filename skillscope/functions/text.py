"""Column expressions for text: white space, tokens, patterns, numbers and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it, listed as plain
# ranges (a range class is cheaper per character than a Unicode property).
WS_CLASS = r"\t\n\x0b\f\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if re.fullmatch(f"[{WS_CLASS}]", c))

# Separators of the free-text tokenizer: runs of white space or - / ; , . ( ) [ ]
TOKEN_SPLIT = rf"[{WS_CLASS}\-/;,.()\[\]]+"

# First "<number> Euro(s) à <number>" in a salary label, case-sensitive.
SALARY_RANGE = r"(?U)(\d+(?:\.\d+)?)\s*Euros?\s*à\s*(\d+(?:\.\d+)?)"

# ISO local date-time with optional fraction and an ignored zone suffix.
ISO_LOCAL = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?\z"

# A decimal number with optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip()``)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def tokenize(text: Column) -> Column:
    """Distinct non-empty tokens of an already lower-cased text, sorted by code point."""
    pieces = F.split(text, TOKEN_SPLIT, -1)
    return F.array_sort(F.array_distinct(F.array_remove(pieces, "")))


def decimal_or_null(c: Column) -> Column:
    """Read trimmed text as a double; anything but a plain decimal number is null."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def truncated_int(number_text: Column) -> Column:
    """Truncate a decimal text toward zero into an int; null if it does not fit."""
    return number_text.try_cast("double").try_cast("int")


def salary_bounds(label: Column) -> tuple[Column, Column]:
    """Integer (min, max) of the first salary range in a French label."""
    matched = label.rlike(SALARY_RANGE)
    lo = F.when(matched, truncated_int(F.regexp_extract(label, SALARY_RANGE, 1)))
    hi = F.when(matched, truncated_int(F.regexp_extract(label, SALARY_RANGE, 2)))
    return lo.cast("int"), hi.cast("int")


def iso_local_timestamp(text: Column) -> Column:
    """Wall-clock time of an ISO date-time text; a zone suffix is ignored, not applied."""
    ok = text.rlike(ISO_LOCAL)
    local = F.concat_ws(" ", F.regexp_extract(text, ISO_LOCAL, 1),
                        F.regexp_extract(text, ISO_LOCAL, 2))
    return F.when(ok, local.try_cast("timestamp_ntz"))


def first_two_chars(code: Column) -> Column:
    """First two characters of a code, null when the code is null or empty."""
    return F.when(code.isNotNull() & (code != ""), F.substring(code, 1, 2))


def like_regex(pattern: str) -> str:
    """Java regex for a SQL LIKE pattern with no escape character.

    ``%`` is any run of characters and ``_`` any single one; every other
    character is literal.
    """
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isalnum() and ch.isascii():
            out.append(ch)
        else:
            out.append(f"\\x{{{ord(ch):x}}}")
    return "(?s)^" + "".join(out) + r"\z"


def ilike(c: Column, pattern: str) -> Column:
    """Case-insensitive LIKE without escaping, on the whole value."""
    return F.lower(c).rlike(like_regex(pattern.lower()))
