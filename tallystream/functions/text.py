"""Column expressions for the text rules of transaction lines.

All of these are JVM-side Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what Java's String.trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# An integer as a field must spell it: optional sign, ASCII digits.
INT_TEXT = r"^[+-]?[0-9]+\z"


def ascii_trim(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (Java ``String.trim``)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def regex_literal(text: str) -> str:
    """Java regex that matches ``text`` literally."""
    return re.sub(r"([^A-Za-z0-9_])", r"\\\1", text)


def split_dropping_trailing_empty(col: Column, delimiter: str) -> Column:
    """Split at every ``delimiter`` and drop trailing empty parts.

    Leading and inner empty parts are kept, as Java's ``String.split`` does.
    ``\\z`` (not ``$``) anchors at the very end, so a trailing carriage
    return is not mistaken for the end of the line.
    """
    pattern = regex_literal(delimiter)
    # Few lines end in a delimiter, and looking for one everywhere costs more than the split.
    stripped = F.when(F.endswith(col, F.lit(delimiter)),
                      F.regexp_replace(col, f"(?:{pattern})+\\z", "")).otherwise(col)
    return F.split(stripped, pattern, -1)


def int_or_null(text: Column) -> Column:
    """The 32-bit integer spelled by ``text``, or null.

    Accepts an optional sign and ASCII digits with leading zeros; rejects
    decimals, exponents, blanks inside and values outside 32 bits.
    """
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def long_or_null(text: Column) -> Column:
    """The 64-bit integer spelled by ``text`` (sign and ASCII digits), or null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("long"))
