"""Number rendering and arithmetic rules of the averaging output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A written average: sign, digits, optional fraction, optional E exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def java_double_text(col: Column) -> Column:
    """Render a double the way Java prints it (25.0, 1.0E7, 5.0E-4).

    Spark's cast to string uses the JVM's ``Double.toString``: plain with at
    least one fraction digit for 0.001 <= |x| < 10^7, else ``d.dddE[-]n``.
    For averages of 32-bit amounts this is the shortest text that reads back
    as the same double.
    """
    return col.cast("double").cast("string")


def decimal_or_null(text: Column) -> Column:
    """The double spelled by a written average, or null when it is no number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def wrap_int32(col: Column) -> Column:
    """Reduce a 64-bit integer to signed 32 bits by two's-complement wrap-around."""
    return (F.pmod(col.cast("long") + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("long")
