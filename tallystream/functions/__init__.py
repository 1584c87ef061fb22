"""Column expressions shared by the operators."""

from tallystream.functions.numbers import decimal_or_null, java_double_text, wrap_int32
from tallystream.functions.text import (
    ascii_trim,
    int_or_null,
    long_or_null,
    split_dropping_trailing_empty,
)
from tallystream.functions.timefn import epoch_ms_or_null, millis_to_timestamp, window_start

__all__ = [
    "ascii_trim",
    "decimal_or_null",
    "epoch_ms_or_null",
    "int_or_null",
    "java_double_text",
    "long_or_null",
    "millis_to_timestamp",
    "split_dropping_trailing_empty",
    "window_start",
    "wrap_int32",
]
