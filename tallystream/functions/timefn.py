"""Event-time expressions: epoch milliseconds and tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.functions.text import long_or_null


def epoch_ms_or_null(created_at: Column) -> Column:
    """``created_at`` read as epoch milliseconds, or null when it is not valid.

    Valid is an optional sign then ASCII digits (leading zeros allowed),
    within +-9223372036854775 so the instant fits a timestamp.
    """
    # Only times in range fit 64 bits as microseconds. Comparing them with the bounds
    # instead would read the text again for each bound.
    micros = F.try_multiply(long_or_null(created_at), F.lit(1000))
    return F.call_function("div", micros, F.lit(1000))


def window_start(event_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``event_ms``.

    Integer arithmetic with a non-negative remainder, so times before 1970
    round toward minus infinity and large values keep every digit.
    """
    size = F.lit(int(size_ms)).cast("long")
    return event_ms - F.pmod(event_ms, size)


def millis_to_timestamp(event_ms: Column) -> Column:
    return F.timestamp_millis(event_ms)
