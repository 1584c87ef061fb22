"""Event time of records and their tumbling windows.

``created_at`` is epoch milliseconds as text. A record whose text is not an
optional sign and ASCII digits within +-9223372036854775 has no event time;
the ``on_invalid`` policy decides what happens to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.config import WINDOW_MS
from tallystream.functions.timefn import epoch_ms_or_null, millis_to_timestamp, window_start

FAIL = "fail"
DROP = "drop"
KEEP = "keep"


def with_event_time(records: DataFrame, on_invalid: str = FAIL,
                    created_at: str = "created_at") -> DataFrame:
    """Add ``event_ms`` (long) and ``event_time`` (timestamp, UTC instant).

    ``on_invalid``: ``fail`` stops the job at the first invalid time;
    ``drop`` leaves such records out; ``keep`` keeps them with null event
    time.
    """
    ms = epoch_ms_or_null(F.col(created_at))
    if on_invalid == FAIL:
        ms = F.when(ms.isNotNull(), ms).otherwise(
            F.raise_error(F.concat(F.lit("created_at is not epoch milliseconds: "),
                                   F.coalesce(F.col(created_at), F.lit("null")))))
    elif on_invalid not in (DROP, KEEP):
        raise ValueError(f"on_invalid must be fail, drop or keep, not {on_invalid!r}")
    out = records.withColumn("event_ms", ms.cast("long"))
    if on_invalid == DROP:
        out = out.where(F.col("event_ms").isNotNull())
    return out.withColumn("event_time", millis_to_timestamp(F.col("event_ms")))


def invalid_event_time(records: DataFrame, created_at: str = "created_at") -> DataFrame:
    """Records whose ``created_at`` cannot be read as epoch milliseconds."""
    return records.where(epoch_ms_or_null(F.col(created_at)).isNull())


def tumbling_window(timed: DataFrame, size_ms: int = WINDOW_MS,
                    event_ms: str = "event_ms") -> DataFrame:
    """Add the epoch-aligned window ``[window_start, window_end)`` of each record."""
    start = window_start(F.col(event_ms), size_ms)
    return (timed.withColumn("window_start", start)
                 .withColumn("window_end", F.col("window_start") + F.lit(int(size_ms))))
