"""Event-time analytics on transaction logs with Spark, in batch and streaming.

Landed text lines are parsed in two layouts, stamped with event time,
averaged per person, type and tumbling window, put back in per-person time
order and written to hourly text folders. Every step is a DataFrame
operator; the jobs in :mod:`tallystream.plans` and
:mod:`tallystream.streaming` compose them.
"""

__version__ = "0.1.0"
