"""Spans of text that a scan reports, and their compact forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``base`` marks what the fixed rules found; the rest is a model's.
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def in_code_points(data: bytes, spans: list[tuple]) -> list[tuple]:
    """Turn byte offsets of (kind, start, end, ...) spans into code points."""
    if data.isascii() or not spans:
        return spans
    at, place, seen = 0, 0, {}
    for cut in sorted({x for s in spans for x in s[1:3]}):
        place += len(data[at:cut].decode("utf-8", "replace"))
        at, seen[cut] = cut, place
    return [(s[0], seen[s[1]], seen[s[2]], *s[3:]) for s in spans]


def base_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def listed(spans: Column | str) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def base_digest(spans: str) -> Column:
    return F.sha2(listed(F.filter(spans, lambda s: s["base"])), 256)
