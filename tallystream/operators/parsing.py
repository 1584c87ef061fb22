"""Parsing of transaction lines into typed records.

A line is a transaction in one of two layouts:

* comma layout ``created_at,person_id,tx_type,amount``: split at every
  delimiter, trailing empty parts dropped, exactly four parts, each trimmed,
  the fourth a 32-bit integer;
* fixed-width layout: characters [0,15) time, [15,17) person, [17,18) type,
  [18,end) amount, each trimmed, the amount a 32-bit integer.

Mixed ingestion tries the comma layout first and falls back to fixed width on
any failure; a line neither accepts gives no record. Everything is built from
column expressions, so a whole text dataset is parsed inside Spark's
generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.text import ascii_trim, int_or_null, split_dropping_trailing_empty

# The four fields of a transaction record, in line order.
FIELDS = ["created_at", "person_id", "tx_type", "amount"]
DELIMITED = "delimited"
FIXED_WIDTH = "fixed_width"
FIXED_OFFSETS = (0, 15, 17, 18)


def _empty() -> Column:
    """A record struct whose fields are all null (no layout accepted the line)."""
    return F.struct(
        F.lit(None).cast("boolean").alias("ok"),
        F.lit(None).cast("string").alias("layout"),
        F.lit(None).cast("string").alias("created_at"),
        F.lit(None).cast("string").alias("person_id"),
        F.lit(None).cast("string").alias("tx_type"),
        F.lit(None).cast("int").alias("amount"),
    )


def _record(ok: Column, layout: str, created_at: Column, person_id: Column,
            tx_type: Column, amount: Column) -> Column:
    """A record struct that is null unless ``ok``."""
    return F.when(
        ok,
        F.struct(
            F.lit(True).alias("ok"),
            F.lit(layout).alias("layout"),
            created_at.alias("created_at"),
            person_id.alias("person_id"),
            tx_type.alias("tx_type"),
            amount.alias("amount"),
        ),
    )


def delimited_record(value: Column, delimiter: str = ",", parts: Column | None = None,
                     amount: Column | None = None) -> Column:
    """Struct of the comma-layout fields, or null when the line does not fit.

    ``parts`` may pass the already split line and ``amount`` its fourth part as a
    number (see :func:`_prepare`).
    """
    if parts is None:
        parts = split_dropping_trailing_empty(value, delimiter)
    if amount is None:
        amount = int_or_null(ascii_trim(F.get(parts, 3)))
    ok = F.coalesce((F.size(parts) == 4) & amount.isNotNull(), F.lit(False))
    return _record(ok, DELIMITED, ascii_trim(F.get(parts, 0)), ascii_trim(F.get(parts, 1)),
                   ascii_trim(F.get(parts, 2)), amount)


def _piece(value: Column, start: int, end: int | None) -> Column:
    length = (end - start) if end is not None else 1 << 30
    return ascii_trim(F.substring(value, start + 1, length))


def fixed_width_record(value: Column, offsets: Sequence[int] = FIXED_OFFSETS,
                       amount_text: Column | None = None) -> Column:
    """Struct of the fixed-width fields, or null when the line does not fit.

    Offsets are zero-based code-point positions, end exclusive; a line shorter
    than the last offset, or with no integer after it, does not fit.
    ``amount_text`` may pass the already trimmed text after the last offset.
    """
    a, b, c, d = (int(o) for o in offsets)
    if amount_text is None:
        amount_text = _piece(value, d, None)
    amount = int_or_null(amount_text)
    ok = F.coalesce((F.char_length(value) >= F.lit(d)) & amount.isNotNull(), F.lit(False))
    return _record(ok, FIXED_WIDTH, _piece(value, a, b), _piece(value, b, c), _piece(value, c, d),
                   amount)


_PARTS = "_parse_parts"
_AMOUNT_TEXT = "_parse_amount_text"
_AMOUNT = "_parse_amount"
_FW_AMOUNT = "_parse_fw_amount"
_HELPERS = (_PARTS, _AMOUNT_TEXT, _AMOUNT, _FW_AMOUNT)


def _prepare(lines: DataFrame, value: str, delimiter: str | None,
             offsets: Sequence[int] | None) -> DataFrame:
    """Split each line and read its amount once, in projections.

    Generated code for the generator below does not share common
    subexpressions, so the record structs read these columns instead of
    splitting the line once per field.
    """
    misses = F.lit(True)
    if delimiter is not None:
        lines = (lines.select("*", split_dropping_trailing_empty(F.col(value), delimiter).alias(_PARTS))
                 .select("*", ascii_trim(F.get(_PARTS, 3)).alias(_AMOUNT_TEXT))
                 .select("*", int_or_null(F.col(_AMOUNT_TEXT)).alias(_AMOUNT)))
        misses = (F.size(_PARTS) != 4) | F.col(_AMOUNT).isNull()
    if offsets is not None:
        # Only lines that miss the comma layout are sliced.
        piece = _piece(F.col(value), int(offsets[3]), None)
        lines = lines.select("*", F.when(misses, piece).alias(_FW_AMOUNT))
    return lines


def _expand(prepared: DataFrame, record: Column) -> DataFrame:
    # inline(array(...)) turns the struct into columns behind a generator, so a
    # later filter on the parsed fields is not copied back into the parse
    # expression by predicate pushdown: every line is split once.
    out = prepared.select("*", F.inline(F.array(F.coalesce(record, _empty()))))
    return out.drop(*_HELPERS)


def parse_delimited(lines: DataFrame, delimiter: str = ",", value: str = "value") -> DataFrame:
    """Lines plus ``ok`` and the four comma-layout fields (nulls when not ok)."""
    prepared = _prepare(lines, value, delimiter, None)
    out = _expand(prepared, delimited_record(F.col(value), delimiter, parts=F.col(_PARTS),
                                             amount=F.col(_AMOUNT)))
    return out.withColumn("ok", F.coalesce("ok", F.lit(False))).drop("layout")


def parse_fixed_width(lines: DataFrame, offsets: Sequence[int] = FIXED_OFFSETS,
                      value: str = "value") -> DataFrame:
    """Lines plus ``ok`` and the four fixed-width fields (nulls when not ok)."""
    prepared = _prepare(lines, value, None, offsets)
    out = _expand(prepared, fixed_width_record(F.col(value), offsets,
                                               amount_text=F.col(_FW_AMOUNT)))
    return out.withColumn("ok", F.coalesce("ok", F.lit(False))).drop("layout")


def parse_transactions(lines: DataFrame, delimiter: str = ",",
                       offsets: Sequence[int] = FIXED_OFFSETS,
                       value: str = "value") -> DataFrame:
    """Lines plus ``layout`` and the four fields: comma layout, else fixed width.

    Whole structs are coalesced, never single fields, so a line that fails the
    comma layout for any reason (a bad amount included) is read entirely as
    fixed width. ``layout`` and the fields are null when neither fits.
    """
    prepared = _prepare(lines, value, delimiter, offsets)
    record = F.coalesce(
        delimited_record(F.col(value), delimiter, parts=F.col(_PARTS), amount=F.col(_AMOUNT)),
        fixed_width_record(F.col(value), offsets, amount_text=F.col(_FW_AMOUNT)))
    return _expand(prepared, record).drop("ok")


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Records of lines that one of the layouts accepted."""
    return parsed.where(F.col("layout").isNotNull())


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines that neither layout accepts, kept for inspection."""
    return parsed.where(F.col("layout").isNull())


def fallback_lines(lines: DataFrame, delimiter: str = ",",
                   offsets: Sequence[int] = FIXED_OFFSETS, value: str = "value") -> DataFrame:
    """Every line that missed the comma layout, with the layout that rescued it.

    ``layout`` is ``fixed_width`` when the fixed-width layout accepted the
    line, else null.
    """
    prepared = _prepare(lines, value, delimiter, offsets)
    v = F.col(value)
    missed = delimited_record(v, delimiter, parts=F.col(_PARTS), amount=F.col(_AMOUNT)).isNull()
    rescued = fixed_width_record(v, offsets, amount_text=F.col(_FW_AMOUNT)).isNotNull()
    flagged = prepared.select("*", F.inline(F.array(F.struct(
        missed.alias("_missed"),
        F.when(rescued, F.lit(FIXED_WIDTH)).alias("layout"),
    ))))
    return flagged.where("_missed").drop("_missed", *_HELPERS)
