"""Sampling of documents to a target mixture by iterative proportional fitting.

Token totals of every (source, language, topic) cell are raked to the target
shares of each of the three in turn, until all hold. A cell's weight is its
raked total over its own. Documents are drawn so that a stated part of all
tokens stays: a cell too small for its part is kept whole and the others are
raked again. Rows are only touched by DataFrame expressions; the small table of
cells is raked in memory.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.config import settle
from tallystream.llm.frames import broadcast_within

WORD = r"[^\x20\x09-\x0D]+"
#: Largest table of cells sent to every task; more cells are joined by shuffling.
CELLS = 100_000
#: Largest error of any share at which raking ends.
TOLERANCE = 1e-7

log = logging.getLogger(__name__)


def tokens(text: str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def topic(text: str) -> Column:
    """Coarse kind of content, told by its marks: table, markup, shouting or prose."""
    body = F.coalesce(F.col(text), F.lit(""))
    length = F.length(body)

    def share(marks: str) -> Column:
        return (length - F.length(F.translate(body, marks, ""))) / length

    return (F.when(length == 0, "empty").when(share("|") > 0.03, "table")
            .when(share("#*$%&<>") > 0.03, "markup").when(share("!") > 0.03, "shouting")
            .otherwise("prose"))


def tempered(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares (column, share) in proportion to tokens to the ``power``.

    1 keeps the natural shares, 0 makes all alike.
    """
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power))
                                     .alias("mass"))
    return sums.select(column, (F.col("mass") / F.sum("mass").over(Window.partitionBy()))
                       .alias("share"))


def within_supply(share: np.ndarray, supply: np.ndarray, total: float) -> np.ndarray:
    """``total`` dealt out by ``share``; what a value lacks goes to the others."""
    full = np.zeros(len(share), dtype=bool)
    while True:
        rest = share[~full].sum()
        want = np.where(full, supply, share * ((total - supply[full].sum()) / rest if rest else 0))
        over = ~full & (want > supply)
        if not over.any():
            return want
        full |= over


def fit_rates(tokens: np.ndarray, codes: list[np.ndarray], wants: list[np.ndarray],
              most: float = np.inf, rounds: int = 10_000) -> np.ndarray:
    """Rate of each cell, at most ``most``, by which its tokens meet every column's totals.

    ``codes`` number the values of each column and ``wants`` holds their totals.
    Rounds end when all totals hold, or when 100 more bring them no nearer.
    """
    rate, last = np.ones(len(tokens)), np.inf
    for k in range(1, rounds + 1):
        for code, want in zip(codes, wants):
            # All cells of a value are scaled alike; those that reach the most
            # stay there and the rest is scaled again.
            held = np.zeros(len(tokens), dtype=bool)
            while True:
                room = want - np.bincount(code, tokens * held * min(most, 1e300), len(want))
                free = np.bincount(code, tokens * rate * ~held, len(want))
                step = np.divide(room, free, out=np.ones(len(want)), where=free > 0)
                rate = np.clip(rate * step[code], 0, 1e200)
                over = ~held & (rate > most)
                if not over.any():
                    break
                held |= over
        now = tokens * np.minimum(rate, most)
        error = max(np.abs(np.bincount(code, now, len(want)) - want).max(initial=0)
                    for code, want in zip(codes, wants)) / max(tokens.sum(), 1)
        if error <= TOLERANCE:
            break
        if k % 100 == 0:
            if error > 0.99 * last:
                break
            last = error
    return np.minimum(rate, most)


def report_misses(column: str, values: list, have: np.ndarray, share: np.ndarray) -> None:
    """Log the values whose share of the sample is not the target, the farthest ten first."""
    miss = np.abs(have - share)
    missed = [k for k in np.argsort(-miss) if miss[k] > 10 * TOLERANCE]
    for k in missed[:10]:
        log.warning("%s %r has %.4f%% of the tokens, not %.4f%%", column, values[k],
                    100 * have[k], 100 * share[k])
    if len(missed) > 10:
        log.warning("%s: %d more values miss their share", column, len(missed) - 10)


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = 1.0,
         rounds: int = 10_000) -> DataFrame:
    """Add ``raked`` and ``rate`` to cells with tokens.

    ``raked`` are cell totals (summing to 1) that meet every target's shares.
    ``rate`` is the part of each cell, at most all of it, that meets them in a
    sample of ``keep`` of all tokens. A target holds (column, share); a value
    without a share keeps no tokens. Shares of values without tokens are spread
    over the others. Shares that the sample cannot meet are logged.
    """
    table = cells.where("tokens > 0").toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    codes, shares, values = [], [], []
    for column, target in targets.items():
        wanted = {r[0]: r[1] for r in target.select(column, "share").collect()}
        coded = table[column].combine_chunks().dictionary_encode("encode")
        values.append(coded.dictionary.to_pylist())
        share = np.array([wanted.get(v) or 0.0 for v in values[-1]])
        codes.append(coded.indices.to_numpy())
        shares.append(share / (share.sum() or 1.0))
    whole = tokens.sum()
    raked = tokens * fit_rates(tokens, codes, [s * whole for s in shares], rounds=rounds)
    wants = [within_supply(s, np.bincount(c, tokens, len(s)), keep * whole)
             for c, s in zip(codes, shares)]
    rate = fit_rates(tokens, codes, wants, 1.0, rounds)
    sampled = tokens * rate / ((tokens * rate).sum() or 1.0)
    for column, code, share, names in zip(targets, codes, shares, values):
        report_misses(column, names, np.bincount(code, sampled, len(share)), share)
    return cells.sparkSession.createDataFrame(
        table.append_column("raked", pa.array(raked / (raked.sum() or 1.0)))
        .append_column("rate", pa.array(rate)))


def mix(docs: DataFrame, *, columns: dict[str, float], id: str = "doc_id", text: str = "text",
        keep: float = 0.4, seed: int = 0, out: str = "mixture") -> DataFrame:
    """Add a struct column ``out``: tokens, weight, probability, kept.

    ``columns`` gives each column to balance the power its natural shares are
    raised to. Kept documents follow the mixture and hold ``keep`` of all
    tokens. A source (or other value) with fewer tokens than its part stays
    whole, and the others make up for it.
    A document is kept if a number drawn from its id and ``seed`` lies below
    the probability. Nulls in a balanced column form a value of their own,
    texts without words count no tokens and are not kept, rows that repeat an
    id share its fate, and an existing column ``out`` is replaced.
    """
    names = list(columns)
    counted = docs.withColumn(out, tokens(text))
    cells = settle(counted.groupBy(*names).agg(F.sum(out).alias("tokens")))
    raked = rake(cells, {c: tempered(cells.where("tokens > 0"), c, p)
                         for c, p in columns.items()}, keep)
    weight = F.col("raked") / F.col("tokens")
    cell = settle(raked.select(
        F.struct(*names).alias("cell"),
        (weight * F.sum("tokens").over(Window.partitionBy())).alias("cell_weight"),
        F.col("rate").alias("cell_probability")))
    # The cell's numbers arrive as one column whose name no input column has.
    fresh = "_".join(["cell", *docs.columns])
    cell = cell.select(F.struct("*").alias(fresh))
    drawn = (F.shiftrightunsigned(F.xxhash64(F.col(id), F.lit(seed)), 11)
             / F.lit(float(1 << 53)))
    probability = F.coalesce(F.col(f"`{fresh}`.cell_probability"), F.lit(0.0))
    probability = F.when(F.col(out) > 0, probability).otherwise(0.0)
    match = [F.col(c).eqNullSafe(F.col(f"`{fresh}`.cell")[c]) for c in names]
    joined = counted.join(broadcast_within(cell, CELLS), match, "left")
    return joined.withColumn(out, F.struct(
        F.col(out).alias("tokens"),
        F.coalesce(F.col(f"`{fresh}`.cell_weight"), F.lit(0.0)).alias("weight"),
        probability.alias("probability"), (drawn < probability).alias("kept"))).drop(fresh)
