"""Chat transcripts to canonical turns, by a hidden Markov model.

A transcript is plain text whose lines carry speaker markers of many styles, or
none. Each line's hidden state is its speaker's role and whether it opens a
turn. The Viterbi path over marker and line features recovers the turns, which
are then rendered in one format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.config import settle

ROLES = ["system", "user", "assistant"]
#: State 2r opens a turn of role r, state 2r + 1 goes on with it.
STATES = 2 * len(ROLES)
# A name in optional brackets, closed by a colon or a bracket. Repeats keep what they
# took, so a very long run of blanks is read once.
MARKER = re.compile(r"\s*+[#*<\[|(]*+\s*+([A-Za-z]{1,12})\s*+"
                    r"(?:[|>\])*]*+\s*+:|[|>\])*]*[>\]])\s*+[|>\])*]*+\s*+")
# Names that transcripts use for each role.
NAMES = {"system": 0, "instructions": 0, "context": 0, "user": 1, "human": 1, "customer": 1,
         "question": 1, "q": 1, "assistant": 2, "ai": 2, "bot": 2, "agent": 2, "answer": 2, "a": 2}
NO_MARKER, OTHER_MARKER = 3, 4
LENGTHS = (40, 120, 400)
SYMBOLS = 5 * (len(LENGTHS) + 1) * 2


def symbol(line: str) -> int:
    """Observation of a line: its marker, length class, and whether it asks."""
    m = MARKER.match(line)
    marker = NO_MARKER if not m else NAMES.get(m[1].lower(), OTHER_MARKER)
    length = sum(len(line) > n for n in LENGTHS)
    return (marker * (len(LENGTHS) + 1) + length) * 2 + line.rstrip().endswith("?")


@dataclass
class TurnModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def path(self, lines: list[str], before: int = -1, last: int = -1) -> list[int]:
        """Most likely states (Viterbi), after state ``before`` and up to ``last`` if given."""
        best = (self.start if before < 0 else self.move[before]) + self.emit[:, symbol(lines[0])]
        back = []
        for line in lines[1:]:
            reach = best[:, None] + self.move
            back.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + self.emit[:, symbol(line)]
        states = [int(best.argmax()) if last < 0 else last]
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        return states[::-1]

    def scores(self, lines: list[str]) -> np.ndarray:
        """Best score of a part of a chat for each state before it and each at its end.

        The last row is for a part that begins the chat.
        """
        best = np.vstack([self.move, self.start]) + self.emit[:, symbol(lines[0])]
        for line in lines[1:]:
            best = (best[:, :, None] + self.move).max(axis=1) + self.emit[:, symbol(line)]
        return best


def fit_turn_model(labelled: DataFrame) -> TurnModel:
    """Fit on (text, roles, opens): a role and an opening flag for each line.

    Counts are summed over all rows, and only their tables reach the driver.
    Lines of an unknown role are left out of the counts.
    """
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((STATES + 1, max(STATES, SYMBOLS) + STATES), dtype=np.int64)
        for batch in batches:
            for text, roles, opens in zip(batch["text"], batch["roles"], batch["opens"]):
                last = STATES
                for line, role, first in zip((text or "").split("\n"), roles, opens):
                    if role not in ROLES:
                        last = STATES
                        continue
                    state = 2 * ROLES.index(role) + (not first)
                    total[last, state] += 1
                    total[state, STATES + symbol(line)] += 1
                    last = state
        a, b = np.nonzero(total)
        yield pd.DataFrame({"a": a, "b": b, "n": total[a, b]})

    rows = (labelled.select("text", "roles", "opens").where("roles is not null")
            .mapInPandas(counts, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
            .toPandas())
    table = np.full((STATES + 1, SYMBOLS + STATES), 0.1)
    table[rows["a"], rows["b"]] += rows["n"]
    logs = [np.log(t / t.sum(axis=1, keepdims=True)) for t in (table[:, :STATES], table[:, STATES:])]
    # A turn goes on only after a line of the same role.
    allowed = np.array([[b % 2 == 0 or a // 2 == b // 2 for b in range(STATES)]
                        for a in range(STATES)])
    opening = np.arange(STATES) % 2 == 0
    return TurnModel(np.where(opening, logs[0][STATES], -np.inf),
                     np.where(allowed, logs[0][:STATES], -np.inf), logs[1][:STATES])


ENDS = "chat string, part long, before int, last int, final boolean"


def _chained(parts: pd.DataFrame) -> pd.DataFrame:
    """The scores of a run of parts, taken as one part."""
    tables = [np.reshape(t, (-1, STATES)) for t in parts.sort_values("part")["scores"]]
    whole = tables[0]
    for table in tables[1:]:
        whole = (whole[:, :, None] + table[:STATES]).max(axis=1)
    return pd.DataFrame({"chat": parts["chat"][:1], "part": parts["run"][:1],
                         "scores": [whole.ravel()]})


def _settled(parts: pd.DataFrame) -> pd.DataFrame:
    """States at the ends of each part, from those at the ends of their run."""
    parts = parts.sort_values("part")
    tables = [np.reshape(t, (-1, STATES)) for t in parts["scores"]]
    before, last, final = parts[["before", "last", "final"]].iloc[0]
    best, back = tables[0][before], []
    for table in tables[1:]:
        reach = best[:, None] + table[:STATES]
        back.append(reach.argmax(axis=0))
        best = reach.max(axis=0)
    states = [int(best.argmax()) if last < 0 else int(last)]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    states = states[::-1]
    return pd.DataFrame({"chat": parts["chat"], "part": parts["part"],
                         "before": [-1 if before == STATES else before, *states[:-1]],
                         "last": states, "final": [False] * (len(states) - 1) + [final]})


def part_ends(scored: DataFrame, run_parts: int) -> DataFrame:
    """Most likely states before and at the end of every part (chat, part, scores).

    Runs of ``run_parts`` parts are solved first as one part each, and so on, so no
    task holds more than one run.
    """
    low, high = scored.agg(F.min("part"), F.max("part")).first()
    runs = scored.withColumn("run", F.floor(F.col("part") / run_parts))
    if low is None or low // run_parts == high // run_parts:
        free = runs.withColumns({"before": F.lit(STATES), "last": F.lit(-1), "final": F.lit(True)})
        return free.groupBy("chat").applyInPandas(_settled, ENDS)
    joined = settle(runs.groupBy("chat", "run").applyInPandas(
        _chained, "chat string, part long, scores array<double>"))
    outer = part_ends(joined, run_parts).withColumnRenamed("part", "run").withColumn(
        "before", F.when(F.col("before") < 0, STATES).otherwise(F.col("before")))
    return runs.join(outer, ["chat", "run"]).groupBy("chat", "run").applyInPandas(_settled, ENDS)


TURNS = "turns array<struct<role:string,text:string>>, continued boolean, rendered string"
FORGED = re.compile(r"<(\\*)\|")


def parse_turns(transcripts: DataFrame, model: TurnModel, *, text: str = "text",
                out: str = "chat", parts: tuple[str, str] | None = None,
                run_parts: int = 1000) -> DataFrame:
    """Add a struct column ``out``: ``turns`` (role, text), ``continued`` and ``rendered``.

    Speaker markers are cut off, blank lines around a turn too. ``rendered``
    holds each turn as ``<|role|>``, its text and ``<|end|>`` on lines of their
    own; a ``<|`` inside a text gets a backslash before its bar, so no text can
    pass for a marker. Null and empty transcripts have no turns. An existing
    column ``out`` is replaced; all rows and other columns stay.

    A long chat may come in several rows, cut between lines: ``parts`` names the
    columns of its id and of the part's number. Speakers are then found over the
    whole chat. ``continued`` says that the first turn goes on from the part
    before, and the ``rendered`` parts of a chat, joined, are the whole chat. Rows
    that repeat a part get the same turns if their texts are equal.
    """
    def turns(body: str | None, before: int, last: int, final: bool) -> tuple[list, bool, str]:
        if before < 0 and final and not (body or "").strip():
            return [], False, ""
        found: list[list] = []
        lines = (body or "").split("\n")
        states = model.path(lines, before, last)
        continued = states[0] % 2 == 1
        for line, state in zip(lines, states):
            if state % 2 == 0:
                marker = MARKER.match(line)
                named = marker and marker[1].lower() in NAMES
                found.append([ROLES[state // 2], [line[marker.end():] if named else line]])
            elif not found:
                found.append([ROLES[state // 2], [line]])
            else:
                found[-1][1].append(line)
        rows = [{"role": r, "text": "\n".join(t).strip()} for r, t in found]
        rendered = "\n<|end|>\n".join(
            ("" if continued and not k else f"<|{t['role']}|>\n") + FORGED.sub(r"<\\\1|", t["text"])
            for k, t in enumerate(rows))
        # A part closes or goes on with the turn that the one before left open.
        start = "" if before < 0 else "\n" if continued else "\n<|end|>\n"
        return rows, continued, start + rendered + ("\n<|end|>\n" if final else "")

    @F.pandas_udf(TURNS)
    def parsed(texts: pd.Series, before: pd.Series, last: pd.Series, final: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([turns(*row) for row in zip(texts, before, last, final)],
                            columns=["turns", "continued", "rendered"])

    if not parts:
        return transcripts.withColumn(out, parsed(F.col(text), F.lit(-1), F.lit(-1), F.lit(True)))
    chat = F.coalesce(F.concat(F.lit("="), F.col(parts[0]).cast("string")), F.lit(""))
    part = F.coalesce(F.col(parts[1]).cast("long"), F.lit(0))
    table = F.pandas_udf(lambda texts: pd.Series(
        [model.scores((t or "").split("\n")).ravel() for t in texts]), "array<double>")
    cut = transcripts.select(chat.alias("chat"), part.alias("part"), F.col(text).alias("text"))
    several = cut.groupBy("chat").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    scored = settle(cut.join(several, "chat", "left_semi").select("chat", "part", table("text").alias("scores"))
                    .groupBy("chat", "part").agg(F.min("scores").alias("scores")))
    # The ends arrive in a column whose name no input column has.
    fresh = "_".join(["ends", *transcripts.columns])
    ends = part_ends(scored, run_parts).select(F.struct("*").alias(fresh))
    found = transcripts.join(ends, (chat == F.col(f"`{fresh}`.chat"))
                             & (part == F.col(f"`{fresh}`.part")), "left")
    return found.withColumn(out, parsed(
        F.col(text), F.coalesce(F.col(f"`{fresh}`.before"), F.lit(-1)),
        F.coalesce(F.col(f"`{fresh}`.last"), F.lit(-1)),
        F.coalesce(F.col(f"`{fresh}`.final"), F.lit(True)))).drop(fresh)
