"""Personal data in text: fixed rules, and number spans chosen by boosted trees.

The fixed rules take a whole run of digits or nothing, so a card number beside
another number is lost. Generators therefore propose every stretch of
neighbouring groups with 10 to 19 digits, many of them overlapping. Boosted
trees judge each by its format and context. They learn from cards, from phone
numbers with and without their country code, and from runs that are neither. A
threshold set on held-out runs selects what to redact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.config import settle
from tallystream.llm.frames import raw
from tallystream.llm.spans import SPANS, in_code_points

# Mail addresses are sought from their @ on, network addresses from the start of a
# number, so long runs that hold neither are read once.
MAILBOX = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
IP = re.compile(rb"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(rb"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ["email", "ip", "card", "phone"]

#: Digit groups with at most two separators between neighbours.
RUN = re.compile(rb"\+?\(?[0-9]+(?:[\x20().-]{1,2}[0-9]+)*")
GROUP = re.compile(rb"[0-9]+")
#: Plus sign and country code.
COUNTRY = re.compile(rb"\+(?:[0-9]{1,3}(?=[^0-9])|[17])[\x20.-]*")
HINT = re.compile(rb"\b(?:(card|visa|credit)|(phone|tel|call|mobile|fax))", re.I)
# Dates, times of day and book numbers: their digits belong to no phone or card.
OTHER = re.compile(rb"(?<![0-9])(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-]"
                   rb"[0-9]{4}|[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?|97[89][ -]?(?:[0-9][ -]?){9}[0-9])(?![0-9])")
DIGITS = re.compile(rb"[^0-9]")


def luhn(digits: bytes) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = (c - 48) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def mail_spans(data: bytes) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses that don't overlap."""
    end = 0
    while (at := data.find(b"@", end)) >= 0:
        before = data[end:at]
        mailbox = len(before) - len(before.rstrip(MAILBOX))
        domain = DOMAIN.match(data, at + 1) if mailbox else None
        if domain:
            yield at - mailbox, domain.end()
        end = domain.end() if domain else at + 1


def known_spans(data: bytes) -> list[tuple[str, int, int, bool]]:
    """Spans of the fixed rules, in bytes."""
    found = []
    found += [("email", *span, True) for span in mail_spans(data)]
    for m in IP.finditer(data):
        parts = [p.lstrip(b"0") for p in m[0].split(b".")]
        if all(len(p) <= 3 and int(p or b"0") <= 255 for p in parts):
            found.append(("ip", *m.span(), True))
    for m in CARD.finditer(data):
        if m.end() - m.start() >= 14 and 14 <= len(d := DIGITS.sub(b"", m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span(), True))
    if b"+" in data:
        found += [("phone", *m.span(), True) for m in PHONE.finditer(data)
                  if 10 <= len(DIGITS.sub(b"", m[0])) <= 15]
    return found


def features(data: bytes, start: int, end: int) -> list[float]:
    """Format and context of one candidate."""
    body = data[start:end]
    groups = [len(g) for g in GROUP.findall(body)]
    digits = DIGITS.sub(b"", body)
    hint = HINT.search(data[max(0, start - 24):start])
    return [len(digits), len(groups), max(groups), min(groups), body[:1] == b"+", b"(" in body,
            b"." in body, b"-" in body, luhn(digits), digits[0] - 48, len(set(digits)),
            0 if not hint else 1 if hint[1] else 2]


def candidates(data: bytes) -> Iterator[tuple[int, int, bool, list[int]]]:
    """(start, end, whole, sizes): stretches of 10 to 19 digits and the sizes of their groups.

    Whole runs are marked.
    """
    for run in RUN.finditer(data):
        if run.end() - run.start() < 10:
            continue
        groups = [(run.start() + m.start(), run.start() + m.end()) for m in GROUP.finditer(run[0])]
        sizes = [b - a for a, b in groups]
        for i, (start, _) in enumerate(groups):
            start, n = run.start() if i == 0 else start, 0
            for j in range(i, len(groups)):
                n += sizes[j]
                if n > 19:
                    break
                if n >= 10:
                    yield start, groups[j][1], i == 0 and j == len(groups) - 1, sizes[i:j + 1]


def national(data: bytes, start: int, end: int) -> set[bytes]:
    """Usual ways to write an international phone number without its country code."""
    if not (code := COUNTRY.match(data, start, end)):
        return set()
    body = data[code.end():end]
    groups = GROUP.findall(body)
    if not 10 <= sum(map(len, groups)) <= 19:
        return set()
    return {body, *(mark.join(groups) for mark in (b" ", b"-", b"."))}


def announced(data: bytes, start: int) -> bool:
    """Whether the words before ``start`` speak of a phone."""
    hint = HINT.search(data[max(0, start - 24):start])
    return bool(hint and hint[2])


def plain_phone(body: bytes, sizes: list[int], hint: bool) -> bool:
    """Whether 10 to 13 digits are written like a phone number or announced as one.

    Groups of 3, 3 and 4 digits with nothing but blanks between them may as well be
    cells of a table.
    """
    return 10 <= sum(sizes) <= 13 and (hint or (
        sizes[-3:] == [3, 3, 4] and any(c in body for c in b"(.-")))


def proposed(data: bytes) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the stretches that may be a card or phone number.

    A card number passes Luhn's check, begins with 3 to 6 and has no groups of
    fewer than four digits, but for the last one.
    """
    if not RUN.search(data):
        return
    last, hint = -1, False
    for start, end, _, sizes in candidates(OTHER.sub(lambda m: b"x" * len(m[0]), data)):
        if start != last:
            last, hint = start, announced(data, start)
        if plain_phone(data[start:end], sizes, hint):
            yield start, end, "phone"
        elif (sum(sizes) >= 14 and data[start] in b"3456" and min(sizes[:-1], default=14) >= 4
              and luhn(DIGITS.sub(b"", data[start:end]))):
            yield start, end, "card"


@dataclass
class PiiModel:
    """Boosted trees as (feature, threshold, left, right) or a leaf's value."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    threshold: float = float("inf")

    def score(self, row: list[float]) -> float:
        total = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                feature, cut, left, right = node
                node = left if row[feature] <= cut else right
            total += weight * node
        return total


def _tree(node) -> object:
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return (split.featureIndex(), split.threshold(), _tree(node.leftChild()),
            _tree(node.rightChild()))


def labelled_runs(docs: DataFrame, *, text: str = "text", max_rows: int = 20_000) -> DataFrame:
    """(features, label) of up to ``max_rows`` whole digit runs, those of lowest hash.

    Runs that the fixed rules take and plain phone numbers are labelled 1, all
    others 0. International phone numbers also count without their country
    code, in the same context.
    """
    def labelled(data: bytes) -> Iterator[tuple[bytes, list[float], float]]:
        known = known_spans(data)
        spans = {s[1:3] for s in known}
        for a, b, whole, sizes in candidates(data):
            if whole:
                good = (a, b) in spans or plain_phone(data[a:b], sizes, announced(data, a))
                yield data[a:b], features(data, a, b), float(good)
        for kind, a, b, _ in known:
            before = data[max(0, a - 24):a]
            for body in national(data, a, b) if kind == "phone" else ():
                yield body, features(before + body, len(before), len(before) + len(body)), 1.0

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [row for data in batch["data"] for row in labelled(data)]
            yield pd.DataFrame(out, columns=["body", "features", "label"])

    runs = docs.select(raw(text).alias("data")).mapInPandas(
        rows, "body binary, features array<double>, label double")
    return (runs.dropDuplicates(["body", "label"]).orderBy(F.xxhash64("body"), "label")
            .limit(max_rows).select("features", "label"))


def fit_pii_model(runs: DataFrame, *, precision: float = 0.98, trees: int = 12) -> PiiModel:
    """Fit boosted trees on four fifths of ``runs`` and the threshold on the rest.

    The threshold is the lowest score from which on at least ``precision`` of
    the held-out runs are personal data. Without both labels nothing is added
    to what the fixed rules find.
    """
    rows = settle(runs.select(array_to_vector("features").alias("features"), "label",
                              (F.pmod(F.xxhash64("features"), F.lit(5)) == 0).alias("held")))
    if rows.where("not held").select("label").distinct().count() < 2:
        return PiiModel()
    fitted = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(
        rows.where("not held"))
    model = PiiModel([(w, _tree(t._call_java("rootNode")))
                      for w, t in zip(fitted.treeWeights, fitted.trees)])
    held = [(model.score(r["features"].toArray().tolist()), r["label"])
            for r in rows.where("held").collect()]
    right, best = 0.0, float("inf")
    for k, (score, label) in enumerate(sorted(held, reverse=True), 1):
        right += label
        if right / k >= precision and right:
            best = score
    model.threshold = max(best, 0.0)
    return model


def find_personal_data(docs: DataFrame, model: PiiModel, *, text: str = "text",
                       out: str = "personal") -> DataFrame:
    """Add an array column ``out`` of spans (kind, start, end, base), in code points.

    Spans of the fixed rules all stay. Of the candidates apart from them, those
    above the threshold are taken, cards before phones and the highest score
    first, and none that overlaps one already taken. Ordered by start, then kind. Null and empty
    texts have none; an existing column ``out`` is replaced, all rows and other
    columns stay.
    """
    def spans(data: bytes) -> list[tuple]:
        found = known_spans(data)
        more = [*proposed(data)] if model.trees else []
        taken = bytearray(len(data) if more else 0)
        for _, a, b, _ in found if more else ():
            taken[a:b] = b"x" * (b - a)
        scored = []
        for a, b, kind in more:
            if taken.find(b"x", a, b) < 0 and (score := model.score(features(data, a, b))) >= model.threshold:
                scored.append((kind, -score, a, b))
        for kind, _, a, b in sorted(scored):
            if taken.find(b"x", a, b) < 0:
                taken[a:b] = b"x" * (b - a)
                found.append((kind, a, b, False))
        return sorted(in_code_points(data, found), key=lambda s: (s[1], KINDS.index(s[0])))

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "base"), s)) for s in spans(t)]
                          for t in texts])

    return docs.withColumn(out, scan(raw(text)))
