"""Secrets in text: credential rules, and random strings told by Markov models.

Two character models, of random strings and of ordinary identifiers, are
compared on every long token; a token much likelier under the first is taken
for a key or password, wherever it stands. The first learns from what the fixed
rules find, the second from names made of the corpus's own words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import raw
from tallystream.llm.spans import SPANS, in_code_points

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    rb"""([A-Za-z0-9+/_.=-]+)""", re.I)
# Runs of the least length that counts; shorter ones can't be part of a longer one.
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "random"]

WORD = re.compile(rb"[A-Za-z]+")
# Names of records and objects, drawn at random but no secrets.
UUID = re.compile(rb"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
TOKEN = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}=*")
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SIZE = len(ALPHABET) + 1
CODE = np.full(256, SIZE - 1, dtype=np.int64)
CODE[np.frombuffer(ALPHABET, np.uint8)] = np.arange(SIZE - 1)


def _mask(members: bytes) -> bytes:
    """Translation of the given characters to x and of all others to a blank."""
    return bytes(120 if c in members else 32 for c in range(256))


IN_HEX, IN_TOKEN = _mask(b"0123456789abcdef"), _mask(ALPHABET)


def known_spans(data: bytes) -> list[tuple[str, int, int, bool]]:
    """Spans of the fixed rules, in bytes.

    Cheap checks for what a match cannot do without spare most texts the
    expressions.
    """
    found = []
    if b"=" in data or b":" in data:
        found += [("assign", *m.span(), True) for m in ASSIGN.finditer(data)
                  if m.end(2) - m.start(2) >= 12]
    if b"AKIA" in data:
        found += [("access", *m.span(), True) for m in ACCESS.finditer(data)]
    if b"x" * 16 in data.translate(IN_HEX):
        found += [("hex", *m.span(), True) for m in HEX.finditer(data)]
    return found


def _pairs(data: bytes) -> np.ndarray:
    """Count of each character pair, as a flat square table."""
    code = CODE[np.frombuffer(data, np.uint8)]
    return np.bincount(code[:-1] * SIZE + code[1:], minlength=SIZE * SIZE)


def identifiers(data: bytes) -> list[bytes]:
    """The distinct words of a text joined to long names in the usual ways, some with numbers."""
    words, parts = [*dict.fromkeys(WORD.findall(data))], []
    for k, word in enumerate(words):
        parts += [word, b"%d" % (k * 7919 % 2500)] if k % 3 == 2 else [word]
    snake = b"_".join(parts)
    return [snake, snake.replace(b"_", b"-"), snake.replace(b"_", b"/"), b"_".join(words),
            b"".join([w.capitalize() for w in words]), snake.upper()]


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Character pairs of labelled samples: secrets, and names made of ordinary words."""
    total = np.zeros((2, SIZE * SIZE), dtype=np.int64)
    for batch in batches:
        for data, secret in zip(batch["sample"], batch["random"]):
            for sample in [data] if secret else identifiers(data):
                if len(sample) > 1:
                    total[int(secret)] += _pairs(sample)
    yield pd.DataFrame({"pair": np.arange(SIZE * SIZE), "ordinary": total[0], "random": total[1]})


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """(sample, random): what the fixed rules find in each text, and all the rest."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for data in batch["data"]:
                at, rest = 0, []
                for _, a, b, _ in sorted(known_spans(data), key=lambda s: s[1:3]):
                    out.append((data[a:b].rpartition(b"=")[2].strip(b" \"':"), True))
                    rest.append(data[at:a])
                    at = max(at, b)
                out.append((b" ".join([*rest, data[at:]]), False))
            yield pd.DataFrame(out, columns=["sample", "random"])

    return docs.select(raw(text).alias("data")).mapInPandas(split, "sample binary, random boolean")


@dataclass
class SecretModel:
    """Log-likelihood ratio of each character pair, random over ordinary."""

    ratio: np.ndarray

    def score(self, token: bytes) -> float:
        """Mean ratio of a token's pairs, so long names don't add up to a secret."""
        code = CODE[np.frombuffer(token, np.uint8)]
        return float(self.ratio[code[:-1], code[1:]].mean())


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both models on all of ``samples`` (sample binary, random boolean).

    Samples that are not random are running text, from whose words names are made.

    Half of the random model's weight is even over the alphabet, so keys of an
    alphabet that the samples lack are random too. Only one row for each pair
    of characters reaches the driver. Without samples no token is a secret.
    """
    counts = (samples.mapInPandas(_counts, "pair int, ordinary long, random long")
              .groupBy("pair").agg(F.sum("ordinary").alias("ordinary"),
                                   F.sum("random").alias("random"))).toPandas()
    table = np.zeros((2, SIZE * SIZE))
    table[:, counts["pair"]] = counts[["ordinary", "random"]].to_numpy().T
    ordinary, random = (t.reshape(SIZE, SIZE)[:-1, :-1] for t in table)
    even = 1 / (SIZE - 1)
    if not ordinary.sum():
        return SecretModel(np.zeros((SIZE, SIZE)))

    def given(t: np.ndarray) -> np.ndarray:
        return (t + even) / (t.sum(axis=1, keepdims=True) + 1)

    ratio = np.zeros((SIZE, SIZE))
    ratio[:-1, :-1] = (np.log(0.5 * given(random) + 0.5 * even)
                         - np.log(0.95 * given(ordinary) + 0.05 * even))
    return SecretModel(ratio)


def find_secrets(docs: DataFrame, model: SecretModel, *, text: str = "text",
                 out: str = "secrets", threshold: float = 0.7) -> DataFrame:
    """Add an array column ``out`` of spans (kind, start, end, base), in code points.

    Kinds ``assign``, ``access`` and ``hex`` come from the fixed rules.
    ``random`` is a token of 20 or more characters with letters and digits,
    apart from those spans, that is ``threshold`` nats a character likelier as a
    random string than as a name; UUIDs in it don't count. Ordered by start, then kind. Null and empty texts have none; an
    existing column ``out`` is replaced, all rows and other columns stay.
    """
    def spans(data: bytes) -> list[tuple]:
        found = known_spans(data)
        long = b"x" * 20 in data.translate(IN_TOKEN)
        for m in TOKEN.finditer(data) if long else ():
            a, b = m.span()
            token = UUID.sub(b"", m[0])
            if (len(token) >= 20 and any(48 <= c <= 57 for c in token) and any(c >= 65 for c in token)
                    and not any(a < e and s < b for _, s, e, _ in found)
                    and model.score(token) >= threshold):
                found.append(("random", a, b, False))
        return sorted(in_code_points(data, found), key=lambda s: (s[1], KINDS.index(s[0])))

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "base"), s)) for s in spans(t)]
                          for t in texts])

    return docs.withColumn(out, scan(raw(text)))
