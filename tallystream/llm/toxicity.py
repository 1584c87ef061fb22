"""Toxic passages found by maximum-scoring segments of token log-odds.

Every token carries the log-odds of toxic against clean training text. The
estimate of a word is smoothed towards its leading letters (Dirichlet priors
along word, 6 letters, 4 letters, whole corpus), so unseen inflections of a
toxic stem score too. A linear scan finds all maximal segments of positive
score in a document. The best segment score of clean documents follows an
extreme-value law that grows with the logarithm of the length; its fit turns
segment scores into p-values, and a logistic curve over them into the score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.config import settle

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 6)
BUCKETS = 1 << 18
MEMO_WORDS = 300_000
EULER = 0.5772156649


def nodes(word: str) -> list[int]:
    """Count buckets of a word, from its shortest stem to the word itself."""
    stems = [f"{n}{word[:n]}" for n in STEMS] + [word]
    return [zlib.crc32(s.encode()) % BUCKETS for s in stems]


def _log_length(tokens):
    """Growth of the best score of clean text; short texts count as longer ones."""
    return np.log(tokens + 100)


@dataclass
class ToxicityModel:
    toxic: np.ndarray
    clean: np.ndarray
    rate: float
    strength: float = 10.0
    drift: float = 1.5
    location: float = 0.0
    scale: float = 1.0
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def odds(self, word: str) -> float:
        """Log-odds of one word against the corpus rate, less the drift."""
        p = self.rate
        for k in nodes(word):
            a, b = float(self.toxic[k]), float(self.clean[k])
            p = (a + self.strength * p) / (a + b + self.strength)
        return math.log(p / (1 - p)) - math.log(self.rate / (1 - self.rate)) - self.drift

    def surprise(self, score: float, length: int) -> float:
        """Standardised extreme-value statistic of a segment score."""
        return (score - _log_length(length) - self.location) / self.scale

    def probability(self, best: float, total: float, length: int) -> float:
        a, b, c = self.curve
        z = a + b * min(self.surprise(best, length), 50.0) + c * math.log1p(total)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), in linear time.

    Only tokens of positive score start or extend a segment. A segment links
    to the nearest earlier one whose left sum is lower, which is the only one
    it can grow into.
    """
    after = np.cumsum(scores)
    found: list[list] = []
    for k in np.flatnonzero(scores > 0).tolist():
        start, left, right = k, float(after[k] - scores[k]), float(after[k])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
        found.append([start, k + 1, left, right, j])
    return [(s, e, r - l) for s, e, l, r, _ in found]


def _scored(texts: Iterator[pd.Series], model: ToxicityModel):
    """For each batch, each text's word matches and their scores."""
    memo: dict[str, float] = {}
    for batch in texts:
        out = []
        for text in batch:
            words = WORD.findall((text or "").lower())
            scores = np.empty(len(words))
            for k, w in enumerate(words):
                s = memo.get(w)
                if s is None:
                    s = memo[w] = model.odds(w)
                scores[k] = s
            out.append(scores)
            if len(memo) > MEMO_WORDS:
                memo.clear()
        yield batch, out


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean counts per bucket over the rows of one task."""
    total = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for label, part in batch.groupby("label"):
            words: Counter = Counter()
            for text in part["text"]:
                words.update(WORD.findall((text or "").lower()))
            for w, n in words.items():
                total[int(label), nodes(w)] += n
    seen = np.flatnonzero(total.any(axis=0))
    yield pd.DataFrame({"bucket": seen, "clean": total[0, seen], "toxic": total[1, seen]})


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Newton fit of a lightly regularised logistic curve."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        beta += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * beta)
    return tuple(float(b) for b in beta)


def fit_toxicity(labelled: DataFrame, *, text: str = "text", label: str = "label",
                 part: str = "part") -> ToxicityModel:
    """Fit on rows with a 0/1 ``label``; other labels and nulls are ignored.

    Rows whose ``part`` is 0 calibrate the scores, the others give the token
    counts. Without both labels among the latter, the model scores every text
    0. What reaches the driver is one row per count bucket and three numbers
    per calibration row, so bound the number of labelled rows beforehand.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
                           (F.col(part) == 0).alias("calibrates")).where("label in (0, 1)")
    rows = settle(rows)
    counts = (rows.where("not calibrates").select("text", "label")
              .mapInPandas(_counts, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .toPandas())
    sums = np.zeros((2, BUCKETS), dtype=np.int32)
    sums[:, counts["bucket"]] = counts[["clean", "toxic"]].to_numpy().T
    clean, toxic = (float(s.sum()) for s in sums)
    if not clean or not toxic:
        return ToxicityModel(sums[1], sums[0], 0.5, curve=(-30.0, 0.0, 0.0))
    model = ToxicityModel(sums[1], sums[0], toxic / (toxic + clean))

    held = (score_toxicity(rows.where("calibrates"), model)
            .select("label", "toxicity.best", "toxicity.total", "toxicity.n_tokens").toPandas())
    calm = held[held["label"] == 0]
    if calm.empty or len(calm) == len(held):
        model.curve = (-3.0, 1.0, 0.0)
        return model
    normal = calm["best"] - _log_length(calm["n_tokens"])
    model.scale = max(0.1, float(normal.std(ddof=0)) * math.sqrt(6) / math.pi)
    model.location = float(normal.mean()) - EULER * model.scale
    x = np.column_stack([
        np.minimum([model.surprise(b, n) for b, n in zip(held["best"], held["n_tokens"])], 50.0),
        np.log1p(held["total"])])
    model.curve = _logistic(x, held["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text",
                   out: str = "toxicity", level: float = 0.01) -> DataFrame:
    """Add a struct column ``out`` with each text's toxicity.

    ``score`` (0 to 1), ``best`` and ``total`` segment scores, ``n_tokens``,
    and ``passages``: all segments whose extreme-value p-value is below
    ``level``, as word positions (end exclusive) with their score. Null and
    empty texts have no tokens and score as calm text does. An existing
    column named ``out`` is replaced; all rows and other columns stay.
    """
    passage = "array<struct<start:int,end:int,score:double>>"
    bound = -math.log(-math.log1p(-level))

    @F.pandas_udf(f"score double, best double, total double, n_tokens int, passages {passage}")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for _, scores in _scored(texts, model):
            rows = []
            for s in scores:
                found = segments(s)
                best = max((x for *_, x in found), default=0.0)
                total = sum(x for *_, x in found)
                toxic = [{"start": a, "end": b, "score": x} for a, b, x in found
                         if model.surprise(x, len(s)) > bound]
                rows.append((model.probability(best, total, len(s)), best, total, len(s), toxic))
            yield pd.DataFrame(rows, columns=["score", "best", "total", "n_tokens", "passages"])

    return docs.withColumn(out, scored(F.col(text)))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, keep, max_rows: int = 20_000,
                    label: str = "toxic") -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents for which ``keep`` holds.

    The rows of lowest hash are taken. The bound makes their ids safe to
    broadcast, so no text is shuffled. Returns text, label and part (0 to 3).
    """
    ids = (labels.where(keep).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
           .select("doc_id", F.col(label).alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .select("text", "label",
                    F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)).alias("part")))
