"""Made-up documents that the corpus tests share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string"


def prose(n: int, seed: int) -> str:
    """``n`` made-up words, lines of up to 12."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=draw.randint(2, 7)))
             for _ in range(n)]
    return "\n".join(" ".join(words[k:k + 12]) for k in range(0, n, 12))


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text[, lang, source]), with columns that clash with results."""
    full = [(*r, "en", "web")[:4] if len(r) < 4 else r for r in rows]
    return spark.createDataFrame([(*r, "old", "old") for r in full], SCHEMA)


#: Null and empty texts, separators only, one word, ties and repeated rows.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "one"), (None, "one"),
       (6, "ÉCOLE école Straße 123 a-b_c"), (7, None, None, None)]
