"""Line-first cleaning of documents.

Every line is judged on its own: by punctuation and symbols, as navigation, as
boilerplate and as a repeat. Lines that fail are removed, and a document that
loses too much of its text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import raw

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MARKS = re.compile(rb"[!?]{2,}|[.]{4,}")
BREAKS = re.compile(rb"\||\xc2\xbb|\xe2\x80\xba|\xc2\xb7|\xe2\x80\xa2")  # | » › · •
# Phrases that only page furniture has, in lower case: English, German, French, Spanish.
BOILERPLATE = re.compile(
    "all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|"
    "click here|share this|powered by|back to top|skip to content|"
    "alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|zum seitenanfang|"
    "tous droits réservés|politique de confidentialité|mentions légales|haut de page|"
    "todos los derechos reservados|política de privacidad|aviso legal|volver arriba".encode())
# Words that other texts have too: a line needs two of them, or hardly any others.
FURNITURE = re.compile(
    "cookie|javascript|sign (?:in|up)|log in|subscribe|newsletter|read more|"
    "anmelden|abonnieren|weiterlesen|s'abonner|se connecter|lire la suite|"
    "suscríbete|iniciar sesión|leer más".encode())
MIN_WORDS = 50
MAX_REPEATED = 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds twice or more."""
    n = len(words) - 2
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(seen) + ids[1:]
    if len(seen) >= 1 << 21:  # else three word numbers fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(seen) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(windows, twice)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k:k + n] |= again
    return int(covered.sum())


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether a line is symbols, shouting, navigation or boilerplate."""
    size = sum(map(len, words))
    if len(BREAKS.findall(line)) >= max(3, len(words) / 8):
        return True
    if size - len(line.translate(None, SPACE + SYMBOLS)) > 0.08 * size:
        return True
    if len(MARKS.findall(line)) > 0.3 * len(words):
        return True
    if len(words) > 30:
        return False
    lowered = line.lower()
    return bool(BOILERPLATE.search(lowered)
                or len(set(FURNITURE.findall(lowered))) > (len(words) > 5))


def judge(data: bytes, max_lost: float) -> tuple:
    """Counts over the whole text, the lines left, and the verdict."""
    words = data.split()
    lines = data.split(b"\n")
    seen: set[bytes] = set()
    left, lost, duplicates = [], 0, 0
    for line in lines:
        own = line.split()
        if not own:
            left.append(line)
            continue
        repeat = line in seen
        duplicates += repeat
        seen.add(line)
        if repeat or line_fails(line, own):
            lost += len(own)
        else:
            left.append(line)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeats > MAX_REPEATED * len(words)
    chars = len(b"".join(words).decode("utf-8", "replace"))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (len(words), chars, symbols, duplicates, repeats, failed,
            not failed and lost <= max_lost * len(words), b"\n".join(left))


FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, cleaned binary")


def clean_lines(docs: DataFrame, *, text: str = "text", out: str = "quality",
                max_lost: float = 0.5) -> DataFrame:
    """Add a struct column ``out`` with counts, the verdict and the cleaned text.

    A document is kept if it has 50 words, at most half of them in repeated
    three-word windows, and loses at most ``max_lost`` of its words with the
    failed lines. ``cleaned`` is the text without those lines. Null and empty
    texts have no words and fail. An existing column ``out`` is replaced; all
    rows and other columns stay.
    """
    names = [f.split()[0] for f in FIELDS.split(", ")]

    @F.pandas_udf(FIELDS)
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([judge(t, max_lost) for t in batch], columns=names)

    column = judged(raw(text))
    return docs.withColumn(out, column).withColumn(
        out, F.col(out).withField("cleaned", F.col(f"{out}.cleaned").cast("string")))
