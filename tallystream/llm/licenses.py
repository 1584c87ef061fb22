"""Licence notices in text, by a trained paragraph classifier.

A sparse logistic regression over words and word pairs names the licence family
of each paragraph; notices of other licences are a class apart from plain text.
Below a calibrated probability the family is unknown, and a prediction counts
only if the paragraph shares enough words with one of the family's notices and
has none that tells another licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.config import settle

WORD = re.compile(r"[^\W_]+")

# Usual short notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "This project is released under the Apache License 2.0",
               "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software", "SPDX-License-Identifier: MIT"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License", "SPDX-License-Identifier: GPL-3.0-or-later",
            "SPDX-License-Identifier: GPL-2.0-only"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, "
            "are permitted", "Distributed under the BSD 3-Clause License.",
            "Licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
            "SPDX-License-Identifier: BSD-2-Clause",
            "Use of this source code is governed by a BSD-style license"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "International License.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International "
              "License.", "SPDX-License-Identifier: CC-BY-4.0"],
}
#: Text without a notice, and notices of any other licence.
PLAIN, UNKNOWN = "plain", "unknown"
USUAL = NOTICES | {UNKNOWN: [
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Released under the ISC License.",
    "Licensed under the Eclipse Public License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This library is licensed under the GNU Lesser General Public License, version 3.",
    "This program is licensed under the GNU Affero General Public License, version 3.",
    "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-ND 4.0.",
    "Licensed under CC BY-NC-SA 4.0.", "Licensed under the Unlicense.",
    "SPDX-License-Identifier: MPL-2.0", "SPDX-License-Identifier: ISC",
    "SPDX-License-Identifier: LGPL-3.0-or-later", "SPDX-License-Identifier: Unlicense",
    "SPDX-License-Identifier: CC-BY-SA-4.0", "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: BSL-1.0", "SPDX-License-Identifier: AGPL-3.0-only",
    "SPDX-License-Identifier: PostgreSQL", "SPDX-License-Identifier: WTFPL",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
    "License."]}
#: Sentences that speak of licences, or name a family, without granting anything.
ORDINARY = ["His driving license expired in May.", "The MIT professor lost her license.",
            "A fishing licence is sold at the harbour.", "Students from the MIT came by train.",
            "The licence of the pub was renewed.", "Apache helicopters need a license to land.",
            "She showed the officer her license.", "The license to the mine was sold to an MIT group."]
#: Words that tell a family's paragraphs when training rows are labelled.
MARKS = [("Apache", {"apache"}), ("MIT", {"mit"}), ("GPL", {"gnu"}), ("GPL", {"gpl"}), ("BSD", {"bsd"}),
         ("CC-BY-NC", {"cc", "by", "nc"}), ("CC-BY-NC", {"creative", "commons", "noncommercial"}),
         ("CC-BY", {"cc", "by"}), ("CC-BY", {"creative", "commons", "attribution"})]
ALTERED = {"sa", "nd", "sharealike", "noderivs", "noderivatives"}
#: Words and word pairs that make a family's notice one of another licence.
REFUSED = {"GPL": {"lesser", "affero", "lgpl", "agpl", "library general", "free documentation"},
           "CC-BY-NC": ALTERED, "CC-BY": ALTERED | {"nc", "noncommercial"}}
GRANT = re.compile(r"\blicen[sc]ed under\b|\bunder\b.*\blicen[sc]e\b|\bpublic licen[sc]e\b|"
                   r"\bspdx-license-identifier\b", re.I)


def grams(text: str) -> list[str]:
    words = WORD.findall(text.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def refused(text: str, family: str) -> bool:
    """Whether a notice like the family's is one of another licence."""
    return not REFUSED.get(family, set()).isdisjoint(grams(text))


def noticed(text: str) -> str:
    """Label of a training paragraph: the family it names beside a licence word.

    Other paragraphs that grant a licence are unknown, and the rest is plain.
    """
    words = set(WORD.findall(text.lower()))
    if any(w.startswith("licen") for w in words):
        for family, marks in MARKS:
            if marks <= words:
                return UNKNOWN if refused(text, family) else family
        if GRANT.search(text):
            return UNKNOWN
    return PLAIN


def training_paragraphs(docs: DataFrame, *, text: str = "text", per_class: int = 2_000) -> DataFrame:
    """(grams, family, held) of up to ``per_class`` distinct corpus paragraphs a family.

    Those of lowest hash are taken, and a fifth of them is ``held`` out by another
    hash. The usual notices come on top, for fitting only.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for body in batch["text"]:
                for k, line in enumerate((body or "").split("\n")):
                    # One plain paragraph of a document is enough.
                    if k == 0 or "icen" in line:
                        out.append((line, noticed(line)))
            yield pd.DataFrame(out, columns=["line", "family"]).drop_duplicates()

    found = docs.select(F.col(text).alias("text")).mapInPandas(rows, "line string, family string")
    order = F.struct(F.xxhash64("line").alias("draw"), "line")
    classes = [*USUAL, PLAIN]
    picked = None
    found = settle(found.where("line <> ''").distinct())
    for family in classes:
        part = found.where(F.col("family") == family).orderBy(order).limit(per_class)
        picked = part if picked is None else picked.union(part)
    usual = docs.sparkSession.createDataFrame(
        [(line, family) for family, lines in (USUAL | {PLAIN: ORDINARY}).items()
         for line in lines] * 5,
        "line string, family string")
    split = F.pandas_udf(lambda lines: lines.map(grams), "array<string>")
    held = F.crc32("line") % 5 == 0
    return (picked.withColumn("held", held).union(usual.withColumn("held", F.lit(False)))
            .select(split("line").alias("grams"), "family", "held"))


@dataclass
class LicenseModel:
    families: list[str]
    weights: dict[str, np.ndarray]
    intercept: np.ndarray
    threshold: float = 0.5
    notices: dict[str, list[set[str]]] = field(default_factory=lambda: {
        f: [set(WORD.findall(t.lower())) for t in texts] for f, texts in USUAL.items()})

    def probabilities(self, line: str) -> np.ndarray:
        z = self.intercept.copy()
        for g in set(grams(line)):
            if (w := self.weights.get(g)) is not None:
                z = z + w
        e = np.exp(z - z.max())
        return e / e.sum()

    def family(self, line: str) -> tuple[str, float, float] | None:
        """(family, probability, likeness to a notice), or None if unlike any licence."""
        p = self.probabilities(line)
        best = int(p.argmax())
        name = self.families[best]
        if name == PLAIN:
            return None
        words = set(WORD.findall(line.lower()))
        likeness = max(len(words & t) / len(t) for t in self.notices[name])
        sure = (p[best] >= self.threshold and likeness >= 0.6
                and not refused(line, name))
        return (name if sure else UNKNOWN, float(p[best]), likeness)


def fit_license_model(paragraphs: DataFrame, *, precision: float = 0.98) -> LicenseModel:
    """Fit on (grams, family) that are not ``held`` and set the threshold on the rest.

    At or above the threshold at least ``precision`` of the held-out
    predictions of a family are right.
    """
    families = [PLAIN, *USUAL]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    rows = settle(paragraphs.select("grams", label.alias("label"), "held"))
    steps = Pipeline(stages=[
        CountVectorizer(inputCol="grams", outputCol="features", vocabSize=20_000, minDF=2.0,
                        binary=True),
        LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.3, maxIter=40)])
    counted, fitted = steps.fit(rows.where("not held")).stages
    table = fitted.coefficientMatrix.toArray()
    weights = {g: table[:, k] for k, g in enumerate(counted.vocabulary) if table[:, k].any()}
    model = LicenseModel(families[:len(table)], weights, fitted.interceptVector.toArray())
    held = []
    for r in rows.where("held").collect():
        z = model.intercept + sum((weights[g] for g in set(r["grams"]) if g in weights),
                                  np.zeros(len(table)))
        p = np.exp(z - z.max())
        if families[p.argmax()] in NOTICES:
            held.append((float(p.max() / p.sum()), p.argmax() == r["label"]))
    right = 0
    for k, (sure, good) in enumerate(sorted(held, reverse=True), 1):
        right += good
        if right >= precision * k:
            model.threshold = min(0.9, sure)
    return model


FOUND = "array<struct<family:string,paragraph:int,probability:double,likeness:double>>"


def find_licenses(docs: DataFrame, model: LicenseModel, *, text: str = "text",
                  out: str = "licenses") -> DataFrame:
    """Add an array column ``out`` of the licence notices in each text.

    ``paragraph`` is the line's number from 0. The family is ``unknown`` for a
    notice of another licence, and for one that the threshold or the comparison
    with usual notices refuses.
    Null and empty texts have none; an existing column ``out`` is replaced, all
    rows and other columns stay.
    """
    # Without any of these words the classifier calls every paragraph plain.
    telling = {g for g, w in model.weights.items() if " " not in g and w.argmax()}

    def scan(body: str | None) -> list[dict]:
        found = []
        for k, line in enumerate((body or "").split("\n")):
            if telling.isdisjoint(WORD.findall(line.lower())):
                continue
            if hit := model.family(line):
                found.append(dict(zip(("family", "paragraph", "probability", "likeness"),
                                      (hit[0], k, *hit[1:]))))
        return found

    scanned = F.pandas_udf(lambda texts: pd.Series([scan(t) for t in texts]), FOUND)
    return docs.withColumn(out, scanned(F.col(text)))
