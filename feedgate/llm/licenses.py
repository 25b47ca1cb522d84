"""Licence notices in a corpus: a trained paragraph classifier, confirmed by templates.

The classifier is a sparse logistic regression over the words and word pairs of
licence notices, with one class per family and one for everything else.  It is
trained on the notices below, cut, damaged and surrounded by other text, against
lines of the corpus.  A temperature fitted on a held-out part calibrates its
probabilities.  A prediction counts as confirmed when the paragraph and one of the
family's notices share most of their word pairs.

A notice may stand on one line or be wrapped over several, in a comment or not.  So
each line is scored alone and joined with the lines after it, up to the next blank
line or the length of a notice.  Where such paragraphs overlap, the one closest to a
notice counts; a line that holds a notice of its own is not joined for that family.

Scoring is DataFrame work; only what was found is shuffled, by document.  The model
says which words a paragraph must hold at least one of to be anything but unknown, and
the notices say which word pairs it must hold at least one of to share most of theirs;
only texts with both are scored, which leaves no confirmed prediction out.

Defined results: a null or empty text has no paragraphs; repeated rows are reported
once per row; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sources.tables import read_table

UNKNOWN = "unknown"
#: Common notices of each licence family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "CC-BY-NC-ND": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
}
#: Sentences that share words with notices but grant nothing.
UNRELATED = (
    "The driver must carry a valid license and the registration of the car.",
    "Her fishing licence was renewed under the old terms.",
    "All rights reserved.",
    "He studied at MIT and joined the general public at the museum.",
    "The Apache helicopter landed near the village.",
    "Version 2.0 of the report was released under a new title.",
    "Mozilla and the GNU project were founded by volunteers.",
    "The restaurant is licensed to serve alcohol.",
    "Please cc by email the people who are subject to the terms of the contract.",
    "The work is free of charge for any person with permission.",
)
#: Lines of the corpus that stand for the unknown class, about.
TRAINING_LINES = 2000
VARIANTS = 120
#: Share of unknown samples from which on a word is common.
COMMON = 0.02
#: Least share of word pairs in common with a notice.
COVERAGE = 0.6
#: Words at the start of a line that mark it as a comment; other marks hold no letters.
COMMENT_WORDS = r"(?i)^\s*(?:rem|dnl|c)\s+"


def grams(text: str) -> set[str]:
    """The words and word pairs of a text."""
    words = re.findall("[a-z0-9]+", text.lower())
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def telling_words() -> list[str]:
    """Words of which a text needs at least one to share most word pairs with any notice.

    Short words are left out first, as they are the most common in other texts.
    """
    telling = set()
    for notice in (n for ns in NOTICES.values() for n in ns):
        pairs = [set(g.split()) for g in grams(notice) if " " in g]
        kept = set().union(*pairs)
        for word in sorted(kept, key=lambda w: (len(w), w)):
            if sum(not p & (kept - {word}) for p in pairs) < COVERAGE * len(pairs):
                kept.remove(word)
        telling |= kept
    return sorted(telling)


def telling_pairs() -> list[tuple[str, str]]:
    """Word pairs of which a text needs at least one to share most word pairs with any notice.

    Pairs of long words are taken first, as they are the rarest in other texts.
    """
    telling = set()
    for notice in (n for ns in NOTICES.values() for n in ns):
        pairs = sorted((g for g in grams(notice) if " " in g), key=lambda g: (min(map(len, g.split())), len(g), g), reverse=True)
        # The fewest pairs without which too small a share is left.
        fewest = next(k for k in range(len(pairs) + 1) if len(pairs) - k < COVERAGE * len(pairs))
        telling.update(pairs[:fewest])
    return [tuple(g.split()) for g in sorted(telling)]


@dataclass
class Classifier:
    """Weights per gram and class (unknown first), and the fitted temperature."""

    classes: list[str]
    vocabulary: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def anchors(self) -> list[str]:
        """Words of which a paragraph needs at least one to be anything but unknown.

        Without them, even all other grams together leave every family behind.
        """
        lead = np.maximum(self.weights[:, 1:] - self.weights[:, :1], 0)
        margin = self.bias[1:] - self.bias[0]
        if (margin >= 0).any():
            raise ValueError("the classifier takes an empty paragraph for a licence")
        parts = [set(g.split()) for g in self.vocabulary]
        open_, chosen = np.ones(len(parts), bool), []
        while ((excess := lead[open_].sum(axis=0) + margin) >= 0).any():
            gain = {}
            for k in np.flatnonzero(open_).tolist():
                for word in parts[k]:
                    gain[word] = gain.get(word, 0) + lead[k][excess >= 0].sum()
            word = max(sorted(gain), key=gain.get)
            chosen.append(word)
            open_ &= np.array([word not in p for p in parts])
        return chosen


def fit(samples: list[tuple[set[str], int]], classes: list[str], penalty: float = 2e-4, steps: int = 400) -> Classifier:
    """Multinomial logistic regression with an L1 penalty, by accelerated proximal gradient steps.

    Words that are common in unknown samples tell no licence and are left out.
    """
    unknown = [found for found, label in samples if label == 0]
    often = Counter(g for found in unknown for g in found)
    vocabulary = sorted({g for ns in NOTICES.values() for n in ns for g in grams(n) if often[g] <= COMMON * len(unknown)})
    place = {g: k for k, g in enumerate(vocabulary)}
    x, y = np.zeros((len(samples), len(vocabulary)), np.float32), np.array([label for _, label in samples])
    for row, (found, _) in zip(x, samples):
        row[[place[g] for g in found if g in place]] = 1
    held = np.arange(len(samples)) % 4 == 0
    target = np.eye(len(classes), dtype=np.float32)[y]
    share = (1 / np.bincount(y, minlength=len(classes)))[y][:, None] * len(y) / len(classes)

    def chances(rows: np.ndarray, w: np.ndarray, b: np.ndarray, temperature: float = 1.0) -> np.ndarray:
        z = (rows @ w + b) / temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    w, b = np.zeros((len(vocabulary), len(classes)), np.float32), np.zeros(len(classes))
    ahead, rate, train = w, 0.5, ~held
    for step in range(steps):
        error = (chances(x[train], ahead, b) - target[train]) * share[train] / train.sum()
        new = ahead - rate * (x[train].T @ error)
        new = (np.sign(new) * np.maximum(0, np.abs(new) - rate * penalty)).astype(np.float32)
        ahead, w = new + step / (step + 3) * (new - w), new
        b = b - rate * error.sum(axis=0)
    loss = {t: -np.log(chances(x[held], w, b, t)[np.arange(held.sum()), y[held]] + 1e-12).mean() for t in np.geomspace(0.2, 3, 25)}
    used = np.abs(w).max(axis=1) > 0
    return Classifier(classes, [g for g, u in zip(vocabulary, used) if u], w[used].astype(float), b, float(min(loss, key=loss.get)))


def train(docs: DataFrame) -> Classifier:
    """A classifier from damaged notices and a bounded sample of the corpus's lines."""
    count = docs.count()
    lines = [
        r[0]
        for r in docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("lines")), F.lit(1_000_000)) < 1_000_000 * TRAINING_LINES / max(count, 1))
        .select(F.substring(F.get(F.split("text", "\n"), F.lit(0)), 1, 1000))
        .limit(2 * TRAINING_LINES)
        .collect()
        if r[0] and not re.search("licen[sc]", r[0].lower())
    ]
    rng = np.random.default_rng(0)
    other = [w for line in [*lines, *UNRELATED] for w in line.split()]
    classes = [UNKNOWN, *NOTICES]
    samples = [(grams(line), 0) for line in [*lines, *UNRELATED * 20]]

    def around() -> list[str]:
        at = rng.integers(0, len(other))
        return other[at : at + rng.integers(0, 12)]

    for label, family in enumerate(NOTICES, 1):
        for notice in NOTICES[family]:
            words = notice.split()
            for _ in range(VARIANTS):
                kept = [w for w in words if rng.random() > 0.05]
                samples.append((grams(" ".join([*around(), *kept, *around()])), label))
    order = rng.permutation(len(samples))
    return fit([samples[k] for k in order], classes)


def _constant(value: object, kind: str) -> F.Column:
    """A nested literal; Spark computes it once, when it plans the query."""
    return F.from_json(F.lit(json.dumps({"v": value})), f"v {kind}")["v"]


def _with(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)`` with the value computed once, even where Spark repeats the expression that uses it in a filter."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(line: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(F.regexp_replace(line, COMMENT_WORDS, "")), "[^a-z0-9]+"), lambda w: w != "")


def _grams(words: F.Column) -> F.Column:
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _holding(words: list[str]) -> str:
    return rf"(?i)(?<![a-z0-9])(?:{'|'.join(words)})(?![a-z0-9])"


def texts_with_telling_pairs(docs: DataFrame) -> DataFrame:
    """The documents that hold one of the telling word pairs, on one line or over the start of the next."""
    after: dict[str, list[str]] = {}
    for first, second in telling_pairs():
        after.setdefault(first, []).append(second)
    # The next line may begin with a comment word.
    between = r"[^a-z0-9]+(?:(?:rem|dnl|c)\s[^a-z0-9]*)?"
    pairs = "|".join(f"{first}{between}(?:{'|'.join(seconds)})" for first, seconds in after.items())
    return docs.filter(F.lower("text").rlike(f"(?<![a-z0-9])(?:{pairs})(?![a-z0-9])"))


def joined_lines(docs: DataFrame) -> DataFrame:
    """(row, doc_id, paragraph, last, words) for every line, alone and joined with lines after it.

    ``row`` tells repeated documents apart; ``paragraph`` and ``last`` number the lines from 0.
    """
    longest = max(len(re.findall("[a-z0-9]+", n.lower())) for ns in NOTICES.values() for n in ns)
    # A line that is not blank holds a word at least, so a notice ends within that many lines.
    following = _with(F.transform(F.split("text", "\n"), _words), lambda lines: F.transform(lines, lambda _, k: F.slice(lines, k + 1, longest)))
    ahead = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", F.posexplode(following).alias("paragraph", "ahead"))
    telling = F.array(*map(F.lit, telling_words()))
    ahead = ahead.filter((F.size(F.get("ahead", F.lit(0))) > 0) & F.arrays_overlap(F.flatten("ahead"), telling))
    blank = F.array_position(F.transform("ahead", F.size), 0).cast("int")
    ends = ahead.select("*", F.explode(F.sequence(F.lit(1), F.when(blank > 0, blank - 1).otherwise(F.size("ahead")))).alias("count"))
    # Further lines add nothing once the lines between the first and the last could hold a notice.
    between = F.size(F.flatten(F.slice("ahead", F.lit(2), F.greatest(F.col("count") - 2, F.lit(0)))))
    return (
        ends.filter(between < longest)
        .select("row", "doc_id", "paragraph", (F.col("paragraph") + F.col("count") - 1).alias("last"), F.flatten(F.slice("ahead", F.lit(1), F.col("count"))).alias("words"))
        .filter(F.arrays_overlap("words", telling))
    )


def _closest(found: F.Column) -> F.Column:
    """Of overlapping paragraphs the one closest to a notice, from structs sorted by that.

    Notices of two families may share the line on which one ends and the other begins.
    """

    def within(a: F.Column, b: F.Column) -> F.Column:
        return (a["paragraph"] >= b["paragraph"]) & (a["last"] <= b["last"])

    def clash(a: F.Column, b: F.Column) -> F.Column:
        overlap = (a["paragraph"] <= b["last"]) & (b["paragraph"] <= a["last"])
        more = (a["paragraph"] < b["last"]) & (b["paragraph"] < a["last"])
        return overlap & (more | within(a, b) | within(b, a) | (a["family"] == b["family"]))

    def holds_own(a: F.Column) -> F.Column:
        alone = F.filter(found, lambda b: b["paragraph"] == b["last"])
        return (a["paragraph"] < a["last"]) & F.exists(alone, lambda b: within(b, a) & (a["family"] == b["family"]))

    return F.aggregate(
        F.filter(found, lambda a: ~holds_own(a)),
        F.slice(found, 1, 0),
        lambda kept, a: F.when(F.exists(kept, lambda b: clash(a, b)), kept).otherwise(F.concat(kept, F.array(a))),
    )


def license_paragraphs(docs: DataFrame, model: Classifier) -> DataFrame:
    """(doc_id, paragraph, family, probability, coverage, confirmed) for every notice that a template confirms.

    ``paragraph`` is the number of the notice's first line, from 0; ``coverage`` the
    share of word pairs in common with the family's closest notice.
    """
    held = texts_with_telling_pairs(docs).filter(F.col("text").rlike(_holding(model.anchors())))
    held = joined_lines(held).withColumn("grams", _with(F.col("words"), _grams))
    vocabulary, weights = _constant(model.vocabulary, "array<string>"), _constant(model.weights.tolist(), "array<array<double>>")
    notices = _constant([{"f": f, "g": sorted(g for g in grams(n) if " " in g)} for f, ns in NOTICES.items() for n in ns], "array<struct<f:string,g:array<string>>>")

    def shares(found: F.Column) -> F.Column:
        return F.transform(notices, lambda n: F.struct(n["f"].alias("f"), (F.size(F.array_intersect(n["g"], found)) / F.size(n["g"])).alias("share")))

    held = held.withColumn("near", F.filter(_with(F.col("grams"), shares), lambda n: n["share"] >= COVERAGE)).filter(F.size("near") > 0)
    known = F.array_intersect("grams", vocabulary)
    scores = F.aggregate(
        known,
        _constant(model.bias.tolist(), "array<double>"),
        lambda total, g: F.zip_with(total, F.get(weights, (F.array_position(vocabulary, g) - 1).cast("int")), lambda a, b: a + b),
    )
    scored = held.withColumn("odds", F.transform(scores, lambda s: F.exp(s / model.temperature)))
    best = F.array_max("odds")
    families = _constant(model.classes, "array<string>")
    predicted = scored.select(
        "row",
        "doc_id",
        "paragraph",
        "last",
        "near",
        F.get(families, (F.array_position("odds", best) - 1).cast("int")).alias("family"),
        (best / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
    )
    coverage = _with(F.col("family"), lambda family: F.array_max(F.transform(F.filter("near", lambda n: n["f"] == family), lambda n: n["share"])))
    found = predicted.withColumn("coverage", coverage).filter("coverage IS NOT NULL")
    order = F.struct((-F.col("coverage")).alias("far"), (F.col("last") - F.col("paragraph")).alias("more"), "paragraph", "last", "family", "probability", "coverage")
    grouped = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(order)).alias("found"))
    kept = grouped.select("doc_id", F.explode(_closest(F.col("found"))).alias("n"))
    return kept.select("doc_id", "n.paragraph", "n.family", "n.probability", "n.coverage", F.lit(True).alias("confirmed"))


def licensed_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents that a template confirms."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return license_paragraphs(docs, train(docs)).filter("confirmed").drop("confirmed")
