"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A multinomial logistic regression over word n-grams gives each paragraph (a line of the text,
or several lines over which a notice is wrapped) the probability of every licence family and of being no notice.  Notices that no family claims
with the calibrated probability, or whose words do not match a template of the predicted
family, are reported as ``unknown``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common notices of each licence family.
TEMPLATES = {
    "all-rights-reserved": ("All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."),
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    "bsd": ("Released under the BSD License.", "Redistribution and use in source and binary forms, with or without "
            "modification, are permitted provided that the following conditions are met"),
    "cc0": ("Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all "
            "copyright and related rights to this work."),
    "cc-by": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    "lgpl": ("This library is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License"),
    "mit": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy "
            "of this software and associated documentation files"),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0."),
}
TEMPLATES |= {
    "agpl": ("Licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation"),
    "cc-by-nc-nd": ("Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "cc-by-nc-sa": ("Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "cc-by-nd": ("Licensed under CC BY-ND 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "epl-2.0": ("Licensed under the Eclipse Public License, version 2.0.", "This program and the accompanying materials are made "
                "available under the terms of the Eclipse Public License 2.0"),
    "isc": ("Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted"),
    "unlicense": ("This is free and unencumbered software released into the public domain.",),
}
#: Identifiers that a line ``SPDX-License-Identifier:`` may name.
IDENTIFIERS = {
    "agpl": "AGPL-3.0-only", "apache-2.0": "Apache-2.0", "bsd": "BSD-3-Clause", "cc0": "CC0-1.0", "cc-by": "CC-BY-4.0",
    "cc-by-nc": "CC-BY-NC-4.0", "cc-by-nc-nd": "CC-BY-NC-ND-4.0", "cc-by-nc-sa": "CC-BY-NC-SA-4.0", "cc-by-nd": "CC-BY-ND-4.0",
    "cc-by-sa": "CC-BY-SA-4.0", "epl-2.0": "EPL-2.0", "gpl": "GPL-3.0-only", "isc": "ISC", "lgpl": "LGPL-3.0-only", "mit": "MIT",
    "mpl-2.0": "MPL-2.0", "unlicense": "Unlicense",
}
TEMPLATES |= {family: (*TEMPLATES[family], f"SPDX-License-Identifier: {name}") for family, name in IDENTIFIERS.items()}
#: What tells a licence from a similar one.  A notice that holds such words is not of a family whose templates lack them.
TELLING = {"affero", "by nc", "by nd", "by sa", "eclipse public", "lesser general", "mozilla public", "nc nd", "nc sa", "noncommercial",
           "noderivatives", "noderivs", "sharealike", *(" ".join(("identifier", *re.findall("[a-z0-9]+", name.lower())[:1])) for name in IDENTIFIERS.values())}
NONE, UNKNOWN = "none", "unknown"
WORD = re.compile(r"[a-z0-9]+")
#: Paragraphs of the corpus that stand for ordinary text in training.
BACKGROUND_ROWS = 2_000
#: Share of a template's n-grams that a paragraph must hold to confirm its family.
CONFIRMED = 0.75
#: Words of the longest template; a wrapped notice is looked for in so many words after its first line.
LONGEST = max(len(WORD.findall(t.lower())) for texts in TEMPLATES.values() for t in texts)


def ngrams(paragraph: str) -> set[str]:
    """The paragraph's words, pairs and triples."""
    words = WORD.findall(paragraph.lower())
    return {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


@dataclass(frozen=True)
class LicenseModel:
    families: list[str]  # the last is NONE
    features: dict[str, int]
    weights: np.ndarray  # one row for each feature and a last one for the bias
    threshold: float

    def probabilities(self, known: list[int]) -> np.ndarray:
        logits = self.weights[known].sum(0) + self.weights[-1]
        chances = np.exp(logits - logits.max())
        return chances / chances.sum()


_TEMPLATE_GRAMS = {family: set().union(*map(ngrams, texts)) for family, texts in TEMPLATES.items()}


def _overlap(grams: set[str], family: str) -> float:
    return max(len(grams & t) / len(t) for t in map(ngrams, TEMPLATES[family]))


def _examples(background: list[str], copies: int, rng: np.random.Generator) -> tuple[list[set[str]], list[int]]:
    """Template notices, whole and in parts, alone and inside ordinary text; and ordinary text itself."""
    grams, classes = [ngrams(p) for p in background], [len(TEMPLATES)] * len(background)
    for k, texts in enumerate(TEMPLATES.values()):
        for text in texts:
            words = text.split()
            for n in range(copies):
                size = len(words) if n % 2 else rng.integers(max(2, len(words) * 3 // 4), len(words) + 1)
                start = rng.integers(0, len(words) - size + 1)
                around = background[rng.integers(len(background))][:300] if background and n % 3 == 0 else ""
                grams.append(ngrams(" ".join(words[start:start + size]) + "\n" + around))
                classes.append(k)
    return grams, classes


def train_license_model(background: list[str], copies: int = 30, steps: int = 300, rate: float = 2.0,
                        decay: float = 1e-4, seed: int = 5) -> LicenseModel:
    """Fit on templates and ``background`` paragraphs by gradient descent.

    A quarter of the examples is held out.  The threshold is the probability above which no
    held-out ordinary paragraph claims to be a notice, and at least one half.
    """
    families = [*TEMPLATES, NONE]
    background = [p for p in background if max(_overlap(ngrams(p), f) for f in TEMPLATES) < 0.5]
    features = {g: i for i, g in enumerate(sorted(set().union(*(ngrams(t) for ts in TEMPLATES.values() for t in ts))))}
    grams, classes = _examples(background, copies, np.random.default_rng(seed))
    x = np.zeros((len(grams), len(features) + 1), np.float32)
    x[:, -1] = 1
    for row, own in zip(x, grams):
        row[[features[g] for g in own if g in features]] = 1
    y = np.eye(len(families), dtype=np.float32)[classes]
    held = np.arange(len(x)) % 4 == 3
    weights = np.zeros((x.shape[1], len(families)), np.float32)

    def chances(rows: np.ndarray) -> np.ndarray:
        logits = rows @ weights
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    for _ in range(steps):
        weights -= rate * (x[~held].T @ (chances(x[~held]) - y[~held]) / (~held).sum() + decay * weights)
    ordinary = chances(x[held & (y[:, -1] == 1)])[:, :-1].max(1, initial=0)
    return LicenseModel(families, features, weights, float(max(0.5, ordinary.max(initial=0))))


def find_license(paragraph: str, model: LicenseModel) -> tuple[str, float, float] | None:
    """Family, probability and template overlap of a paragraph, or None if it is no notice."""
    grams = ngrams(paragraph)
    return _judge(grams, model.features.keys() & grams, model)


def _judge(grams: set[str], shared: set[str], model: LicenseModel) -> tuple[str, float, float] | None:
    if not shared:
        return None
    chances = model.probabilities([model.features[g] for g in shared])
    if chances[-1] >= 0.5:
        return None
    best = int(chances[:-1].argmax())
    overlap = _overlap(grams, model.families[best])
    sure = chances[best] >= model.threshold and overlap >= CONFIRMED and TELLING & grams <= _TEMPLATE_GRAMS[model.families[best]]
    return model.families[best] if sure else UNKNOWN, float(chances[best]), overlap


def _wrapped(lines: list[str], first: int, end: int, model: LicenseModel) -> tuple[int, tuple[str, float, float]] | None:
    """The notice that best fits a template among the joined lines from ``first`` on, and the line after it."""
    words, best = lines[first].split()[-LONGEST:], None
    most = len(words) + LONGEST
    for k in range(first + 1, end):
        words += lines[k].split(maxsplit=LONGEST)[:LONGEST]
        hit = find_license(" ".join(words), model)
        if hit and hit[0] != UNKNOWN and (best is None or hit[2] > best[1][2]):
            best = k + 1, hit
        if len(words) >= most:
            break
    return best


def find_notices(text: str, model: LicenseModel) -> list[tuple[int, str, float, float]]:
    """Line number, family, probability and template overlap of each notice in a text.

    A notice wrapped over several lines counts once, at its first line.  Unknown lines that
    directly follow it are its rest.
    """
    lines = text.split("\n")
    hits, starts = [], []
    for line in lines:
        grams = ngrams(line)
        shared = model.features.keys() & grams
        hits.append(_judge(grams, shared, model))
        starts.append(any(g.count(" ") == 2 for g in shared))  # three words in a row as in a template
    sure = [hit is not None and hit[0] != UNKNOWN for hit in hits]
    found, k = [], 0
    while k < len(lines):
        if starts[k] and not sure[k]:
            end = k + 1
            while end < len(lines) and end <= k + LONGEST and not sure[end] and WORD.search(lines[end].lower()):
                end += 1
            if joined := _wrapped(lines, k, end, model):
                found.append((k, *joined[1]))
                k = joined[0]
                while k < end and hits[k]:
                    k += 1
                continue
        if hits[k]:
            found.append((k, *hits[k]))
        k += 1
    return found


def fit_on_documents(docs: DataFrame, max_rows: int = BACKGROUND_ROWS) -> LicenseModel:
    """A model whose ordinary text is one line of each of ``max_rows`` documents, those whose ids hash lowest."""
    lines = F.split("text", "\n")
    chosen = docs.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = (docs.join(F.broadcast(chosen.distinct()), "doc_id")
            .select("doc_id", F.get(lines, F.pmod(F.xxhash64("doc_id"), F.size(lines)).cast("int")).alias("line")).limit(max_rows).collect())
    return train_license_model([r["line"] for r in sorted(rows, key=lambda r: (r["doc_id"], r["line"] or "")) if r["line"]])


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id`` and ``notices`` of every document, an array of the licence notices in its text.

    Each notice has the line number from 0, the family or ``unknown``, the family's probability
    and the share of its closest template that the notice holds.  A null text has no notices.
    Every row is scanned by itself: repeated rows and null ids keep theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one row for each n-gram of the templates
    notice = pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = []
            for text in batch.column(1):
                hits = find_notices(text.as_py() or "", own)
                found.append([dict(zip(("line", "family", "probability", "overlap"), hit)) for hit in hits])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(notice))], ["doc_id", "notices"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, notices array<struct<line: int, family: string, probability: double, overlap: double>>"))
