"""Find licence notices in documents, on single lines and wrapped over several.

A logistic regression over word pairs and triples names the licence family of a
paragraph or calls it unknown. It is trained on varied copies of short notices
and on ordinary paragraphs of the corpus. Its confidence is calibrated on held-out
copies. A prediction counts only if the paragraph also holds most of one of the
family's notices. What stands before and after that notice is then judged in the
same way, so a paragraph can hold several. Runs of lines that together hold most
of a notice are judged like paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import filled

# Usual short notices of each licence family, in their authors' recommended or common wording.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Licensed under either of Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "or MIT license",
        "SPDX-License-Identifier: MIT",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "SPDX-License-Identifier: ISC",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ],
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "EPL": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
        "SPDX-License-Identifier: EPL",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "SPDX-License-Identifier: CC-BY-3.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC",
    ],
    "CC0": [
        "This work is dedicated to the public domain under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ],
}
UNKNOWN = "unknown"
FAMILIES = [*NOTICES, UNKNOWN]

COPIES = 60
# Documents whose paragraphs serve as examples of ordinary text.
BACKGROUND_DOCUMENTS = 2000
# Those of their paragraphs that share word pairs with a notice and are trained on.
BACKGROUND_PARAGRAPHS = 5000
MIN_CONFIDENCE = 0.5
MIN_SIMILARITY = 0.75

WORDS = re.compile(r"[a-z0-9]+")
SPDX_TAG = "spdx-license-identifier:"


def words_of(line: str) -> list[str]:
    """Lower-cased words of a line; each licence of an SPDX expression gets a tag of its own."""
    line = line.lower()
    if SPDX_TAG in line:
        before, expression = line.split(SPDX_TAG, 1)
        line = before + SPDX_TAG + re.sub(r"\b(or|and)\b", f" {SPDX_TAG} ", expression)
    return WORDS.findall(line)


def grams(text: str) -> set[tuple[str, ...]]:
    """Word pairs and triples of a text, lower-cased."""
    words = WORDS.findall(text.lower())
    return {*zip(words, words[1:]), *zip(words, words[1:], words[2:])}


NOTICE_GRAMS = {family: [grams(n) for n in notices] for family, notices in NOTICES.items()}
COLUMNS = {g: i for i, g in enumerate(sorted(set().union(*(g for x in NOTICE_GRAMS.values() for g in x))))}


def notice_grams(text: str) -> set[tuple[str, ...]]:
    """Those word pairs and triples of a text that some notice has; a few, however long the text."""
    return grams_of_words(WORDS.findall(text.lower()))


def grams_of_words(words: list[str]) -> set[tuple[str, ...]]:
    """The same for a text given as lower-cased words."""
    return COLUMNS.keys() & zip(words, words[1:]) | COLUMNS.keys() & zip(words, words[1:], words[2:])


def words_around(words: list[str], family: str) -> list[list[str]]:
    """The words before and those after the family's notice that ``words`` hold.

    The notice is the one with most n-grams there; it takes the shortest run of words with all of them.
    """
    found = grams_of_words(words)
    near = [n for n in NOTICE_GRAMS[family] if len(found & n) >= MIN_SIMILARITY * len(n)]
    notice = max(near, key=lambda n: len(found & n))
    places = [(i, g) for i in range(len(words)) for g in (tuple(words[i : i + 2]), tuple(words[i : i + 3])) if g in notice]
    held, first, runs = Counter(), 0, []
    for at, gram in places:
        held[gram] += 1
        while held[places[first][1]] > 1:
            held[places[first][1]] -= 1
            first += 1
        if len(held) == len(found & notice):
            runs.append((at + len(gram) - places[first][0], places[first][0], at + len(gram)))
    _, start, end = min(runs)
    return [words[:start], words[end:]]


# Words that the lines between the first and the last of a wrapped notice may have.
WRAPPED_WORDS = 2 * max(len(WORDS.findall(n.lower())) for notices in NOTICES.values() for n in notices)


def wrapped_notices(text: str) -> list[tuple[int, int, set[tuple[str, ...]]]]:
    """Runs of lines that hold most of some notice, and more of it than without their first or last line.

    Gives the first and last line's number and the run's :func:`notice_grams`.
    Lines without words are passed over, so a notice may have blank lines.
    """
    words, lines = [], []
    for number, line in enumerate(text.split("\n")):
        if own := WORDS.findall(line.lower()):
            lines.append((number, len(words), len(words) + len(own)))
            words += own
    every = grams_of_words(words) if len(lines) > 1 else set()
    wanted = [n for notices in NOTICE_GRAMS.values() for n in notices if len(every & n) >= MIN_SIMILARITY * len(n)]
    useful, runs = set().union(*wanted), []
    for i, (first, start, after) in enumerate(lines if wanted else []):
        if not useful & grams_of_words(words[start : after + 2]):
            continue
        found = grams_of_words(words[start:after])
        for j in range(i + 1, len(lines)):
            last, begin, end = lines[j]
            if begin - after > WRAPPED_WORDS:
                break
            before, found = found, found | grams_of_words(words[max(start, begin - 2) : end])
            most = [n for n in wanted if len(found & n) >= max(MIN_SIMILARITY * len(n), len(before & n) + 1)]
            if most:
                rest = grams_of_words(words[after:end])
                if any(len(found & n) > len(rest & n) for n in most):
                    runs.append((first, last, found))
    return runs


def similarity(found: set[tuple[str, ...]], family: str) -> float:
    """Largest share of one of the family's notices that the text's n-grams cover."""
    return max(len(found & notice) / len(notice) for notice in NOTICE_GRAMS[family])


def features(texts: list[set[tuple[str, ...]]]) -> np.ndarray:
    """Rows of n-gram indicators of unit length, from the :func:`notice_grams` of each text."""
    rows = np.zeros((len(texts), len(COLUMNS)), np.float32)
    for row, found in zip(rows, texts):
        if columns := [COLUMNS[g] for g in found]:
            row[columns] = len(columns) ** -0.5
    return rows


class Classifier:
    """Multinomial logistic regression with a temperature fitted on held-out rows."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, held_out: np.ndarray, steps: int = 200):
        train, truth = rows[~held_out], np.eye(len(FAMILIES), dtype=np.float32)[labels[~held_out]]
        self.weights, self.bias = np.zeros((rows.shape[1], len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
        self.temperature = 1.0
        for _ in range(steps):
            error = (self.probabilities(train) - truth) / len(train)
            self.weights -= 20 * (train.T @ error + 1e-5 * self.weights)
            self.bias -= 20 * error.sum(axis=0)
        if held_out.any():
            losses = {}
            for self.temperature in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0):
                chance = self.probabilities(rows[held_out])[np.arange(held_out.sum()), labels[held_out]]
                losses[self.temperature] = -np.log(np.maximum(chance, 1e-12)).mean()
            self.temperature = min(losses, key=losses.get)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        margin = (rows @ self.weights + self.bias) / self.temperature
        chance = np.exp(margin - margin.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)


def train(background: list[str], paragraphs: int = BACKGROUND_PARAGRAPHS, seed: int = 0) -> Classifier:
    """Fit on notices with words left out and added, and on paragraphs that resemble no notice."""
    rng = np.random.default_rng(seed)
    ordinary = []
    for text in background:
        # The lines of a wrapped notice are no ordinary text.
        wrapped = {number for first, last, _ in wrapped_notices(text) for number in range(first, last + 1)}
        ordinary += [p for number, p in enumerate(text.split("\n")) if p.strip() and number not in wrapped]
    spare = " ".join(ordinary[:2000]).split() or ["text"]
    rows, labels = [], []
    for label, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = notice.split()
            for copy in range(COPIES):
                kept = [w for w in words if not copy or rng.random() > 0.1]
                around = [[spare[i] for i in rng.integers(len(spare), size=rng.integers(12))] if copy else [] for _ in range(2)]
                rows.append(notice_grams(" ".join([*around[0], *kept, *around[1]])))
                labels.append(label)
    most = len(rows) + paragraphs
    for paragraph in ordinary:
        # Without any n-gram of a notice, paragraphs are all the same row.
        if (found := notice_grams(paragraph)) and max(similarity(found, family) for family in NOTICES) < MIN_SIMILARITY / 2:
            rows.append(found)
            labels.append(len(NOTICES))
        if len(rows) >= most:
            break
    rows += [set()] * COPIES
    labels += [len(NOTICES)] * COPIES
    # Common n-grams of notices without the rest of one are not a notice either.
    names = list(COLUMNS)
    for _ in range(COPIES * 10):
        rows.append({names[i] for i in rng.choice(len(names), 2)})
        labels.append(len(NOTICES))
    return Classifier(features(rows), np.array(labels), rng.random(len(rows)) < 0.2)


def without_overlaps(notices: list[tuple]) -> list[tuple]:
    """Notices (row, first line, last line, family, confidence, similarity) without those on lines taken by better ones.

    Single lines come first and may hold several families, each given once; then come the most similar and the
    shortest runs. The last line's number is left out.
    """
    taken, named, kept = set(), set(), []
    for row, first, last, *rest in sorted(notices, key=lambda n: (n[2] > n[1], -n[5], n[2] - n[1], n[:2])):
        lines = {(row, number) for number in range(first, last + 1)}
        single = first == last and (row, first, rest[0]) not in named
        if single or not lines & taken:
            taken |= lines
            named.add((row, first, rest[0]))
            kept.append((row, first, *rest))
    return sorted(kept)


def find_notices(
    documents: DataFrame,
    background_documents: int = BACKGROUND_DOCUMENTS,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> DataFrame:
    """One row per paragraph and licence family with a notice there; a wrapped notice counts for its first line.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Paragraphs are lines, numbered from 0. Returns ``doc_id``, ``paragraph``,
    ``family``, ``confidence`` (of the classifier) and ``similarity`` (share of
    the nearest notice's word pairs and triples that the paragraph has). A run
    of lines counts where none of its lines holds a notice alone; of runs that
    overlap, the one most similar to its notice is given, then the shortest.

    The classifier sees ordinary text from at most ``background_documents``
    documents, chosen by a hash of their ids, and at most
    ``background_paragraphs`` of their paragraphs that resemble a notice. Null and empty texts have no
    notices, repeated rows are scanned each, and an empty table gives an empty
    result.
    """
    rows = documents.select("doc_id", filled("text").alias("text"))
    chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(background_documents)
    background = rows.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(background_documents)
    model = train([r.text for r in background.select("text").collect()], background_paragraphs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Place, n-grams and, for single lines, text of what is to be judged.
            parts, out = [], []
            for row, text in enumerate(batch.column(1)):
                for number, paragraph in enumerate(text.as_py().split("\n")):
                    # Without any n-gram of a notice, nothing speaks for a licence.
                    if own := grams_of_words(words_of(paragraph)):
                        parts.append(((row, number, number), own, paragraph))
                parts += [((row, first, last), own, None) for first, last, own in wrapped_notices(text.as_py())]
            while parts:
                left = []
                for start in range(0, len(parts), 4096):
                    judged = parts[start : start + 4096]
                    chance = model.probabilities(features([own for _, own, _ in judged]))
                    for (place, own, paragraph), best, sure in zip(judged, chance.argmax(axis=1), chance.max(axis=1)):
                        family = FAMILIES[best]
                        if family == UNKNOWN or sure < MIN_CONFIDENCE or (near := similarity(own, family)) < MIN_SIMILARITY:
                            continue
                        out.append((*place, family, float(sure), near))
                        for words in words_around(words_of(paragraph), family) if paragraph else []:
                            if own := grams_of_words(words):
                                left.append((place, own, " ".join(words)))
                parts = left
            out = without_overlaps(out)
            row, number, family, confidence, near = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(number, pa.int32()),
                    pa.array(family, pa.string()),
                    pa.array(confidence, pa.float64()),
                    pa.array(near, pa.float64()),
                ],
                ["doc_id", "paragraph", "family", "confidence", "similarity"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, paragraph int, family string, confidence double, similarity double")
