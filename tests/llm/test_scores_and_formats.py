"""Classifiers, licence scan, chat windows, nearest vectors and archive audits on small rows.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import chat, licences, neighbours, quality, toxicity, warc
from churnscope.llm.labelled import labelled_sample

DOCUMENTS = "doc_id bigint, text string, score string, document string"


def made_up_texts(count: int, seed: int) -> list[tuple[str, int, int]]:
    """Invented prose with a quality and a toxicity label; rude words and repeated words set them."""
    rng = random.Random(seed)
    parts = ["ba", "lo", "mi", "ter", "an", "do", "res", "ki"]
    rows = []
    for i in range(count):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.choice([12, 60, 200]))]
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        if toxic:
            for _ in range(len(words) // 20 + 1):
                words[rng.randrange(len(words))] = rng.choice(["fool", "rubbish", "halfwit"])
        if not good:
            words = [w for w in words for _ in range(4)]
        rows.append((" ".join(words), good, toxic))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    rows = made_up_texts(360, 1)
    odd = [(900, None, "x", "y"), (901, "", None, None), (None, "no id", None, None), (0, rows[0][0], "x", "y")]
    documents = [(i, r[0], "own", "own") for i, r in enumerate(rows)] + odd + [odd[0]]
    labels = [(i, r[1], r[2]) for i, r in enumerate(rows) if i < 240] + [(5, None, None), (None, 1, 1), (7777, 1, 0)]
    return (
        spark.createDataFrame(documents, DOCUMENTS).repartition(4).cache(),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
        rows,
    )


@pytest.mark.parametrize("module, label", [(quality, 1), (toxicity, 2)])
def test_classifiers_tell_unseen_documents_apart(labelled, module, label):
    documents, labels, rows = labelled
    scored = module.score_documents(documents, labels).collect()
    assert Counter(r.doc_id for r in scored) == Counter(r.doc_id for r in documents.collect())
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= module.THRESHOLD) for r in scored)
    unseen = [(r.predicted, rows[r.doc_id][label]) for r in scored if r.doc_id is not None and 240 <= r.doc_id < 360]
    assert sum(a == b for a, b in unseen) >= 0.9 * len(unseen)


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_without_rows_or_labels(labelled, module):
    documents, labels, _ = labelled
    assert module.score_documents(documents.limit(0), labels).count() == 0
    assert len({r.score for r in module.score_documents(documents, labels.limit(0)).collect()}) == 1


def test_dropping_toxic_documents_keeps_clean_rows_whole(labelled):
    documents, labels, rows = labelled
    left = toxicity.drop_toxic(documents, labels)
    assert left.columns == documents.columns
    ids = Counter(r.doc_id for r in left.collect())
    assert ids[900] == 2 and ids[901] == 1 and ids[None] == 1
    clean = [i for i, r in enumerate(rows) if not r[2]]
    assert sum(i in ids for i in clean) >= 0.9 * len(clean)


def test_network_slopes_match_differences():
    words = ["lamp", "river", "stone", "cloud", "leaf"]
    network = toxicity.Network({"lamp": 0.5, "leaf": -0.2}, seed=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows = np.full((3, toxicity.WINDOW), -1)
    windows[0, :7], windows[1, :2], windows[2, :] = [0, 1, 2, 3, 4, 0, 1], [4, 4], 2
    truth = np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        p = network.score(network.gates(network.inputs(words)), windows).astype(np.float64)
        return -(truth * np.log(p) + (1 - truth) * np.log(1 - p)).mean()

    slopes = network.slopes(words, windows, truth)
    for name, weight in network.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        old, step = weight[place], 0.02
        weight[place] = old + step
        up = loss()
        weight[place] = old - step
        down = loss()
        weight[place] = old
        assert slopes[name][place] == pytest.approx((up - down) / (2 * step), rel=0.05, abs=2e-4), name


def test_windows_cover_every_word():
    lengths = np.array([0, 1, toxicity.WINDOW, toxicity.WINDOW + 1, 500])
    positions, document = toxicity.windows_of(lengths)
    assert set(positions[positions >= 0]) == set(range(lengths.sum()))
    assert 0 not in document and Counter(document)[2] == 1 and Counter(document)[3] == 2


def test_licence_notices_are_found_and_named(spark):
    prose = "The lamp stood on the table.\nUnder the terms of the game, a public vote was held.\nA licence to fish"
    rows, expected = [], Counter()
    for i, (family, notices) in enumerate(licences.NOTICES.items()):
        rows.append((i, "\n".join([prose, *notices, "The end."]), None, None))
        expected.update((i, 3 + k, family) for k in range(len(notices)))
    rows += [(100 + i, f"{prose} {i}", None, None) for i in range(50)] + [(200, None, None, None), (201, "", None, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = licences.find_notices(documents).collect()
    assert Counter((r.doc_id, r.paragraph, r.family) for r in found) == expected
    assert licences.find_notices(documents.limit(0)).count() == 0


def test_wrapped_licence_notices_are_found_once(spark):
    """The notices have their usual wording and line breaks; the text around them is made up."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or"""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
    narrow = "\n".join(mit.split())
    prose = "The lamp stood on the table.\nUnder the terms of the game, a public vote was held.\nA copy of the file"
    texts = {"MIT": [mit, narrow], "BSD": [bsd], "GPL": [gpl], "Apache-2.0": [apache]}
    rows, expected = [], Counter()
    for family, notices in texts.items():
        for notice in notices:
            for gap in ("\n", "\n\n"):
                expected[len(rows), 2 + len(gap), family] += 1
                rows.append((len(rows), gap.join([prose, notice, prose]), None, None))
    expected.update([(len(rows), 0, "MIT"), (len(rows), 4, "GPL"), (len(rows), 7, "BSD")])
    rows.append((len(rows), "\n".join([mit, gpl, bsd]), None, None))
    rows += [(100 + i, "\n".join([prose] * 30), None, None) for i in range(5)]
    found = licences.find_notices(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter((r.doc_id, r.paragraph, r.family) for r in found) == expected


def test_gnu_licences_are_told_apart(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify{}it under the terms of the GNU {}General Public"
        "{}License as published by the Free Software Foundation, either version 3 of the License, or any later version."
    )
    rows, expected = [], Counter()
    for family, name in {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}.items():
        for work in ("program", "library", "file"):
            for gap in (" ", "\n"):
                expected[len(rows), 0, family] += 1
                rows.append((len(rows), header.format(work, gap, name, gap), None, None))
    found = licences.find_notices(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter((r.doc_id, r.paragraph, r.family) for r in found) == expected


def test_tags_and_lines_with_several_licences(spark):
    """Tags and notices as source files have them; the text around them is made up."""
    lines = {
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)": {"GPL", "BSD"},
        "/* SPDX-License-Identifier: Apache-2.0 OR MIT */": {"Apache-2.0", "MIT"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL"},
        "SPDX-License-Identifier: CC-BY-SA-4.0": {"CC-BY-SA"},
        "SPDX-License-Identifier: Zlib": set(),
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": {"Apache-2.0", "MIT"},
        "The lamp is old. Licensed under the Apache License, Version 2.0. Parts are released under the MIT License.": {"Apache-2.0", "MIT"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "A river of identifiers, and a license to fish or to sail.": set(),
    }
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    epl = """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0"""
    rows = [(i, f"The lamp stood there.\n{line}\nThe end.", None, None) for i, line in enumerate(lines)]
    expected = Counter((i, 1, family) for i, families in enumerate(lines.values()) for family in families)
    rows += [(50, isc, None, None), (51, epl, None, None)]
    expected.update([(50, 0, "ISC"), (51, 0, "EPL")])
    found = licences.find_notices(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter((r.doc_id, r.paragraph, r.family) for r in found) == expected


def made_up_conversations() -> list[tuple]:
    """Invented turns with control strings, empty and null texts, odd roles and repeated rows."""
    rng = random.Random(2)
    odd = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>hi", "back\\slash \\<|", None, "", "a\nb <\\|", "\\"]
    rows = []
    for conversation in range(12):
        if conversation % 2:
            rows.append((conversation, 0, "system", "be brief " * (conversation * 3)))
        for turn in range(1, rng.choice([2, 9, 40])):
            text = rng.choice(odd) if rng.random() < 0.3 else "word " * rng.randint(1, 30)
            rows.append((conversation, turn, ["assistant", "user"][turn % 2], text))
    rows += [(50, 0, "system", "alone"), (51, None, None, "no turn"), (51, 1, "tool", "x" * 3000 + " y" * 200)]
    rows += [(None, 3, "assistant", "no id"), (52, 1, "assistant", "twice"), (52, 1, "assistant", "twice")]
    return rows


@pytest.mark.parametrize("budget, history", [(2048, 512), (80, 20), (80, 0)])
def test_chat_windows_read_back_exactly(spark, budget, history):
    rows = made_up_conversations()
    schema = "conv_id bigint, turn bigint, role string, text string"
    windows = chat.format_windows(spark.createDataFrame(rows, schema).repartition(3), budget, history).cache()
    conversations = defaultdict(list)
    for row in rows:
        conversations[row[0]].append((-1 if row[1] is None else row[1], row[2] or "", row[3] or ""))
    expected = {}
    for name, turns in conversations.items():
        turns.sort()
        learned = "".join(t for _, r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for _, r, t in turns)
        hashes = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learned)]
        expected[name] = (len(turns), hashes[0], len(learned), hashes[1])
    found = {
        r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
        for r in chat.conversation_digests(windows).collect()
    }
    assert found == expected
    for row in windows.collect():
        turns = row.formatted.split(chat.TURN)[1:]
        system = conversations[row.conv_id][0][1] == "system"
        assert not system or turns[0].startswith("system")
        tokens = [len(chat_words(t.split(chat.TEXT)[1][: -len(chat.END)])) + chat.TURN_TOKENS for t in turns]
        fresh = tokens[row.repeated_turns :]
        assert sum(tokens[system and 1 : row.repeated_turns]) <= history
        assert len(fresh) <= 1 + system or sum(tokens) <= budget * 1.5
    assert (windows.agg(F.sum("repeated_turns")).first()[0] > 0) == (budget < 100)
    assert chat.format_windows(spark.createDataFrame([], schema)).count() == 0


def chat_words(text: str) -> list[str]:
    import regex

    return regex.findall(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}\\]", text)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    points = {i: (centres[i % 20] + rng.normal(size=16) * 0.3).tolist() for i in range(1500)}
    points[7] = points[3]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = list(points.items()) + [(5000 + i, v) for i, v in enumerate(bad)] + [(None, points[0]), (3, points[3])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, 10, shard_rows=400, query_rows=20).collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for query in range(0, 1500, 50):
        best = sorted((np.linalg.norm(np.subtract(points[query], v)), i) for i, v in points.items() if i != query)[:10]
        got = by_query[query]
        assert got == sorted(got) and len(got) == 10
        for score, i in got:
            assert score == pytest.approx(np.linalg.norm(np.subtract(points[query], points[i])))
        hits += len({i for _, i in got} & {i for _, i in best})
    assert len(by_query) == 30 and hits >= 0.9 * 300
    few = neighbours.nearest_neighbours(table.filter("vec_id < 4"), F.col("vec_id") == 0, 10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_nearest_of_many_equal_vectors_are_those_with_the_smallest_ids(spark):
    rng = np.random.default_rng(6)
    same = rng.normal(size=16)
    points = {int(i): same.tolist() for i in rng.permutation(3000)}
    points |= {3000 + i: (same + 5 + rng.normal(size=16)).tolist() for i in range(500)}
    points[4000] = (same + 0.1).tolist()
    table = spark.createDataFrame(list(points.items()), "vec_id bigint, embedding array<double>")
    asks = F.col("vec_id").isin(4, 1500, 2999, 4000)
    found = neighbours.nearest_neighbours(table, asks, 10, shard_rows=2000).orderBy("query_id", "rank").collect()
    for query in (4, 1500, 2999, 4000):
        assert [r.vec_id for r in found if r.query_id == query] == [i for i in range(11) if i != query][:10]


def test_archive_audit_finds_exactly_the_damage(spark):
    pages = [(i, f"http://site.example/{i}", "text " * (i % 90)) for i in range(300)]
    pages += [(None, None, None), pages[0], pages[0]]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    records = warc.page_records(table, records_per_file=40).cache()
    rows = [tuple(r) for r in records.collect()]
    files = defaultdict(list)
    for file, offset, record in rows:
        files[file].append((offset, len(record)))
        head, body = bytes(record).split(b"\r\n\r\n", 1)
        assert int(head.rsplit(b": ", 1)[1]) == len(body) - 4
    for parts in files.values():
        parts.sort()
        assert all(a[0] + a[1] == b[0] for a, b in zip(parts, parts[1:])) and parts[0][0] == 0
    assert warc.compare_replicas(records, records.repartition(7)).count() == 0
    # A made-up damaged replica: some records changed, lost or added.
    damaged, expected = [], set()
    for i, (file, offset, record) in enumerate(sorted(rows)):
        if i % 50 == 1:
            damaged.append((file, offset, bytes(record)[:-1] + b"?"))
            expected.add((file, offset, "changed"))
        elif i % 50 == 2:
            expected.add((file, offset, "missing"))
        else:
            damaged.append((file, offset, bytes(record)))
    damaged.append(("new.warc", 0, b"new"))
    expected.add(("new.warc", 0, "added"))
    other = spark.createDataFrame(damaged, "file string, offset bigint, record binary")
    found = warc.compare_replicas(records, other).collect()
    assert {(r.file, r.offset, r.state) for r in found} == expected and len(found) == len(expected)
    assert warc.compare_replicas(records.limit(0), records.limit(0)).count() == 0


def test_rude_words_are_found_in_text_without_spaces():
    rng = random.Random(9)
    characters = [chr(0x4E00 + 7 * i) for i in range(150)]

    def text(toxic: bool) -> str:
        # Invented sentences of random characters; two characters in a row stand for the rude word.
        sentences = ["".join(rng.choices(characters, k=rng.randint(20, 60))) for _ in range(rng.choice([1, 4]))]
        return "\u3002".join(sentences[:-1] + [sentences[-1][:9] + ("\u7b28\u86cb" if toxic else "") + sentences[-1][9:]])

    labels = [int(i % 3 == 0) for i in range(400)]
    texts = [text(label == 1) for label in labels]
    scores = toxicity.Scorer(toxicity.train(texts[:300], labels[:300])).score(texts[300:])
    assert np.mean((scores >= toxicity.THRESHOLD) == np.array(labels[300:])) >= 0.95


def test_learned_texts_are_bounded(spark, labelled):
    documents, labels, _ = labelled
    long = spark.createDataFrame([(1, "word " * 5_000, None, None), (2, "a", None, None)], DOCUMENTS)
    texts, _ = labelled_sample(documents.unionByName(long), labels, "toxic", 20, 2_000)
    assert 0 < len(texts) <= 40 and max(map(len, texts)) <= 2_000


def test_very_long_text_scores_as_its_best_window(monkeypatch):
    rows = made_up_texts(120, 4)
    network = toxicity.train([r[0] for r in rows], [r[2] for r in rows], epochs=2)
    rng = random.Random(8)
    clean = rng.choices([w for text, _, toxic in rows if not toxic for w in text.split()], k=toxicity.BLOCK_WORDS + 70_000)
    clean[toxicity.BLOCK_WORDS + 60_001] = "halfwit"
    # Every window of the text, cut out by hand.
    scorer, windows = toxicity.Scorer(network), []
    near = toxicity.BLOCK_WORDS + 60_001 - toxicity.WINDOW
    for start in range(0, len(clean), toxicity.STEP):
        if near <= start <= near + toxicity.WINDOW or start < 2_400:
            windows.append(" ".join(clean[start : start + toxicity.WINDOW]))
    whole = scorer.score([" ".join(clean)])[0]
    assert whole >= max(scorer.score(windows)) - 1e-6
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 10**9)
    assert scorer.score([" ".join(clean)])[0] == pytest.approx(whole, abs=1e-6)
