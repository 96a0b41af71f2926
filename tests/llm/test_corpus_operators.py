"""Corpus operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from math import exp, lgamma, log, log10, pi
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import licenses, mixing, near_duplicates, neighbours, packing, preferences, quality, scoring, secrets, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `row` int, `group` string, spans string"
WORDS = [a + b for a in "ka lo mi tu re sa no pi".split() for b in "ba do fi gu len mor tis vak".split()]


def made_up_documents() -> list[tuple]:
    """Random texts with exact and near copies, junk, and odd rows."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([5, 30, 80, 300]))) for _ in range(120)]
    for text in texts[:30]:
        words = text.split()
        words[len(words) // 2] = "Changed"
        texts += [text, " ".join(words), text.upper().replace(" ", "\n")]
    texts += ["same words here again and " * 40, "a\nb\na\n \n \nb", "x", "zwei Wörter", "  ", "", None, None, " ".join(WORDS) * 400]
    rows = [(i, t, ["en", "de", None][i % 3], "hot" if i % 3 else f"s{i % 7}", len(t or ""), 1, "g", None) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, texts[0], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_near_duplicates_equal_all_pairs(docs, rows):
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    sets = {}
    for doc_id, text in texts.items():
        w = words_of(text)
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 4 else {tuple(w)} - {()}
    group = {doc_id: doc_id for doc_id in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    left = near_duplicates.drop_near_duplicates(docs, shingle_words=4)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id IS NOT NULL").collect()) == sorted({v for v in group.values()})
    assert left.where("doc_id IS NULL").count() == 2


def test_index_finds_every_pair_within_the_distance():
    rng = np.random.default_rng(0)
    for _ in range(300):
        one = rng.integers(0, 2**16, near_duplicates.POSITIONS, np.uint64)
        other = one.copy()
        other[rng.choice(len(one), near_duplicates.FURTHEST, replace=False)] += np.uint64(1)
        keys = near_duplicates.index_keys(np.stack([one, other % np.uint64(2**16)]))
        assert set(keys[0]) & set(keys[1])


def test_quality_counts(docs, rows):
    found = quality.quality_verdicts(docs).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        want[doc_id, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered), failed] += 1
    assert Counter(tuple(r)[:7] for r in found) == want
    assert not any(r.kept and r.base_failed for r in found)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs).count() == sum(r.kept for r in found)


def test_outliers_of_a_group_are_rejected_and_others_kept(spark):
    rng = random.Random(5)
    plain = [" ".join(rng.choices(WORDS, k=200)) + "." for _ in range(400)]
    junk = [" ".join(w + rng.choice(["###", "$$$", "&&&"]) for w in rng.choices(WORDS, k=200)) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(plain + junk)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.quality_verdicts(df).where("kept").collect()}
    assert kept == set(range(400))


def test_robust_estimate_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(900, 5)) @ rng.normal(size=(5, 5)), rng.normal(size=(100, 5)) + 12])
    rows = spark.createDataFrame([("g", list(map(float, v))) for v in x], "`group` string, x array<double>")
    quartiles = np.quantile(x, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
    width, floor = (quartiles[2] - quartiles[0]) / 1.349, np.eye(5) * quality.LEAST_SPREAD**2
    mean, inverse = quartiles[1], np.linalg.inv(np.diag(width**2) + floor)
    for _ in range(quality.STEPS):
        distance = np.einsum("ni,ij,nj->n", x - mean, inverse, x - mean)
        core = x[distance <= np.quantile(distance, quality.CORE, method="inverted_cdf")]
        mean, inverse = core.mean(0), np.linalg.inv(np.cov(core.T, bias=True) + floor)
    found = quality.estimates(rows).first()
    assert np.allclose(found["mean"], mean, atol=0.02) and np.allclose(np.reshape(found["inverse"], (5, 5)), inverse, rtol=0.05, atol=0.05)


def test_secrets_by_pattern(spark):
    # Made-up credentials.
    texts = [
        'öö PassWord = "abc.DEF_12345" and token:short, api-key: no',
        "AKIA" + "Q7" * 8 + " " + "0123456789abcdef" * 2 + " secret=" + "0123456789abcdef" * 2,
        "token=secret=abcdefgh password: token : abcdefgh", "ſecret=abcdefghij", "", None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = {
        "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    good = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    for r in secrets.secret_digest(df).collect():
        text = texts[r.doc_id] or ""
        spans = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, k in enumerate(patterns) for m in re.finditer(patterns[k], text) if good[k](m)]
        joined = ",".join(x[2] for x in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), text
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(x[1] == i for x in spans) for i in range(3)]


def test_entropy_finds_random_strings_only(spark):
    # Made-up keys and harmless look-alikes.
    found = ["ghp Zq8Xv2LmT4bNc7RwY1kJ9dHs3F", "K3J9Q0ZX7W2M5T8V1B4N6PL then"]
    clean = ["550e8400-e29b-41d4-a716-446655440000", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1A", "superlongwordwithoutanydigitsinit", "/usr/local/lib/python/site/packages/2024"]
    df = spark.createDataFrame(list(enumerate([*found, *clean])), "doc_id long, text string")
    assert {r.doc_id for r in secrets.secret_digest(df).where("n_entropy > 0").collect()} == {0, 1}
    redacted = [r.text for r in secrets.redact_secrets(df).orderBy("doc_id").collect()]
    assert redacted == ["ghp [SECRET]", "[SECRET] then", *clean]


def test_a_secret_joined_to_a_known_one_is_found(spark):
    # Made-up credentials.
    access, key = "AKIA" + "Q7" * 8, "wJ4rXUtn7EMIxK7MDENGbPx8fiCYzT2qLs9Vh3Rd"
    texts = [f"use {access}/{key} here", f"use {key}/{access} here", f"use {access} here"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in secrets.redact_secrets(df).orderBy("doc_id").collect()] == ["use [SECRET] here"] * 3
    assert [r.n_entropy for r in secrets.secret_digest(df).orderBy("doc_id").collect()] == [1, 1, 0]


def test_packing_places_everything_without_conflicts(docs, rows):
    capacity = 500
    found = packing.pack(docs, capacity).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, r.end))
        bins[r.cell, r.bin].append(r)
    sizes = defaultdict(list)
    for doc_id, text, *_ in rows:
        sizes[doc_id].append(len((text or "").encode()) + 1)
    for doc_id, own in sizes.items():
        assert sum(e - s for s, e in pieces[doc_id]) == sum(own)
    source = {r[0]: r[3] for r in rows}
    for held in bins.values():
        held.sort(key=lambda r: r.offset)
        at = 0
        for r in held:
            assert r.offset == at
            at += r.end - r.start
        assert at <= capacity and all(len(r.content) == r.end - r.start for r in held)
        named = [source[r.doc_id] for r in held if source[r.doc_id] is not None]
        assert len(named) == len(set(named))


def test_packing_keeps_texts_and_does_not_depend_on_order(docs, rows):
    one, other = ({tuple(r) for r in packing.pack(d, 300).collect()} for d in (docs, docs.orderBy(F.rand(1))))
    assert one == other
    texts = defaultdict(list)
    for r in sorted(one, key=lambda r: r[4]):
        texts[r[3]].append(r[6])
    seen = Counter(r[0] for r in rows)
    assert all(b"".join(texts[doc_id]) == (text or "").encode() + b"\0" for doc_id, text, *_ in rows if seen[doc_id] == 1)


def test_packing_takes_the_tightest_compatible_bin():
    rng = random.Random(1)
    bins, free, marks = packing.Bins(100, 400, 70), [], []
    for size in sorted((rng.randint(1, 99) for _ in range(400)), reverse=True):
        mark = rng.randrange(70)
        fits = [(room, b) for b, room in enumerate(free) if room >= size and mark not in marks[b]]
        one, offset = bins.put(size, [mark])
        if not fits:
            assert one == len(free)
            free.append(100)
            marks.append(set())
        else:
            assert free[one] == min(fits)[0] and mark not in marks[one]
        assert offset == 100 - free[one]
        free[one] -= size
        marks[one].add(mark)


def test_shards_are_even_gapless_and_stable(docs, rows, spark):
    found = sharding.shard_documents(docs, 7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text_crc32 == crc32(texts[r.doc_id].encode()) for r in found if r.doc_id is not None and texts[r.doc_id] is not None)
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    old, new = (sharding.shard_documents(many, n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (10, 11))
    assert old.join(new, "doc_id").where("s10 <> s11").count() < 20_000 * 0.25


def test_scores(docs, rows):
    found = scoring.score_documents(docs).collect()
    out = lambda doc_id: doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2
    counts = Counter(w for r in rows if not out(r[0]) for w in [*words_of(r[1]), None])
    total, distinct = sum(counts.values()), len(counts)
    want = defaultdict(list)
    for doc_id, text, *_ in rows:
        w = [*words_of(text), None]
        base = sum(log10((counts[x] + 1) / (total + distinct + 1)) for x in w)
        want[doc_id].append((len(w), sum(counts[x] > 0 for x in w), base))
    for r in found:
        assert r.held_out == out(r.doc_id) and r.train_tokens == total and r.score < 0
        assert any((r.n_tokens, r.n_known) == x[:2] and abs(r.base_score - x[2]) < 1e-6 * (1 - x[2]) for x in want[r.doc_id])
    unseen = [r.bits_per_byte for r in found if r.held_out and r.n_tokens > 50]
    assert unseen and max(unseen) < 3.5


def plain_tree_score(texts: list[bytes], text: bytes) -> float:
    """The log10 probability of `text` by one context tree for each decision, walked node by node."""
    def steps(text: bytes):
        data = bytes(5) + text + bytes(1)
        for at in range(5, len(data)):
            for level in range(8):
                yield (level, data[at] >> (8 - level)), data[at - 5 : at], (data[at] >> (7 - level)) & 1

    counts = defaultdict(lambda: [0, 0])
    for learnt in texts:
        for decision, before, bit in steps(learnt):
            for depth in range(6):
                counts[decision, before[5 - depth :]][bit] += 1
    children = defaultdict(list)
    for decision, context in counts:
        if context:
            children[decision, context[1:]].append((decision, context))

    def logs(node) -> tuple[float, float]:
        """Of the node's own estimator, and weighted with the nodes below."""
        zeros, ones = counts[node]
        own = lgamma(zeros + 0.5) + lgamma(ones + 0.5) - log(pi) - lgamma(zeros + ones + 1)
        if len(node[1]) == 5:
            return own, own
        return own, np.logaddexp(own, sum(logs(child)[1] for child in children[node])) - log(2)

    total = 0.0
    for decision, before, bit in steps(text):
        chance, left, last = 0.0, 1.0, 0.5
        for depth in range(6):
            node = decision, before[5 - depth :]
            if node not in counts:
                break
            own, weighted = logs(node)
            stop = 1.0 if depth == 5 else exp(own - log(2) - weighted)
            last = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
            chance, left = chance + left * stop * last, left * (1 - stop)
        chance += left * last
        total += log10(chance if bit else 1 - chance)
    return total


@pytest.mark.parametrize("frequent", [1 << 20, 5])
def test_tree_scores_equal_a_plain_tree(spark, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT_RUNS", frequent)
    monkeypatch.setattr(scoring, "TASK_RUNS", 20)
    texts = ["abracadabra " * 3, "abba", "", "Über abra", "cadabra öö", None, "zzz", "abra abba", "bar", "crab", "a b r a"]
    found = scoring.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    lower = [(t or "").encode().lower() for t in texts]
    learnt = [lower[r.doc_id] for r in found if not r.held_out]
    assert 0 < len(learnt) < len(texts)
    for r in found:
        assert abs(r.score - plain_tree_score(learnt, lower[r.doc_id])) < 1e-6


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.normal(size=(300, 16)))
    vectors += [vectors[0] * 3 + rng.normal(size=16) * 0.05 for _ in range(60)] + [vectors[i] + rng.normal(size=16) * 0.1 for i in range(5, 25)]
    data = [(i, list(map(float, v)), 1) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, []]
    df = spark.createDataFrame([*data, *((1000 + i, v, None) for i, v in enumerate(odd)), (None, data[0][1], 1)], "vec_id long, embedding array<double>, n_links int")
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in neighbours.near_duplicate_vectors(df).collect()}
    assert len(found) == len(data) + len(odd) + 1
    assert [found[i].n_links for i in range(len(data))] == (linked.sum(1) - 1).tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert all(found[i].component_id == min(np.flatnonzero(linked[i])) for i in range(300, 360))


def test_pairs_beside_a_large_group_are_found(spark, monkeypatch):
    # Cells as narrow as those of millions of vectors.
    monkeypatch.setattr(neighbours, "CELL_SIZE", 0.05)
    rng = np.random.default_rng(5)
    one = rng.normal(size=(400, 24))
    one /= np.linalg.norm(one, axis=1)[:, None]
    across = rng.normal(size=one.shape)
    across -= (across * one).sum(1)[:, None] * one
    across /= np.linalg.norm(across, axis=1)[:, None]
    pairs = np.concatenate([one, 0.96 * one + np.sqrt(1 - 0.96**2) * across])
    group = np.concatenate([np.repeat(pairs[:1], 300, 0), pairs[0] + rng.normal(size=(300, 24)) * 0.01])
    vectors = np.concatenate([pairs, group])
    linked = (u := vectors / np.linalg.norm(vectors, axis=1)[:, None]) @ u.T >= 0.95
    data = [(i, list(map(float, v))) for i, v in enumerate(vectors)] + [(5000, [1.0, 2.0])]
    found = {r.vec_id: r.n_links for r in neighbours.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    right = [found[i] == linked[i].sum() - 1 for i in range(len(vectors))]
    assert np.mean(right[:800]) >= 0.95 and np.mean(right[800:]) >= 0.95
    assert all(found[i] <= linked[i].sum() - 1 for i in range(len(vectors))) and found[5000] == 0


def test_incomplete_links_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_ROUNDS", 1)
    monkeypatch.setattr(neighbours, "passes", lambda truth, known: False)
    with pytest.raises(RuntimeError):
        neighbours.near_duplicate_vectors(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>"))


def test_preferences(spark):
    # Made-up chat turns.
    shared = [(0, "system", "be brief"), (1, "user", "hi <|end|>"), (2, "assistant", None)]
    sides = {"chosen": [*shared, (3, "user", "more"), (4, "assistant", "yes")], "rejected": [*shared, (3, "user", "more"), (4, "assistant", "no")]}
    data = [("p", side, *turn, 0) for side, turns in sides.items() for turn in turns] + [("q", "chosen", 0, "user", "x", 0)]
    found = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(data, "pair_id string, side string, turn int, role string, text string, prompt int")).collect()}
    p, q = found["p"], found["q"]
    assert p.n_shared == 4 and p.prompt.count(preferences.START) == 4 and "hi < |end|>" in p.prompt
    assert p.chosen == "<|turn|>assistant\nyes<|end|>\n" and [p.chosen[a:b] for a, b in p.chosen_mask] == ["yes<|end|>\n"]
    assert [p.rejected[a:b] for a, b in p.rejected_mask] == ["no<|end|>\n"]
    assert (q.n_shared, q.prompt, q.rejected) == (0, "", "") and q.chosen


def test_licences(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [
        ("a/LICENSE", mit), ("a/x.py", "plain code"), ("a/b/c/y.py", ""), ("a/b/LICENSE.txt", f"text\n{apache}\nmore text"),
        ("a/b/z.py", f"code\n{mit}"), ("d/w.py", None), (None, "none"), ("d/w.py", None), ("LICENSED/v.py", "no licence version of the work"),
    ]
    df = spark.createDataFrame([(p, i, t, 1) for i, (p, t) in enumerate(files)], "path string, doc_id long, text string, licence int")
    found = {r.doc_id: (r.licence, r.origin) for r in licenses.file_licences(df).collect()}
    own, up = "own", "inherited"
    assert [found[i] for i in range(len(files))] == [
        ("MIT", own), ("MIT", up), ("Apache-2.0", up), ("Apache-2.0", own), ("MIT", own), (None, None), (None, None), (None, None), (None, None),
    ]


WRAPPED = """#!/bin/sh
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
echo done
"""
WHOLE_MIT = """MIT License

Copyright (c) 2020 Acme

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
THIRD = """3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
WHOLE_APACHE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.
"""


@pytest.mark.parametrize("text, licence", [
    (WRAPPED, "GPL-3.0"), (WRAPPED.replace("version 3", "version 2"), "GPL-2.0"), (WHOLE_MIT, "MIT"), (WHOLE_APACHE, "Apache-2.0"),
    (BSD + DISCLAIMER, "BSD-2-Clause"), (BSD + THIRD + DISCLAIMER, "BSD-3-Clause"), ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "GPL-3.0"),
    ("// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"), ("The MIT License", "MIT"),
    ("Copyright 2020 Acme. Licensed under the Apache License, Version 2.0.", "Apache-2.0"), ("the licence of the software is a work in public", None),
])
def test_licence_texts_and_headers(text, licence):
    assert licenses.Matcher(licenses.TEMPLATES, 0.75).best(text.encode())[1] == licence


def test_stretches_equal_a_plain_cosine():
    rng = random.Random(2)
    templates = [("one", "a b c d e a"), ("two", "a b f"), ("three", "g a h i j k l m")]
    matcher = licenses.Matcher(templates, 0.5)
    having = Counter(w for _, t in templates for w in set(t.split()))
    idf = lambda w: np.log(4 / (1 + having[w])) + 1
    weigh = lambda words: {w: n * idf(w) for w, n in Counter(words).items()}
    for _ in range(300):
        words = rng.choices("abcdefghijklmxyz", k=rng.choice([1, 3, 9, 40]))
        scores = {}
        for name, template in templates:
            own, size = weigh(template.split()), len(template.split())
            for at in range(max(1, len(words) - size + 1)):
                part = weigh(words[at : at + size])
                dot = sum(part.get(w, 0) * v for w, v in own.items())
                cosine = dot / np.sqrt(sum(v * v for v in own.values()) * sum(v * v for v in part.values()))
                scores[name] = max(scores.get(name, 0), cosine)
        similarity, name = matcher.best(" ".join(words).encode())
        best = max(scores.values())
        assert abs(similarity - best * (best >= 0.5)) < 1e-6 and (name is None or abs(scores[name] - best) < 1e-6)


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(4)
    kinds = [rng.choice(["good", "good", "good", "poor", "toxic"]) for _ in range(600)]
    extra = {"good": "", "poor": " | & | #", "toxic": " idiot scum"}
    texts = [(i, " ".join(rng.choices(WORDS, k=60)) + extra[k]) for i, k in enumerate(kinds)]
    df = spark.createDataFrame([*texts, (700, None), (None, "x"), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k != "poor"), int(k == "toxic")) for i, k in enumerate(kinds[:300])] + [(None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    targets = {"good": 0.9, "poor": 0.08, "toxic": 0.02}
    found = mixing.mixing_rates(df, labels, targets, 1.2).collect()
    total = sum(r.n_tokens for r in found) * 1.2
    assert len(found) == 602 and all(r.rate >= 0 for r in found)
    for domain, part in targets.items():
        assert abs(sum(r.n_tokens * r[domain] * r.rate for r in found) / total - part) < 0.01
    right = sum(max(mixing.DOMAINS, key=lambda d: r[d]) == kinds[r.doc_id] for r in found if r.doc_id is not None and 300 <= r.doc_id < 600)
    assert right > 285
    mixed = mixing.mix(df, labels, targets, 1.2)
    assert mixed.columns == df.columns and mixed.where("doc_id < 600").distinct().count() > 330
    names = ["domain", "copies", "of", "row", "rate", "scope", "tokens", "lang"]
    wide = df.limit(50).select("*", *(F.lit("x").alias(name) for name in names))
    assert mixing.mix(wide, labels, targets).columns == wide.columns


def test_mixing_knows_rare_toxic_words_of_a_small_language(spark):
    rng = random.Random(6)
    # Made-up insults, each in few documents.
    insults = {"en": ["idiot", "scum"], "xx": [f"zz{w}" for w in WORDS[:20]]}
    data = []
    for i in range(3000):
        lang, toxic = "xx" if i % 5 == 0 else "en", rng.random() < 0.2
        text = rng.choices(WORDS, k=60) + (rng.choices(insults[lang], k=4) if toxic else [])
        data.append((i, " ".join(text), lang, int(toxic)))
    df = spark.createDataFrame(data, "doc_id long, text string, lang string, toxic int")
    labels = df.where("doc_id < 2000").select("doc_id", F.lit(1).alias("quality"), "toxic")
    rates = mixing.mixing_rates(df.drop("toxic"), labels, {"good": 0.99, "toxic": 0.01}).withColumnRenamed("toxic", "found")
    new = rates.join(df, "doc_id").where("doc_id >= 2000 AND lang = 'xx'").collect()
    assert sum((r.found > 0.5) == bool(r.toxic) for r in new) > 0.95 * len(new)


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicates, near_duplicates.drop_near_duplicates, quality.quality_verdicts, quality.keep_good, secrets.secret_digest,
    secrets.redact_secrets, packing.pack, sharding.shard_documents, scoring.score_documents,
])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


def test_empty_tables_of_other_operators(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    docs, labels = empty("doc_id long, text string"), empty("doc_id long, quality int, toxic int")
    assert mixing.mix(docs, labels, {"good": 1.0}).count() == 0
    assert neighbours.near_duplicate_vectors(empty("vec_id long, embedding array<float>")).count() == 0
    assert preferences.format_preferences(empty("pair_id long, side string, turn int, role string, text string")).count() == 0
    assert licenses.file_licences(empty("path string, doc_id long, text string")).count() == 0
