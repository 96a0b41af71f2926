"""All stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline

SYLLABLES = "ka lo mi tu re sa no pi ba do fi gu".split()


def test_stages_from_documents_to_sequences(spark, scratch):
    rng = random.Random(7)
    words = ["".join(rng.choices(SYLLABLES, k=rng.choice([2, 3]))) for _ in range(600)]
    texts = [" ".join(rng.choices(words, k=120)) + "." for _ in range(300)]
    # Made-up credentials, a copy, junk and odd rows.
    secret = "AKIA" + "Q7" * 8
    texts[:20] = [f"{t} key {secret} and password=hunter2hunter2" for t in texts[:20]]
    texts += [texts[50], "", None, "too short", "same five words again here " * 30]
    columns = "doc_id long, text string, lang string, source string, n_chars long, domain string, copies int, `of` int"
    rows = [(i, t, "en", f"s{i % 40}", len(t or ""), "d", 1, 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 300, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.cell, r.bin].append(r)
    whole = [b"".join(r.content for r in sorted(held, key=lambda r: r.offset)) for held in sequences.values()]
    assert whole and max(map(len, whole)) <= 4096
    everything = b"".join(whole)
    assert secret.encode() not in everything and b"hunter2hunter2" not in everything and b"[SECRET]" in everything
    kept = {r.doc_id for r in pieces}
    assert len(kept & set(range(300))) > 200 and not kept & {300, 301, 302, 303, 304}
    assert texts[100].encode() in everything or 100 not in kept
