"""The recall report against pairs compared in Python."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

from tests.conftest import data_root
from tierline.llm.recall import near_duplicate_recall, sequences

SCHEMA = "doc_id long, text string, edited_from long, lang string"


def runs_of_five(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def planted(rows: list[tuple]) -> Counter:
    """Near-duplicates among rows and their originals, by band of similarity."""
    sets = {row[0]: runs_of_five(row[1]) for row in rows}
    pairs = {frozenset((row[0], row[2])) for row in rows if row[2] in sets and row[2] != row[0]}
    found = Counter()
    for a, b in pairs:
        common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if common and common * 100 >= union * 80:
            found[min(95, common * 20 // union * 5)] += 1
    return found


def test_table_of_edited_texts(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "edited_documents.parquet"))
    expected = planted([tuple(r) for r in docs.select("doc_id", "text", "edited_from").collect()])
    found = near_duplicate_recall(docs).collect()
    assert {r.similarity_from: r.planted_pairs for r in found} == expected and len(expected) == 4
    assert sum(r.found_pairs for r in found) >= 0.97 * sum(r.planted_pairs for r in found)
    assert all(r.recall == r.found_pairs / r.planted_pairs for r in found)


def test_odd_rows(spark):
    """Made-up texts: capitals and marks changed, edited from each other, from themselves, from none, and too short."""
    words = random.Random(3).choices(["été", "Zoë", "x1", "ball", "river", "stone", "ÅNGSTRÖM", "७"], k=200)
    text = " ".join(words)
    rows = [
        (1, text, 2, "a"),
        (2, "- " + ", ".join(words).upper() + "!", 1, "b"),
        (3, text, 3, None),
        (4, text, 99, None),
        (5, None, 1, None),
        (6, "", 5, None),
        (7, "one two three four", None, None),
        (8, "one two three four", 7, None),
        (9, " ".join(words[:170]), 1, None),
    ]
    found = near_duplicate_recall(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.similarity_from: r.planted_pairs for r in found} == planted(rows)
    assert sum(r.planted_pairs for r in found) == sum(r.found_pairs for r in found) == 2
    assert near_duplicate_recall(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_of_a_long_text_take_time_in_proportion(spark):
    """A made-up text of 60,000 words, which takes minutes if it is split again for each run."""
    text = " ".join(map(str, range(60_000)))
    began = time.monotonic()
    [row] = spark.createDataFrame([(text,)], "text string").select(sequences("text").alias("runs")).selectExpr("size(runs) AS n", "runs[59995] AS last").collect()
    assert (row.n, row.last) == (59_996, "59995 59996 59997 59998 59999")
    assert time.monotonic() - began < 30
