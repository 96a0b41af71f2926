"""Spelling variants against the distance of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tierline.llm import spelling


def one_edit(word: str) -> set[str]:
    """Every way to drop one character or to put a joker in place of it or between two."""
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def near(one: str, other: str) -> bool:
    if one == other or abs(len(one) - len(other)) > 1:
        return False
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    short, long = sorted((one, other), key=len)
    return short in one_edit(long)


def made_up_texts() -> list[str | None]:
    """Made-up words, many with an edit or two, some of one repeated letter."""
    rng = random.Random(12)
    base = ["".join(rng.choices("abcé×ÿ", k=rng.choice([5, 6, 8, 14]))) for _ in range(150)]
    base += ["a" * k for k in range(4, 12)] + ["ab" * k for k in range(2, 7)] + ["x" * 3000, "x" * 3001]
    words = []
    for word in base:
        words += [word] * rng.choice([1, 3, 7, 40])
        for _ in range(rng.choice([0, 2, 5])):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "a", "é" + word[at]]) + word[at + 1 :]] * rng.choice([2, 3, 9])
    rng.shuffle(words)
    return [rng.choice([" ", "1", "\n"]).join(words[i::40]).upper() if i % 2 else " ".join(words[i::40]) for i in range(40)] + [None, "", "ÄÖÜÄÖ äöüäö " * 3]


def test_variants_equal_all_pairs(spark):
    texts = [t if t is None else t.replace("É", "é").replace("Ÿ", "ÿ") for t in made_up_texts()]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = Counter()
    for word, times in counts.items():
        n[word.translate(lower)] += times
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    form, partners = {}, defaultdict(list)
    for word in n:
        partners[word] = [x for x in n if near(word, x)]
        best = min(partners[word], key=lambda x: (-n[x], x), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
    found = {r.word: r for r in spelling.spelling_variants(df).collect()}
    assert found.keys() == n.keys() and len(n) > 200
    for word, r in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert tuple(r) == (word, form[word], root, n[word], len(partners[word]), n.get(form[word])), word


def test_frequent_grams_lose_no_variant(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FREQUENT", 3)
    test_variants_equal_all_pairs(spark)


def test_empty_table_and_short_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, least_chars=3)
