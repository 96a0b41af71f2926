"""Personal data against Python's regular expressions, and identifiers learnt from their context."""

from __future__ import annotations

import hashlib
import random
import re

from tierline.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def number(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


VALID = {
    "email": lambda m: True,
    "ip": lambda m: all(int(part) <= 255 for part in m.split(".")),
    "card": lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m)),
    "phone": lambda m: 9 <= len(number(m)) <= 15,
}


def spans(text: str | None) -> list[str]:
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if VALID[k](m[0])]


def test_forms_equal_a_plain_search(spark):
    # Made-up addresses and numbers, among them cut and joined ones.
    parts = ["a.b@c.de", "x@y", "_q@r.s-t.u", "@", ".", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "0010.0.0.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-567", "+1", "+1..2", "12", " ", "  ", "\n", "ö", "𝒳", "-", "word", "+"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 4, 12, 900]))) for _ in range(300)]
    texts += [None, "", "7" * 3000, "1.1.1.1 " * 3000, "1 " * 50_000, "a" * 3000, "b@" + "c." * 3000 + "d", "+1" + "." * 50_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")], "doc_id long, text string, spans string")
    found = personal.personal_data_digest(df.repartition(8)).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        want = spans(texts[r.doc_id or 0])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (texts[r.doc_id or 0] or "")[:200]
        assert [x for x in r.spans.split(",") if not x.startswith("learnt")] == (want or [""] * (not r.n_learnt))
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in want) for k in PATTERNS]


def test_long_runs_take_linear_time(spark):
    texts = ["7" * 1_000_000, "a" * 1_000_000, "1-" * 500_000, "x@" + "y." * 500_000 + "z"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in personal.personal_data_digest(df).orderBy("doc_id").collect()] == ["", "", "", "email:0:1000003"]


def test_context_finds_identifiers_without_a_form(spark):
    # Made-up people and numbers. "reach me" is learnt from addresses, "member no" only through members that it shares with "reach me".
    texts = [f"please reach me u{i}@mail.example today" for i in range(6)]
    texts += [f"reach me AB-{i}5551{i}, and member no AB-{i}5551{i}, said she" for i in range(5)]
    texts += ["her member no ZX-778899 is new", "order of 123456 pieces", "total of +49 30 1234567 and of 99999 and of it"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.found for s in r.learnt] for r in personal.personal_data(df).collect()}
    assert found[11] == ["ZX-778899"]
    assert all(len(found[i]) == 2 for i in range(6, 11))
    assert not any(found[i] for i in [*range(6), 12, 13])


def test_empty_table(spark):
    assert personal.personal_data_digest(spark.createDataFrame([], "doc_id long, text string")).count() == 0
