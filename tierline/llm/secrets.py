"""Secrets in text: known patterns, then windows of high Shannon entropy.

Candidates are runs of token characters. A window slides over each, and the entropy of
its characters is kept up to date from their counts. What counts as high depends on
which classes of characters (digits, small and capital letters) the window holds.
Candidates that an allow-list knows as harmless are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Bits of entropy per character from which a window is suspicious, by the classes that it mixes.
# A window of 20 characters has 4.32 bits at most; random hexadecimal text has about 3.4.
LEAST_ENTROPY = {
    frozenset({"digit", "small"}): 3.0,
    frozenset({"digit", "capital"}): 3.0,
    frozenset({"digit", "small", "capital"}): 3.6,
}
# Harmless strings that look random: UUIDs, dates and times, paths and slugs of words, integrity hashes in lock files.
ALLOWED = [
    re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"\d{4}-\d\d-\d\d[A-Za-z0-9_:-]*"),
    re.compile(r"(?:/?(?:[A-Za-z]+|\d{1,4}))(?:[/_=+-]+(?:[A-Za-z]+|\d{1,4}))*[/_=+-]*"),
    re.compile(r"sha(?:1|256|384|512)-[A-Za-z0-9+/=]+"),
]


def character_class(char: str) -> str | None:
    if "0" <= char <= "9":
        return "digit"
    if "a" <= char <= "z":
        return "small"
    return "capital" if "A" <= char <= "Z" else None


def high_entropy(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a candidate string that its suspicious windows cover."""
    bits = [count * log2(count) if count else 0.0 for count in range(WINDOW + 1)]
    counts: dict[str, int] = {}
    classes: dict[str | None, int] = {}
    total, start, end = 0.0, -1, -1  # total: sum of count * log2(count) over the characters of the window
    for i, char in enumerate(text):
        for one, step in ((text[i - WINDOW], -1), (char, 1)) if i >= WINDOW else ((char, 1),):
            count = counts.get(one, 0)
            total += bits[count + step] - bits[count]
            counts[one] = count + step
            kind = character_class(one)
            classes[kind] = classes.get(kind, 0) + step
        if i + 1 < WINDOW:
            continue
        least = LEAST_ENTROPY.get(frozenset(k for k, n in classes.items() if n > 0 and k))
        if least is not None and log2(WINDOW) - total / WINDOW >= least:
            if i - WINDOW >= end:
                if start >= 0:
                    yield start, end
                start = i + 1 - WINDOW
            end = i + 1
    if start >= 0:
        yield start, end


def covered(start: int, end: int, spans: list[tuple[int, int, str]]) -> bool:
    """Whether `spans` together hold every character from `start` to `end`."""
    for s, e, _ in sorted(spans):
        if s <= start < e:
            start = e
    return start >= end


def find_secrets(text: str, encoded: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets in a text, by start, then as KINDS lists them."""
    found = []
    small = encoded.lower()
    if any(word in small for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in encoded:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    known = None
    for m in CANDIDATE.finditer(text):
        if known is None:
            found += [(*h.span(), "hex") for h in HEX.finditer(text)]
            known = list(found)
        if any(pattern.fullmatch(m[0]) for pattern in ALLOWED):
            continue
        for start, end in high_entropy(m[0]):
            start, end = start + m.start(), end + m.start()
            if not covered(start, end, known):
                found.append((start, end, "entropy"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each stretch that spans cover replaced by [SECRET]."""
    out, at = [], 0
    for start, end, _ in spans:
        if end > at:
            if start >= at:
                out += [text[at:start], "[SECRET]"]
            at = end
    return "".join([*out, text[at:]])


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Each row of `docs` in a column `row`, with its `spans` and its `clean` text.

    Spans have start and end (in code points, end exclusive) and kind: assign, access and hex
    are fixed patterns, entropy a suspicious string that these don't cover whole, so spans
    may overlap. `clean` is the text with its secrets replaced. A NULL text has no spans and
    stays NULL.
    """
    from pyspark.sql.types import StructType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, clean = [], []
            for encoded in batch["bytes"].to_pylist():
                text = (encoded or b"").decode("utf-8", "replace")
                found = find_secrets(text, encoded or b"")
                spans.append([{"start": s, "end": e, "kind": k} for s, e, k in found])
                clean.append(redact(text, found) if encoded is not None else None)
            columns = [batch["row"], pa.array(spans, pa.list_(SPAN)), pa.array(clean, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "spans", "clean"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("bytes"))
    found = StructType.fromDDL("spans array<struct<start:long,end:long,kind:string>>, clean string")
    schema = StructType([*rows.schema.fields[:1], *found.fields])
    return rows.mapInArrow(run, schema)


def secret_digest(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): counts by pattern, all spans as text, and a digest of the fixed patterns' spans."""
    found = scan_secrets(docs.select("doc_id", "text")).select("row.doc_id", "spans")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        count("entropy").alias("n_entropy"),
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with secrets in `text` replaced, and n_chars, if there, counted anew."""
    columns = [F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    out = scan_secrets(docs).select(*columns)
    if "n_chars" not in docs.columns:
        return out
    changed = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
