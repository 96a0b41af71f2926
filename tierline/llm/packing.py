"""Best-fit packing of documents into training sequences, with conflicts.

A sequence (bin) never holds two pieces from the same source or the same cluster of
duplicates. Documents are dealt at random into cells of bounded size, and each cell is
packed on its own, largest pieces first: each goes to the fullest bin that has room and
no conflict, found by walking the bins in the order of their free space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.text import text_bytes

# Documents and bytes in a cell, on average: enough for bins to fill up, small enough for one task.
CELL_DOCUMENTS, CELL_BYTES = 4000, 1 << 26


END = b"\0"


class Bins:
    """Open bins in the order of their free space, each with a bitmap of the marks it carries."""

    def __init__(self, capacity: int, items: int, marks: int):
        self.capacity, self.opened = capacity, 0
        self.free, self.order = np.empty(items, np.int64), np.empty(items, np.int64)
        self.bitmaps = np.zeros((marks // 64 + 1, items), np.uint64)

    def put(self, size: int, marks: list[int]) -> tuple[int, int]:
        """Puts an item into the fullest compatible bin; returns the bin and the offset in it."""
        words = [(mark // 64, np.uint64(1) << np.uint64(mark % 64)) for mark in marks]
        at, step, found = int(np.searchsorted(self.free[: self.opened], size)), 8, -1
        while at < self.opened and found < 0:
            bins = self.order[at : min(at + step, self.opened)]
            clash = np.zeros(len(bins), np.uint64)
            for word, bit in words:
                clash |= self.bitmaps[word, bins] & bit
            fits = np.flatnonzero(clash == 0)
            found = at + int(fits[0]) if len(fits) else -1
            at, step = at + step, step * 4
        if found < 0:
            found, one, free = self.opened, self.opened, self.capacity
            self.opened += 1
        else:
            one, free = int(self.order[found]), int(self.free[found])
        for word, bit in words:
            self.bitmaps[word, one] |= bit
        to = int(np.searchsorted(self.free[:found], free - size))
        for column, value in ((self.free, free - size), (self.order, one)):
            column[to + 1 : found + 1] = column[to:found].copy()
            column[to] = value
        return one, self.capacity - free


def mark_numbers(column: pa.ChunkedArray, first: int) -> tuple[np.ndarray, int]:
    """A number from `first` on for each value that occurs twice or more, else -1; and the next free number."""
    codes = column.combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    codes = np.where(np.isnan(codes), -1, codes).astype(np.int64) if codes.dtype.kind == "f" else codes.astype(np.int64)
    counts = np.bincount(codes[codes >= 0], minlength=1)
    numbers = np.full(len(counts) + 1, -1)
    twice = np.flatnonzero(counts > 1)
    numbers[twice] = first + np.arange(len(twice))
    return numbers[codes], first + len(twice)


def pack_cell(table: pa.Table, capacity: int) -> pa.Table:
    """Bins for the rows of one cell (cell, doc_id, text, source, cluster), the same whatever their order."""
    table = table.sort_by([(c, "ascending") for c in ("doc_id", "cluster", "source")])
    texts = [text + END for text in text_bytes(table["text"])]
    sizes = np.array([len(text) for text in texts])
    sources, used = mark_numbers(table["source"], 0)
    clusters, used = mark_numbers(table["cluster"], used)
    bins, whole, rows = Bins(capacity, len(sizes), used), 0, []
    for i in np.argsort(-(sizes % capacity), kind="stable"):
        size = int(sizes[i])
        for start in range(0, size - size % capacity, capacity):
            rows.append((i, -1 - whole, start, start + capacity, 0))
            whole += 1
        if rest := size % capacity:
            one, offset = bins.put(rest, [int(m) for m in (sources[i], clusters[i]) if m >= 0])
            rows.append((i, one, size - rest, size, offset))
    found = np.array(rows, np.int64).reshape(-1, 5)
    number = np.where(found[:, 1] < 0, bins.opened - 1 - found[:, 1], found[:, 1])
    return pa.table(
        {
            "cell": table["cell"].take(found[:, 0]),
            "bin": number,
            "offset": found[:, 4],
            "doc_id": table["doc_id"].take(found[:, 0]),
            "start": found[:, 2],
            "end": found[:, 3],
            "content": pa.array([texts[i][start:end] for i, _, start, end, _ in found.tolist()], pa.binary()),
        }
    )


def pack(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """Where each piece of each row of `docs` (doc_id, text, source) goes.

    A sequence is `capacity` bytes: UTF-8 text, and a zero byte after each document that marks
    its end. Documents that exceed it are cut; full pieces have a bin to themselves.
    Returns a row for each piece: cell and bin (together the sequence), offset in it,
    doc_id, start and end of the piece in the document's bytes, and these bytes, `content`. The pieces of a
    bin, joined by offset, are a training sequence.

    Two rows conflict if their sources are equal or their texts are equal but for white
    space and the case of ASCII letters. A NULL source conflicts with none. NULL and empty
    texts are a mere end mark, and conflict by source alone. Repeated rows are packed
    each, in different bins. Further columns are ignored.
    """
    space = F.regexp_replace(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[ \t-\r]+", " ")
    items = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("binary").alias("text"),
        F.col("source").cast("string"),
        F.when(F.length("text") > 0, F.xxhash64(space)).alias("cluster"),
    )
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    cells = 1 + max(rows // CELL_DOCUMENTS, size // CELL_BYTES)
    dealt = items.withColumn("cell", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(cells)))
    return dealt.groupBy("cell").applyInArrow(
        lambda table: pack_cell(table, capacity), "cell long, bin long, offset long, doc_id long, start long, end long, content binary"
    )
