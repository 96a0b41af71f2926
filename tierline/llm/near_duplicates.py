"""Near-duplicate documents by a multi-index join of b-bit MinHash signatures.

A document is the set of its distinct word shingles. Its signature holds 16 bits of
each of 32 minimum hashes, cut into 8 chunks of 4 positions. By the pigeonhole
principle, two signatures that differ in at most 15 positions have a chunk in which at
most one position differs; so each document is indexed under every chunk with one
position left out, and such a pair always meets under one of these 32 keys. At a
similarity of 0.8, more than 15 of 32 positions differ once in some 5,000 pairs, and
most of those still meet under a key. Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tierline.llm.graph import saved
from tierline.llm.text import text_bytes, window_hashes, word_hashes
from tierline.operators.components import connected_components

CHUNKS, CHUNK_SIZE, BITS = 8, 4, 16
POSITIONS = CHUNKS * CHUNK_SIZE
FURTHEST = 2 * CHUNKS - 1
BLOCK_SHINGLES = 1_000_000
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, POSITIONS, np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = np.random.default_rng(8).integers(0, 2**63, POSITIONS, np.uint64)


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, ASCII capitals lower-cased."""
    return np.unique(window_hashes(word_hashes(text.lower().split()), size))


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """BITS bits of the minimum hash at each position; the set must not be empty."""
    lows = [((shingle_set ^ mask) * by).min() for mask, by in zip(MASKS, MULTIPLIERS, strict=True)]
    return (np.array(lows, np.uint64) >> np.uint64(12)) & np.uint64(2**BITS - 1)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each row, a key for every chunk with every one of its positions left out."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK_SIZE)
    keys = np.empty(chunks.shape, np.int64)
    for skipped in range(CHUNK_SIZE):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SIZE) + np.uint64(skipped)
        for position in range(CHUNK_SIZE):
            if position != skipped:
                key = (key << np.uint64(BITS)) | chunks[:, :, position]
        keys[:, :, skipped] = key.astype(np.int64)
    return keys.reshape(-1, POSITIONS)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature, keys) of each row of `docs` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_ids, signatures = [], [], []
            for text in text_bytes(batch["text"]):
                found = shingles(text, shingle_words)
                sizes.append(len(found))
                set_ids.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found) if len(found) else np.zeros(POSITIONS, np.uint64))
            rows = np.array(signatures, np.uint64).reshape(-1, POSITIONS)
            lists = [
                pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * x.shape[1], x.ravel())
                for x in (rows.astype(np.uint16).view(np.int64), index_keys(rows))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()), *lists],
                ["doc_id", "n_shingles", "set_id", "signature", "keys"],
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, signature array<long>, keys array<long>"
    )


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, shingles) of each row of `docs` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], text_bytes(batch["text"]), strict=True):
                found = shingles(text, shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()], pa.int64()), pa.ListArray.from_arrays([0, len(found)], found)],
                    ["doc_id", "shingles"],
                )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, shingles array<long>"
    )


def meeting(signatures: np.ndarray, one: np.ndarray, slot: int) -> np.ndarray:
    """Which rows differ from the signature `one` in few enough positions and meet it first under `slot`.

    Slots number the keys of a row; each pair of rows is thus looked at in one bucket.
    """
    differ = signatures != one
    chunks = differ.reshape(-1, CHUNKS, CHUNK_SIZE)
    first = (chunks.sum(2) <= 1).argmax(1)
    skipped = chunks[np.arange(len(chunks)), first].argmax(1)
    return (differ.sum(1) <= FURTHEST) & (first * CHUNK_SIZE + skipped == slot)


def buckets(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each bucket part in `table`: its slot, its rows and which of them to compare with which.

    The last is a side for each row: in a part made of two blocks, only rows of
    different sides are compared; else all sides are -1.
    """
    key, low, high, block = (table[c].to_numpy() for c in ("key", "low", "high", "block"))
    order = np.lexsort((high, low, key))
    ends = (np.diff(key[order]) != 0) | (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
    for rows in np.split(order, np.flatnonzero(ends) + 1):
        if len(rows) > 1:
            first = rows[0]
            sides = np.full(len(rows), -1) if low[first] == high[first] else block[rows]
            yield int(key[first].view(np.uint64) >> np.uint64(BITS * (CHUNK_SIZE - 1))), rows, sides


def signatures_of(table: pa.Table) -> np.ndarray:
    values = table["signature"].combine_chunks().flatten().to_numpy()
    return values.view(np.uint16).reshape(-1, POSITIONS)


def candidates(table: pa.Table) -> pa.Table:
    """The rows that are within the signature distance of another row of their bucket.

    A row marked by an earlier one needs no search, so copies cost one search for all of them.
    """
    signatures, found = signatures_of(table), np.zeros(table.num_rows, bool)
    for slot, rows, sides in buckets(table):
        own, close = signatures[rows], np.zeros(len(rows), bool)
        for i in range(len(rows)):
            if not close[i]:
                near = meeting(own, own[i], slot) & ((sides < 0) | (sides != sides[i]))
                near[i] = False
                close |= near
                close[i] = near.any()
        found[rows] = close
    return table.filter(pa.array(found))


def links(table: pa.Table, percent: int) -> pa.Table:
    """Confirmed links (a, b) that connect whatever rows of a bucket the full sets connect.

    A row is compared only with rows that no link joins to it yet, the last one that was
    linked first. Most rows of a large group of copies are thus compared once.
    """
    signatures, ids, found = signatures_of(table), table["doc_id"].to_numpy(), []
    lists = table["shingles"].combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    for slot, rows, sides in buckets(table):
        sets = [values[offsets[r] : offsets[r + 1]] for r in rows]
        sizes = np.array([len(x) for x in sets])
        distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
        places = np.split(places, np.cumsum(sizes)[:-1])
        own, group, held = signatures[rows], np.arange(len(rows)), np.zeros(len(distinct), bool)
        last = {}
        for i in range(len(rows)):
            held[places[i]] = True
            for others in (last.get(sides[i], np.arange(0)), np.arange(len(rows))):
                others = others[(group[others] != group[i]) & ((sides[others] < 0) | (sides[others] != sides[i]))]
                for k in others[meeting(own[others], own[i], slot)]:
                    if group[k] != group[i]:
                        common = np.count_nonzero(held[places[k]])
                        if common * 100 >= (sizes[i] + sizes[k] - common) * percent:
                            group[group == group[k]] = group[i]
                            found.append((ids[rows[i]], ids[rows[k]]))
                            last[sides[i]] = np.array([k])
            held[places[i]] = False
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 4) -> DataFrame:
    """For each row of `docs` (doc_id, text), its group of near-duplicates.

    Two documents are linked if 100 * |intersection| >= `percent` * |union| holds for
    their shingle sets. Returns doc_id, n_shingles, component_id (smallest doc_id that
    links lead to) and kept (the document is that one). A text without words, NULL
    included, has no shingles and links with nothing; so does a row without doc_id,
    which has no component_id and is kept. Other columns of `docs` are ignored.

    Equal sets are compared once. A large bucket of the index is cut into blocks, and
    each pair of blocks is compared in a task of its own; what leaves the tasks are the
    few links that connect a bucket's documents, never all pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = saved(fingerprints(docs, shingle_words))
    filled = prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(filled.groupBy("set_id").agg(F.min("doc_id").alias("class_id")))
    leaders = filled.join(classes.select("set_id", F.col("class_id").alias("doc_id")), ["set_id", "doc_id"], "left_semi")
    leaders = leaders.dropDuplicates(["doc_id"])

    entries = leaders.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("load")).where("n > 1")
    blocks = F.ceil(F.col("load") / BLOCK_SHINGLES).cast("int")
    shared = saved(entries.join(shared.select("key", blocks.alias("blocks")), "key"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    parts = (
        shared.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "doc_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    load = shared.agg(F.sum(F.col("n_shingles") * F.col("blocks"))).first()[0] or 0
    task = F.pmod(F.xxhash64("key", "low", "high"), F.lit(1 + load // BLOCK_SHINGLES)).alias("task")

    marks = leaders.select("doc_id", "signature")
    columns = "key long, doc_id long, block int, low int, high int, signature array<long>, task long"
    close = saved(parts.join(marks, "doc_id").select("*", task).groupBy("task").applyInArrow(candidates, columns))
    texts = docs.join(close.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    edges = (
        close.join(shingle_sets(texts, shingle_words), "doc_id")
        .groupBy("task")
        .applyInArrow(lambda table: links(table, percent), "a long, b long")
    )
    groups = connected_components(edges).withColumnRenamed("id", "class_id")
    found = classes.join(groups, "class_id", "left").select("set_id", F.coalesce("component", "class_id").alias("component_id"))
    return (
        prints.join(found, "set_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """`docs` without the rows that `near_duplicates` doesn't keep, and without repeated rows of one doc_id."""
    found = near_duplicates(docs, percent, shingle_words).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL")
    once = named.join(found, named["doc_id"].cast("long") == found["doc_id"], "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(docs.where("doc_id IS NULL"))
