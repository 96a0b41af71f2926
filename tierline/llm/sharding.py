"""Equal shards by a consistent-hash ring with virtual nodes and bounded loads.

A document's hash is a position on a ring, and each shard owns many points of it. A
document belongs to the next point clockwise. A shard that is full passes documents on
to the next point whose shard has room, so that counts differ by one at most while most
documents stay where the plain ring puts them when shards are added or removed.
"""

from __future__ import annotations

import json
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POSITIONS = 1 << 14
POINTS_PER_SHARD = 100


def ring(shards: int) -> list[int]:
    """For each position, the shard of the next point clockwise, as (index of the point, shards by point)."""
    points = sorted((crc32(f"shard {s} point {p}".encode()) * 0x9E3779B1 % 2**32, s) for s in range(shards) for p in range(POINTS_PER_SHARD))
    return [(at * POSITIONS >> 32, shard) for at, shard in points]


def segments(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(position, from, to, shard, slot): the documents of a position, counted from 0, in `from` to `to` (exclusive)
    go to `shard`, the first of them to `slot`. There is one for each position, and one more each time a shard fills up."""
    total, points = sum(counts.values()), ring(shards)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    held, found, waiting, at = [0] * shards, [], [], 0
    for position in sorted(counts):
        while at < len(points) and points[at][0] < position:
            at += 1
        waiting.append((position, 0, at))
    while waiting:
        passed = []
        for position, placed, at in waiting:
            shard = points[at % len(points)][1]
            n = min(counts[position] - placed, room[shard] - held[shard])
            if n:
                found.append((position, placed, placed + n, shard, held[shard]))
                held[shard] += n
            if placed + n < counts[position]:
                passed.append((position, placed + n, at + 1))
        waiting = passed
    return found


def small_table(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    """A table of whole numbers whose rows are part of the query's plan."""
    table = F.from_json(F.lit(json.dumps(rows)), "array<array<long>>")
    return spark.range(1).select(F.explode(table).alias("row")).select(*(F.col("row")[i].alias(c) for i, c in enumerate(columns)))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """A shard and a slot in it, gapless from 0, for each row of `docs` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes and 8 more), text_crc32 (NULL for a NULL text), law
    ("rows": the shards' counts differ by one at most), shard, slot and grown_shard (NULL:
    balance comes before staying in place). Rows may repeat and any column may be NULL.
    What reaches Spark's driver are the counts of the ring's 16,384 positions.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    ).withColumn("position", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(POSITIONS)))
    counts = {r["position"]: r["count"] for r in rows.groupBy("position").count().collect()}
    plan = small_table(docs.sparkSession, segments(counts, shards), ["at", "first", "end", "shard", "slot"])
    order = Window.partitionBy("position").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    inside = (F.col("position") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(plan), inside).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        (F.col("slot") + F.col("rank") - F.col("first")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
