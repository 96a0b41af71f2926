"""Hard negatives for contrastive training, found in R-trees of packed vectors.

Vectors are sorted and cut into tiles by one coordinate after the other. A tile becomes a tree of
smallest bounding boxes. The box of a node limits the inner products of all vectors
in it with an anchor, so a search opens the most promising node first and skips nodes that lie outside the
wanted scores or below the worst result it already has.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.graph import saved
from tierline.llm.neighbours import matrix

# Vectors in a tile and in a leaf, and anchors that search a tile together, on average.
TILE, LEAF, TOGETHER = 8192, 256, 2048
# Larger components would make inner products inexact.
LARGEST = 1 << 18
ANY_SCORE = 1 << 60

FOUND = "anchor_id long, place int, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, size and vector, with whole components, for the rows that take part."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    narrow = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size("embedding").alias("size"), "embedding")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / scale))
    rows = narrow.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.col("size") > 0) & usable)
    one = F.min(F.struct("label", "size", whole.alias("vector"))).alias("one")
    return rows.groupBy("vec_id").agg(one).select("vec_id", "one.*")


def packed(rows: DataFrame) -> DataFrame:
    """`rows` with the number of their tile, from 0.

    Tiles are cut at percentiles of the first coordinate and, within each slab, of the
    second. Tiles that equal vectors make too large are split by vec_id.
    """
    slabs = ceil(sqrt(rows.count() / TILE)) or 1
    cuts = F.percentile_approx("c", [i / slabs for i in range(1, slabs)] or [0.5])
    below = lambda at: F.size(F.filter("cuts", lambda cut: cut < at)) if slabs > 1 else F.lit(0)
    first, second = F.get("vector", F.lit(0)), F.coalesce(F.get("vector", F.lit(1)), F.lit(0.0))
    by_first = rows.withColumn("c", first).groupBy("size").agg(cuts.alias("cuts"))
    rows = rows.join(by_first, "size").withColumn("slab", below(first)).drop("cuts")
    by_second = rows.withColumn("c", second).groupBy("size", "slab").agg(cuts.alias("cuts"))
    rows = rows.join(by_second, ["size", "slab"]).withColumn("cut", below(second)).drop("cuts")
    tiles = rows.groupBy("size", "slab", "cut").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    last = F.sum("parts").over(Window.orderBy("size", "slab", "cut"))
    tiles = tiles.withColumn("start", (last - F.col("parts")).cast("int"))
    tile = F.col("start") + F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    return rows.join(tiles, ["size", "slab", "cut"]).select("vec_id", "label", "size", "vector", tile.alias("tile"))


class Tree:
    """The bounding boxes of vectors that are halved along one coordinate after the other."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order, low, high = np.arange(len(ids)), [], []
        self.nodes: list[tuple[int, int, list[int]]] = []
        waiting = [(0, len(ids), 0, [])]
        while waiting:
            start, end, depth, siblings = waiting.pop()
            inside, children = vectors[order[start:end]], []
            low.append(inside.min(0))
            high.append(inside.max(0))
            siblings.append(len(self.nodes))
            self.nodes.append((start, end, children))
            if end - start > LEAF:
                along, middle = inside[:, (2 + depth) % vectors.shape[1]], (start + end) // 2
                order[start:end] = order[start:end][np.argsort(along, kind="stable")]
                waiting += [(start, middle, depth + 1, children), (middle, end, depth + 1, children)]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that each node allows, by anchor."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, bounds: tuple, windows: np.ndarray, same: bool, most: int) -> list[tuple]:
        """For each window (low, high) of 100 times the score, its `most` best (ids, scores)."""
        least, largest = bounds
        low, high = windows.T.copy()
        best = [(np.empty(0, np.int64), np.empty(0)) for _ in low]
        queue = [(-largest[0], 0)]
        while queue:
            top, node = heappop(queue)
            start, end, children = self.nodes[node]
            wanted = np.flatnonzero((np.minimum(-100 * top, high) >= low) & (100 * least[node] <= high))
            if not len(wanted):
                continue
            if children:
                for child in children:
                    heappush(queue, (-largest[child], child))
                continue
            scores = self.vectors[start:end] @ anchor
            partners = ((self.labels[start:end] == label) == same) & (self.ids[start:end] != anchor_id)
            for i in wanted:
                rows = np.flatnonzero(partners & (100 * scores >= low[i]) & (100 * scores <= high[i]))
                if len(rows):
                    ids, found = np.append(best[i][0], self.ids[start:end][rows]), np.append(best[i][1], scores[rows])
                    order = np.lexsort((ids, -found))[:most]
                    best[i] = ids[order], found[order]
                    if len(order) == most:
                        low[i] = max(low[i], 100 * found[order[-1]])
        return best


def searched(rows: DataFrame, anchors: DataFrame, tiles: int, same: bool, most: int) -> DataFrame:
    """For each window of `anchors` (anchor_id, own_label, length, anchor, windows), the best rows of each tile."""

    def run(tile: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if tile.num_rows:
            asking = asking.filter(pc.equal(asking["length"], tile["size"][0]))
        if tile.num_rows and asking.num_rows:
            tree = Tree(tile["vec_id"].to_numpy(), tile["label"].to_numpy(), matrix(tile["vector"], tile.num_rows))
            vectors = matrix(asking["anchor"], asking.num_rows)
            least, largest = tree.bounds(vectors)
            for i, (anchor, label, windows) in enumerate(zip(*(asking[c].to_pylist() for c in ("anchor_id", "own_label", "windows")), strict=True)):
                best = tree.search(anchor, label, vectors[i], (least[i], largest[i]), np.array(windows, np.float64), same, most)
                found += [(np.full(len(ids), anchor), np.full(len(ids), place), ids, scores) for place, (ids, scores) in enumerate(best)]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0)] * 4
        return pa.table({name: pa.array(c.astype(np.int64)).cast(kind) for name, kind, c in zip(
            ("anchor_id", "place", "vec_id", "score"), (pa.int64(), pa.int32(), pa.int64(), pa.int64()), columns, strict=True)})

    blocks = ceil(anchors.count() / TOGETHER) or 1
    asked = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    own = F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")
    asking = anchors.withColumn("block", own).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(max(tiles, 1) - 1))))
    return asked.groupBy("tile", "block").cogroup(asking.groupBy("tile", "block")).applyInArrow(run, FOUND)


def best_rows(rows: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """For each window of each anchor, the `most` best rows of all tiles: FOUND and `rank` from 1.

    Some tiles are searched first: about the square root of their number. Their worst
    result is the least score that is asked of the others, which keeps partial results few.
    """
    def top(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= most)

    tiles = 1 + (rows.agg(F.max("tile")).first()[0] or 0)
    early = F.pmod("tile", F.lit(ceil(sqrt(tiles)))) == 0
    found = saved(top(searched(rows.where(early), anchors, tiles, same, most)))
    if tiles == 1:
        return found
    worst = found.where(F.col("rank") == most).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("worst"))
    raised = F.transform("windows", lambda w, i: F.array(F.greatest(w[0], 100 * F.get(F.map_values(F.map_filter("worst", lambda k, _: k == i)), F.lit(0))), w[1]))
    narrower = anchors.join(worst, "anchor_id", "left").withColumn("windows", raised).drop("worst")
    return saved(top(found.drop("rank").unionByName(searched(rows.where(~early), narrower, tiles, same, most))))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, scale: int = 256
) -> DataFrame:
    """Hard negatives for the rows of `vectors` (vec_id, embedding, label) that fulfil the condition `anchors` on vec_id.

    Components x count as floor(scale * x), which makes scores, the inner products, exact. An anchor's positives
    are the rows of its label with the highest scores. For each, the negatives are the rows of other labels with
    the highest scores from `lowest` to `highest` percent of the positive's. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a NULL
    vec_id, label or vector, an empty vector, or a component that is NULL, not finite or beyond 2^18 / scale take no
    part. Of rows that share a vec_id, the one with the smallest label and vector does. Only vectors of one
    length are compared. Further columns are ignored.
    """
    rows = saved(packed(saved(whole_vectors(vectors, scale))))
    asking = rows.where(anchors).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("size").alias("length"), F.col("vector").alias("anchor")
    )
    every = F.array(F.array(F.lit(-ANY_SCORE), F.lit(ANY_SCORE)))
    near = best_rows(rows, asking.withColumn("windows", every), True, positives)
    near = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    wanted = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    windows = F.transform("scores", lambda s: F.array(lowest * s["positive_score"], highest * s["positive_score"]))
    found = best_rows(rows, asking.join(wanted.select("anchor_id", windows.alias("windows")), "anchor_id"), False, negatives)
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
