"""Near-duplicate vectors by NN-descent.

Each vector keeps a short list of its nearest neighbours. The lists start from cells of
random hyperplanes, and a round of descent compares the neighbours of each vector with
each other. A list that is full of links is made longer. Rounds go on until a brute-force audit
finds enough of the links of both kinds of vectors, those with few links and those with many. In the
end the vectors of each connected component are compared block by block, which counts every
link, also where a group is larger than any list. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.graph import saved
from tierline.operators.components import connected_components

# A list starts with this size and may grow to the other; components make up for what longer lists would hold.
LIST_SIZE, LONGEST_LIST = 6, 96
# New cells in each round, and the vectors in a cell on average.
TABLES, CELL_SIZE = 6, 64
# Vectors whose links are counted by brute force, at most, and the part that must be known, on average by vector.
AUDITED, LEAST_RECALL = 2000, 0.97
# Ten million vectors need about four rounds, and each factor of ten about two more.
MOST_ROUNDS = 30
# The most vectors that are compared at once, and the vectors in a task, on average.
BLOCK, TASK_ROWS = 1024, 20_000

LISTS = "vec_id long, neighbour long, similarity double"


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(rows, -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector at length 1, for the rows that have a direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"], strict=True):
                values = np.array(vector.as_py() or [], np.float64)  # NULL components become NaN
                largest = abs(values).max(initial=0.0)
                if vec_id is not None and np.isfinite(largest) and largest > 0:
                    values = values / largest
                    ids.append(vec_id)
                    units.append(values / np.sqrt(values @ values))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "unit"])

    narrow = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    return narrow.mapInArrow(run, "vec_id long, unit array<double>").dropDuplicates(["vec_id"])


def cells(units: DataFrame, bits: int, seed: int) -> DataFrame:
    """Each vector once for each of TABLES tables, with the number of its cell in `place`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for table in range(TABLES):
                    rows = matrix(batch["unit"], batch.num_rows)
                    planes = np.random.default_rng([seed, table]).normal(size=(rows.shape[1], bits))
                    codes = (rows @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["unit"], pa.array(codes * TABLES + table)], ["vec_id", "unit", "place"])

    return units.mapInArrow(run, "vec_id long, unit array<double>, place long")


def nearest_within(table: pa.Table) -> pa.Table:
    """For each row, the LIST_SIZE nearest rows of the same place, among up to BLOCK of them."""
    place, ids, units = table["place"].to_numpy(), table["vec_id"].to_numpy(), matrix(table["unit"], table.num_rows)
    order, found = np.argsort(place, kind="stable"), []
    for group in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
        for rows in np.array_split(group, -(-len(group) // BLOCK)):
            near = units[rows] @ units[rows].T
            np.fill_diagonal(near, -2)
            size = min(LIST_SIZE, len(rows) - 1)
            best = np.argpartition(-near, size - 1, axis=1)[:, :size] if size else np.empty((len(rows), 0), int)
            found.append((np.repeat(ids[rows], size), ids[rows][best.ravel()], np.take_along_axis(near, best, 1).ravel()))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.table(dict(zip(("vec_id", "neighbour", "similarity"), columns, strict=True)))


def compared(placed: DataFrame, rows: int) -> DataFrame:
    """Neighbours found within each place of `placed` (vec_id, unit, place), about `rows` in all."""
    task = F.pmod(F.xxhash64("place"), F.lit(1 + rows // TASK_ROWS))
    return placed.withColumn("task", task).groupBy("task").applyInArrow(nearest_within, LISTS)


def shortened(lists: DataFrame, least: float) -> DataFrame:
    """The nearest of each vector's neighbours: LIST_SIZE, or twice the links that its `held` list had if those are more."""
    held = F.count_if(F.col("held") & (F.col("similarity") >= least)).over(Window.partitionBy("vec_id"))
    once = lists.groupBy("vec_id", "neighbour").agg(F.max("similarity").alias("similarity"), F.max("held").alias("held"))
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("similarity"), "neighbour"))
    size = F.greatest(F.lit(LIST_SIZE), F.least(2 * held, F.lit(LONGEST_LIST)))
    return once.withColumn("rank", rank).withColumn("size", size).where("rank <= size").select("vec_id", "neighbour", "similarity")


def linked_within(table: pa.Table, least: float) -> pa.Table:
    """For each row of a pair of blocks, with how many rows of the other block (or of its own) it links, and for how many vectors they stand."""
    ids, block, units = table["vec_id"].to_numpy(), table["block"].to_numpy(), matrix(table["unit"], table.num_rows)
    equals = np.stack([np.ones(len(ids), np.int64), table["equals"].to_numpy()], 1)
    keys = np.stack([table[c].to_numpy() for c in ("component", "low", "high")])
    order, found = np.lexsort(keys), []
    for rows in np.split(order, np.flatnonzero((np.diff(keys[:, order]) != 0).any(0)) + 1):
        low, high = keys[1:, rows[0]]
        one, other = rows[block[rows] == low], rows[block[rows] == high]
        linked = units[one] @ units[other].T >= least
        if low == high:
            np.fill_diagonal(linked, False)
        else:
            found.append((ids[other], linked.T @ equals[one]))
        found.append((ids[one], linked @ equals[other]))
    counts = np.concatenate([x[1] for x in found])
    return pa.table({"vec_id": np.concatenate([x[0] for x in found]), "differing": counts[:, 0], "n": counts[:, 1]})


def count_links(units: DataFrame, components: DataFrame, least: float) -> DataFrame:
    """vec_id, n_links and `differing`: the links of each vector within its component, and those with equal ones counted once."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = components.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("id").alias("vec_id"), "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    task = F.pmod(F.xxhash64("component", "low", "high"), F.lit(1 + pairs.count() // (4 * BLOCK)))
    counted = pairs.join(units, "vec_id").groupBy(task.alias("task")).applyInArrow(lambda t: linked_within(t, least), "vec_id long, differing long, n long")
    return counted.groupBy("vec_id").agg(F.sum("n").alias("n_links"), F.sum("differing").alias("differing"))


def true_links(units: DataFrame, least: float) -> dict[int, int]:
    """The links of up to AUDITED vectors, drawn by vec_id, counted against all vectors."""
    drawn = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).collect()
    ids, queries = np.array([r["vec_id"] for r in drawn]), np.array([r["unit"] for r in drawn])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                total += (matrix(batch["unit"], batch.num_rows) @ queries.T >= least).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["vec_id", "n"])

    if not drawn:
        return {}
    counts = units.mapInArrow(run, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    return {r["vec_id"]: r["n"] - 1 for r in counts.collect() if r["n"] > 1}


def passes(truth: dict[int, int], known: dict[int, int]) -> bool:
    """Whether enough links are known, on average, of the vectors with few links and of those with many."""
    for few in (True, False):
        parts = [known.get(vec_id, 0) / n for vec_id, n in truth.items() if (n <= LIST_SIZE) == few]
        if parts and sum(parts) < LEAST_RECALL * len(parts):
            return False
    return True


def distinct_vectors(units: DataFrame) -> DataFrame:
    """One row for each vector of `units`: its smallest vec_id and how many rows equal it. Short vectors are filled up with zeros."""
    width = units.agg(F.max(F.size("unit"))).first()[0] or 0
    filled = F.concat("unit", F.array_repeat(F.lit(0.0), width - F.size("unit")))
    return units.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("equals")).select("vec_id", "equals", filled.alias("unit"), F.xxhash64("unit").alias("key"), F.xxhash64(F.lit(1), "unit").alias("other_key"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """The links of each row of `vectors` (vec_id, embedding): cosine of `least` or more.

    Returns vec_id, n_links (other vectors that it links with), component_id (smallest
    vec_id that links lead to) and kept (the vector is that one). NULL, empty and zero vectors
    and those with NULL or non-finite components link with nothing, nor do rows without
    vec_id, which are kept. Of rows that share a vec_id, one is compared. Shorter vectors count as filled
    up with zeros. Further columns are ignored. Raises an error if the audit still fails after MOST_ROUNDS.
    """
    every = saved(unit_vectors(vectors))
    distinct = saved(distinct_vectors(every))
    units, rows = distinct.select("vec_id", "unit"), distinct.count()
    bits, truth, lists = max(0, int(np.log2(max(1, rows / CELL_SIZE)))), true_links(units, least), None
    new, old = F.lit(False).alias("held"), F.lit(True).alias("held")
    for seed in range(MOST_ROUNDS):
        found = compared(cells(units, bits, seed), rows * TABLES).select("*", new)
        lists = saved(shortened(found if lists is None else found.unionByName(lists.select("*", old)), least))
        # Neighbours of neighbours: a vector's place is visited by itself and by those in its list, or that list it.
        around = [("vec_id", "neighbour"), ("neighbour", "vec_id"), ("vec_id", "vec_id")]
        visits = reduce(DataFrame.unionByName, (lists.select(F.col(a).alias("place"), F.col(b).alias("vec_id")) for a, b in around))
        descended = compared(visits.distinct().join(units, "vec_id"), rows * LIST_SIZE * 2).select("*", new)
        lists = saved(shortened(descended.unionByName(lists.select("*", old)), least))
        components = connected_components(lists.where(F.col("similarity") >= least).select(F.col("vec_id").alias("a"), F.col("neighbour").alias("b")))
        heads = components.select(F.col("component").alias("id"), "component").distinct()
        components = saved(components.unionByName(heads))
        links = saved(count_links(distinct.select("vec_id", "unit", "equals"), components, least))
        known = {r["vec_id"]: r["differing"] for r in links.where(F.col("vec_id").isin(list(truth))).collect()}
        if passes(truth, known):
            break
    else:
        raise RuntimeError(f"links of too many vectors are missing after {MOST_ROUNDS} rounds")
    found = distinct.join(links, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "key", "other_key", (F.coalesce("n_links", F.lit(0)) + F.col("equals") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    keyed = every.select("vec_id", F.xxhash64("unit").alias("key"), F.xxhash64(F.lit(1), "unit").alias("other_key"))
    found = keyed.join(found, ["key", "other_key"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select(F.col("vec_id").cast("long")).join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
