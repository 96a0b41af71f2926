"""Ranks without a sort of all rows in one task: the best k rows, and rows below a value.

For the best k, the sort and limit run as Spark's take-ordered operator: every partition keeps its
own k best rows and only those reach the final merge, so no step ever holds more
than k rows per partition. The rank is numbered on the k survivors. To count the rows
below each value, values are dealt into ranges that are counted side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first `k` rows of `df` under `order`, with `rank` 1..k in that order."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_rows_below(df: DataFrame, value: str, name: str, ranges: int = 200) -> DataFrame:
    """`df` with the number of its rows whose `value` is smaller; no value may be NULL or NaN."""
    counts = df.groupBy(value).agg(F.count("*").alias("n"))
    cuts = counts.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    limits = F.array(*map(F.lit, sorted(set(cuts))))
    placed = counts.withColumn("range", F.size(F.filter(limits, lambda limit: limit < F.col(value))))
    sizes = placed.groupBy("range").agg(F.sum("n").alias("n"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = sizes.select("range", before(Window.orderBy("range")).alias("ahead"))
    below = placed.join(ahead, "range").withColumn(name, F.col("ahead") + before(Window.partitionBy("range").orderBy(value)))
    return df.join(below.select(value, name), value)
