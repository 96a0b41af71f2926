"""Multiset comparison of two DataFrames with the same columns.

Both sides are tagged and unioned, then grouped on every column once. Grouping
treats NULL as equal to NULL and NaN as equal to NaN, and the partial aggregation
runs before the shuffle, so a row repeated a million times travels as one count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_counts(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Per distinct row value: `left_copies` and `right_copies`."""
    tagged = left.select(*columns, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*columns, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    return tagged.groupBy(*columns).agg(
        F.sum("__l").cast("long").alias("left_copies"),
        F.sum("__r").cast("long").alias("right_copies"),
    )


def multiset_diff(
    left: DataFrame,
    right: DataFrame,
    columns: list[str],
    left_label: str = "only_in_left",
    right_label: str = "only_in_right",
) -> DataFrame:
    """Row values whose counts differ: their columns, `side` and `copies` (the gap)."""
    counts = multiset_counts(left, right, columns).where(
        F.col("left_copies") != F.col("right_copies")
    )
    more_left = F.col("left_copies") > F.col("right_copies")
    return counts.select(
        *columns,
        F.when(more_left, F.lit(left_label)).otherwise(F.lit(right_label)).alias("side"),
        F.abs(F.col("left_copies") - F.col("right_copies")).alias("copies"),
    )


def multiset_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> bool:
    """True when both hold the same rows with the same multiplicities."""
    return multiset_diff(left, right, columns).limit(1).count() == 0
