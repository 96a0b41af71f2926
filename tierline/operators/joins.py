"""Joins that never lose or multiply lines of the main table.

`flag_matches` is a left join against a set of distinct keys and turns the match
into a boolean. The key set grows with the data, so no hint is given: adaptive
execution broadcasts it when its measured size is small and otherwise runs a
sort-merge join, splitting skewed partitions (such as the one that receives every
NULL key) into several tasks.

`lookup_join` attaches attributes from a lookup that is unique on its key. It gives no
hint either, since Spark measures the lookup's bytes itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateLookupKey(ValueError):
    """A lookup holds more than one row for a key, which would multiply lines."""


def flag_matches(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Add boolean `flag`: true when `df[on]` is non-NULL and equals a key in `keys`.

    `keys` must be distinct on `on` (it is reduced to that column here).
    """
    marker = "__matched"
    hits = keys.select(on).where(F.col(on).isNotNull()).withColumn(marker, F.lit(True))
    return (
        df.join(hits, on=on, how="left")
        .withColumn(flag, F.coalesce(F.col(marker), F.lit(False)))
        .drop(marker)
    )


def keys_present(keys: DataFrame, df: DataFrame, on: str) -> DataFrame:
    """The rows of `keys` whose key `df` holds: few for a small part of a large table.

    Only the column `on` of `df` is shuffled. The hint keeps either side from being broadcast.
    """
    return keys.join(df.select(on).hint("merge"), on=on, how="left_semi")


def lookup_join(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left join `lookup` on `on`."""
    return df.join(lookup, on=on, how="left")


def conflicting_keys(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Keys (non-NULL) that map to two or more different values; NULL is no value."""
    return (
        lookup.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(value).alias("values"))
        .where(F.col("values") > 1)
    )


def require_unique_lookup(lookup: DataFrame, key: str, value: str) -> None:
    """Raise when a key of `lookup` has more than one value."""
    sample = conflicting_keys(lookup, key, value).limit(5).collect()
    if sample:
        keys = ", ".join(repr(r[key]) for r in sample)
        raise DuplicateLookupKey(f"{key} values with more than one {value}: {keys}")
