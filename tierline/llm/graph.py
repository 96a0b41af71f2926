"""Helpers for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import shared_root


def saved(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed once and kept in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def to_all_tasks(df: DataFrame, most: int = 1 << 20) -> DataFrame:
    """`df`, which is stored, with the hint to send it to all tasks if it has at most `most` rows."""
    return F.broadcast(df) if df.count() <= most else df
