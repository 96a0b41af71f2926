"""Quick looks at a table: a few rows, a projection, a row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 10, columns: list[str] | None = None) -> DataFrame:
    """Up to `n` rows of `df` (any of them, unordered), optionally projected."""
    if columns:
        df = df.select(*columns)
    return df.limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row, `row_count`: all rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
