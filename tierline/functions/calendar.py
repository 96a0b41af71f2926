"""Calendar helpers: year and month keys, and UTC calendar dates of instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def with_calendar_columns(
    df: DataFrame, date_column: str = "order_date", prefix: str = "order"
) -> DataFrame:
    """Add `<prefix>_year` and `<prefix>_month` (1-12) of a date; NULL stays NULL."""
    d = F.col(date_column)
    return df.withColumns(
        {f"{prefix}_year": F.year(d), f"{prefix}_month": F.month(d)}
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def month_index(d: Column) -> Column:
    """Months since year 0 of a date, so that differences count calendar months."""
    return F.year(d) * 12 + F.month(d)
