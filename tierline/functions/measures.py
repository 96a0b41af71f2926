"""Aggregated measures with exact rounding.

Money is summed as exact decimals and rounded to 2 places, mean discounts to 3,
half away from zero and always after aggregation. Summing doubles would let the
summation order decide ties (a total of exactly x.395 could come out as x.39 on one
run and x.40 on another); decimals make the result independent of partitioning.

NULLs are skipped and an all-NULL group gives NULL. NaN cannot be held by a decimal,
so it is counted on the side: a group with any NaN gives NaN. Decimals hold 20 digits
before the point and 18 after it; a group with a larger value is summed as doubles.

Two-stage aggregations (lines -> orders -> groups) carry these sums and counts per
partial, merged with `merge_sum`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_SCALE = 2
DISCOUNT_SCALE = 3
RATE_SCALE = 4

EXACT = T.DecimalType(38, 18)
# Quotients are taken at 18 places so that rounding them to 3 or 4 places is a
# single rounding of the exact value.
QUOTIENT = T.DecimalType(38, 18)
NAN = float("nan")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """The value as an exact decimal; NaN and values too large for one become NULL."""
    return _number(c).try_cast(EXACT)


def _number(c: str | Column) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def _too_large(c: str | Column) -> Column:
    return F.count_if(_number(c).isNotNull() & exact(c).isNull())


def nan_count(c: str | Column) -> Column:
    return F.count_if(F.isnan(_col(c)))


def _nan_or(nans: Column, value: Column) -> Column:
    return F.when(nans > 0, F.lit(NAN)).otherwise(value.cast(T.DoubleType()))


def _rounded(exact_total: Column, too_large: Column, total: Column, scale: int) -> Column:
    """The exact total if it holds every value, else that of the doubles."""
    whole = F.when(too_large == 0, F.round(exact_total, scale)).cast(T.DoubleType())
    return F.coalesce(whole, F.round(total, scale))


def rounded_sum(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Exact sum rounded half away from zero; NULL if all NULL, NaN if any NaN."""
    return _nan_or(nan_count(c), _rounded(F.try_sum(exact(c)), _too_large(c), F.sum(_number(c)), scale))


def rounded_mean(c: str | Column, scale: int = DISCOUNT_SCALE) -> Column:
    """Exact mean of the non-NULL values, rounded; NaN if any value is NaN."""
    mean = F.try_divide(F.try_sum(exact(c)).try_cast(QUOTIENT), F.count(_col(c)))
    return _nan_or(nan_count(c), _rounded(mean, _too_large(c), F.avg(_number(c)), scale))


def partial_sum(c: str | Column, name: str) -> list[Column]:
    """First-stage aggregates of a two-stage sum, named `<name>_...`."""
    return [
        F.try_sum(exact(c)).alias(f"{name}_sum"),
        nan_count(c).alias(f"{name}_nans"),
        _too_large(c).alias(f"{name}_too_large"),
        F.sum(_number(c)).alias(f"{name}_total"),
    ]


def merge_sum(name: str, scale: int = MONEY_SCALE) -> Column:
    """Second stage of `partial_sum`: the rounded total with the same NULL/NaN rules."""
    total = _rounded(F.try_sum(f"{name}_sum"), F.sum(f"{name}_too_large"), F.sum(f"{name}_total"), scale)
    return _nan_or(F.sum(f"{name}_nans"), total)


def merge_mean(name: str, scale: int = DISCOUNT_SCALE) -> Column:
    """The rounded mean from `partial_sum` and `<name>_count`, the number of values."""
    count = F.sum(f"{name}_count")
    mean = F.try_divide(F.try_sum(f"{name}_sum").try_cast(QUOTIENT), count)
    return _nan_or(F.sum(f"{name}_nans"), _rounded(mean, F.sum(f"{name}_too_large"), F.try_divide(F.sum(f"{name}_total"), count), scale))


def add_partials(name: str) -> list[Column]:
    """Aggregates that add up the results of `partial_sum`, under the same names."""
    total, value = F.try_sum(f"{name}_sum"), F.sum(f"{name}_total")
    overflow = F.when(total.isNull() & value.isNotNull(), 1).otherwise(0)
    return [
        total.alias(f"{name}_sum"),
        F.sum(f"{name}_nans").alias(f"{name}_nans"),
        (F.sum(f"{name}_too_large") + overflow).alias(f"{name}_too_large"),
        value.alias(f"{name}_total"),
    ]


def money(c: Column) -> Column:
    """Round an already aggregated double to 2 places."""
    return F.round(c, MONEY_SCALE)


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to 4 places; NULL when the denominator is 0."""
    quotient = F.try_divide(numerator.cast(QUOTIENT), denominator)
    return F.round(F.when(denominator != 0, quotient), RATE_SCALE).cast(T.DoubleType())


def is_number(c: Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def money_sql(c: str, scale: int = MONEY_SCALE, where: str | None = None) -> str:
    """The same rounded sum in DuckDB SQL, optionally over the rows meeting `where`."""
    cond = f" AND ({where})" if where else ""
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({c}){cond}) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(round(sum(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,18))) FILTER (WHERE NOT isnan({c}){cond}), {scale}) AS DOUBLE) END"
    )


def mean_sql(c: str, scale: int = DISCOUNT_SCALE) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({c})) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(round(sum(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,18))) / count({c}), {scale}) AS DOUBLE) END"
    )
