"""Text-to-type conversions of the order-line feed, identical in every job.

Each converter returns a Column that is NULL when the text does not convert, so the
same rule drives silver, the validation report and the quarantine split. The rules
are written as a regular-expression guard followed by a `try_` conversion, so the
result does not depend on the session's ANSI or parser settings.

Rules:
- whole numbers (row_id, quantity): an optional sign and digits, spaces around
  allowed, within the 32-bit range; `3.0` does not convert.
- decimals (sales, discount, profit): plain decimal text or exactly `NaN`; thousands
  separators and junk such as `abc`, `n/a`, `#VALUE!` or `-` do not convert.
- dates (order_date, ship_date): `M/d/yyyy` with a one- or two-digit month and day,
  a four-digit year and nothing else, naming a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text shapes, as regular expressions (Java syntax; \z is the end of the text, even after a line break).
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MDY_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
NAN_TEXT = "NaN"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_whole_number(c: str | Column) -> Column:
    """Text to int; NULL when the text is not a whole number in int range."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.trim(c).try_cast(T.IntegerType()))


def to_decimal(c: str | Column) -> Column:
    """Text to double; `NaN` gives NaN, anything but plain decimal text gives NULL."""
    c = _col(c)
    return F.when(
        c.rlike(DECIMAL_PATTERN) | (c == F.lit(NAN_TEXT)), c.try_cast(T.DoubleType())
    )


def to_mdy_date(c: str | Column) -> Column:
    """`M/d/yyyy` text to date; NULL for other shapes and for days that do not exist."""
    c = _col(c)
    return F.when(c.rlike(MDY_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))


CONVERTERS = {
    T.IntegerType(): to_whole_number,
    T.DoubleType(): to_decimal,
    T.DateType(): to_mdy_date,
}


def convert(c: str, data_type: T.DataType) -> Column:
    """Lenient conversion of column `c` to `data_type`; strings pass through."""
    if isinstance(data_type, T.StringType):
        return F.col(c).cast(T.StringType())
    return CONVERTERS[data_type](c)


def fails_conversion(c: str, data_type: T.DataType) -> Column:
    """True when `c` holds a value that is not NULL yet converts to NULL."""
    if isinstance(data_type, T.StringType):
        return F.lit(False)
    return F.col(c).isNotNull() & convert(c, data_type).isNull()


def convert_strict(c: str, data_type: T.DataType) -> Column:
    """Like `convert`, but the query fails on the first value that does not convert.

    The check rides inside the same projection (no extra pass over the data); a
    failing task fails the job before any output is committed.
    """
    if isinstance(data_type, T.StringType):
        return convert(c, data_type)
    converted = convert(c, data_type)
    message = F.concat(
        F.lit(f"value of column {c} does not convert to {data_type.simpleString()}: '"),
        F.col(c),
        F.lit("'"),
    )
    return F.when(
        F.col(c).isNotNull() & converted.isNull(), F.raise_error(message)
    ).otherwise(converted).cast(data_type)
