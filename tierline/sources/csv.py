"""CSV exports with a header row.

Writing quotes any field that holds a comma, a quote or a line break and doubles
inner quotes; it keeps leading and trailing spaces (Spark's CSV writer trims them
unless told otherwise). Reading uses the same quote and escape character, so a
product name such as `Box 5" x 8", red` stays one field and the measures after it
do not shift. Quoted fields may hold line breaks, so each file is read by one task; writing
starts a new file after MOST_ROWS rows. A single large file that is known to have no such
field can be read by several tasks with `multi_line=False`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE = '"'
# Rows in a written file, about 250 MB of order lines.
MOST_ROWS = 1_000_000

READ_OPTIONS = {
    "header": "true",
    "quote": QUOTE,
    "escape": QUOTE,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": QUOTE,
    "escape": QUOTE,
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "maxRecordsPerFile": str(MOST_ROWS),
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read header CSV files.

    With no schema and no inference every column is text, which is how bronze
    copies a feed 1:1 (inference would, for example, turn postal code 05408 into
    5408). `infer_types=True` samples the files in an extra pass and picks types.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as header CSV files into `path` (by default a folder that must not
    exist yet; pass mode="overwrite" to replace an export you own)."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
