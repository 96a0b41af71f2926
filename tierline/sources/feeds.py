"""The delivered raw feeds, stored as Parquet files named after the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines_raw"
RETURN_MARKS = "return_marks_raw"
REGION_MANAGERS = "region_managers_raw"
ORDER_LINES_RELOAD = "order_lines_reload"



def read_feed(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Scan one feed; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
