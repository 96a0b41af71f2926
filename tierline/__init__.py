"""tierline: layered batch analytics on retail order feeds, written on stock PySpark.

Raw text exports land in bronze tables unchanged (plus a load stamp), silver types
and enriches every order line with its return flag and regional manager, and gold
aggregates silver into category and regional marts. Silver keeps numbered snapshot
versions for history, as-of reads and rollback.
"""

__version__ = "0.1.0"
