"""Column lists and Spark schemas of the raw feeds, the silver table and the marts.

The raw feeds arrive as text: every business value is a string, so the bronze layer
never infers types and a leading zero or a quoted comma survives the copy. Silver
fixes the typed shape with one explicit projection.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAMP = "_ingestion_timestamp"

# The 21 business columns of an order-line export, in source order.
ORDER_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]

# Delivery metadata that every export line carries after its business columns.
DELIVERY_COLUMNS = ["source_file", "file_time"]

# Typed form of each business column in silver; the rest stay text.
ORDER_TYPES = {
    "row_id": T.IntegerType(),
    "order_date": T.DateType(),
    "ship_date": T.DateType(),
    "sales": T.DoubleType(),
    "quantity": T.IntegerType(),
    "discount": T.DoubleType(),
    "profit": T.DoubleType(),
}

# Columns whose text must convert; used by validation and quarantine reports.
CONVERTED_COLUMNS = [c for c in ORDER_COLUMNS if c in ORDER_TYPES]

RAW_ORDER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)

BRONZE_ORDER_SCHEMA = T.StructType(
    RAW_ORDER_SCHEMA.fields + [T.StructField(STAMP, T.TimestampType())]
)

CLEAN_ORDER_SCHEMA = T.StructType(
    [T.StructField(c, ORDER_TYPES.get(c, T.StringType())) for c in ORDER_COLUMNS]
    + [T.StructField(STAMP, T.TimestampType())]
)

# Silver puts the two join keys first, as a join by column name does.
SILVER_COLUMNS = (
    ["region", "order_id"]
    + [c for c in ORDER_COLUMNS if c not in ("region", "order_id")]
    + [STAMP, "is_returned", "regional_manager"]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            {
                STAMP: T.TimestampType(),
                "is_returned": T.BooleanType(),
            }.get(c, ORDER_TYPES.get(c, T.StringType())),
        )
        for c in SILVER_COLUMNS
    ]
)

RETURN_MARK_COLUMNS = ["returned", "order_id"]
PEOPLE_COLUMNS = ["person", "region"]
