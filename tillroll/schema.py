"""Column names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns every invoice-line input must carry, in this order.
REQUIRED_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

RAW_TYPES = {
    "InvoiceNo": T.StringType(),
    "StockCode": T.StringType(),
    "Description": T.StringType(),
    "Quantity": T.LongType(),
    "InvoiceDate": T.TimestampNTZType(),
    "UnitPrice": T.DoubleType(),
    "CustomerID": T.StringType(),
    "Country": T.StringType(),
}

RAW_SCHEMA = T.StructType([T.StructField(c, RAW_TYPES[c], True) for c in REQUIRED_COLUMNS])

# The seven clustering features, in model order.
FEATURES = (
    "Recency",
    "Frequency",
    "Monetary",
    "AvgOrderValue",
    "UniqueProducts",
    "ActiveDays",
    "CancellationRate",
)

# Column order of the customer feature table.
CUSTOMER_COLUMNS = (
    "CustomerID",
    "Frequency",
    "Monetary",
    "Recency",
    "AvgOrderValue",
    "UniqueProducts",
    "ActiveDays",
    "CancellationRate",
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.StringType(), True),
        T.StructField("Frequency", T.LongType(), True),
        T.StructField("Monetary", T.DoubleType(), True),
        T.StructField("Recency", T.LongType(), True),
        T.StructField("AvgOrderValue", T.DoubleType(), True),
        T.StructField("UniqueProducts", T.LongType(), True),
        T.StructField("ActiveDays", T.LongType(), True),
        T.StructField("CancellationRate", T.DoubleType(), True),
    ]
)

CLEAN_COLUMNS = REQUIRED_COLUMNS + ("Revenue",)

CLEAN_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("Revenue", T.DoubleType(), True)])
