"""Load a raw transaction log from files: headed CSV, Parquet, workbooks or zipped workbooks.

The reader is picked by the lower-cased extension of the path.  CSV is read by
header into text columns (an explicit schema would bind by position), identifiers
stay text with their leading zeros, and the numeric and date columns are then
parsed by name.  Workbooks and archives are decoded per file inside tasks.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import REQUIRED_COLUMNS
from tillroll.sources import exports
from tillroll.sources.raw_lines import conform_schema, missing_columns, MissingColumnsError

SUPPORTED = ("csv", "parquet", "xlsx", "zip")


def parse_invoice_date(c: F.Column) -> F.Column:
    """Text to wall-clock timestamp; text in no accepted layout fails the job, null stays null."""
    parsed = exports.parse_invoice_date(c)
    unreadable = F.raise_error(F.concat(F.lit("unreadable InvoiceDate: "), c)).cast("timestamp_ntz")
    return F.when(parsed.isNull() & c.isNotNull(), unreadable).otherwise(parsed)


def scan_csv(spark: SparkSession, path: str, null_tokens=exports.MISSING_TOKENS) -> DataFrame:
    """A headed CSV file or folder as typed raw lines, columns bound by header name."""
    text = (
        spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false").csv(path)
    )
    missing = missing_columns(text.columns)
    if missing:
        raise MissingColumnsError(missing)
    cleaned = {c: F.when(F.col(c).isin(*sorted(null_tokens)), None).otherwise(F.col(c)) for c in REQUIRED_COLUMNS}
    return text.select(
        cleaned["InvoiceNo"].alias("InvoiceNo"),
        cleaned["StockCode"].alias("StockCode"),
        cleaned["Description"].alias("Description"),
        exports.parse_quantity(cleaned["Quantity"]).alias("Quantity"),
        parse_invoice_date(cleaned["InvoiceDate"]).alias("InvoiceDate"),
        cleaned["UnitPrice"].try_cast("double").alias("UnitPrice"),
        cleaned["CustomerID"].alias("CustomerID"),
        cleaned["Country"].alias("Country"),
    )


def scan_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Workbooks (or zips holding one) under ``path``, first sheet, decoded in parallel per file.

    Files that can't be loaded are left out with a warning each; if that is all of them, this fails.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.xxhash64("path").alias("file_id"), "path", "content"
    )
    for file in exports.check_accepted(files).toLocalIterator():
        warnings.warn(f"left out {file['path']}: {file['reason']} {', '.join(file['missing'])}".rstrip(), stacklevel=2)
    return exports.load_transaction_files(files).drop("file_id")


def load_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from ``path``, read by its extension and conformed to the eight columns."""
    ext = path.rstrip("/").rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    if ext not in SUPPORTED:
        raise ValueError(f"unsupported input '{path}': expected one of {', '.join(SUPPORTED)}")
    if ext == "csv":
        df = scan_csv(spark, path)
    elif ext == "parquet":
        df = spark.read.parquet(path)
    else:
        df = scan_workbooks(spark, path)
    return conform_schema(df)
