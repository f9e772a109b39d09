"""Load the raw invoice-line log and conform it to the eight required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import read_in_small_pieces
from tillroll.functions.columns import nan_to_null
from tillroll.schema import RAW_TYPES, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` keeps the required order."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def missing_columns(columns: list[str]) -> list[str]:
    """Required names absent from ``columns``, compared exactly and case-sensitively."""
    present = set(columns)
    return [c for c in REQUIRED_COLUMNS if c not in present]


def conform_schema(df: DataFrame) -> DataFrame:
    """Check the eight required columns and return them, in order, with declared types.

    Fails naming every missing column.  Extra columns are dropped, text is left as
    it is, and a not-a-number UnitPrice becomes null so that ``> 0`` tests and
    statistics treat it as missing.
    """
    missing = missing_columns(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    cols = []
    for name in REQUIRED_COLUMNS:
        c = F.col(name)
        if df.schema[name].dataType != RAW_TYPES[name]:
            c = c.cast(RAW_TYPES[name])
        if name == "UnitPrice":
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_raw_lines(spark: SparkSession, data_dir: str, table: str = "invoice_lines") -> DataFrame:
    """The raw line log of ``data_dir``: every stored row, repeats kept, eight columns."""
    read_in_small_pieces(spark)
    return conform_schema(read_table(spark, data_dir, table))
