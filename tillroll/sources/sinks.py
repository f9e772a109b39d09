"""Table writers: headed CSV folders, catalog tables, and SQL over the published tables.

CSV output keeps every value readable back exactly: leading and trailing blanks are
kept, null is written as ``\\N`` while empty text is written as a quoted empty
string, and timestamps carry their seconds and fraction.  The files are gzipped, because
plain text takes many times the room of the tables it comes from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "encoding": "UTF-8",
}
# Empty text is written as a quoted empty field and read back as empty text.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "compression": "gzip"}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.StringType)})


def _escape(text: Column) -> Column:
    """Text that begins with a backslash gets another one, so that none looks like the null token."""
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescape(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder; fails where ``path`` exists, so that nothing is lost."""
    _texts(df, _escape).write.options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with declared types."""
    return _texts(spark.read.options(**READ_OPTIONS).schema(schema).csv(path), _unescape)


def _free_name(spark: SparkSession, name: str) -> None:
    """Make ``name`` free for a view.

    A temporary view of that name only hides the catalog's, so it is dropped.  A real table keeps its
    rows under another name, which ends in ``_replaced_`` and a unique part.
    """
    while spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "VIEW":
            return
        if kind == "TEMPORARY":
            spark.catalog.dropTempView(name)
        else:
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{uuid.uuid4().hex[:8]}")


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path``, point catalog name ``name`` at it and read it back.

    The name changes over in one step once all rows are written.  Readers of the earlier
    rows can finish, because their files stay where they are.  A table or temporary view that
    has the name gives it up, without losing rows.
    """
    df.write.parquet(path)
    _free_name(df.sparkSession, name)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return df.sparkSession.read.parquet(path)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run caller-supplied Spark SQL over the published tables."""
    return spark.sql(text)
