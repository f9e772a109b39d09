"""Clean the raw log into distinct, valid purchase lines and count what each step removes.

Cleaning runs five steps in order: keep one copy of lines equal in all eight
columns (null equal to null), drop anonymous lines, drop cancellations (and lines
with no invoice number), keep positive quantities, keep positive prices.  Revenue
is added unrounded.  Steps 2 to 5 are row-wise, so Catalyst pushes them below the
duplicate removal and into the Parquet scan; only surviving rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_cancelled
from tillroll.schema import REQUIRED_COLUMNS

FUNNEL_STEPS = ("duplicates", "missing_customer", "cancelled", "quantity", "price")


def deal_out_lines(raw: DataFrame) -> DataFrame:
    """The lines spread so that equal ones share a partition, for grouping by all eight columns.

    Few lines repeat, so grouping before the shuffle saves little and holds a whole stored block
    in a task's memory.  Equal lines agree in the other seven columns too; the price is left out
    because 0.0 and -0.0 are equal but hash apart.
    """
    return raw.repartition(*[c for c in REQUIRED_COLUMNS if c != "UnitPrice"])


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Step 1: one copy of each set of lines equal in all eight columns."""
    return deal_out_lines(raw).dropDuplicates(list(REQUIRED_COLUMNS))


def has_customer() -> F.Column:
    return F.col("CustomerID").isNotNull()


def is_purchase_invoice() -> F.Column:
    """A known invoice number that is not a cancellation."""
    return F.col("InvoiceNo").isNotNull() & ~is_cancelled("InvoiceNo")


def positive_quantity() -> F.Column:
    return F.coalesce(F.col("Quantity") > 0, F.lit(False))


def positive_price() -> F.Column:
    return F.coalesce(F.col("UnitPrice") > 0, F.lit(False))


def valid_line() -> F.Column:
    """Steps 2 to 5 as one predicate; nulls fail every test."""
    return has_customer() & is_purchase_invoice() & positive_quantity() & positive_price()


def with_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("Revenue", F.col("Quantity") * F.col("UnitPrice"))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Distinct valid purchase lines of ``raw`` (eight conformed columns) plus Revenue.

    Filtering before or after the duplicate removal gives the same rows because
    equal lines pass or fail together; writing the filter first keeps the shuffle
    small.  Cleaning the output again changes nothing.
    """
    return with_revenue(drop_duplicate_rows(raw.where(valid_line())))


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows before, after and removed at each cleaning step, one row per step.

    One shuffle groups equal lines; a single aggregate over the groups then counts
    how many distinct lines survive each cumulative step.
    """
    groups = deal_out_lines(raw).groupBy(*REQUIRED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    s2 = has_customer()
    s3 = s2 & is_purchase_invoice()
    s4 = s3 & positive_quantity()
    s5 = s4 & positive_price()
    counts = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n0"),
        F.count(F.lit(1)).alias("n1"),
        F.count_if(s2).alias("n2"),
        F.count_if(s3).alias("n3"),
        F.count_if(s4).alias("n4"),
        F.count_if(s5).alias("n5"),
    )
    rows = ", ".join(
        f"{i + 1}, '{name}', n{i}, n{i + 1}" for i, name in enumerate(FUNNEL_STEPS)
    )
    return counts.selectExpr(f"stack(5, {rows}) AS (step, name, rows_before, rows_after)").select(
        F.col("step").cast("int"),
        "name",
        F.col("rows_before").cast("bigint"),
        F.col("rows_after").cast("bigint"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("removed"),
    )


# DuckDB text of the raw-line view and the clean lines, used to test the jobs above.
RAW_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
       CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
       CustomerID, Country
FROM invoice_lines
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}),
distinct_lines AS (SELECT DISTINCT * FROM raw)
SELECT *, Quantity * UnitPrice AS Revenue
FROM distinct_lines
WHERE CustomerID IS NOT NULL
  AND InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
  AND Quantity > 0 AND UnitPrice > 0
"""

CLEANING_FUNNEL_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}),
g AS (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
             count(*) AS copies
      FROM raw GROUP BY ALL),
c AS (
  SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS n0,
         CAST(count(*) AS BIGINT) AS n1,
         CAST(count(*) FILTER (WHERE CustomerID IS NOT NULL) AS BIGINT) AS n2,
         CAST(count(*) FILTER (WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL
                               AND NOT starts_with(InvoiceNo, 'C')) AS BIGINT) AS n3,
         CAST(count(*) FILTER (WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL
                               AND NOT starts_with(InvoiceNo, 'C') AND Quantity > 0) AS BIGINT) AS n4,
         CAST(count(*) FILTER (WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL
                               AND NOT starts_with(InvoiceNo, 'C') AND Quantity > 0
                               AND UnitPrice > 0) AS BIGINT) AS n5
  FROM g)
SELECT CAST(step AS INTEGER) AS step, name, rows_before, rows_after, rows_before - rows_after AS removed
FROM (
  SELECT 1 AS step, 'duplicates' AS name, n0 AS rows_before, n1 AS rows_after FROM c UNION ALL
  SELECT 2, 'missing_customer', n1, n2 FROM c UNION ALL
  SELECT 3, 'cancelled', n2, n3 FROM c UNION ALL
  SELECT 4, 'quantity', n3, n4 FROM c UNION ALL
  SELECT 5, 'price', n4, n5 FROM c)
"""
