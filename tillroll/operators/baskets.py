"""Products that customers buy together.

An order with n products has n * (n - 1) / 2 pairs.  The products of a large order are dealt into
blocks, and each pair of blocks is a join key of its own, so no order is worked on by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.operators.cleaning import CLEAN_TRANSACTIONS_SQL, RAW_LINES_SQL

#: Products of an order in a block, on average.
BLOCK = 100


def products_bought_together(clean: DataFrame, block: int = BLOCK) -> DataFrame:
    """For every two products with a common order: the orders with both, support, confidences and lift.

    An order holds a product once, however many lines or units it has.  Repeats among the lines
    make no difference.  Lines without a stock code or an invoice number are left out.
    """
    checkpoint_root(clean.sparkSession)
    items = clean.where("StockCode IS NOT NULL AND InvoiceNo IS NOT NULL").select("InvoiceNo", "StockCode").distinct().checkpoint()
    blocks = F.ceil(F.col("size") / block).cast("int")
    sized = items.join(items.groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("size")), "InvoiceNo")
    own, every = F.pmod(F.xxhash64("StockCode"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))

    def side(code: str, row: Column, column: Column) -> DataFrame:
        return sized.select("InvoiceNo", F.col("StockCode").alias(code), row.alias("row"), column.alias("column"))

    together = (
        side("StockCodeA", own, every).join(side("StockCodeB", every, own), ["InvoiceNo", "row", "column"]).where("StockCodeA < StockCodeB")
        .groupBy("StockCodeA", "StockCodeB").agg(F.count(F.lit(1)).alias("Orders"))
    )
    single = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n"))
    n = items.select(F.count_distinct("InvoiceNo")).scalar()
    return (
        together.join(single.withColumnsRenamed({"StockCode": "StockCodeA", "n": "a"}), "StockCodeA")
        .join(single.withColumnsRenamed({"StockCode": "StockCodeB", "n": "b"}), "StockCodeB")
        .select(
            "StockCodeA", "StockCodeB", "Orders", (F.col("Orders") / n).alias("Support"), (F.col("Orders") / F.col("a")).alias("ConfidenceAB"),
            (F.col("Orders") / F.col("b")).alias("ConfidenceBA"), (F.col("Orders").cast("double") * n / (F.col("a").cast("double") * F.col("b"))).alias("Lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}), clean AS ({CLEAN_TRANSACTIONS_SQL}),
items AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean WHERE StockCode IS NOT NULL),
single AS (SELECT StockCode, count(*) AS n FROM items GROUP BY StockCode),
together AS (SELECT a.StockCode AS StockCodeA, b.StockCode AS StockCodeB, count(*) AS Orders
             FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items)
SELECT StockCodeA, StockCodeB, Orders, Orders / total.n AS Support, Orders / a.n AS ConfidenceAB, Orders / b.n AS ConfidenceBA,
       CAST(Orders AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS Lift
FROM together JOIN single a ON a.StockCode = StockCodeA JOIN single b ON b.StockCode = StockCodeB, total
"""
