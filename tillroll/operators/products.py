"""The product table and revenue by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import year_month
from tillroll.operators.cancellations import cancelled_lines
from tillroll.operators.cleaning import CLEAN_TRANSACTIONS_SQL, RAW_LINES_SQL


def product_table(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Per product sold: its usual name, sales, buyers, selling period and returned units.

    The usual name is the one on most lines, of equal ones the first in text order.  Lines are
    added up per product and name before they are shuffled, so a best-seller is no hot task.
    """
    sold = clean.where("StockCode IS NOT NULL")
    names = sold.where("Description IS NOT NULL").groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("lines"))
    usual = names.groupBy("StockCode").agg(F.min(F.struct(-F.col("lines"), "Description"))["Description"].alias("Description"))
    returned = cancelled_lines(raw, dated=False).groupBy("StockCode").agg(F.sum(-F.col("Quantity")).alias("ReturnedUnits"))
    sales = sold.groupBy("StockCode").agg(
        F.sum("Quantity").alias("Units"), F.sum("Revenue").alias("Revenue"), F.count_distinct("InvoiceNo").alias("Orders"),
        F.count_distinct("CustomerID").alias("Customers"), F.min("InvoiceDate").alias("FirstSold"), F.max("InvoiceDate").alias("LastSold"),
    )
    return sales.join(usual, "StockCode", "left").join(returned, "StockCode", "left").select(
        "StockCode", "Description", "Units", "Revenue", "Orders", "Customers", "FirstSold", "LastSold", F.coalesce("ReturnedUnits", F.lit(0)).alias("ReturnedUnits")
    )


def category_periods(assignments: DataFrame) -> DataFrame:
    """When each product had which category: (StockCode, Category, valid_from, valid_to), ``valid_to`` not included.

    Of assignments that start together the one with the highest number holds.
    """
    newest = assignments.groupBy("StockCode", "valid_from").agg(F.max_by(F.struct("Category"), "assignment_id")["Category"].alias("Category"))
    following = F.lead("valid_from").over(Window.partitionBy("StockCode").orderBy("valid_from"))
    return newest.select("StockCode", "Category", "valid_from", following.alias("valid_to"))


def category_revenue(clean: DataFrame, assignments: DataFrame) -> DataFrame:
    """Monthly revenue, orders, customers and revenue share of the categories that products had when they were sold.

    Products without a category at that time are a group of their own.
    """
    lines = clean.where("InvoiceDate IS NOT NULL").select("StockCode", "InvoiceDate", "InvoiceNo", "CustomerID", "Revenue")
    during = F.expr("l.StockCode = p.StockCode AND l.InvoiceDate >= p.valid_from AND (p.valid_to IS NULL OR l.InvoiceDate < p.valid_to)")
    monthly = (
        lines.alias("l").join(category_periods(assignments).alias("p"), during, "left")
        .groupBy(year_month("InvoiceDate").alias("YearMonth"), "Category")
        .agg(F.sum("Revenue").alias("Revenue"), F.count_distinct("InvoiceNo").alias("Orders"), F.count_distinct("CustomerID").alias("Customers"))
    )
    return monthly.withColumn("Share", F.col("Revenue") / F.sum("Revenue").over(Window.partitionBy("YearMonth")))


PRODUCT_TABLE_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}), clean AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE StockCode IS NOT NULL),
names AS (SELECT StockCode, Description, row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, Description) AS place
          FROM clean WHERE Description IS NOT NULL GROUP BY StockCode, Description),
returned AS (SELECT StockCode, sum(-Quantity) AS units FROM (SELECT DISTINCT * FROM raw)
             WHERE CustomerID IS NOT NULL AND Quantity < 0 AND starts_with(InvoiceNo, 'C') GROUP BY StockCode)
SELECT StockCode, any_value(names.Description) AS Description, CAST(sum(Quantity) AS BIGINT) AS Units, sum(Revenue) AS Revenue,
       count(DISTINCT InvoiceNo) AS Orders, count(DISTINCT CustomerID) AS Customers, min(InvoiceDate) AS FirstSold,
       max(InvoiceDate) AS LastSold, CAST(coalesce(any_value(units), 0) AS BIGINT) AS ReturnedUnits
FROM clean LEFT JOIN (SELECT * FROM names WHERE place = 1) names USING (StockCode) LEFT JOIN returned USING (StockCode) GROUP BY StockCode
"""

CATEGORY_REVENUE_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}),
clean AS (SELECT *, row_number() OVER () AS id FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE InvoiceDate IS NOT NULL),
sold AS (
  SELECT c.*, a.Category, row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, assignment_id DESC) AS place
  FROM clean c LEFT JOIN product_categories a ON a.StockCode = c.StockCode AND a.valid_from <= c.InvoiceDate),
monthly AS (
  SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth, Category, sum(Revenue) AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
         count(DISTINCT CustomerID) AS Customers
  FROM sold WHERE place = 1 GROUP BY ALL)
SELECT *, Revenue / sum(Revenue) OVER (PARTITION BY YearMonth) AS Share FROM monthly
"""
