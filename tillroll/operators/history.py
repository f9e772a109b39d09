"""Customers over time: their features at the end of every month, and how cohorts come back.

Nothing is computed month by month.  Each line is read once and adds to its own month what is new
in it: revenue, and the first sight of an invoice or a product.  Running sums over a customer's
months then give the state at the end of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import elapsed_days, is_cancelled
from tillroll.operators.cleaning import CLEAN_TRANSACTIONS_SQL, RAW_LINES_SQL, valid_line
from tillroll.schema import CUSTOMER_COLUMNS, REQUIRED_COLUMNS

_ONE_MONTH = "INTERVAL 1 MONTH"


def _month(ts: Column | str = "InvoiceDate") -> Column:
    return F.trunc(ts, "month")


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr(_ONE_MONTH))))


def _first_sights(raw: DataFrame) -> DataFrame:
    """A row per customer and month with lines, per invoice and per product, with the months it was first seen in."""
    dated = raw.where(F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull())
    lines = dated.groupBy(*REQUIRED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    names = F.array(*[
        F.struct(F.lit(kind).alias("kind"), value.alias("name"))
        for kind, value in (("month", _month().cast("string")), ("invoice", F.col("InvoiceNo")), ("product", F.col("StockCode")))
    ])
    bought = F.when(valid_line(), F.col("InvoiceDate"))
    named = lines.select(
        "CustomerID", "InvoiceDate", bought.alias("bought"), F.when(valid_line(), F.col("Quantity") * F.col("UnitPrice")).alias("revenue"),
        F.when(is_cancelled("InvoiceNo"), F.col("copies")).alias("cancelled"), F.inline(names),
    )
    return named.where("name IS NOT NULL").groupBy("CustomerID", "kind", "name").agg(
        _month(F.min("InvoiceDate")).alias("seen"), _month(F.min("bought")).alias("first_bought"),
        F.min("bought").alias("first"), F.max("bought").alias("last"), F.sum("revenue").alias("revenue"), F.sum("cancelled").alias("cancelled"),
    )


def _monthly_news(raw: DataFrame) -> DataFrame:
    """What each month adds to a customer."""
    sights = _first_sights(raw)
    # An invoice is new to all lines in one month, and to the valid purchase lines in that or a later one.
    months = F.array(F.struct(F.col("seen").alias("month"), F.lit(False).alias("bought")), F.struct(F.col("first_bought").alias("month"), F.lit(True).alias("bought")))
    news = sights.select("*", F.inline(months)).where("month IS NOT NULL")

    def count(kind: str, bought: bool) -> Column:
        return F.count_if((F.col("kind") == kind) & (F.col("bought") == bought))

    def of_month(value: str) -> Column:
        return F.when((F.col("kind") == "month") & ~F.col("bought"), F.col(value))

    return news.groupBy("CustomerID", "month").agg(
        count("invoice", False).alias("invoices"), count("invoice", True).alias("Frequency"), count("product", True).alias("UniqueProducts"),
        F.sum(of_month("revenue")).alias("Monetary"), F.sum(of_month("cancelled")).alias("cancelled"),
        F.min(of_month("first")).alias("first"), F.max(of_month("last")).alias("last"),
    )


def customer_feature_history(raw: DataFrame) -> DataFrame:
    """The customer feature table as it stood at the end of each month, with the month as ``YearMonth``.

    Months run from that of the first to that of the last valid purchase line, also where a month
    has none.  Each month's features equal those built from the lines up to then, so later lines
    change no earlier row.  Lines without a date are left out.
    """
    so_far = Window.partitionBy("CustomerID").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("invoices", "cancelled", "Frequency", "UniqueProducts", "Monetary")]
    following = F.lead("month").over(Window.partitionBy("CustomerID").orderBy("month"))
    states = _monthly_news(raw).select(
        "CustomerID", "month", *sums, F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last"), following.alias("following")
    )
    # A row for each calendar month, with the latest purchase of all customers up to its end.
    latest = raw.where(valid_line() & F.col("InvoiceDate").isNotNull()).groupBy(_month().alias("of")).agg(F.max("InvoiceDate").alias("latest"))
    span = latest.agg(F.min("of").alias("from"), F.max("of").alias("to")).select(_months(F.col("from"), F.col("to")).alias("at"), "to")
    calendar = span.join(latest, span["at"] == latest["of"], "left").select(
        "at", "to", (F.max("latest").over(Window.orderBy("at")) + F.make_dt_interval(F.lit(1))).alias("reference")
    )
    until = F.coalesce(F.add_months("following", F.lit(-1)), F.lit("9999-12-01").cast("date"))
    return (
        states.where("Frequency > 0").withColumn("until", until)
        .join(F.broadcast(calendar), (F.col("at") >= F.col("month")) & (F.col("at") <= F.col("until")))
        .select(
            F.date_format("at", "yyyy-MM").alias("YearMonth"), "CustomerID", "Frequency", "Monetary",
            elapsed_days("reference", "last").alias("Recency"), (F.col("Monetary") / F.col("Frequency")).alias("AvgOrderValue"),
            "UniqueProducts", elapsed_days("last", "first").alias("ActiveDays"), (F.col("cancelled") / F.col("invoices")).alias("CancellationRate"),
        )
        .select("YearMonth", *CUSTOMER_COLUMNS)
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per cohort of customers (by the month of their first purchase) and month since: who buys again, and for how much.

    Every cohort has a row for each month up to the last one of any purchase, also without purchases.
    """
    monthly = clean.where("InvoiceDate IS NOT NULL").groupBy("CustomerID", _month().alias("month")).agg(F.sum("Revenue").alias("Revenue"))
    cohort = F.min("month").over(Window.partitionBy("CustomerID"))
    cells = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("Customers"), F.sum("Revenue").alias("Revenue"))
    # From here on there is a row for each cohort, with its months in a map.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", F.struct("Customers", "Revenue"))))
    cohorts = cells.groupBy("cohort").agg(by_month.alias("months"), F.max("month").alias("last")).withColumn("last", F.max("last").over(Window.partitionBy()))
    grid = cohorts.select("cohort", "months", F.col("months")[F.col("cohort")]["Customers"].alias("size"), _months(F.col("cohort"), F.col("last")).alias("month"))
    cell, none = F.col("months")[F.col("month")], F.lit(0)
    customers = F.coalesce(cell["Customers"], none)
    return grid.select(
        F.date_format("cohort", "yyyy-MM").alias("CohortMonth"), F.months_between("month", "cohort").cast("int").alias("MonthNumber"),
        F.col("size").alias("CohortSize"), customers.alias("Customers"), (customers / F.col("size")).alias("Retention"),
        F.coalesce(cell["Revenue"], none.cast("double")).alias("Revenue"),
    )


# DuckDB text that computes every month's features from all lines up to its end.
_DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"

CUSTOMER_FEATURE_HISTORY_SQL = f"""
WITH raw AS (SELECT * FROM ({RAW_LINES_SQL}) WHERE InvoiceDate IS NOT NULL),
clean AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE InvoiceDate IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate)), date_trunc('month', max(InvoiceDate)), INTERVAL 1 MONTH)) AS m
  FROM clean),
ref AS (SELECT m, max(InvoiceDate) + INTERVAL 1 DAY AS r FROM months JOIN clean ON InvoiceDate < m + INTERVAL 1 MONTH GROUP BY m),
agg AS (
  SELECT m, CustomerID, count(DISTINCT InvoiceNo) AS Frequency, sum(Revenue) AS Monetary, max(InvoiceDate) AS LastPurchase,
         min(InvoiceDate) AS FirstPurchase, count(DISTINCT StockCode) AS UniqueProducts
  FROM months JOIN clean ON InvoiceDate < m + INTERVAL 1 MONTH GROUP BY ALL),
rate AS (
  SELECT m, CustomerID, count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) / count(DISTINCT InvoiceNo) AS CancellationRate
  FROM months JOIN raw ON InvoiceDate < m + INTERVAL 1 MONTH GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS YearMonth, CustomerID, Frequency, Monetary, {_DAYS.format(b="r", a="LastPurchase")} AS Recency,
       Monetary / Frequency AS AvgOrderValue, UniqueProducts, {_DAYS.format(b="LastPurchase", a="FirstPurchase")} AS ActiveDays,
       CAST(CancellationRate AS DOUBLE) AS CancellationRate
FROM agg JOIN rate USING (m, CustomerID) JOIN ref USING (m)
"""

COHORT_RETENTION_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}),
clean AS (SELECT *, date_trunc('month', InvoiceDate) AS m FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE InvoiceDate IS NOT NULL),
cohorts AS (SELECT CustomerID, min(m) AS c FROM clean GROUP BY CustomerID),
sizes AS (SELECT c, count(*) AS size FROM cohorts GROUP BY c),
grid AS (SELECT c, size, unnest(generate_series(c, (SELECT max(m) FROM clean), INTERVAL 1 MONTH)) AS m FROM sizes),
bought AS (SELECT c, m, count(DISTINCT CustomerID) AS n, sum(Revenue) AS revenue FROM clean JOIN cohorts USING (CustomerID) GROUP BY c, m)
SELECT strftime(grid.c, '%Y-%m') AS CohortMonth, CAST(date_diff('month', grid.c, grid.m) AS INTEGER) AS MonthNumber, size AS CohortSize,
       coalesce(n, 0) AS Customers, coalesce(n, 0) / size AS Retention, coalesce(revenue, 0.0) AS Revenue
FROM grid LEFT JOIN bought ON bought.c = grid.c AND bought.m = grid.m
"""
