"""Per-customer behaviour features: recency, frequency, spend and four more.

All features of the clean lines come from one grouped aggregate keyed by
CustomerID; partial aggregation before the shuffle keeps a customer holding a
large share of the lines from becoming one hot task.  The cancellation rate reads
the raw lines (repeats and invalid lines included) and joins on the same key, so
both sides arrive hash-partitioned by CustomerID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import elapsed_days, is_cancelled, round_half_even
from tillroll.operators.cleaning import CLEAN_TRANSACTIONS_SQL, RAW_LINES_SQL, valid_line
from tillroll.operators.quantiles import exact_quantiles
from tillroll.schema import CUSTOMER_COLUMNS
from tillroll.schema import FEATURES as FEATURE_ORDER


def _one_day() -> Column:
    return F.make_dt_interval(F.lit(1))


def reference_timestamp(lines: DataFrame) -> Column:
    """Scalar subquery: the latest invoice time of ``lines`` plus exactly 24 hours.

    Pass the clean lines, or the raw lines filtered by ``valid_line()``: removing
    repeats never changes a maximum, so the filtered raw scan gives the same date
    without a second duplicate-removal shuffle.
    """
    return lines.select((F.max("InvoiceDate") + _one_day()).alias("reference_date")).scalar()


def reference_date(clean: DataFrame) -> DataFrame:
    """One row holding the date recency is measured against."""
    return clean.agg((F.max("InvoiceDate") + _one_day()).alias("reference_date"))


def _customer_aggregates(clean: DataFrame) -> DataFrame:
    return clean.groupBy("CustomerID").agg(
        F.countDistinct("InvoiceNo").alias("Frequency"),
        F.sum("Revenue").alias("Monetary"),
        F.max("InvoiceDate").alias("LastPurchase"),
        F.min("InvoiceDate").alias("FirstPurchase"),
        F.countDistinct("StockCode").alias("UniqueProducts"),
    )


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency (whole days to the reference date), Frequency and Monetary per customer."""
    agg = clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchase"),
        F.countDistinct("InvoiceNo").alias("Frequency"),
        F.sum("Revenue").alias("Monetary"),
    )
    return agg.select(
        "CustomerID",
        elapsed_days(reference_timestamp(clean), F.col("LastPurchase")).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def avg_order_value(clean: DataFrame) -> DataFrame:
    """Revenue per distinct invoice, not the mean line revenue."""
    return clean.groupBy("CustomerID").agg(
        (F.sum("Revenue") / F.countDistinct("InvoiceNo")).alias("AvgOrderValue")
    )


def unique_products(clean: DataFrame) -> DataFrame:
    """Distinct non-null stock codes per customer, compared as exact text."""
    return clean.groupBy("CustomerID").agg(F.countDistinct("StockCode").alias("UniqueProducts"))


def active_days(clean: DataFrame) -> DataFrame:
    """Whole days from each customer's first to last dated clean line."""
    return clean.groupBy("CustomerID").agg(
        elapsed_days(F.max("InvoiceDate"), F.min("InvoiceDate")).alias("ActiveDays")
    )


def cancellation_rate(raw: DataFrame) -> DataFrame:
    """Cancelled raw lines over distinct invoice numbers, per customer; may exceed 1.

    Repeats and invalid lines count, as the raw log holds them.  The denominator
    includes the cancellation invoices; a customer with no invoice number at all
    gets 0.
    """
    return (
        raw.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.coalesce(
                F.try_divide(
                    F.count_if(is_cancelled("InvoiceNo")).cast("double"),
                    F.countDistinct("InvoiceNo").cast("double"),
                ),
                F.lit(0.0),
            ).alias("CancellationRate")
        )
    )


def cancellation_rate_by_invoice(raw: DataFrame) -> DataFrame:
    """Cancelled distinct invoices over all distinct invoices per customer, in [0, 1]."""
    return (
        raw.where(F.col("CustomerID").isNotNull() & F.col("InvoiceNo").isNotNull())
        .groupBy("CustomerID")
        .agg(
            (
                F.countDistinct(F.when(is_cancelled("InvoiceNo"), F.col("InvoiceNo"))).cast("double")
                / F.countDistinct("InvoiceNo").cast("double")
            ).alias("CancellationRate")
        )
    )


def build_customer_features(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """The seven-feature customer table, one row per customer with a clean line.

    ``clean`` is the output of ``clean_transactions`` and ``raw`` the conformed raw
    lines.  A customer with no cancellation-rate row gets 0.
    """
    agg = _customer_aggregates(clean)
    rate = cancellation_rate(raw)
    joined = agg.join(rate, "CustomerID", "left")
    reference = reference_timestamp(raw.where(valid_line()))
    return joined.select(
        "CustomerID",
        "Frequency",
        "Monetary",
        elapsed_days(reference, F.col("LastPurchase")).alias("Recency"),
        (F.col("Monetary") / F.col("Frequency")).alias("AvgOrderValue"),
        "UniqueProducts",
        elapsed_days(F.col("LastPurchase"), F.col("FirstPurchase")).alias("ActiveDays"),
        F.coalesce(F.col("CancellationRate"), F.lit(0.0)).alias("CancellationRate"),
    ).select(*CUSTOMER_COLUMNS)


# DuckDB text of the customer feature table and its parts, used to test the jobs above.
# Whole elapsed days are taken from microsecond epochs, which carry no zone.
_DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"

CUSTOMER_FEATURES_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}),
clean AS ({CLEAN_TRANSACTIONS_SQL}),
ref AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS r FROM clean),
agg AS (
  SELECT CustomerID, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency, sum(Revenue) AS Monetary,
         max(InvoiceDate) AS LastPurchase, min(InvoiceDate) AS FirstPurchase,
         CAST(count(DISTINCT StockCode) AS BIGINT) AS UniqueProducts
  FROM clean GROUP BY CustomerID),
rate AS (
  SELECT CustomerID,
         coalesce(CAST(count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS DOUBLE)
                  / nullif(count(DISTINCT InvoiceNo), 0), 0.0) AS CancellationRate
  FROM raw WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT agg.CustomerID, Frequency, Monetary,
       {_DAYS.format(b="(SELECT r FROM ref)", a="LastPurchase")} AS Recency,
       Monetary / Frequency AS AvgOrderValue, UniqueProducts,
       {_DAYS.format(b="LastPurchase", a="FirstPurchase")} AS ActiveDays,
       coalesce(rate.CancellationRate, 0.0) AS CancellationRate
FROM agg LEFT JOIN rate ON agg.CustomerID = rate.CustomerID
"""

REFERENCE_DATE_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}), clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CAST(max(InvoiceDate) + INTERVAL 1 DAY AS TIMESTAMP) AS reference_date FROM clean
"""

CUSTOMER_RFM_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT CustomerID, Recency, Frequency, Monetary FROM f
"""

AVG_ORDER_VALUE_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT CustomerID, AvgOrderValue FROM f
"""

UNIQUE_PRODUCTS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT CustomerID, UniqueProducts FROM f
"""

ACTIVE_DAYS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT CustomerID, ActiveDays FROM f
"""

CANCELLATION_RATE_SQL = f"""
WITH raw AS ({RAW_LINES_SQL})
SELECT CustomerID,
       coalesce(CAST(count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS DOUBLE)
                / nullif(count(DISTINCT InvoiceNo), 0), 0.0) AS CancellationRate
FROM raw WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""

CANCELLATION_RATE_BY_INVOICE_SQL = f"""
WITH raw AS ({RAW_LINES_SQL})
SELECT CustomerID,
       CAST(count(DISTINCT InvoiceNo) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS DOUBLE)
         / count(DISTINCT InvoiceNo) AS CancellationRate
FROM raw WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL GROUP BY CustomerID
"""


SUMMARY_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def repeat_purchase_interval(clean: DataFrame) -> DataFrame:
    """Per customer: the median number of whole days between successive purchase times.

    Times are put in order within a customer's months, and months are then linked by their first
    and last time, so a customer with very many purchases is spread over tasks.  The
    median comes from the number of times that each length of interval occurs.
    Customers with fewer than two distinct times get null.
    """
    times = clean.select("CustomerID", F.trunc("InvoiceDate", "month").alias("month"), F.col("InvoiceDate").alias("at")).distinct()
    within = times.select("CustomerID", "at", F.lag("at").over(Window.partitionBy("CustomerID", "month").orderBy("at")).alias("before"))
    months = times.groupBy("CustomerID", "month").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    between = months.select("CustomerID", "at", F.lag("last").over(Window.partitionBy("CustomerID").orderBy("month")).alias("before"))
    lengths = (
        within.unionByName(between)
        .groupBy("CustomerID", elapsed_days("at", "before").alias("days"))
        .agg(F.count("before").alias("n"))
    )
    customer = Window.partitionBy("CustomerID")
    up_to, total = F.sum("n").over(customer.orderBy("days")), F.sum("n").over(customer)
    # The lower and the upper middle interval, which are the same one if the number is odd.
    return lengths.select("CustomerID", "days", (2 * up_to - total).alias("past_middle")).groupBy("CustomerID").agg(
        ((F.min(F.when(F.col("past_middle") >= 0, F.col("days"))) + F.min(F.when(F.col("past_middle") > 0, F.col("days")))) / 2).alias("MedianInterval")
    )


def feature_summary(customers: DataFrame, features: tuple[str, ...] = FEATURE_ORDER) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each feature, 2 places, halves even.

    One aggregate gives the moments and bounds, and exact interpolated quartiles come
    from ``exact_quantiles``; only these 56 figures are assembled into the result.
    """
    stats = customers.agg(
        *[
            x
            for f in features
            for x in (
                F.count(f).cast("double").alias(f"count_{f}"),
                F.avg(F.col(f).cast("double")).alias(f"mean_{f}"),
                F.stddev_samp(F.col(f).cast("double")).alias(f"std_{f}"),
                F.min(F.col(f).cast("double")).alias(f"min_{f}"),
                F.max(F.col(f).cast("double")).alias(f"max_{f}"),
            )
        ]
    ).first()
    q = exact_quantiles(customers, list(features), [0.25, 0.5, 0.75])
    rows = []
    for stat in SUMMARY_STATISTICS:
        vals = []
        for f in features:
            if stat in ("25%", "50%", "75%"):
                vals.append(q[f][("25%", "50%", "75%").index(stat)])
            else:
                vals.append(stats[f"{stat}_{f}"])
        rows.append((stat, *[None if v is None else float(v) for v in vals]))
    schema = "statistic string, " + ", ".join(f"{f} double" for f in features)
    table = customers.sparkSession.createDataFrame(rows, schema)
    return table.select("statistic", *[round_half_even(f, 2).alias(f) for f in features])


_SUMMARY_ONE = """SELECT '{name}' AS statistic, {cols} FROM customers"""

FEATURE_SUMMARY_SQL = "WITH customers AS (" + CUSTOMER_FEATURES_SQL + ")\n" + "\nUNION ALL\n".join(
    _SUMMARY_ONE.format(
        name=name,
        cols=", ".join(f"CAST(round_even(CAST(({expr.format(f=f)}) AS DECIMAL(38,9)), 2) AS DOUBLE) AS {f}" for f in FEATURE_ORDER),
    )
    for name, expr in (
        ("count", "count({f})::DOUBLE"),
        ("mean", "avg({f}::DOUBLE)"),
        ("std", "stddev_samp({f}::DOUBLE)"),
        ("min", "min({f})::DOUBLE"),
        ("25%", "quantile_cont({f}::DOUBLE, 0.25)"),
        ("50%", "quantile_cont({f}::DOUBLE, 0.5)"),
        ("75%", "quantile_cont({f}::DOUBLE, 0.75)"),
        ("max", "max({f})::DOUBLE"),
    )
)

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}), clean AS ({CLEAN_TRANSACTIONS_SQL}),
times AS (SELECT DISTINCT CustomerID, InvoiceDate FROM clean),
gaps AS (SELECT CustomerID, floor((epoch_us(InvoiceDate) - epoch_us(lag(InvoiceDate) OVER (
                PARTITION BY CustomerID ORDER BY InvoiceDate NULLS FIRST))) / 86400000000) AS days FROM times)
SELECT CustomerID, CAST(median(days) AS DOUBLE) AS MedianInterval FROM gaps GROUP BY CustomerID
"""
