"""Match cancelled lines with the purchases that they most likely reverse.

The match is the latest earlier purchase of the same product by the same customer that has
enough units: an as-of join with a lower limit.  Its two orders, time and units, are taken apart.
Units are dealt into bands, a band being the numbers that share their leading binary digits;
"at least n units" is a union of few bands, at most one for each digit.  Within a band only time
counts, so the match is a running minimum.  Bands and months also cut up a customer who holds a
large share of all lines, and no line is ever paired with another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_cancelled
from tillroll.operators.cleaning import CLEAN_TRANSACTIONS_SQL, RAW_LINES_SQL, clean_transactions, drop_duplicate_rows, valid_line

CANCELLED = ("InvoiceNo", "CustomerID", "StockCode", "InvoiceDate", "Quantity")
_PAIR = ("CustomerID", "StockCode")
#: Later than any invoice, so that the time left until then is shortest for the latest one.
_END = "timestamp_ntz'9999-12-31 00:00:00'"


def cancelled_lines(raw: DataFrame, dated: bool = True) -> DataFrame:
    """Distinct lines of cancellation invoices that take back units of a known customer's product, ``dated`` ones only."""
    known = F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & (F.col("InvoiceDate").isNotNull() | F.lit(not dated))
    return drop_duplicate_rows(raw.where(is_cancelled("InvoiceNo") & (F.col("Quantity") < 0) & known))


def _bands(number: Column, digit: int, places: int) -> Column:
    """A band (place, leading digits ending in 1) for each of the lowest binary places where a number has ``digit``."""
    found = []
    for place in range(places):
        leading = F.shiftright(number, place)
        band = F.struct(F.lit(place).alias("place"), leading.bitwiseOR(F.lit(1)).alias("digits"))
        found.append(F.when(leading.bitwiseAND(F.lit(1)) == digit, band))
    return F.array_compact(F.array(*found))


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Each cancelled line with the invoice, time and price of the purchase it reverses, if there is one.

    Of the purchases at or before the cancellation with at least as many units, the latest is
    taken, then the one with the smallest invoice number, then the one with the highest price.
    Purchases may match several cancellations.  Lines that look alike here stay separate rows.
    """
    wanted = cancelled_lines(raw).groupBy(*CANCELLED).agg(F.count(F.lit(1)).alias("copies"))
    places = (raw.where(valid_line()).agg(F.max("Quantity")).first()[0] or 1).bit_length()
    # A purchase has enough units if its number and the cancelled units less one part at a place
    # where the purchase has the digit 1 and the other has 0.  Beyond the largest purchase there is no band.
    fewer = -F.col("Quantity") - 1
    bands = F.when(fewer < 1 << places, _bands(fewer, 0, places))
    asked = wanted.select(*CANCELLED, "copies", F.explode_outer(bands).alias("band"))
    offer = F.struct((F.expr(_END) - F.col("InvoiceDate")).alias("before_end"), F.col("InvoiceNo").alias("invoice"), (-F.col("UnitPrice")).alias("minus_price"))
    offered = (
        clean_transactions(raw).where("InvoiceDate IS NOT NULL").join(wanted.select(*_PAIR).distinct(), list(_PAIR), "left_semi")
        .select(*_PAIR, "InvoiceDate", offer.alias("offer"), F.explode(_bands(F.col("Quantity"), 1, places)).alias("band"))
    )
    events = asked.withColumn("asks", F.lit(True)).unionByName(offered, allowMissingColumns=True).withColumn("month", F.trunc("InvoiceDate", "month"))
    series = [*_PAIR, "band", "month"]
    within = F.min("offer").over(Window.partitionBy(*series).orderBy("InvoiceDate"))
    # The best offer of all earlier months, from a row for each month.
    earlier = F.min("best").over(Window.partitionBy(*_PAIR, "band").orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    carried = events.groupBy(*series).agg(F.min("offer").alias("best"), F.max("asks").alias("asks")).withColumn("earlier", earlier)
    carried = carried.where("asks AND earlier IS NOT NULL").drop("best", "asks")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"c.{c}")) for c in series]
    found = (
        events.withColumn("within", within).where("asks").alias("e").join(carried.alias("c"), same, "left")
        .groupBy(*[F.col(f"e.{c}").alias(c) for c in CANCELLED])
        .agg(F.first("copies").alias("copies"), F.min(F.coalesce("within", "earlier")).alias("match"))
    )
    return found.select(
        *CANCELLED,
        F.col("match.invoice").alias("PurchaseInvoiceNo"),
        (F.expr(_END) - F.col("match.before_end")).alias("PurchaseDate"),
        (-F.col("match.minus_price")).alias("PurchasePrice"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


# DuckDB text that compares each cancelled line with all purchases of its customer and product.
MATCH_CANCELLATIONS_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}), clean AS ({CLEAN_TRANSACTIONS_SQL}),
cancelled AS (
  SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM raw)
  WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0 AND CustomerID IS NOT NULL AND StockCode IS NOT NULL
    AND InvoiceDate IS NOT NULL),
ranked AS (
  SELECT c.*, p.InvoiceNo AS PurchaseInvoiceNo, p.InvoiceDate AS PurchaseDate, p.UnitPrice AS PurchasePrice,
         row_number() OVER (PARTITION BY c.id ORDER BY p.InvoiceDate DESC, p.InvoiceNo, p.UnitPrice DESC) AS place
  FROM cancelled c LEFT JOIN clean p ON p.CustomerID = c.CustomerID AND p.StockCode = c.StockCode
    AND p.InvoiceDate <= c.InvoiceDate AND p.Quantity >= -c.Quantity)
SELECT InvoiceNo, CustomerID, StockCode, InvoiceDate, Quantity, PurchaseInvoiceNo, PurchaseDate, PurchasePrice
FROM ranked WHERE place = 1
"""
