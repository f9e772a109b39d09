"""How likely each customer is to buy again soon, learned from earlier periods.

Time is cut into periods of 90 days that end with the latest purchase.  At the start of a period
each customer is described by what they had bought until then, and the period itself shows whether
they came back.  A forecast learns from periods that were over at its time, never from later ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions.columns import elapsed_days

PERIOD_DAYS = 90
#: Latest finished periods that a forecast learns from: a year of them.
LEARNED_PERIODS = 4
#: Forecast times, in periods before the latest purchase: a test with known outcomes, and now.
FORECASTS = (1, 0)

INPUTS = ["recency", "recency_root", "orders", "orders_lately", "spend", "tenure", "pace"]


def _snapshots(clean: DataFrame) -> DataFrame:
    """A row per customer and period start (``ago`` periods before the end), with what was known then and ``bought`` after it."""
    oldest = max(FORECASTS) + LEARNED_PERIODS
    dated = clean.where("InvoiceDate IS NOT NULL")
    end = dated.agg(F.max("InvoiceDate").alias("end"))
    orders = dated.groupBy("CustomerID", "InvoiceDate").agg(F.sum("Revenue").alias("revenue")).join(F.broadcast(end))  # one row
    days = elapsed_days("end", "InvoiceDate")
    by_period = orders.groupBy("CustomerID", F.least(F.floor(days / PERIOD_DAYS), F.lit(oldest + 1)).cast("int").alias("period"), "end").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.min(days).alias("last"), F.max(days).alias("first")
    )
    seen = by_period.select("*", F.explode(F.sequence(F.lit(0), F.least(F.col("period") + 1, F.lit(oldest)))).alias("ago"))
    known = F.col("period") >= F.col("ago")
    start = F.col("ago") * PERIOD_DAYS
    state = seen.groupBy("CustomerID", "ago", "end").agg(
        F.bool_or(F.col("period") == F.col("ago") - 1).alias("bought"),
        F.sum(F.when(known, F.col("orders"))).alias("n"), F.sum(F.when(known, F.col("revenue"))).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("period") == F.col("ago"), F.col("orders"))), F.lit(0)).alias("lately"),
        (F.min(F.when(known, F.col("last"))) - start).alias("since_last"), (F.max(F.when(known, F.col("first"))) - start).alias("since_first"),
    ).where("n IS NOT NULL")
    return state.select(
        "CustomerID", "ago", "end", F.when(F.col("ago") > 0, F.col("bought")).alias("bought"),
        F.log1p("since_last").alias("recency"), F.sqrt("since_last").alias("recency_root"), F.log1p("n").alias("orders"), F.log1p("lately").alias("orders_lately"),
        F.log1p("revenue").alias("spend"), F.log1p("since_first").alias("tenure"), F.log((F.col("n") + 1) / (F.col("since_first") + PERIOD_DAYS)).alias("pace"),
    )


def predict_repeat_purchase(clean: DataFrame) -> DataFrame:
    """Each customer's chance to buy within 90 days after the latest purchase of all, and after 90 days before it.

    ``Bought`` says what happened after the earlier time, and is null for the later one.  Lines
    without a date are left out.  Where no finished period has both outcomes, everybody gets the
    share of customers who came back, with one more of each outcome; without any, that is a half.
    """
    checkpoint_root(clean.sparkSession)
    rows = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(_snapshots(clean)).drop(*INPUTS).checkpoint()
    counts = {r.ago: (r.n, r.buyers) for r in rows.groupBy("ago").agg(F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("buyers")).collect()}
    forecasts = []
    for ago in FORECASTS:
        learned = range(ago + 1, ago + LEARNED_PERIODS + 1)
        n, buyers = (sum(counts.get(p, (0, 0))[i] for p in learned) for i in (0, 1))
        asked = rows.where(F.col("ago") == ago)
        if 0 < buyers < n:
            past = rows.where(F.col("ago").isin(*learned)).withColumn("label", F.col("bought").cast("double"))
            model = LogisticRegression(regParam=10 / n, maxIter=200, tol=1e-10).fit(past.select("features", "label"))
            asked = model.transform(asked).withColumn("Probability", vector_to_array("probability")[1])
        else:
            asked = asked.withColumn("Probability", F.lit((buyers + 1) / (n + 2)))
        time = F.col("end") - F.make_dt_interval(F.lit(ago * PERIOD_DAYS))
        forecasts.append(asked.select(time.alias("AsOf"), "CustomerID", "Probability", F.col("bought").alias("Bought")))
    return forecasts[0].unionByName(forecasts[1])
