"""Campaign scores: recency, frequency and spend of each customer from 1 to 5, by fifths of all customers.

A score follows from how many customers are worse, so only the four values at its borders have to
be found.  They come from exact ranks over range partitions; every customer is then scored by
comparing with these values, without a sort or a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import round_half_away
from tillroll.operators.features import CUSTOMER_FEATURES_SQL
from tillroll.operators.quantiles import values_at_ranks

FIFTHS = 5


def rfm_scores(customers: DataFrame) -> DataFrame:
    """CustomerID, R, F and M from 1 to 5, and the three digits as text.

    A score is 1 + floor(5 * w / n), where w of n customers are strictly worse, so equal values
    have equal scores.  Spend compares in whole pence.  A customer without a value has no score.
    """
    measures = {"R": -F.col("Recency"), "F": F.col("Frequency"), "M": round_half_away("Monetary", 2)}
    rows = customers.select("CustomerID", *[c.cast("double").alias(name) for name, c in measures.items()])
    # At least i fifths are worse than the values above the last customer of those fifths.
    borders = values_at_ranks(rows, list(measures), lambda n: [math.ceil(i * n / FIFTHS) - 1 for i in range(1, FIFTHS)])

    def score(name: str) -> Column:
        above = [(F.col(name) > F.lit(value)).cast("int") for value in borders[name][1]]
        return F.when(F.col(name).isNotNull(), sum(above, F.lit(1))).cast("int")

    scored = rows.select("CustomerID", *[score(name).alias(name) for name in measures])
    return scored.withColumn("RFM", F.concat(*[F.col(name).cast("string") for name in measures]))


_SCORE = "CAST(CASE WHEN {v} IS NOT NULL THEN 1 + (5 * (rank() OVER (ORDER BY {v} {order} NULLS LAST) - 1)) // count({v}) OVER () END AS INTEGER)"

RFM_SCORES_SQL = f"""
WITH f AS (SELECT CustomerID, Recency, Frequency, round(CAST(Monetary AS DECIMAL(38,9)), 2) AS Monetary FROM ({CUSTOMER_FEATURES_SQL})),
s AS (SELECT CustomerID, {_SCORE.format(v="Recency", order="DESC")} AS R, {_SCORE.format(v="Frequency", order="ASC")} AS F,
             {_SCORE.format(v="Monetary", order="ASC")} AS M FROM f)
SELECT CustomerID, R, F, M, CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS RFM FROM s
"""
