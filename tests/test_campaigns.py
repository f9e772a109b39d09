"""Recommendations and forecasts of repeat purchases on small logs made up here."""

import datetime as dt
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tillroll.operators import cleaning, repeat_purchase
from tillroll.schema import RAW_SCHEMA

END = dt.datetime(2024, 6, 30, 12)


def purchases(spark, rows):
    """(CustomerID, StockCode, days before the end) as clean lines."""
    raw = [(f"{c}{d}", s, "text", 1, d if d is None else END - dt.timedelta(days=d), 2.0, c, "France") for c, s, d in rows]
    return cleaning.clean_transactions(spark.createDataFrame(raw, RAW_SCHEMA))


def test_forecast_times_and_outcomes(spark):
    clean = purchases(spark, [("a", "P", 0), ("a", "P", 90), ("b", "P", 90), ("c", "P", 89), ("d", "P", 400), ("d", "P", None)])
    found = {(r.AsOf, r.CustomerID): r.Bought for r in repeat_purchase.predict_repeat_purchase(clean).collect()}
    before = END - dt.timedelta(days=90)
    assert found == {(END, c): None for c in "abcd"} | {(before, "a"): True, (before, "b"): False, (before, "d"): False}


def test_forecast_ranks_and_fits_known_outcomes_and_ignores_later_lines(spark):
    rng, rows = random.Random(4), [("last", "P", 0)]
    for i in range(600):
        gap, day = rng.choice([15, 60, 200, 500]), 720.0
        while (day := day - rng.expovariate(1 / gap)) > 0:
            rows.append((f"c{i}", "P", int(day)))
    test = F.col("AsOf") < F.lit(END)
    found = repeat_purchase.predict_repeat_purchase(purchases(spark, rows)).where(test).toPandas().set_index("CustomerID")
    share = found.Bought.mean()
    assert ((found.Probability - found.Bought) ** 2).mean() < 0.8 * share * (1 - share)
    changed = [r for r in rows if r[2] >= 90 or r[0] == "last"]
    other = repeat_purchase.predict_repeat_purchase(purchases(spark, changed)).where(test).toPandas().set_index("CustomerID")
    assert sorted(other.index) == sorted(found.index)
    assert (other.Probability - found.Probability).abs().max() < 1e-6
