"""Histories, cohorts, matched cancellations, baskets and scores on small logs made up here."""

import datetime as dt
import random

import pytest

from tests.helpers import assert_same_rows, duck_query
from tillroll.operators import baskets, cancellations, cleaning, features, history, scores
from tillroll.plans import jobs
from tillroll.schema import RAW_SCHEMA


def lines(spark, rows):
    """(InvoiceNo, StockCode, Quantity, date, UnitPrice, CustomerID) as raw lines."""
    return spark.createDataFrame([(i, s, "text", q, d, p, c, "France") for i, s, q, d, p, c in rows], RAW_SCHEMA)


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


def test_cancellation_takes_latest_purchase_with_enough_units(spark):
    raw = lines(spark, [
        ("1", "mug", 10, day(0), 1.0, "a"), ("2", "mug", 4, day(40), 2.0, "a"), ("3", "mug", 3, day(41), 3.0, "a"),
        ("5", "mug", 4, day(50), 4.0, "a"), ("4", "mug", 4, day(50), 5.0, "a"), ("4", "mug", 4, day(50), 6.0, "a"),
        ("6", "mug", 9, day(90), 7.0, "a"), ("7", "mug", 99, day(10), 8.0, "b"), ("8", "mug", 99, None, 8.0, "a"),
        ("C1", "mug", -4, day(45), 1.0, "a"), ("C2", "mug", -5, day(45), 1.0, "a"), ("C3", "mug", -4, day(50), 1.0, "a"),
        ("C4", "mug", -11, day(99), 1.0, "a"), ("C5", "mug", -1, day(0, 11), 1.0, "a"), ("C6", "mug", -5_000_000_000, day(99), 1.0, "a"),
        ("C7", "cup", -1, day(99), 1.0, "a"), ("C3", "mug", -4, day(50), 9.0, "a"), ("C3", "mug", -4, day(50), 9.0, "a"),
    ])
    got = sorted((r.InvoiceNo, r.PurchaseInvoiceNo, r.PurchaseDate, r.PurchasePrice) for r in cancellations.match_cancellations(raw).collect())
    assert got == [
        ("C1", "2", day(40), 2.0), ("C2", "1", day(0), 1.0), ("C3", "4", day(50), 6.0), ("C3", "4", day(50), 6.0),
        ("C4", None, None, None), ("C5", None, None, None), ("C6", None, None, None), ("C7", None, None, None),
    ]


def test_cancellations_of_one_very_large_customer(spark, tmp_path):
    rng = random.Random(1)
    rows = []
    for i in range(6_000):
        back = i % 3 == 0
        rows.append((f"{'C' if back else ''}{i}", "mug" if i % 4 else "cup", (-1 if back else 1) * int(rng.paretovariate(0.8)), day(rng.randrange(300), rng.randrange(3)), 1.5, "a"))
    raw = lines(spark, rows)
    raw.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    want = duck_query(str(tmp_path), cancellations.MATCH_CANCELLATIONS_SQL)
    assert_same_rows(cancellations.match_cancellations(raw), want)


def test_each_month_equals_the_features_of_the_lines_up_to_then(spark, small_dir):
    raw = jobs.raw_lines(spark, small_dir).where("InvoiceDate IS NOT NULL")
    found = history.customer_feature_history(raw).toPandas()
    for month, end in (("2023-01", "2023-02-01"), ("2023-11", "2023-12-01"), ("2024-12", "2025-01-01")):
        until = raw.where(f"InvoiceDate < timestamp_ntz'{end}'")
        then = features.build_customer_features(cleaning.clean_transactions(until), until)
        assert_same_rows(then, found[found.YearMonth == month].drop(columns="YearMonth"))


def test_history_keeps_quiet_months_and_cancellations_before_the_first_purchase(spark):
    raw = lines(spark, [("C1", "mug", -1, day(-40), 1.0, "a"), ("1", "mug", 1, day(5), 2.0, "a"), ("2", "cup", 1, day(100), 3.0, "b"), ("C2", "mug", -1, day(200), 1.0, "a")])
    got = [(r.YearMonth, r.CustomerID, r.Recency, r.CancellationRate) for r in history.customer_feature_history(raw).orderBy("CustomerID", "YearMonth").collect()]
    assert got == [("2024-01", "a", 1, 0.5), ("2024-02", "a", 1, 0.5), ("2024-03", "a", 1, 0.5), ("2024-04", "a", 96, 0.5), ("2024-04", "b", 1, 0.0)]


def test_products_of_small_and_very_large_orders(spark):
    orders = {"1": ["X", "Y", "Y"], "2": ["X", "Y", "Z"], "3": ["Z"]}
    rows = [(i, s, 1, day(0), 1.0, "a") for i, found in orders.items() for s in found] + [("3", None, 1, day(0), 1.0, "a")]
    got = {(r.StockCodeA, r.StockCodeB): tuple(r)[2:] for r in baskets.products_bought_together(lines(spark, rows)).collect()}
    assert got[("X", "Y")] == pytest.approx((2, 2 / 3, 1, 1, 1.5)) and len(got) == 3
    large = lines(spark, [("9", f"{i:04}", 1, day(0), 1.0, "a") for i in range(500)])
    pairs = baskets.products_bought_together(large, block=30)
    assert pairs.count() == pairs.where("StockCodeA < StockCodeB AND Orders = 1").count() == 500 * 499 // 2


def test_scores_by_fifths(spark):
    rows = [("a", 1, 5.0, 3), ("b", 1, 5.001, 2), ("c", 1, 7.0, None), ("d", 2, 8.0, 1), ("e", 9, 9.0, 90)]
    customers = spark.createDataFrame(rows, "CustomerID string, Frequency long, Monetary double, Recency long")
    got = {r.CustomerID: tuple(r)[1:] for r in scores.rfm_scores(customers).collect()}
    assert got == {"a": (2, 1, 1, "211"), "b": (3, 1, 1, "311"), "c": (None, 1, 3, None), "d": (4, 4, 4, "444"), "e": (1, 5, 5, "155")}
    assert scores.rfm_scores(customers.limit(0)).count() == 0


def test_segment_moves_add_up(spark, small_dir):
    moves = jobs.segment_migration(spark, small_dir).toPandas()
    customers = jobs.customer_feature_history(spark, small_dir).groupBy("YearMonth").count().toPandas().set_index("YearMonth")["count"]
    for _, model in moves.groupby("model_id"):
        assert model.groupby("YearMonth").Customers.sum().to_dict() == customers.to_dict()
        months = sorted(customers.index)
        for before, month in zip(months, months[1:]):
            left = model[(model.YearMonth == month) & model.FromSegment.notna()].groupby("FromSegment").Customers.sum().to_dict()
            assert left == model[model.YearMonth == before].groupby("ToSegment").Customers.sum().to_dict()
