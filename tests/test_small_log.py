"""A tiny hand-built invoice log whose features and reports are worked out by hand."""

import datetime as dt

import pytest

from tillroll.operators import cleaning, features
from tillroll.schema import RAW_SCHEMA

# Made-up lines: duplicates, an anonymous line, cancellations, a zero quantity and price.
LINES = [
    ("1001", "A", "MUG", 2, "2011-01-03 23:00:00", 2.5, "001", "United Kingdom"),
    ("1001", "A", "MUG", 2, "2011-01-03 23:00:00", 2.5, "001", "United Kingdom"),
    ("1001", "B", "BAG", 1, "2011-01-03 23:00:00", 10.0, "001", "United Kingdom"),
    ("1002", "A", "MUG", 4, "2011-01-04 01:00:00", 2.5, "001", "United Kingdom"),
    ("1003", "C", "CLOCK", 300, "2011-02-01 12:00:00", 25.0, "002", "France"),
    ("C1004", "C", "CLOCK", -1, "2011-02-20 09:00:00", 25.0, "002", "France"),
    ("C1004", "C", "CLOCK", -1, "2011-02-20 09:00:00", 25.0, "002", "France"),
    ("C1004", "A", "MUG", -2, "2011-02-20 09:00:00", 2.5, "002", "France"),
    ("1005", "D", None, 3, "2011-01-10 08:00:00", 4.0, "003", "Germany"),
    ("1006", "B", "BAG", 1, "2011-02-10 10:00:00", 10.0, "003", "Germany"),
    ("1007", "A", "MUG", 5, "2011-02-11 10:00:00", 2.5, None, "Spain"),
    ("1008", "A", "MUG", 0, "2011-02-12 10:00:00", 2.5, "003", "Germany"),
    ("1009", "B", "BAG", 1, "2011-02-13 10:00:00", 0.0, "003", "Germany"),
    ("C1010", "B", "BAG", -1, "2011-02-14 10:00:00", 10.0, "004", "Spain"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r[:4] + (dt.datetime.fromisoformat(r[4]),) + r[5:] for r in LINES]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_funnel(raw):
    got = [(r.rows_before, r.rows_after) for r in cleaning.cleaning_funnel(raw).orderBy("step").collect()]
    assert got == [(14, 12), (12, 11), (11, 8), (8, 7), (7, 6)]


def test_clean_is_idempotent(raw):
    once = cleaning.clean_transactions(raw)
    twice = cleaning.clean_transactions(once.drop("Revenue"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_features(raw):
    clean = cleaning.clean_transactions(raw)
    assert features.reference_date(clean).first()[0] == dt.datetime(2011, 2, 11, 10, 0)
    got = {r.CustomerID: tuple(r)[1:] for r in features.build_customer_features(clean, raw).collect()}
    assert got == {
        "001": (2, 25.0, 38, 12.5, 2, 0, 0.0),
        "002": (1, 7500.0, 9, 7500.0, 1, 0, 1.5),
        "003": (2, 22.0, 1, 11.0, 2, 31, 0.0),
    }


def test_repeat_purchase_interval(raw):
    got = {r.CustomerID: r.MedianInterval for r in features.repeat_purchase_interval(cleaning.clean_transactions(raw)).collect()}
    assert got == {"001": 0.0, "002": None, "003": 31.0}


def test_median_of_intervals_across_months(spark):
    times = ["2024-02-28 09:00:00", "2024-03-01 09:00:00", "2024-03-01 15:00:00", "2024-03-04 10:00:00", "2024-03-14 09:00:00", None]
    clean = spark.createDataFrame([("1", t) for t in times * 2] + [("2", None)], "CustomerID string, at string").selectExpr("CustomerID", "cast(at as timestamp_ntz) InvoiceDate")
    assert dict(features.repeat_purchase_interval(clean).collect()) == {"1": 2.0, "2": None}
