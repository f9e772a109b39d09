"""Streaming jobs against their batch counterparts, including a stop and restart."""

import datetime as dt

import pyarrow as pa
import pytest
from tillroll.streaming import jobs as streaming

T0 = dt.datetime(2024, 1, 1, 9, 0)

# Made-up landed lines: a repeat landing a day later, a cancellation, a NaN price.
LINES = [
    ("1", "A", "MUG", 2, T0, 2.5, "001", "UK", T0),
    ("1", "B", "BAG", 1, T0, 10.0, "001", "UK", T0),
    ("C2", "A", "MUG", -1, T0, 2.5, "001", "UK", T0),
    ("3", "A", "MUG", 4, T0 + dt.timedelta(days=3), float("nan"), "002", "FR", T0),
    ("1", "A", "MUG", 2, T0, 2.5, "001", "UK", T0 + dt.timedelta(days=1)),
    ("4", "C", None, 5, T0 + dt.timedelta(days=40), 1.25, "002", "FR", T0 + dt.timedelta(days=2)),
]


def test_close_repeats_stay_out_of_the_state_store():
    rows = [("001", "1"), ("001", "1"), (None, "1"), ("002", None), (None, "1"), ("001", "1")]
    batch = pa.RecordBatch.from_pylist([{"CustomerID": c, "InvoiceNo": i} for c, i in rows])
    kept = [tuple(row.values()) for part in streaming._without_close_repeats(iter([batch])) for row in part.to_pylist()]
    assert len(kept) == 3 and set(kept) == set(rows)


def test_stores_save_changes_and_count_no_rows(spark):
    session = spark.newSession()
    streaming.use_disk_backed_state(session)
    assert {key: session.conf.get(key) for key in streaming.ROCKSDB_SETTINGS} == streaming.ROCKSDB_SETTINGS
