"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one in this many rows, so there are never more hot keys than this.
HOT_KEYS = 10_000


def join_by_counted_keys(rows: DataFrame, counted: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """``rows`` inner joined with ``counted``, which has a row per key and the number of its ``rows`` in ``count``.

    ``total`` is the number of all ``rows``.  Hot keys are sent to every task; rows of the other
    keys are shuffled, and no key has more than a 10,000th of them.  Null keys match nothing.
    """
    hot = F.col(count) * HOT_KEYS > total
    few = F.broadcast(counted.where(hot))
    return rows.join(few, keys).unionByName(rows.join(F.broadcast(counted.where(hot).select(*keys)), keys, "left_anti").join(counted.where(~hot), keys))
