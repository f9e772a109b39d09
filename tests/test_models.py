"""Scaling, scores and segment naming on small hand-built inputs with known answers."""

import pytest

from tillroll.operators import scaling


def test_robust_scale_examples(spark):
    df = spark.createDataFrame(
        [(str(i), float(a), float(b)) for i, (a, b) in enumerate(zip([1, 2, 3, 4, 5, 100], [0, 0, 0, 0, 0, 0.5]))],
        "CustomerID string, A double, B double",
    )
    out = {r.CustomerID: (r.A, r.B) for r in scaling.robust_scale(df, ("A", "B")).collect()}
    assert out["5"][0] == pytest.approx(38.6)
    assert out["5"][1] == pytest.approx(0.5)
