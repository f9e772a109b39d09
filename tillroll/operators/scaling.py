"""Robust scaling: centre each feature on its median and divide by its interquartile range.

Quantiles interpolate linearly at position (n - 1) * p of the sorted values, as
``percentile`` does.  A zero interquartile range becomes 1 so that a feature most
customers share (no cancellations, say) keeps its spread instead of collapsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import exact_quantiles
from tillroll.schema import FEATURES


def complete_rows(customers: DataFrame, features: tuple[str, ...] = FEATURES) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def left_out_customers(customers: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Customers that scaling leaves out because a feature is null."""
    return customers.where(~complete_rows(customers, features)).select("CustomerID")


def fit_robust_scaler(customers: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row: ``features``, ``scaler_center`` and ``scaler_scale`` arrays in model order.

    Only the 21 quartile values reach the driver; they come back as a one-row table.
    """
    rows = customers.where(complete_rows(customers, features))
    q = exact_quantiles(rows, list(features), [0.25, 0.5, 0.75])
    centre = [q[f][1] for f in features]
    scale = [
        1.0 if q[f][0] is None or q[f][2] - q[f][0] == 0 else q[f][2] - q[f][0]
        for f in features
    ]
    return customers.sparkSession.createDataFrame(
        [(list(features), centre, scale)],
        "features array<string>, scaler_center array<double>, scaler_scale array<double>",
    )


def apply_scaler(customers: DataFrame, scaler: Column, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Scale the complete rows of ``customers`` with a scaler given as a scalar struct column."""
    rows = customers.where(complete_rows(customers, features))
    return rows.select(
        "CustomerID",
        *[
            ((F.col(f).cast("double") - scaler.getField("scaler_center")[i]) / scaler.getField("scaler_scale")[i]).alias(f)
            for i, f in enumerate(features)
        ],
    )


def robust_scale(customers: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """CustomerID and every feature replaced by (x - median) / IQR, complete rows only."""
    fitted = fit_robust_scaler(customers, features).first()
    constants = F.struct(
        F.array(*[F.lit(float(v)) for v in fitted["scaler_center"]]).alias("scaler_center"),
        F.array(*[F.lit(float(v)) for v in fitted["scaler_scale"]]).alias("scaler_scale"),
    )
    return apply_scaler(customers.withColumn("__scaler", constants), F.col("__scaler"), features)


ROBUST_SCALE_SQL_TEMPLATE = """
WITH customers AS ({customers}),
c AS (SELECT * FROM customers WHERE {complete}),
q AS (SELECT {quantiles} FROM c)
SELECT CustomerID, {scaled} FROM c, q
"""


def robust_scale_sql(customers_sql: str, features: tuple[str, ...] = FEATURES) -> str:
    """DuckDB text of ``robust_scale`` over a customer-table statement."""
    complete = " AND ".join(f"{f} IS NOT NULL" for f in features)
    quantiles = ", ".join(
        f"quantile_cont({f}::DOUBLE, 0.5) AS m_{f}, "
        f"quantile_cont({f}::DOUBLE, 0.75) - quantile_cont({f}::DOUBLE, 0.25) AS r_{f}"
        for f in features
    )
    scaled = ", ".join(
        f"({f}::DOUBLE - m_{f}) / CASE WHEN r_{f} = 0 THEN 1.0 ELSE r_{f} END AS {f}" for f in features
    )
    return ROBUST_SCALE_SQL_TEMPLATE.format(
        customers=customers_sql, complete=complete, quantiles=quantiles, scaled=scaled
    )
