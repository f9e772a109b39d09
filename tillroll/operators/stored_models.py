"""Score customers with stored segmentation models (scaler constants plus centroids).

A model table holds one row per centroid: ``model_id``, ``Cluster``, the feature
names, the robust-scaler constants and the centroid in scaled space.  Scoring
attaches each model to each customer (the output grain is one row per model and
customer) and picks the nearest centroid with array functions inside the JVM.
The model side is small and its size is checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.scaling import complete_rows
from tillroll.schema import FEATURES

# Above this many stored centroids the model side is not broadcast.
MAX_BROADCAST_CENTROIDS = 100_000


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared element differences of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def model_table(models: DataFrame) -> DataFrame:
    """One row per model: feature order, scaler constants and centroids ordered by Cluster."""
    return models.groupBy("model_id").agg(
        F.first("features").alias("features"),
        F.first("scaler_center").alias("scaler_center"),
        F.first("scaler_scale").alias("scaler_scale"),
        F.array_sort(F.collect_list(F.struct("Cluster", "centroid"))).alias("centres"),
    )


def _attach_models(customers: DataFrame, per_model: DataFrame, n_centroids: int) -> DataFrame:
    side = F.broadcast(per_model) if n_centroids <= MAX_BROADCAST_CENTROIDS else per_model
    return customers.crossJoin(side)


def scored_customers(customers: DataFrame, models: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """(model_id, CustomerID, vec, Cluster, distance) for complete customers and every model.

    ``vec`` is the customer scaled with the model's constants, in the model's
    feature order; the nearest centroid wins, ties to the smallest Cluster.
    """
    n_centroids = models.count()
    rows = customers.where(complete_rows(customers, features))
    values = F.create_map(*[x for f in features for x in (F.lit(f), F.col(f).cast("double"))])
    base = rows.select("CustomerID", values.alias("__values"))
    joined = _attach_models(base, model_table(models), n_centroids)
    vec = F.transform(
        "features",
        lambda f, i: (F.element_at("__values", f) - F.col("scaler_center")[i]) / F.col("scaler_scale")[i],
    )
    with_vec = joined.select("model_id", "CustomerID", vec.alias("vec"), "centres")
    # A lambda's variable holds the vector, which would otherwise be computed again for each centroid.
    best = F.transform(
        F.array("vec"),
        lambda v: F.array_min(
            F.transform(
                "centres",
                lambda c: F.struct(squared_distance(v, c["centroid"]).alias("d2"), c["Cluster"].alias("Cluster")),
            )
        ),
    )[0]
    return with_vec.select(
        "model_id",
        "CustomerID",
        "vec",
        best["Cluster"].cast("int").alias("Cluster"),
        F.sqrt(best["d2"]).alias("distance"),
    )


def assign_clusters(customers: DataFrame, models: DataFrame) -> DataFrame:
    """Nearest stored centroid and its distance for every (model, complete customer)."""
    return scored_customers(customers, models).select("model_id", "CustomerID", "Cluster", "distance")


def inertia(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: stored centroid count, assigned customers and summed squared distance."""
    k = models.groupBy("model_id").agg(F.count(F.lit(1)).cast("int").alias("k"))
    per_model = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("distance") * F.col("distance")).alias("inertia")
    )
    return k.join(per_model, "model_id", "left").select(
        "model_id", "k", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("inertia", F.lit(0.0)).alias("inertia"),
    )
