"""One job per result table, each taking a session and the folder holding the tables.

A table folder holds Parquet tables named ``invoice_lines``, ``saved_models``, ``product_categories``
and ``export_files``.  Most jobs build lazy plans, so the caller decides whether to show, write
or count the result.  Jobs that keep a table write it to a new folder, point the table's
catalog name at it and return the rows read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    audit,
    baskets,
    cancellations,
    cleaning,
    explore,
    features,
    history,
    kmeans,
    metrics,
    products,
    recommendations,
    repeat_purchase,
    reports,
    scaling,
    scores,
    segments,
    sketches,
    stored_models,
)
from tillroll.config import checkpoint_root, work_dir
from tillroll.plans import end_to_end, training
from tillroll.schema import CLEAN_SCHEMA, CUSTOMER_SCHEMA, FEATURES
from tillroll.sources import exports, sinks
from tillroll.sources.raw_lines import conform_schema, load_raw_lines, read_table


def _keep(table: DataFrame, name: str) -> DataFrame:
    """``table`` written out as the current content of catalog table ``name``, read back."""
    return sinks.publish_table(table, name, work_dir(table.sparkSession, name))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line log, conformed to the eight required columns."""
    return load_raw_lines(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid purchase lines with revenue."""
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``transactions`` with the clean lines."""
    return _keep(clean_lines(spark, data_dir), "transactions")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``cleaning_funnel``: lines before, after and removed at each cleaning step."""
    return _keep(cleaning.cleaning_funnel(raw_lines(spark, data_dir)), "cleaning_funnel")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-feature customer table."""
    raw = raw_lines(spark, data_dir)
    return features.build_customer_features(cleaning.clean_transactions(raw), raw)


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``customers`` with the seven-feature customer table."""
    return _keep(customer_features(spark, data_dir), "customers")


def materialized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table written once to the checkpoint folder, for jobs that read it several times."""
    checkpoint_root(spark)
    return customer_features(spark, data_dir).checkpoint()


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.reference_date(clean_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_rfm(clean_lines(spark, data_dir))


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.avg_order_value(clean_lines(spark, data_dir))


def unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.unique_products(clean_lines(spark, data_dir))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.active_days(clean_lines(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cancellation_rate(raw_lines(spark, data_dir))


def cancellation_rate_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cancellation_rate_by_invoice(raw_lines(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.repeat_purchase_interval(clean_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What comes back, how soon and at what price: each cancelled line with the purchase it reverses."""
    return cancellations.match_cancellations(raw_lines(spark, data_dir))


def customer_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table as it stood at the end of each month."""
    return history.customer_feature_history(raw_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month buy again later, and what they spend."""
    return history.cohort_retention(clean_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that share an order, and how much more often than by chance."""
    # Repeated lines add nothing to an order, so they needn't be removed first.
    return baskets.products_bought_together(raw_lines(spark, data_dir).where(cleaning.valid_line()))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer that fit what they have bought."""
    # Repeated lines add nothing to what a customer has bought, so they needn't be removed first.
    return recommendations.recommend_products(raw_lines(spark, data_dir).where(cleaning.valid_line()))


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to buy again within 90 days, with a test on known outcomes."""
    return repeat_purchase.predict_repeat_purchase(clean_lines(spark, data_dir))


def build_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``products``: name, sales, buyers, selling period and returned units of each product."""
    raw = raw_lines(spark, data_dir)
    return _keep(products.product_table(cleaning.clean_transactions(raw), raw), "products")


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per product category as it was at the time of each sale."""
    return products.category_revenue(clean_lines(spark, data_dir), read_table(spark, data_dir, "product_categories"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend of each customer as scores from 1 to 5."""
    return scores.rfm_scores(materialized_features(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(customer_features(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_summary(clean_lines(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(clean_lines(spark, data_dir))


def average_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_rfm(customer_features(spark, data_dir))


def risky_vips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risky_vips(customer_features(spark, data_dir))


# Audit of the raw log.

def audit_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``raw_audit`` with every data-quality figure of the raw log."""
    return _keep(audit.audit_raw_log(raw_lines(spark, data_dir)), "raw_audit")


def audit_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_shape(raw_lines(spark, data_dir))


def audit_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_missing_values(raw_lines(spark, data_dir))


def audit_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_duplicate_rows(raw_lines(spark, data_dir))


def audit_cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_cancelled_lines(raw_lines(spark, data_dir))


def audit_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_non_positive(raw_lines(spark, data_dir))


def audit_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_describe_numeric(raw_lines(spark, data_dir))


def audit_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_cardinality(raw_lines(spark, data_dir))


def audit_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_date_range(raw_lines(spark, data_dir))


# Exploratory tables.

def countries_after_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.countries_after_leader(clean_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_revenue(clean_lines(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.orders_by_weekday(clean_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_products(clean_lines(spark, data_dir))


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.quantity_histogram(clean_lines(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.price_histogram(clean_lines(spark, data_dir))


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.recency_histogram(materialized_features(spark, data_dir))


def rfm_log_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rfm_log_projection(customer_features(spark, data_dir))


def rfm_pair_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rfm_pair_distribution(materialized_features(spark, data_dir))


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_country(clean_lines(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_feature_quartiles(customer_features(spark, data_dir))


# Scaling and stored segmentation models.

def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.robust_scale(materialized_features(spark, data_dir))


def scale_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled customers; tables ``customer_scaler`` and ``unscaled_customers`` keep the centres and who is left out."""
    customers = materialized_features(spark, data_dir)
    scaler = _keep(scaling.fit_robust_scaler(customers), "customer_scaler")
    _keep(scaling.left_out_customers(customers), "unscaled_customers")
    return scaling.apply_scaler(customers.crossJoin(F.broadcast(scaler.select(F.struct("*").alias("scaler")))), F.col("scaler"))


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def _scored(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    if customers is None:
        customers = customer_features(spark, data_dir)
    return stored_models.scored_customers(customers, saved_models(spark, data_dir))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("model_id", "CustomerID", "Cluster", "distance")


def inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models.inertia(_scored(spark, data_dir), saved_models(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    checkpoint_root(spark)
    return scored.select(
        F.col("model_id").alias("grp"), F.col("CustomerID").alias("id"), "vec", F.col("Cluster").alias("label")
    ).checkpoint()


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.silhouette(_points(spark, data_dir)).select(F.col("grp").alias("model_id"), "silhouette")


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.silhouette_sampled(_points(spark, data_dir)).select(
        F.col("grp").alias("model_id"), "silhouette", "sampled"
    )


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.davies_bouldin(_points(spark, data_dir), len(FEATURES)).select(
        F.col("grp").alias("model_id"), "davies_bouldin"
    )


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calinski_harabasz(_points(spark, data_dir), len(FEATURES)).select(
        F.col("grp").alias("model_id"), "calinski_harabasz"
    )


def _means(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    if customers is None:
        customers = materialized_features(spark, data_dir)
    assigned = _scored(spark, data_dir, customers).select("model_id", "CustomerID", "Cluster")
    return segments.cluster_means(assigned, customers)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.cluster_profile(_means(spark, data_dir))


def cluster_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.cluster_ranks(_means(spark, data_dir))


def label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = materialized_features(spark, data_dir)
    names = segments.segment_names(segments.cluster_ranks(_means(spark, data_dir, customers)))
    assigned = _scored(spark, data_dir, customers).select("model_id", "CustomerID", "Cluster")
    return segments.label_segments(assigned, names)


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every two stored models group and name the same customers alike."""
    return segments.compare_models(label_segments(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_sizes(label_segments(spark, data_dir))


def segment_churn_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to win back: customers away for longer than half of their segment."""
    customers = materialized_features(spark, data_dir)
    names = segments.segment_names(segments.cluster_ranks(_means(spark, data_dir, customers)))
    assigned = _scored(spark, data_dir, customers).select("model_id", "CustomerID", "Cluster")
    return segments.churn_watch(segments.label_segments(assigned, names), customers)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model and month, how many customers moved from segment to segment."""
    checkpoint_root(spark)
    states = customer_feature_history(spark, data_dir).withColumn("CustomerID", F.struct("YearMonth", "CustomerID")).drop("YearMonth").checkpoint()
    # Means, ranks and names are those of a model's clusters within one month.  Scores are kept, because the names and the moves both need them.
    scored = _scored(spark, data_dir, states.repartition("CustomerID"))
    assigned = scored.select(F.struct("model_id", "CustomerID.YearMonth").alias("of"), "CustomerID", "Cluster").checkpoint()
    names = segments.segment_names(segments.cluster_ranks(segments.cluster_means(assigned, states, "of"), "of"), "of")
    labelled = segments.label_segments(assigned, names, "of").select(
        "of.model_id", F.to_date("of.YearMonth", "yyyy-MM").alias("month"), "CustomerID.CustomerID", "Segment"
    )
    return segments.segment_migration(labelled)


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_monthly_revenue(clean_lines(spark, data_dir), label_segments(spark, data_dir))


# Fitting and training.

def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return kmeans.kmeans_fit(robust_scale(spark, data_dir), k)


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``k_sweep``: inertia and silhouette for each number of clusters."""
    checkpoint_root(spark)
    sweep, _, _ = kmeans.k_sweep(robust_scale(spark, data_dir))
    return _keep(sweep, "k_sweep")


def train_segmentation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and keep a model with its sweep, scores, profile and sizes; return the customers with their segments."""
    result = training.train_segmentation(customer_features(spark, data_dir))
    for name in ("sweep", "scores", "profile", "sizes", "model"):
        _keep(getattr(result, name), f"segmentation_{name}")
    return _keep(result.customers_clustered, "customers_clustered")


def persist_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, save it as table ``segmentation_model``, reload it in a new session and score the customers again."""
    path = work_dir(spark, "customers")
    customer_features(spark, data_dir).write.parquet(path)
    _keep(training.train_segmentation(spark.read.schema(CUSTOMER_SCHEMA).parquet(path)).model, "segmentation_model")
    other = spark.newSession()
    return training.score_with_model(other.read.schema(CUSTOMER_SCHEMA).parquet(path), other.table("segmentation_model"))


def segmentation_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return end_to_end.run_segmentation(raw_lines(spark, data_dir), work_dir(spark, "segmentation"))


# Sinks.

def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw, clean, feature and segmented customer tables as CSV folders; read the clean one back.

    Table ``csv_exports`` names the folder of each table and changes over once all are written.
    """
    out = work_dir(spark, "csv-export")
    raw = raw_lines(spark, data_dir)
    sinks.write_csv(raw, f"{out}/raw")
    sinks.write_csv(cleaning.clean_transactions(raw), f"{out}/transactions")
    clean = sinks.read_csv(spark, f"{out}/transactions", CLEAN_SCHEMA)
    sinks.write_csv(features.build_customer_features(clean, raw), f"{out}/customers")
    customers = sinks.read_csv(spark, f"{out}/customers", CUSTOMER_SCHEMA)
    sinks.write_csv(training.train_segmentation(customers).customers_clustered, f"{out}/customers_clustered")
    folders = [(name, f"{out}/{name}") for name in ("raw", "transactions", "customers", "customers_clustered")]
    _keep(spark.createDataFrame(folders, "table_name string, path string"), "csv_exports")
    return clean


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace catalog tables ``transactions`` and ``customers``; report their sizes."""
    clean = clean_transactions(spark, data_dir)
    _keep(features.build_customer_features(clean, raw_lines(spark, data_dir)), "customers")
    rows = [
        (name, spark.table(name).count(), len(spark.table(name).columns))
        for name in ("transactions", "customers")
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def run_sql_text(spark: SparkSession, data_dir: str, text: str = reports.REPORT_SQL["risky_vips"]) -> DataFrame:
    """Publish the tables, then run SQL text over them (by default the risky-VIP report)."""
    publish_catalog_tables(spark, data_dir).collect()
    return sinks.run_sql(spark, text)


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables, run every report's SQL text over them and return all results in one table."""
    publish_catalog_tables(spark, data_dir)
    found = [reports.report_cells(name, sinks.run_sql(spark, text)) for name, text in reports.REPORT_SQL.items()]
    return reduce(DataFrame.unionByName, found)


# Landing export files.

def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.validate_export_files(export_files(spark, data_dir))


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_csv_exports(export_files(spark, data_dir))


def read_workbook_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_workbook_exports(export_files(spark, data_dir))


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``raw_transactions`` with the rows of accepted files.

    Table ``rejected_files`` names the other files, and ``unread_quantities`` the lines that
    were loaded without their quantity because it is no whole number.
    """
    files = export_files(spark, data_dir)
    _keep(exports.validate_export_files(files).where("status = 'rejected'"), "rejected_files")
    _keep(exports.unread_quantities(files), "unread_quantities")
    return _keep(exports.load_transaction_files(files), "raw_transactions")


def segment_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole segmentation on the lines of the landing files; table ``rejected_files`` names those left out."""
    files = export_files(spark, data_dir)
    _keep(exports.check_accepted(files), "rejected_files")
    lines = _keep(exports.load_transaction_files(files), "raw_transactions")
    return end_to_end.run_segmentation(conform_schema(lines), work_dir(spark, "segmentation"))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_summary(materialized_features(spark, data_dir))


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each stored model's segments buy: revenue, customers and revenue share per country."""
    return segments.segment_country_mix(clean_lines(spark, data_dir), label_segments(spark, data_dir))


# DuckDB text of the published table sizes, used to test ``publish_catalog_tables``.
PUBLISHED_TABLE_SIZES_SQL = f"""
WITH raw AS ({cleaning.RAW_LINES_SQL}), clean AS ({cleaning.CLEAN_TRANSACTIONS_SQL}),
customers AS ({features.CUSTOMER_FEATURES_SQL})
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count
FROM clean
UNION ALL
SELECT 'customers', CAST(count(*) AS BIGINT), CAST(8 AS INTEGER) FROM customers
"""
