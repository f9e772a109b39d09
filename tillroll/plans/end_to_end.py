"""The whole job on a raw log: audit, clean, features, reports, exploration, segmentation.

Materialisation points are chosen so that no expensive step runs twice: the clean
lines and the customer table are written once under the output folder and every
later step reads them back.  Independent writes are submitted together from a
small thread pool, so Spark schedules their jobs side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from tillroll.operators import audit, cleaning, explore, features, reports
from tillroll.plans import training
from tillroll.schema import CLEAN_COLUMNS, CUSTOMER_SCHEMA
from tillroll.sources import sinks


def run_segmentation(raw: DataFrame, out_dir: str, ks=range(2, 9), n_init: int = 10) -> DataFrame:
    """Run every stage on ``raw`` (conformed lines), writing tables under the new folder ``out_dir``.

    Returns customers_clustered: the customer features plus Cluster and Segment.
    """
    spark = raw.sparkSession
    out = out_dir.rstrip("/")
    _write_all({
        f"{out}/audit": audit.audit_raw_log(raw),
        f"{out}/cleaning_funnel": cleaning.cleaning_funnel(raw),
        f"{out}/transactions": cleaning.clean_transactions(raw),
    })
    clean = spark.read.parquet(f"{out}/transactions").select(*CLEAN_COLUMNS)
    features.build_customer_features(clean, raw).write.parquet(f"{out}/customers")
    customers = spark.read.schema(CUSTOMER_SCHEMA).parquet(f"{out}/customers")
    report_tables = {
        "top_customers": reports.top_customers(customers),
        "country_summary": reports.country_summary(clean),
        "monthly_trend": reports.monthly_trend(clean),
        "average_rfm": reports.average_rfm(customers),
        "risky_vips": reports.risky_vips(customers),
        "countries_after_leader": explore.countries_after_leader(clean),
        "monthly_revenue": explore.monthly_revenue(clean),
        "orders_by_weekday": explore.orders_by_weekday(clean),
        "top_products": explore.top_products(clean),
        "quantity_histogram": explore.quantity_histogram(clean),
        "price_histogram": explore.price_histogram(clean),
        "recency_histogram": explore.recency_histogram(customers),
        "rfm_pair_distribution": explore.rfm_pair_distribution(customers),
    }
    _write_all({f"{out}/reports/{name}": table for name, table in report_tables.items()})
    result = training.train_segmentation(customers, ks=ks, n_init=n_init)
    result.sweep.write.parquet(f"{out}/k_sweep")
    result.scores.write.parquet(f"{out}/cluster_scores")
    result.profile.write.parquet(f"{out}/cluster_profile")
    result.sizes.write.parquet(f"{out}/segment_sizes")
    training.save_model(result.model, f"{out}/model")
    result.customers_clustered.write.parquet(f"{out}/customers_clustered")
    sinks.write_csv(result.customers_clustered, f"{out}/csv/customers_clustered")
    return spark.read.parquet(f"{out}/customers_clustered")


def _write_all(tables: dict[str, DataFrame], threads: int = 4) -> None:
    """Write each table to its folder as Parquet, several at a time."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for f in [pool.submit(df.write.parquet, path) for path, df in tables.items()]:
            f.result()
