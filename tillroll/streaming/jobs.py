"""Streaming jobs over a landing folder of invoice lines.

Each job runs until the files present at start are processed (``availableNow``)
and returns its result table read back; started again with the same checkpoint
folder it resumes after the last committed micro-batch.  Exact duplicate removal
keeps every distinct line in the state store, which grows with the distinct
lines; a RocksDB state store keeps that state on local disk rather than on heap.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import elapsed_days, is_cancelled, year_month
from tillroll.operators.cleaning import valid_line
from tillroll.schema import CUSTOMER_COLUMNS, REQUIRED_COLUMNS
from tillroll.sources.sinks import publish_table
from tillroll.streaming.feed import conform_stream, read_landing
from tillroll.streaming.upsert import batch_writer, read_latest


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"
# Counting a store's rows takes another look-up for each write; a batch saves its changes, not the whole store.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk, off-heap) unless the session names a provider.

    Exact duplicate removal holds one key per distinct line, which outgrows executor
    heaps on large feeds.  A checkpoint keeps the provider it was started with.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith(_DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        for key, value in ROCKSDB_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)


def _without_close_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def _first_sights(rows: DataFrame) -> DataFrame:
    """Each distinct row of a stream, the first time it is seen in any batch.

    An order's lines mostly land together, so repeats within a few thousand rows are dropped
    first: the state store takes far longer for each row that reaches it.
    """
    return rows.mapInArrow(_without_close_repeats, rows.schema).dropDuplicates()


def _clean_stream(raw: DataFrame) -> DataFrame:
    """Clean lines of a conformed stream; a line seen before in any batch is dropped."""
    return (
        raw.where(valid_line())
        .dropDuplicates(list(REQUIRED_COLUMNS))
        .select(*REQUIRED_COLUMNS, (F.col("Quantity") * F.col("UnitPrice")).alias("Revenue"))
    )


def _run_upsert(agg: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    use_disk_backed_state(agg.sparkSession)
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_clean_lines(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append each micro-batch's new clean lines to a Parquet table; return the table."""
    use_disk_backed_state(spark)
    raw = conform_stream(read_landing(spark, landing_dir, files_per_batch))
    q = (
        _clean_stream(raw)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out_dir).select(*REQUIRED_COLUMNS, "Revenue")


def stream_monthly_revenue(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Revenue per invoice month; late lines update months already written."""
    clean = _clean_stream(conform_stream(read_landing(spark, landing_dir, files_per_batch)))
    agg = (
        clean.where(F.col("InvoiceDate").isNotNull())
        .groupBy(year_month("InvoiceDate").alias("YearMonth"))
        .agg(F.sum("Revenue").alias("Revenue"))
    )
    _run_upsert(agg, batch_writer(out_dir), checkpoint_dir)
    return read_latest(spark, out_dir, ["YearMonth"]).select("YearMonth", "Revenue")


def stream_daily_orders(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Orders, revenue and customers per invoice day over clean lines.

    Distinct counts come from first sightings: a (day, invoice) or (day, customer)
    pair adds 1 the first time it is seen, whatever batch it arrives in.
    """
    raw = conform_stream(read_landing(spark, landing_dir, files_per_batch))
    valid = raw.where(valid_line() & F.col("InvoiceDate").isNotNull()).withColumn("day", F.to_date("InvoiceDate"))
    lines = _clean_stream(raw.where(F.col("InvoiceDate").isNotNull())).select(
        F.to_date("InvoiceDate").alias("day"), "Revenue", F.lit(0).alias("o"), F.lit(0).alias("c")
    )
    orders = _first_sights(valid.select("day", "InvoiceNo")).select(
        "day", F.lit(0.0).alias("Revenue"), F.lit(1).alias("o"), F.lit(0).alias("c")
    )
    custs = _first_sights(valid.select("day", "CustomerID")).select(
        "day", F.lit(0.0).alias("Revenue"), F.lit(0).alias("o"), F.lit(1).alias("c")
    )
    agg = lines.unionByName(orders).unionByName(custs).groupBy("day").agg(
        F.sum("o").cast("bigint").alias("Orders"),
        F.sum("Revenue").alias("Revenue"),
        F.sum("c").cast("bigint").alias("Customers"),
    )
    _run_upsert(agg, batch_writer(out_dir), checkpoint_dir)
    return read_latest(spark, out_dir, ["day"]).select("day", "Orders", "Revenue", "Customers")


def stream_ingest_monitor(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Per landing day: raw lines and the dirt cleaning will remove."""
    raw = conform_stream(read_landing(spark, landing_dir, files_per_batch))
    agg = raw.groupBy(F.to_date("ingested_at").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_cancelled("InvoiceNo")).alias("cancelled_lines"),
        F.count_if(F.col("CustomerID").isNull()).alias("missing_customer"),
        F.count_if(F.col("Quantity") <= 0).alias("non_positive_quantity"),
        F.count_if(F.col("InvoiceDate").isNull()).alias("undated"),
    )
    _run_upsert(agg, batch_writer(out_dir), checkpoint_dir)
    return read_latest(spark, out_dir, ["ingest_day"]).select(
        "ingest_day", "lines", "cancelled_lines", "missing_customer", "non_positive_quantity", "undated"
    )


def _orders(raw: DataFrame) -> DataFrame:
    """Each customer's orders as a stream: what the distinct clean lines of an order add up to, and its cancelled raw lines.

    The state store keeps the lines of an order in one row, as they mostly land together.
    A store with a row per line would take far longer.
    """
    line = F.struct(*[c for c in REQUIRED_COLUMNS if c not in ("CustomerID", "InvoiceNo")])
    orders = raw.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID", "InvoiceNo").agg(
        F.collect_set(F.when(valid_line(), line)).alias("lines"), F.count_if(is_cancelled("InvoiceNo")).alias("cancelled_lines")
    )
    dates = F.transform("lines", lambda x: x["InvoiceDate"])
    return orders.select(
        "CustomerID", "InvoiceNo", "cancelled_lines", (F.size("lines") > 0).alias("has_clean"),
        F.aggregate("lines", F.lit(0.0), lambda total, x: total + x["Quantity"] * x["UnitPrice"]).alias("revenue"),
        F.array_min(dates).alias("first"), F.array_max(dates).alias("last"),
        F.array_distinct(F.transform("lines", lambda x: x["StockCode"])).alias("products"),
    )


def _customer_totals(orders: DataFrame) -> DataFrame:
    """Per-customer totals that do not depend on the reference date."""
    totals = orders.groupBy("CustomerID").agg(
        F.sum("revenue").alias("Monetary"),
        F.max("last").alias("LastPurchase"),
        F.min("first").alias("FirstPurchase"),
        F.count_if("has_clean").alias("Frequency"),
        F.sum("cancelled_lines").alias("cancelled_lines"),
        F.count("InvoiceNo").alias("raw_invoices"),
        F.max(F.col("has_clean").cast("int")).alias("has_clean"),
    )
    bought = orders.select("CustomerID", F.explode("products").alias("product")).distinct()
    products = bought.groupBy("CustomerID").agg(F.count("product").alias("UniqueProducts"))
    return totals.join(products, "CustomerID", "left").withColumn("UniqueProducts", F.coalesce("UniqueProducts", F.lit(0)))


def _customer_writer(spark: SparkSession, orders_dir: str, out_dir: str):
    """Save a batch's orders, then the new totals of the customers who placed them."""
    save_orders, save_customers = batch_writer(orders_dir), batch_writer(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        save_orders(batch, batch_id)
        changed = spark.read.parquet(f"{orders_dir}/batch_id={batch_id}").select("CustomerID").distinct()
        orders = read_latest(spark, orders_dir, ["CustomerID", "InvoiceNo"])
        save_customers(_customer_totals(orders.join(changed, "CustomerID", "left_semi")), batch_id)

    return write


def customer_table(state: DataFrame) -> DataFrame:
    """Finish the customer feature table from the maintained state.

    The reference date is read from the state itself (latest purchase plus a day),
    so every Recency moves when it moves.
    """
    rows = state.where(F.col("has_clean") == 1)
    ref = rows.select(F.max("LastPurchase") + F.make_dt_interval(F.lit(1))).scalar()
    return rows.select(
        "CustomerID",
        "Frequency",
        "Monetary",
        elapsed_days(ref, F.col("LastPurchase")).alias("Recency"),
        (F.col("Monetary") / F.col("Frequency")).alias("AvgOrderValue"),
        "UniqueProducts",
        elapsed_days(F.col("LastPurchase"), F.col("FirstPurchase")).alias("ActiveDays"),
        F.coalesce(F.try_divide(F.col("cancelled_lines").cast("double"), F.col("raw_invoices").cast("double")),
                   F.lit(0.0)).alias("CancellationRate"),
    ).select(*CUSTOMER_COLUMNS)


def stream_customer_features(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keep per-customer totals current as lines land; return the finished feature table.

    The orders they come from are kept beside ``out_dir``, in a folder whose name ends in ``_orders``.
    """
    raw = conform_stream(read_landing(spark, landing_dir, files_per_batch))
    write = _customer_writer(spark, f"{out_dir.rstrip('/')}_orders", out_dir)
    _run_upsert(_orders(raw), write, checkpoint_dir)
    return customer_table(read_latest(spark, out_dir, ["CustomerID"]))


def stream_raw_lines(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Append landed lines as they are, repeats included, to a Parquet table; return the table."""
    q = (
        read_landing(spark, landing_dir, files_per_batch)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out_dir)


def incremental_refresh(spark: SparkSession, landing_dir: str, state_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Fold every batch landed since the last call into the raw, clean and customer tables.

    The caller lands each batch of raw lines as new files under ``landing_dir``
    and calls this after each; the checkpoints under ``state_dir`` record the
    committed batches, so a restart resumes after the last one.  The clean and customer
    tables read the raw one, so all three cover the same lines.

    ``raw`` and ``transactions`` under ``state_dir`` are Parquet tables that grow.  Every
    customer's recency moves with the reference date, so the finished customer table is
    written anew each time, and the catalog name ``customers`` then points at it.
    """
    root = state_dir.rstrip("/")
    raw, checkpoints = f"{root}/raw", f"{root}/_checkpoints"
    stream_raw_lines(spark, landing_dir, raw, f"{checkpoints}/raw", files_per_batch)
    stream_clean_lines(spark, raw, f"{root}/transactions", f"{checkpoints}/transactions", files_per_batch)
    customers = stream_customer_features(spark, raw, f"{root}/customer_totals", f"{checkpoints}/customers", files_per_batch)
    return publish_table(customers, "customers", f"{root}/customers/{uuid.uuid4().hex}")
