"""CSV folders read back to the identical rows, including awkward text."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tillroll.plans import jobs
from tillroll.schema import CLEAN_SCHEMA
from tillroll.sources import sinks

# Made-up lines: null versus empty text, edge blanks, quotes, a line break, non-ASCII text.
ROWS = [
    ("0001", " A ", None, 1, dt.datetime(2024, 1, 2, 3, 4, 5), 0.1, "007", "", 0.30000000000000004),
    ("2", "B", 'say "hi", ok', 2, None, 1e-7, None, "  Spain", 2e-7),
    ("3", "", "two\nlines", None, dt.datetime(2024, 5, 6, 7, 8, 9, 123456), None, "x", "CAFÉ £", None),
]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, CLEAN_SCHEMA)
    path = str(tmp_path / "out")
    sinks.write_csv(df, path)
    with pytest.raises(AnalysisException):  # never replaces a folder that it's given
        sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, CLEAN_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_text_like_the_null_token_survives(spark, tmp_path):
    df = spark.createDataFrame([("\\N",), ("\\\\N",), ("\\",), ("",), (None,), ('a"b\\',)], "t string")
    sinks.write_csv(df, str(tmp_path / "t"))
    assert sorted(map(str, df.collect())) == sorted(map(str, sinks.read_csv(spark, str(tmp_path / "t"), df.schema).collect()))


def test_published_name_moves_to_the_new_rows(spark, tmp_path):
    first = sinks.publish_table(spark.range(3), "published_numbers", str(tmp_path / "1"))
    sinks.publish_table(spark.range(5), "published_numbers", str(tmp_path / "2"))
    assert (first.count(), spark.table("published_numbers").count()) == (3, 5)


def test_published_name_replaces_a_table_and_a_temporary_view(spark, tmp_path):
    spark.sql(f"CREATE TABLE published_stock USING parquet LOCATION '{tmp_path}/own' AS SELECT 1 AS id")
    spark.range(9).createOrReplaceTempView("published_stock")
    for rows in (4, 6):
        sinks.publish_table(spark.range(rows), "published_stock", str(tmp_path / str(rows)))
        assert spark.table("published_stock").count() == rows
    (aside,) = [t.name for t in spark.catalog.listTables() if t.name.startswith("published_stock_replaced_")]
    assert spark.table(aside).count() == 1


def test_second_run_of_each_job_replaces_the_first(spark, small_dir, tmp_path):
    """The second folder has only half of the lines."""
    raw = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    raw.where("CustomerID % 2 = 0").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    for data_dir in (small_dir, str(tmp_path)):
        clean = jobs.export_tables_csv(spark, data_dir).count()
        folder = spark.table("csv_exports").where("table_name = 'transactions'").first()["path"]
        assert sinks.read_csv(spark, folder, CLEAN_SCHEMA).count() == clean == jobs.clean_lines(spark, data_dir).count()
    assert spark.table("csv_exports").count() == 4
    scored = jobs.persist_model_round_trip(spark, str(tmp_path)).count()
    assert scored == jobs.customer_features(spark, str(tmp_path)).count()
    assert spark.table("segmentation_model").select("model_id").distinct().count() == 1


def test_all_reports_in_one_table(spark, small_dir):
    first, second = (sorted(map(tuple, jobs.run_sql_reports(spark, small_dir).collect()), key=str) for _ in range(2))
    assert first == second
    cells = {(r[0], r[1], r[2]): r[3:] for r in first}
    assert len(cells) == len(first)
    for name in ("top_customers", "country_summary", "monthly_trend", "average_rfm", "risky_vips"):
        for position, row in enumerate(getattr(jobs, name)(spark, small_dir).collect(), 1):
            for column, value in row.asDict().items():
                assert cells.pop((name, position, column)) == ((None, value) if isinstance(value, str) or value is None else (pytest.approx(value), None))
    assert not cells
