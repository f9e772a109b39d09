"""What keeps memory, disk and time low on large logs."""

import datetime as dt
import re

import numpy as np
import pytest

from tillroll.config import READ_SIZE, READ_SIZE_KEY
from tillroll.operators import cleaning, features
from tillroll.plans import jobs
from tillroll.schema import RAW_SCHEMA
from tillroll.sources import sinks
from tillroll.sources.raw_lines import load_raw_lines


@pytest.fixture
def lines_dir(spark, tmp_path):
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    return str(tmp_path)


def test_lines_are_read_in_small_pieces(spark, lines_dir):
    session = spark.newSession()
    load_raw_lines(session, lines_dir)
    assert session.conf.get(READ_SIZE_KEY) == READ_SIZE


def test_a_session_keeps_its_own_read_size(spark, lines_dir):
    session = spark.newSession()
    session.conf.set(READ_SIZE_KEY, "64m")
    load_raw_lines(session, lines_dir)
    assert session.conf.get(READ_SIZE_KEY) == "64m"


@pytest.mark.parametrize("build", [
    cleaning.clean_transactions, cleaning.cleaning_funnel,
])
def test_lines_are_spread_before_they_are_grouped(spark, lines_dir, build, capsys):
    build(load_raw_lines(spark, lines_dir)).explain()
    below_shuffles = [part for part in capsys.readouterr().out.split("Exchange") if "FileScan" in part]
    assert below_shuffles and not any(re.search(r"Aggregate\(keys=\[[^]]*Description", part) for part in below_shuffles)


def test_monthly_customers_are_scored_once(spark, small_dir, capsys):
    moves = jobs.segment_migration(spark, small_dir)
    moves.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert not moves.isEmpty()


def test_csv_folders_are_compressed(spark, tmp_path):
    sinks.write_csv(spark.range(10_000).selectExpr("'the same text' AS text").coalesce(1), str(tmp_path / "out"))
    assert sum(part.stat().st_size for part in (tmp_path / "out").glob("part-*")) < 10_000


def test_round_trip_builds_features_once(spark, small_dir, monkeypatch):
    built = []
    build = features.build_customer_features
    monkeypatch.setattr(features, "build_customer_features", lambda *tables: built.append(1) or build(*tables))
    assert not jobs.persist_model_round_trip(spark, small_dir).isEmpty()
    assert len(built) == 1
