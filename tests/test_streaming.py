"""Streams against their batch equivalents on small rows built here, across a restart."""

import datetime as dt
import time

from pyspark.sql import functions as F

from floorcast.operators.scores import first_arrivals
from floorcast.sources.schemas import AUCTION_SCHEMA
from floorcast.streaming import daily, dedup


def _row(key, day, loaded, revenue=0.01, geo=5, measurable=10):
    return (key, day, 1, 2, geo, 1, 9, 100, 3, 4, 1, 2, 7, 12, revenue, 3, measurable, 1.0, loaded)


def _rows():
    d = dt.date(2019, 6, 20)
    t = dt.datetime(2019, 6, 21, 1, 0, 0)
    first = [_row(1, d, t), _row(2, d, t), _row(3, None, t),
             # two copies of key 4 loaded at the same instant, one with a missing measure
             _row(4, d, t, measurable=None), _row(4, d, t)]
    second = [_row(1, d, t + dt.timedelta(days=3), revenue=0.5),  # a later repeat of key 1
              _row(5, d + dt.timedelta(days=1), t + dt.timedelta(days=3)),
              _row(5, d + dt.timedelta(days=1), t + dt.timedelta(days=3))]
    return first, second


def _land(spark, rows, folder):
    spark.createDataFrame(rows, AUCTION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def test_dedup_and_daily_streams_survive_restart(spark, tmp_path):
    first, second = _rows()
    src = str(tmp_path / "landing")
    _land(spark, first, f"{src}/wave-0")
    dedup.start_dedup(spark, src, str(tmp_path / "table"), str(tmp_path / "ck1")).awaitTermination()
    daily.start_daily(spark, src, str(tmp_path / "deltas"), str(tmp_path / "ck2")).awaitTermination()
    time.sleep(1.1)
    _land(spark, second, f"{src}/wave-1")
    dedup.start_dedup(spark, src, str(tmp_path / "table"), str(tmp_path / "ck1")).awaitTermination()
    daily.start_daily(spark, src, str(tmp_path / "deltas"), str(tmp_path / "ck2")).awaitTermination()

    table = dedup.read_dedup_table(spark, str(tmp_path / "table"))
    want = first_arrivals(spark.createDataFrame(first + second, AUCTION_SCHEMA))
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert table.where("row_key = 4").first()["measurable_impressions"] == 10
    assert table.where("row_key = 1").first()["total_revenue"] == 0.01

    totals = {(r["date"], r["advertiser_id"]): r for r in daily.read_daily(spark, str(tmp_path / "deltas")).collect()}
    day = dt.date(2019, 6, 20)
    assert totals[(day, 9)]["n"] == 3 and totals[(None, 9)]["n"] == 1
    assert totals[(day + dt.timedelta(days=1), 9)]["n"] == 1
    assert abs(totals[(day, 9)]["revenue"] - 0.03) < 1e-12


def test_restart_without_new_files_changes_nothing(spark, tmp_path):
    first, _ = _rows()
    src = str(tmp_path / "landing")
    _land(spark, first, f"{src}/wave-0")
    for _ in range(2):
        dedup.start_dedup(spark, src, str(tmp_path / "table"), str(tmp_path / "ck")).awaitTermination()
    assert dedup.read_dedup_table(spark, str(tmp_path / "table")).count() == 4
    assert dedup.read_dedup_table(spark, str(tmp_path / "table")).select(F.countDistinct("row_key")).first()[0] == 4
