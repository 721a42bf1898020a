"""Drift jobs against their result SQL, and sketches against exact counts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from floorcast.operators.trimming import with_cpm
from floorcast.plans import drift
from floorcast.session import new_work_dir
from floorcast.sources.tables import auctions

CASES = [
    (drift.weekly_id_turnover, drift.WEEKLY_ID_TURNOVER_SQL),
    (drift.id_association, drift.ID_ASSOCIATION_SQL),
    (drift.feature_drift, drift.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_root, job, sql):
    assert_matches_sql(job(spark, small_root), sql, small_root)


def test_thresholds_of_every_span(spark, root):
    by_day = defaultdict(list)
    for r in with_cpm(auctions(spark, root)).select("date", "cpm").collect():
        if r.date is not None and r.cpm is not None:
            by_day[r.date].append(r.cpm)
    got = {(r.first_date, r.last_date): r for r in drift.trim_threshold_by_range(spark, root).collect()}
    days = sorted(by_day)
    assert len(got) == len(days) * (len(days) + 1) // 2
    for i in range(0, len(days), 9):
        values = []
        for last in days[i:]:
            values += by_day[last]
            r = got[days[i], last]
            assert r.n_cpm == len(values) and r.threshold in values
            assert sum(v <= r.threshold for v in values) >= 0.94 * len(values)
            assert sum(v < r.threshold for v in values) <= 0.96 * len(values)


def test_late_rows_join_their_day(spark):
    summaries = drift.DailyPrices(spark, new_work_dir(spark, "t"))
    day = lambda d, prices: spark.createDataFrame([(dt.date(2019, 5, d), p) for p in prices], "date date, cpm double")
    summaries.add(day(1, [1.0, 2.0]).union(day(2, [5.0, None])))
    summaries.add(day(1, [9.0]))
    summaries.add(day(3, []))
    got = sorted((r.first_date.day, r.last_date.day, r.n_cpm, r.threshold) for r in summaries.thresholds(0.95).collect())
    assert got == [(1, 1, 3, 9.0), (1, 2, 4, 9.0), (2, 2, 1, 5.0)]


def test_many_ids_are_counted_within_the_bound(spark):
    weeks = spark.range(60000).select(F.lit("2019-04-01").cast("date").alias("date"), F.col("id").cast("int").alias("order_id")).union(
        spark.range(20000, 90000).select(F.lit("2019-04-10").cast("date"), F.col("id").cast("int")))
    got = {r.week_start.day: r for r in drift.id_turnover(weeks).where("column_name = 'order_id'").collect()}
    for r, want in ((got[1], (60000, 60000, 0)), (got[8], (70000, 30000, 20000))):
        assert all(abs(a - b) <= 0.05 * 90000 for a, b in zip((r.n_ids, r.n_new, r.n_gone), want))


def test_association_of_made_up_columns(spark):
    rows = spark.range(1000).selectExpr("id % 10 AS a", "id % 5 AS b", "id div 500 AS c", "1 AS d")
    got = {(r.a, r.b): r for r in drift.associations(rows, ["a", "b", "c", "d"]).collect()}
    assert got["a", "b"].explained == pytest.approx(1) and got["b", "a"].explained == pytest.approx(0.699, abs=1e-3)
    assert got["a", "c"].mutual_information == 0 and got["a", "d"].explained is None and got["d", "a"].explained == 0


def test_tasks_send_each_pair_of_values_once(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 3, None if i % 2 else 7) for i in range(600)], "a int, b int").coalesce(1)
    counts = drift.pair_counts(rows, [("a", "a"), ("a", "b")])
    want = {(0, i, i): 200 for i in range(3)} | {(1, i, b): 100 for i in range(3) for b in (None, 7)}
    assert {tuple(r)[:3]: r.n for r in counts.collect()} == want
    monkeypatch.setattr(drift, "COUNTED_ROWS", 1)
    assert {tuple(r)[:3]: r.n for r in drift.pair_counts(rows, [("a", "a"), ("a", "b")]).collect()} == want
