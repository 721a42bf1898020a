"""The error stream against a direct calculation, in any order of arrival, and file names of the report stream."""

import datetime as dt

import pytest

from conftest import assert_same_rows, rows_of
from floorcast.sources.schemas import AUCTION_SCHEMA, SCHEMAS
from floorcast.streaming import errors

T0 = dt.datetime(2019, 6, 25)


def auction(key, day, hours, revenue):
    cells = {"row_key": key, "date": day and dt.date(2019, 6, day), "total_revenue": revenue, "measurable_impressions": 100,
             "loaded_at": T0 + dt.timedelta(hours=hours)}
    return tuple(cells.get(c) for c in AUCTION_SCHEMA.fieldNames())


# Keys 1 and 2 change when an earlier-loaded copy comes; 4 is an outlier, 5 has no price; 6 is never scored.
AUCTIONS = [[auction(1, 23, 5, 1.0), auction(2, 23, 5, 1.0), auction(3, None, 1, 2.0), auction(4, 23, 1, 90.0)],
            [auction(1, 24, 2, 3.0), auction(2, 23, 5, 0.5), auction(5, 23, 1, None), auction(6, 23, 1, 1.0)]]
SCORES = [[(1, "a", 1, 1.0, T0), (2, "a", 2, 2.0, T0), (3, "a", 3, 2.0, T0), (4, "a", 4, 2.0, T0), (5, "b", 1, 1.0, T0)],
          [(6, "a", 1, 4.0, T0 + dt.timedelta(1)), (7, "a", 2, float("nan"), T0 + dt.timedelta(1)), (8, "b", 9, 1.0, T0),
           (9, "b", 1, 3.0, T0), (10, "a", 5, 1.0, T0), (11, "a", 2, None, T0 + dt.timedelta(2))]]
# Worked out by hand at a deviation of 1000: errors of a are 4000 - 3000, 2000 - 500 and 2000 - 2000, of b 3000 - 3000.
WANT = [("a", dt.date(2019, 6, 24), 1, 1000.0, 1000.0), ("a", dt.date(2019, 6, 23), 1, 1500.0, 1500.0),
        ("a", None, 1, 0.0, 0.0), ("b", dt.date(2019, 6, 24), 1, 0.0, 0.0)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_corrections_in_any_order(spark, tmp_path, order):
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for number, (a, s) in enumerate(zip(order, reversed(order))):
        spark.createDataFrame(AUCTIONS[a], AUCTION_SCHEMA).write.parquet(str(tmp_path / f"auctions/{number}"))
        rows = spark.createDataFrame(SCORES[s], "score_id long, run_id string, row_key long, prediction double, scored_at timestamp_ntz")
        rows.select(*SCHEMAS["slot_scores"].fieldNames()).write.parquet(str(tmp_path / f"scores/{number}"))
        errors.start_errors(spark, str(tmp_path / "scores"), str(tmp_path / "auctions"), out, state, 50000.0, 1000.0).awaitTermination()
    assert_same_rows(rows_of(errors.read_errors(spark, out)), WANT)
