"""Floor, price history and audit jobs against their result SQL, and level shifts against trying every cut."""

import itertools
import math

import numpy as np
import pytest

from conftest import assert_matches_sql, assert_same_rows, rows_of
from floorcast.operators.trimming import with_cpm
from floorcast.plans import audit, floors
from floorcast.sources.tables import auctions

CASES = [
    (floors.best_floor_prices, floors.BEST_FLOOR_PRICES_SQL),
    (floors.known_price_history, floors.KNOWN_PRICE_HISTORY_SQL),
    (floors.order_price_estimates, floors.ORDER_PRICE_ESTIMATES_SQL),
    (audit.score_audit_as_of, audit.SCORE_AUDIT_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


def test_equally_good_floors_give_the_lowest(spark):
    bids = [(1, 10.0, 100), (1, 20.0, 100), (2, 5.0, 10), (2, 50.0, 100), (3, 7.0, 1)]
    got = floors.best_floors(spark.createDataFrame(bids, "ad_unit_id int, cpm double, measurable_impressions int"))
    assert_same_rows(rows_of(got), [(1, 2, 10.0, 0.02), (2, 2, 50.0, 0.05), (3, 1, 7.0, 0.00007)])


def every_way_to_cut(values):
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2
    ways = []
    for k in range(n // 7):
        for cuts in itertools.combinations(range(7, n - 6), k):
            runs = np.split(values, cuts)
            if min(map(len, runs)) >= 7:
                cost = sum(((r - r.mean()) ** 2).sum() for r in runs) + 3 * noise * math.log(n) * k
                ways.append((round(cost, 6), k, cuts))
    return list(min(ways)[2])


def test_level_cuts_equal_trying_every_way(spark):
    rng = np.random.default_rng(3)
    for n, levels in [(14, [1, 9]), (20, [5, 5]), (24, [3, 8, 2]), (30, [1, 1, 6]), (33, [4, 9, 1])]:
        series = np.concatenate([np.full(len(p), float(v)) for v, p in zip(levels, np.array_split(np.arange(n), len(levels)))])
        for noise in (0.0, 0.5, 2.0):
            values = series + noise * rng.standard_normal(n)
            if np.ptp(values):
                assert floors.level_cuts(values) == every_way_to_cut(values)
    assert floors.level_cuts(np.full(50, 2.0)) == [] and floors.level_cuts(np.arange(13.0)) == []


def test_level_shifts(spark, root):
    medians = floors.daily_medians(with_cpm(auctions(spark, root)))
    assert_matches_sql(medians, floors.DAILY_MEDIANS_SQL, root)
    # One unit whose price doubles for good on 1 May, and one that stays as it is.
    made_up = spark.sql("""SELECT 1 AS row_key, u AS ad_unit_id, d AS date, 100 AS measurable_impressions,
        IF(u = 1 AND d >= DATE '2019-05-01', 2.0D, 1.0D) + day(d) % 3 / 10D AS total_revenue
        FROM range(1, 3) t(u), (SELECT explode(sequence(DATE '2019-04-01', DATE '2019-05-30')) AS d)""")
    series = floors.daily_medians(with_cpm(made_up.withColumn("ad_unit_id", made_up.ad_unit_id.cast("int"))))
    got = series.groupBy("ad_unit_id").applyInPandas(floors._shifts, floors.SHIFTS_SCHEMA).collect()
    assert [(r.ad_unit_id, str(r.shift_date), r.n_before, r.n_after) for r in got] == [(1, "2019-05-01", 30, 30)]
    assert got[0].cpm_after - got[0].cpm_before == pytest.approx(1000, rel=0.05)
    assert floors.cpm_level_shifts(spark, root).columns == [c.split()[0] for c in floors.SHIFTS_SCHEMA.split(", ")]
