"""Price jobs against their result SQL on the sf0.01 tables."""

import pytest

from conftest import assert_matches_sql, duck
from floorcast.plans import prices

CASES = [
    (prices.derive_cpm, prices.DERIVE_CPM_SQL),
    (prices.derive_cpm_eda, prices.DERIVE_CPM_EDA_SQL),
    (prices.derive_viewability, prices.DERIVE_VIEWABILITY_SQL),
    (prices.quantile_threshold_exact, prices.QUANTILE_THRESHOLD_EXACT_SQL),
    (prices.trim_outliers, prices.TRIM_OUTLIERS_SQL),
    (prices.trim_outliers_strict, prices.TRIM_OUTLIERS_STRICT_SQL),
    (prices.trim_retention, prices.TRIM_RETENTION_SQL),
    (prices.target_moments, prices.TARGET_MOMENTS_SQL),
    (prices.daily_advertiser_cpm, prices.DAILY_ADVERTISER_CPM_SQL),
    (prices.histogram, prices.HISTOGRAM_SQL),
    (prices.box_stats, prices.BOX_STATS_SQL),
    (prices.weekly_ad_unit_cpm, prices.WEEKLY_AD_UNIT_CPM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


def test_approx_threshold_within_rank_bounds(spark, root):
    row = prices.quantile_threshold(spark, root).first()
    con = duck(root)
    n, le, lt, present = con.execute(
        "WITH" + prices.PRICED_ROWS_SQL + f"""
        SELECT count(cpm), count(*) FILTER (WHERE cpm <= {row['threshold']!r}),
               count(*) FILTER (WHERE cpm < {row['threshold']!r}),
               count(*) FILTER (WHERE cpm = {row['threshold']!r}) FROM priced""").fetchall()[0]
    assert row["n_cpm"] == n
    assert present > 0
    assert le >= 0.94 * n and lt <= 0.96 * n


def test_daily_quantiles_within_rank_bounds(spark, root):
    got = {r["date"]: r for r in prices.daily_cpm_quantiles(spark, root).collect()}
    con = duck(root)
    per_day = con.execute("WITH" + prices.PRICED_ROWS_SQL + """
        SELECT date, list(cpm) FROM priced WHERE cpm IS NOT NULL GROUP BY date""").fetchall()
    assert len(got) == len(per_day)
    for day, values in per_day:
        r = got[day]
        assert r["n"] == len(values)
        for p, q in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert q in values
            assert sum(v <= q for v in values) >= (p - 0.01) * len(values)
            assert sum(v < q for v in values) <= (p + 0.01) * len(values)


def test_threshold_keeps_ties_and_negatives(spark):
    from fractions import Fraction
    from floorcast.operators.trimming import cpm_threshold, trim_outliers
    # Values 1..20 plus a negative and a repeated top value.
    df = spark.createDataFrame([(None if v is None else float(v),) for v in list(range(1, 21)) + [-5, 20, None]], "cpm double")
    assert cpm_threshold(df, Fraction(95, 100)) == 20.0
    kept = sorted(r["cpm"] for r in trim_outliers(df, p=Fraction(95, 100)).collect())
    assert kept[0] == -5 and kept.count(20.0) == 2 and len(kept) == 22


def test_interpolated_quantile_edge(spark):
    from fractions import Fraction
    from floorcast.operators.ranks import interpolated_quantiles, discrete_quantiles
    df = spark.createDataFrame([(float(v),) for v in range(1, 21)], "x double")
    q = interpolated_quantiles(df, "x", [Fraction(95, 100)]).first()["q"]
    assert abs(q - 19.05) < 1e-12
    assert discrete_quantiles(df, "x", Fraction(95, 100)).first()["x"] == 19.0
