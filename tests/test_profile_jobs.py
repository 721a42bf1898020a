"""Profiling, cleaning and ordering jobs against their result SQL."""

import pytest

from conftest import assert_matches_sql, duck
from floorcast.operators.profiling import validation_counts
from floorcast.plans import profile
from floorcast.sources.tables import auctions

CASES = [
    (profile.distinct_counts, profile.DISTINCT_COUNTS_SQL),
    (profile.null_counts, profile.NULL_COUNTS_SQL),
    (profile.column_roles, profile.COLUMN_ROLES_SQL),
    (profile.describe_numeric, profile.DESCRIBE_NUMERIC_SQL),
    (profile.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    (profile.auction_validation, profile.AUCTION_VALIDATION_SQL),
    (profile.arrival_lateness, profile.ARRIVAL_LATENESS_SQL),
    (profile.time_split, profile.TIME_SPLIT_SQL),
    (profile.row_ordinal, profile.ROW_ORDINAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


def test_sort_by_date_order(spark, root):
    got = profile.sort_by_date(spark, root).select("date", "row_key").collect()
    keys = [((r["date"] is not None), r["date"], r["row_key"]) for r in got]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))
    assert len(got) == duck(root).execute("SELECT count(*) FROM auction_results").fetchall()[0][0]


def test_preview_is_first_rows(spark, root):
    got = profile.preview_rows(spark, root).select("date", "row_key").collect()
    want = duck(root).execute(
        "SELECT date, row_key FROM auction_results ORDER BY date NULLS FIRST, row_key LIMIT 20").fetchall()
    assert [tuple(r) for r in got] == want


def test_drop_constant_columns(spark, root):
    df = profile.drop_constant_columns(spark, root)
    assert "integration_type_id" not in df.columns and "revenue_share_percent" not in df.columns
    assert df.columns[0] == "row_key" and df.columns[-1] == "loaded_at"


def test_table_shape(spark, root):
    rows = profile.table_shape(spark, root).orderBy("position").collect()
    n = duck(root).execute("SELECT count(*) FROM auction_results").fetchall()[0][0]
    assert [r["column_name"] for r in rows] == profile.AUCTION_COLUMNS
    assert rows[-1]["data_type"] == "timestamp_ntz" and rows[0]["data_type"] == "bigint"
    assert all(r["n_rows"] == n and r["n_columns"] == 19 for r in rows)


def test_approx_distinct_close(spark, root):
    want = dict(duck(root).execute(profile.DISTINCT_COUNTS_SQL).fetchall())
    for r in profile.approx_distinct_counts(spark, root).collect():
        e = want[r["column_name"]]
        if e <= 100:
            assert r["n_distinct_approx"] == e
        assert abs(r["n_distinct_approx"] - e) <= 0.05 * e


def test_fill_nulls_by_role(spark, root):
    df = profile.fill_nulls_by_role(spark, root)
    types = dict(df.dtypes)
    assert types["geo_id"] == "string" and types["integration_type_id"] == "int"
    assert types["total_revenue"] == "double"
    assert df.where("geo_id IS NULL OR total_revenue IS NULL").count() == 0
    assert df.where("geo_id = 'Unknown'").count() == duck(root).execute(
        "SELECT count(*) FROM auction_results WHERE geo_id IS NULL").fetchall()[0][0]


def test_exclude_correlated(spark, root):
    got = [tuple(r) for r in profile.exclude_correlated(spark, root).collect()]
    assert got == [("measurable_impressions", 17)]


def test_auction_profile(spark, root):
    rows = {r["column_name"]: r for r in profile.auction_profile(spark, root).collect()}
    assert len(rows) == 19
    assert rows["row_key"]["role"] is None and rows["integration_type_id"]["role"] == "constant"
    assert rows["date"]["role"] == "time" and rows["device_category_id"]["role"] == "low"


def test_infer_roles_matches_exact(spark, root):
    from floorcast.operators.profiling import infer_roles
    from floorcast.sources.tables import auctions
    exact = {r[0]: r[2] for r in duck(root).execute(profile.COLUMN_ROLES_SQL).fetchall()}
    assert infer_roles(auctions(spark, root)) == {c: exact[c] for c in profile.PROFILED_COLUMNS}


def test_whole_rows_are_compared_in_parts(spark, small_root, monkeypatch):
    rows = auctions(spark, small_root)
    want = validation_counts(rows).collect()
    monkeypatch.setattr("floorcast.operators.profiling.ROWS_COMPARED", rows.count() // 6)
    checks = validation_counts(rows)
    assert "REPARTITION_BY_NUM" in checks._jdf.queryExecution().executedPlan().toString()
    assert checks.collect() == want
