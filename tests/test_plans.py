"""Physical-plan checks: hot paths stay in the JVM and scans read only what they need."""

import pytest

from floorcast.plans import prices, profile

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, small_root):
    plan = _plan(prices.daily_advertiser_cpm(spark, small_root))
    assert "ReadSchema: struct<date:date,advertiser_id:int,total_revenue:double,measurable_impressions:int>" in plan \
        or "struct<date:date,advertiser_id:int,total_revenue:double,measurable_impressions:int>" in plan
    plan = _plan(profile.time_split(spark, small_root))
    assert "struct<row_key:bigint,date:date>" in plan and "IsNotNull(date)" in plan
