"""Training and scoring jobs end to end, with few small trees."""

import math

import pytest
from floorcast.plans import scores as score_jobs

FEW = {"n_estimators": 4, "max_depth": 3}


def beats_mean(rows, predicted="predicted_cpm", actual="cpm"):
    actuals = [r[actual] for r in rows]
    mean = sum(actuals) / len(actuals)
    assert all(math.isfinite(r[predicted]) for r in rows)
    return sum((r[predicted] - r[actual]) ** 2 for r in rows) < sum((a - mean) ** 2 for a in actuals)


def test_error_reads_only_price_columns(spark, small_root):
    read = score_jobs.rmse(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "total_revenue" in read and "geo_id" not in read and "ad_unit_id" not in read
