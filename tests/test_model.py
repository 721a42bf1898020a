"""Feature pipeline and model: layout, fitted state, quality and persistence."""

import math

import pytest
from pyspark.sql import functions as F

from floorcast.ml.features import one_hot_widths
from floorcast.ml.price_model import QUICK_TREES, fit_feature_model, train_price_model
from floorcast.plans import features as feature_jobs
from floorcast.sources.tables import auctions

SMALL_TREES = {**QUICK_TREES, "n_estimators": 10}


@pytest.fixture(scope="module")
def trained(spark, small_root):
    return train_price_model(auctions(spark, small_root), SMALL_TREES)


def test_feature_layout_and_label(spark, small_root):
    model, trimmed = fit_feature_model(auctions(spark, small_root))
    layout = model.layout
    assert layout.low == ["site_id", "ad_type_id", "device_category_id", "line_item_type_id", "os_id",
                          "monetization_channel_id"]
    assert layout.frequency == ["geo_id", "order_id", "ad_unit_id"]
    assert layout.numeric == ["measurable_impressions"]
    width = sum(one_hot_widths(model.pipeline, layout).values()) + 4
    rows = feature_jobs.build_features(trimmed, model).collect()
    assert len(rows) == trimmed.count()
    assert all(len(r["features"]) == width for r in rows)
    std = model.state.cpm_std
    cpm = {r["row_key"]: r["cpm"] for r in trimmed.select("row_key", "cpm").collect()}
    assert all(math.isclose(r["label"], cpm[r["row_key"]] / std, rel_tol=1e-12) for r in rows)
    trimmed.unpersist()


def test_one_hot_unknown_is_all_zeros(spark, small_root):
    model, trimmed = fit_feature_model(auctions(spark, small_root))
    widths = one_hot_widths(model.pipeline, model.layout)
    # An ad slot with made-up ids never seen when fitting.
    odd = trimmed.limit(1).withColumn("site_id", F.lit(-1)).withColumn("advertiser_id", F.lit(None).cast("int"))
    row = model.transform(odd).select("site_id_ohe", "advertiser_id_bucket_ohe").first()
    assert row["site_id_ohe"].size == widths["site_id"] and row["site_id_ohe"].numNonzeros() == 0
    trimmed.unpersist()


def test_model_beats_mean_and_is_finite(trained):
    scored = trained.test_scores.collect()
    assert len(scored) == trained.n_test
    assert all(math.isfinite(r["prediction"]) for r in scored)
    std = trained.model.state.cpm_std
    labels = [r["cpm"] / std for r in scored]
    mean_rmse = math.sqrt(sum((y - sum(labels) / len(labels)) ** 2 for y in labels) / len(labels))
    assert trained.rmse < mean_rmse


def test_train_only_fit_scope_ignores_test_rows(spark, small_root):
    rows = auctions(spark, small_root)
    result = train_price_model(rows, SMALL_TREES, fit_scope="train")
    from floorcast.operators.trimming import cpm_threshold, with_cpm
    train_threshold = cpm_threshold(with_cpm(rows.where("date < DATE '2019-06-23'")))
    assert result.model.state.threshold == train_threshold
    changed = rows.withColumn("total_revenue", F.when(F.col("date") >= "2019-06-23", F.col("total_revenue") * 50)
                              .otherwise(F.col("total_revenue")))
    again = train_price_model(changed, SMALL_TREES, fit_scope="train")
    assert again.model.state.threshold == result.model.state.threshold
    assert again.model.state.cpm_std == result.model.state.cpm_std
    assert result.n_test > 0 and math.isfinite(result.rmse)
