"""Odd inputs of streams, report lines, run logs and sinks; all rows are made up for the test."""

import os
import time

import pytest
from pyspark.sql import functions as F

from floorcast.ml.features import feature_layout
from floorcast.sources.schemas import AUCTION_SCHEMA
from floorcast.streaming import dedup
from floorcast.streaming.first_arrival import read_batches

GOOD = "2019-05-02 00:00:00," + ",".join(["1"] * 16)


def test_late_file_is_read(spark, tmp_path, small_root):
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    rows = spark.read.parquet(f"{small_root}/auction_results.parquet").dropDuplicates(["row_key"])
    parts = [rows.where(F.col("row_key") % 3 == i) for i in range(3)]
    parts[0].coalesce(1).write.parquet(f"{source}/a")
    dedup.start_dedup(spark, source, table, checkpoint).awaitTermination()
    for name, part in zip("bc", parts[1:]):
        part.coalesce(1).write.parquet(f"{source}/{name}")
        for file in (tmp_path / "in" / name).glob("*.parquet"):
            os.utime(file, (time.time() - 9 * 86400,) * 2)
    dedup.start_dedup(spark, source, table, checkpoint).awaitTermination()
    assert read_batches(spark, table, AUCTION_SCHEMA).count() == rows.count()
    assert len(list((tmp_path / "out").glob("batch_id=*"))) == 2


def test_broken_table_is_an_error(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), AUCTION_SCHEMA).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path / "bad"), AUCTION_SCHEMA).collect()


def test_layout_does_not_follow_small_tables():
    roles = {"site_id": "low", "geo_id": "low", "advertiser_id": "low", "revenue_share_percent": "numeric"}
    layout = feature_layout([*roles, "order_id", "ad_unit_id"], roles)
    assert layout.one_hot == ["site_id", "geo_id", "advertiser_id", "advertiser_id_bucket"]
    assert (layout.frequency, layout.numeric) == (["geo_id", "order_id", "ad_unit_id"], ["measurable_impressions"])
