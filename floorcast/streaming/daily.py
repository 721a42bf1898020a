"""Per-day, per-advertiser auction totals kept current as rows stream in.

Each key counts once, by its first (earliest-loaded) arrival.  Every batch
adds the partial sums of its new keys to a delta log, one folder per batch
id; the current table is the sum of all deltas per group, so late rows
simply add to their day's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorcast.functions.measures import cpm
from floorcast.streaming.first_arrival import read_batches, start_first_arrivals, write_batch
from floorcast.streaming.sources import auction_stream

DELTA_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("advertiser_id", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("revenue_sum", T.DoubleType()),
    T.StructField("revenue_n", T.LongType()), T.StructField("measurable_sum", T.LongType()),
    T.StructField("measurable_n", T.LongType()), T.StructField("cpm_sum", T.DoubleType()),
    T.StructField("cpm_n", T.LongType())])


def daily_deltas(first_rows: DataFrame) -> DataFrame:
    """Partial sums per (date, advertiser) of newly arrived keys."""
    c = cpm()
    return first_rows.groupBy("date", "advertiser_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_revenue").alias("revenue_sum"),
        F.count("total_revenue").alias("revenue_n"),
        F.sum(F.col("measurable_impressions").cast("long")).alias("measurable_sum"),
        F.count("measurable_impressions").alias("measurable_n"),
        F.sum(c).alias("cpm_sum"), F.count(c).alias("cpm_n"))


def start_daily(spark: SparkSession, source: str, deltas: str, checkpoint: str, available_now: bool = True,
                max_files_per_trigger: int | None = None):
    """Stream rows landing in ``source`` and append each batch's group deltas under ``deltas``."""
    return start_first_arrivals(auction_stream(spark, source, max_files_per_trigger),
                                lambda rows, batch_id: write_batch(daily_deltas(rows), deltas, batch_id),
                                checkpoint, available_now=available_now)


def read_daily(spark: SparkSession, deltas: str) -> DataFrame:
    """Current totals: ``date, advertiser_id, n, revenue, measurable, avg_cpm``."""
    d = read_batches(spark, deltas, DELTA_SCHEMA)
    g = d.groupBy("date", "advertiser_id").agg(*[F.sum(c).alias(c) for c in DELTA_SCHEMA.fieldNames()[2:]])
    return g.select("date", "advertiser_id", F.col("n").cast("long").alias("n"),
                    F.when(F.col("revenue_n") > 0, F.col("revenue_sum")).alias("revenue"),
                    F.when(F.col("measurable_n") > 0, F.col("measurable_sum")).cast("long").alias("measurable"),
                    F.try_divide(F.col("cpm_sum"), F.col("cpm_n")).alias("avg_cpm"))
