"""Price jobs over the auction table: CPM, its distribution and its trims.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.config import DEFAULT
from floorcast.functions.measures import cpm_eda, vm_ratio
from floorcast.operators import trimming
from floorcast.operators.distribution import box_stats as box_stats_of
from floorcast.operators.distribution import histogram as histogram_of
from floorcast.operators.distribution import histograms
from floorcast.sources.tables import auctions
from floorcast.sql import PRICED_ROWS_SQL, TRIMMED_ROWS_SQL


def priced_auctions(spark: SparkSession, root: str) -> DataFrame:
    return trimming.with_cpm(auctions(spark, root))


def trimmed_auctions(spark: SparkSession, root: str) -> DataFrame:
    return trimming.trimmed_auctions(auctions(spark, root))


def derive_cpm(spark: SparkSession, root: str) -> DataFrame:
    """CPM per auction row."""
    return priced_auctions(spark, root).select("row_key", "cpm")


DERIVE_CPM_SQL = "WITH" + PRICED_ROWS_SQL + "\nSELECT row_key, cpm FROM priced"


def derive_cpm_eda(spark: SparkSession, root: str) -> DataFrame:
    """Exploratory CPM without a zero guard (signed infinity for zero impressions)."""
    return auctions(spark, root).select("row_key", cpm_eda().alias("cpm_eda"))


DERIVE_CPM_EDA_SQL = """
SELECT row_key,
  CASE WHEN total_revenue IS NULL OR measurable_impressions IS NULL THEN NULL
       WHEN measurable_impressions <> 0 THEN total_revenue * 100 / measurable_impressions / 1000
       WHEN total_revenue > 0 THEN 'infinity'::DOUBLE
       WHEN total_revenue < 0 THEN '-infinity'::DOUBLE
       ELSE NULL END AS cpm_eda
FROM auction_results"""


def derive_viewability(spark: SparkSession, root: str) -> DataFrame:
    """Viewable-to-measurable impressions ratio per auction row."""
    return auctions(spark, root).select("row_key", vm_ratio().alias("vm_ratio"))


DERIVE_VIEWABILITY_SQL = """
SELECT row_key,
  CASE WHEN measurable_impressions IS NULL OR measurable_impressions = 0 THEN 0.0
       ELSE viewable_impressions::DOUBLE / measurable_impressions END AS vm_ratio
FROM auction_results"""


def quantile_threshold_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete 95th percentile of CPM, with the number of known CPM values."""
    return trimming.cpm_threshold_frame(priced_auctions(spark, root), DEFAULT.trim_quantile)


QUANTILE_THRESHOLD_EXACT_SQL = "WITH" + TRIMMED_ROWS_SQL + """
SELECT t AS threshold, (SELECT count(cpm) FROM priced) AS n_cpm FROM threshold"""


def quantile_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th percentile of CPM from Spark's bounded-memory sketch."""
    return trimming.approx_cpm_threshold_frame(priced_auctions(spark, root), 0.95)


def trim_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Auction rows whose CPM is at most the exact 95th percentile."""
    return trimmed_auctions(spark, root)


TRIM_OUTLIERS_SQL = "WITH" + TRIMMED_ROWS_SQL + "\nSELECT * FROM trimmed"


def trim_outliers_strict(spark: SparkSession, root: str) -> DataFrame:
    """Non-negative CPM rows strictly below the interpolated 95th percentile of those rows."""
    return trimming.trim_outliers_strict(priced_auctions(spark, root), DEFAULT.trim_quantile)


TRIM_OUTLIERS_STRICT_SQL = "WITH" + PRICED_ROWS_SQL + """,
nonneg AS (SELECT * FROM priced WHERE cpm >= 0)
SELECT * FROM nonneg WHERE cpm < (SELECT quantile_cont(cpm, 0.95) FROM nonneg)"""


def trim_retention(spark: SparkSession, root: str) -> DataFrame:
    """Row counts kept by the two outlier trims and their retention ratios."""
    priced = priced_auctions(spark, root)
    t = F.lit(trimming.cpm_threshold(priced)).cast("double")
    q = F.lit(trimming.strict_threshold(priced)).cast("double")
    counts = priced.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("cpm") <= t).alias("n_kept"),
        F.count_if(F.col("cpm") >= 0).alias("n_nonneg"),
        F.count_if((F.col("cpm") >= 0) & (F.col("cpm") < q)).alias("n_kept_strict"))
    return (counts
            .select("n_rows", "n_kept",
                    F.try_divide(F.col("n_kept").cast("double"), F.col("n_rows")).alias("kept_ratio"),
                    "n_nonneg", "n_kept_strict",
                    F.try_divide(F.col("n_kept_strict").cast("double"), F.col("n_nonneg")).alias("strict_ratio")))


TRIM_RETENTION_SQL = "WITH" + TRIMMED_ROWS_SQL + """,
nonneg AS (SELECT * FROM priced WHERE cpm >= 0),
strict AS (SELECT * FROM nonneg WHERE cpm < (SELECT quantile_cont(cpm, 0.95) FROM nonneg))
SELECT (SELECT count(*) FROM priced) AS n_rows,
       (SELECT count(*) FROM trimmed) AS n_kept,
       (SELECT count(*) FROM trimmed)::DOUBLE / nullif((SELECT count(*) FROM priced), 0) AS kept_ratio,
       (SELECT count(*) FROM nonneg) AS n_nonneg,
       (SELECT count(*) FROM strict) AS n_kept_strict,
       (SELECT count(*) FROM strict)::DOUBLE / nullif((SELECT count(*) FROM nonneg), 0) AS strict_ratio"""


def target_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of trimmed CPM, used to scale the label."""
    return trimmed_auctions(spark, root).agg(
        F.count(F.lit(1)).alias("n"), F.avg("cpm").alias("mean_cpm"), F.stddev_samp("cpm").alias("std_cpm"))


TARGET_MOMENTS_SQL = "WITH" + TRIMMED_ROWS_SQL + """
SELECT count(*) AS n, avg(cpm) AS mean_cpm, stddev_samp(cpm) AS std_cpm FROM trimmed"""


def daily_advertiser_cpm(spark: SparkSession, root: str) -> DataFrame:
    """Average trimmed CPM per report day and advertiser (nulls form their own groups)."""
    return (trimmed_auctions(spark, root)
            .groupBy("date", "advertiser_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("cpm").alias("avg_cpm")))


DAILY_ADVERTISER_CPM_SQL = "WITH" + TRIMMED_ROWS_SQL + """
SELECT date, advertiser_id, count(*) AS n, avg(cpm) AS avg_cpm FROM trimmed GROUP BY date, advertiser_id"""


def daily_cpm_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of CPM per report day, for drift monitoring.

    One sketch per day, merged map-side, so a day holding a large share of
    the rows costs no more memory than any other.
    """
    return (priced_auctions(spark, root).where(F.col("cpm").isNotNull())
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("cpm", [0.5, 0.95], 1000).alias("q"))
            .select("date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width 100-bin histogram of CPM, empty bins included."""
    return histogram_of(priced_auctions(spark, root), "cpm", 100)


HISTOGRAM_SQL = "WITH" + PRICED_ROWS_SQL + """,
v AS (SELECT cpm AS x FROM priced WHERE cpm IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 0
                  ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 100)), 99) END::INT AS bin
      FROM v, r),
bins AS (SELECT range::INT AS bin FROM range(100))
SELECT bins.bin, r.lo + bins.bin * ((r.hi - r.lo) / 100) AS bin_lo, r.lo + (bins.bin + 1) * ((r.hi - r.lo) / 100) AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS n
FROM bins, r"""


MEASURES = ["total_impressions", "total_revenue", "viewable_impressions", "measurable_impressions"]


def measure_histograms(spark: SparkSession, root: str) -> DataFrame:
    """30-bin histogram of every auction measure, to see how each is distributed before modelling."""
    return histograms(auctions(spark, root), MEASURES, 30)


MEASURE_HISTOGRAMS_SQL = """
WITH v AS (
  SELECT column_name, x FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM auction_results" for c in MEASURES) + """)
  WHERE x IS NOT NULL AND isfinite(x)),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY column_name),
b AS (SELECT column_name, CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * 30 / (hi - lo)), 29) END::INT AS bin
      FROM v JOIN r USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY column_name, bin)
SELECT r.column_name, i.range::INT AS bin, lo + i.range * (hi - lo) / 30 AS bin_lo,
       lo + (i.range + 1) * (hi - lo) / 30 AS bin_hi, coalesce(n, 0) AS n
FROM r CROSS JOIN range(30) i LEFT JOIN c ON c.column_name = r.column_name AND c.bin = i.range"""


BOX_COLUMNS = ["total_impressions", "total_revenue", "viewable_impressions", "measurable_impressions", "cpm"]


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the auction measures and CPM."""
    return box_stats_of(priced_auctions(spark, root), BOX_COLUMNS)


BOX_STATS_SQL = "WITH" + PRICED_ROWS_SQL + ",\n" + ",\n".join(
    f"""s_{c} AS (SELECT '{c}' AS column_name, count({c}) AS n, quantile_cont({c}, 0.25) AS q1,
        quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3 FROM priced),
b_{c} AS (SELECT s.*, (SELECT min({c}) FROM priced WHERE {c} >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
        (SELECT max({c}) FROM priced WHERE {c} <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
        (SELECT count(*) FROM priced WHERE {c} < s.q1 - 1.5 * (s.q3 - s.q1)) AS n_low,
        (SELECT count(*) FROM priced WHERE {c} > s.q3 + 1.5 * (s.q3 - s.q1)) AS n_high FROM s_{c} s)"""
    for c in BOX_COLUMNS) + "\n" + "\nUNION ALL ".join(
    f"SELECT column_name, n, q1, median, q3, lower_whisker::DOUBLE, upper_whisker::DOUBLE, n_low, n_high FROM b_{c}"
    for c in BOX_COLUMNS)


def weekly_ad_unit_cpm(spark: SparkSession, root: str) -> DataFrame:
    """Weekly average trimmed CPM per ad unit, with the change from the unit's previous reported week.

    Weeks start on Monday.  Rows are first reduced to one per (ad unit,
    week) by a map-side-combined aggregation; the lag window then holds at
    most one row per week for each ad unit.
    """
    from pyspark.sql import Window
    weekly = (trimmed_auctions(spark, root).where(F.col("date").isNotNull())
              .groupBy("ad_unit_id", F.date_trunc("week", F.col("date")).cast("date").alias("week"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg("cpm").alias("avg_cpm")))
    prev = F.lag("avg_cpm").over(Window.partitionBy("ad_unit_id").orderBy("week"))
    return weekly.select("ad_unit_id", "week", "n", "avg_cpm", (F.col("avg_cpm") - prev).alias("change_cpm"))


WEEKLY_AD_UNIT_CPM_SQL = "WITH" + TRIMMED_ROWS_SQL + """,
w AS (SELECT ad_unit_id, date_trunc('week', date)::DATE AS week, count(*) AS n, avg(cpm) AS avg_cpm
      FROM trimmed WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT ad_unit_id, week, n, avg_cpm, avg_cpm - lag(avg_cpm) OVER (PARTITION BY ad_unit_id ORDER BY week) AS change_cpm
FROM w"""
