"""Jobs over stored model scores joined to the auction rows they score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.config import DEFAULT
from floorcast.operators import scores as sc
from floorcast.operators import trimming
from floorcast.sources.tables import auctions, scores
from floorcast.sql import SCORED_PAIRS_SQL, TRIMMED_ROWS_SQL


@dataclass(frozen=True)
class PriceStats:
    """Trim threshold and trimmed-CPM moments: the scalars scoring jobs need."""

    threshold: float | None
    mean: float | None
    std: float | None


def price_stats(priced: DataFrame) -> PriceStats:
    t = trimming.cpm_threshold(priced)
    row = trimming.trim_outliers(priced, t).agg(F.avg("cpm"), F.stddev_samp("cpm")).first()
    return PriceStats(t, row[0], row[1])


def _context(spark: SparkSession, root: str):
    priced = trimming.with_cpm(auctions(spark, root))
    return priced, price_stats(priced)


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scored-row output of every run (the rows published per run)."""
    priced, stats = _context(spark, root)
    return sc.scored_output(sc.scored_pairs(scores(spark, root), priced), stats.std)


def attach_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each run's latest usable prediction attached to its auction row."""
    pairs = sc.scored_pairs(scores(spark, root), auctions(spark, root))
    return pairs.select("run_id", "row_key", "date", "advertiser_id", "device_category_id",
                        "prediction", "scored_at")


SCORES_SQL_PREFIX = "WITH" + TRIMMED_ROWS_SQL + "," + SCORED_PAIRS_SQL + """,
moments AS (SELECT avg(cpm) AS mean, stddev_samp(cpm) AS std FROM trimmed)"""

ATTACH_PREDICTIONS_SQL = SCORES_SQL_PREFIX + """
SELECT run_id, row_key, date, advertiser_id, device_category_id, prediction, scored_at FROM pairs"""


def restore_output_columns(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows with original non-constant columns, CPM, viewability and predicted CPM."""
    return scored_rows(spark, root)


RESTORE_OUTPUT_COLUMNS_SQL = SCORES_SQL_PREFIX + """,
restored AS (
  SELECT run_id, row_key, date, site_id, ad_type_id, geo_id, device_category_id, advertiser_id, order_id,
         line_item_type_id, os_id, monetization_channel_id, ad_unit_id, total_impressions, total_revenue,
         viewable_impressions, measurable_impressions, cpm,
         CASE WHEN measurable_impressions IS NULL OR measurable_impressions = 0 THEN 0.0
              ELSE viewable_impressions::DOUBLE / measurable_impressions END AS vm_ratio,
         prediction * (SELECT std FROM moments) AS predicted_cpm
  FROM pairs)
SELECT * FROM restored"""


def rmse(spark: SparkSession, root: str) -> DataFrame:
    """Each run's RMSE on trimmed test rows, in scaled units."""
    priced, stats = _context(spark, root)
    kept = sc.kept_test_pairs(sc.scored_pairs(scores(spark, root), priced.select(*sc.PRICE_COLUMNS)), stats.threshold)
    return sc.rmse_by_run(kept, stats.std)


RMSE_SQL = SCORES_SQL_PREFIX + """,
kept AS (SELECT * FROM pairs WHERE cpm <= (SELECT t FROM threshold) AND date >= DATE '2019-06-23')
SELECT run_id, count(*) AS n_scored, sqrt(avg((prediction - cpm / (SELECT std FROM moments)) ^ 2)) AS rmse
FROM kept GROUP BY run_id"""


def inverse_scale_target(spark: SparkSession, root: str) -> DataFrame:
    """Scaled predictions converted back to CPM, with and without the extra mean shift."""
    priced, stats = _context(spark, root)
    std, mean = F.lit(stats.std).cast("double"), F.lit(stats.mean).cast("double")
    return sc.latest_scores(scores(spark, root)).select(
        "run_id", "row_key", "prediction", (F.col("prediction") * std).alias("predicted_cpm"),
        (F.col("prediction") * std + mean).alias("predicted_cpm_with_mean"))


INVERSE_SCALE_TARGET_SQL = SCORES_SQL_PREFIX + """
SELECT run_id, row_key, prediction, prediction * (SELECT std FROM moments) AS predicted_cpm,
       prediction * (SELECT std FROM moments) + (SELECT mean FROM moments) AS predicted_cpm_with_mean
FROM latest"""


def segment_error(spark: SparkSession, root: str) -> DataFrame:
    """Prediction error in CPM units per run, device category and sales channel."""
    priced, stats = _context(spark, root)
    pairs = sc.kept_test_pairs(sc.scored_pairs(scores(spark, root), priced), stats.threshold)
    rows = sc.scored_output(pairs, stats.std)
    return sc.segment_error(rows, ["device_category_id", "monetization_channel_id"])


SEGMENT_ERROR_SQL = RESTORE_OUTPUT_COLUMNS_SQL.replace("SELECT * FROM restored", """
SELECT run_id, device_category_id, monetization_channel_id, count(*) AS n,
       sqrt(avg((predicted_cpm - cpm) ^ 2)) AS rmse_cpm, avg(predicted_cpm - cpm) AS bias_cpm
FROM restored WHERE cpm <= (SELECT t FROM threshold) AND date >= DATE '2019-06-23'
GROUP BY run_id, device_category_id, monetization_channel_id""")


def score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each run's scores against the test-period keys they should cover."""
    return sc.score_coverage(scores(spark, root), auctions(spark, root))


SCORE_COVERAGE_SQL = """
WITH expected AS (SELECT DISTINCT row_key FROM auction_results WHERE date >= DATE '2019-06-23'),
all_keys AS (SELECT DISTINCT row_key FROM auction_results),
pairs AS (SELECT run_id, row_key, count(*) AS c FROM slot_scores GROUP BY run_id, row_key)
SELECT r.run_id,
  (SELECT count(*) FROM expected) AS n_expected,
  (SELECT count(*) FROM pairs p JOIN expected e USING (row_key) WHERE p.run_id = r.run_id) AS n_scored,
  (SELECT count(*) FROM expected) - (SELECT count(*) FROM pairs p JOIN expected e USING (row_key) WHERE p.run_id = r.run_id) AS n_missing,
  (SELECT count(*) FROM pairs p WHERE p.run_id = r.run_id AND p.c > 1) AS n_rescored,
  (SELECT count(*) FROM slot_scores s WHERE s.run_id = r.run_id AND s.row_key NOT IN (SELECT row_key FROM all_keys)) AS n_orphan,
  (SELECT count(*) FROM slot_scores s WHERE s.run_id = r.run_id AND (s.prediction IS NULL OR isnan(s.prediction))) AS n_unusable
FROM (SELECT DISTINCT run_id FROM slot_scores) r"""


def dashboard_daily_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted CPM per run and day, from the scored-row output."""
    return (scored_rows(spark, root).groupBy("run_id", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("cpm").alias("avg_cpm"),
                 F.avg("predicted_cpm").alias("avg_predicted_cpm"), F.sum("total_revenue").alias("total_revenue")))


DASHBOARD_DAILY_PREDICTION_SQL = RESTORE_OUTPUT_COLUMNS_SQL.replace("SELECT * FROM restored", """
SELECT run_id, date, count(*) AS n, avg(cpm) AS avg_cpm, avg(predicted_cpm) AS avg_predicted_cpm,
       sum(total_revenue) AS total_revenue
FROM restored GROUP BY run_id, date""")


def score_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per run and report day: mean scaled prediction against mean scaled actual on trimmed test rows.

    A run whose gap widens over the test period is degrading; the gap is in
    the label's scaled units.
    """
    priced, stats = _context(spark, root)
    kept = sc.kept_test_pairs(sc.scored_pairs(scores(spark, root), priced.select(*sc.PRICE_COLUMNS)), stats.threshold)
    actual = F.col("cpm") / F.lit(stats.std).cast("double")
    return (kept.groupBy("run_id", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("mean_prediction"),
                 F.avg(actual).alias("mean_actual"))
            .withColumn("gap", F.col("mean_prediction") - F.col("mean_actual")))


SCORE_DRIFT_BY_DAY_SQL = SCORES_SQL_PREFIX + """,
kept AS (SELECT * FROM pairs WHERE cpm <= (SELECT t FROM threshold) AND date >= DATE '2019-06-23')
SELECT run_id, date, count(*) AS n, avg(prediction) AS mean_prediction,
       avg(cpm / (SELECT std FROM moments)) AS mean_actual,
       avg(prediction) - avg(cpm / (SELECT std FROM moments)) AS gap
FROM kept GROUP BY run_id, date"""


def floor_price_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the test period with each run's predictions as floor prices, per ad slot."""
    return sc.cleared_revenue(scored_rows(spark, root).where(F.col("date") >= F.lit(DEFAULT.cutoff)))


FLOOR_PRICE_BACKTEST_SQL = RESTORE_OUTPUT_COLUMNS_SQL.replace("SELECT * FROM restored", """
SELECT run_id, ad_unit_id, count(*) AS n, avg(predicted_cpm) AS avg_floor_cpm,
       count(*) FILTER (WHERE cpm >= predicted_cpm) AS n_cleared, coalesce(sum(total_revenue), 0) AS revenue,
       coalesce(sum(total_revenue) FILTER (WHERE cpm >= predicted_cpm), 0) AS revenue_cleared
FROM restored WHERE date >= DATE '2019-06-23' GROUP BY run_id, ad_unit_id""")
