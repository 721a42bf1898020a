"""Run-tracking jobs: logged parameters, run ids, run records and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcast.operators import runs
from floorcast.plans import scores as score_jobs
from floorcast.sources.tables import run_log, scores

LATEST_RUN_PARAMETERS_SQL = """
WITH l AS (SELECT *, lower(trim(name)) AS norm FROM run_log WHERE value IS NOT NULL OR text IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, norm ORDER BY logged_at DESC, entry_id DESC) AS rn FROM l)
SELECT run_id, norm AS name, value, text, logged_at FROM r WHERE rn = 1"""


def latest_run_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every parameter and tag of each run."""
    return runs.latest_run_parameters(run_log(spark, root))


def run_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Run start time parsed from the run id, and the run id named by the model artifact path."""
    ids = scores(spark, root).select("run_id").union(run_log(spark, root).select("run_id")).distinct()
    artifacts = (runs.latest_run_parameters(run_log(spark, root))
                 .where(F.col("name") == "model_artifact")
                 .select("run_id", runs.artifact_run_id(F.col("text")).alias("artifact_run_id")))
    return (ids.join(artifacts, "run_id", "left")
            .select("run_id", runs.run_start(F.col("run_id")).alias("run_ts"), "artifact_run_id"))


RUN_TIMESTAMPS_SQL = "WITH lp AS (" + LATEST_RUN_PARAMETERS_SQL + """),
ids AS (SELECT run_id FROM slot_scores UNION SELECT run_id FROM run_log)
SELECT ids.run_id,
  CASE WHEN regexp_full_match(ids.run_id, 'model_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}')
       THEN strptime(substr(ids.run_id, 7), '%Y_%m_%d_%H_%M_%S') END AS run_ts,
  nullif(split_part(lp.text, '/', 2), '') AS artifact_run_id
FROM ids LEFT JOIN lp ON lp.run_id = ids.run_id AND lp.name = 'model_artifact'"""


def _run_rmse(spark: SparkSession, root: str) -> DataFrame:
    return score_jobs.rmse(spark, root)


def _score_runs(spark: SparkSession, root: str) -> DataFrame:
    return scores(spark, root).select("run_id").distinct()


def run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Runs side by side with settings, status, coverage and RMSE, best first."""
    latest = runs.latest_run_parameters(run_log(spark, root))
    wide = runs.run_parameters_wide(latest, ["n_estimators", "max_depth", "learning_rate"], ["status"])
    table = (_score_runs(spark, root).join(wide, "run_id", "left").join(_run_rmse(spark, root), "run_id", "left"))
    # One row per training run: a small table, ranked in one partition.
    order = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("run_id").asc())
    return table.select("run_id", "n_estimators", "max_depth", "learning_rate", "status", "n_scored", "rmse",
                        F.row_number().over(order).cast("int").alias("rank"))


def run_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per scored run: its logged parameters, cutoff date, test RMSE and scored rows."""
    latest = runs.latest_run_parameters(run_log(spark, root))
    wide = runs.run_parameters_wide(latest, runs.RUN_PARAMETERS, ["cutoff_date"])
    return (_score_runs(spark, root).join(wide, "run_id", "left").join(_run_rmse(spark, root), "run_id", "left")
            .select("run_id", *runs.RUN_PARAMETERS, "cutoff_date", "rmse", "n_scored"))


def run_metric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Name-value metric rows per scored run: numeric parameters, RMSE and the model location."""
    latest = runs.latest_run_parameters(run_log(spark, root))
    score_runs = _score_runs(spark, root)
    params = (latest.where(F.col("value").isNotNull())
              .select("run_id", "name", "value").join(score_runs, "run_id"))
    rmse_rows = score_runs.join(_run_rmse(spark, root), "run_id", "left").select(
        "run_id", F.lit("rmse").alias("name"), F.col("rmse").alias("value"))
    uri = latest.where(F.col("name") == "model_artifact").select("run_id", F.col("text").alias("model_uri"))
    return params.unionByName(rmse_rows).join(uri, "run_id", "left").select("run_id", "name", "value", "model_uri")

RUN_COMPARISON_SQL = score_jobs.SCORES_SQL_PREFIX + """,
kept AS (SELECT * FROM pairs WHERE cpm <= (SELECT t FROM threshold) AND date >= DATE '2019-06-23'),
rm AS (SELECT run_id AS rid, count(*) AS n_scored, sqrt(avg((prediction - cpm / (SELECT std FROM moments)) ^ 2)) AS rmse
       FROM kept GROUP BY run_id),
lp AS (""" + LATEST_RUN_PARAMETERS_SQL + """),
w AS (SELECT run_id AS wid, max(value) FILTER (WHERE name = 'n_estimators') AS n_estimators,
             max(value) FILTER (WHERE name = 'max_depth') AS max_depth,
             max(value) FILTER (WHERE name = 'learning_rate') AS learning_rate,
             max(text) FILTER (WHERE name = 'status') AS status FROM lp GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM slot_scores)
SELECT run_id, n_estimators, max_depth, learning_rate, status, n_scored, rmse,
       row_number() OVER (ORDER BY rmse ASC NULLS LAST, run_id ASC)::INT AS rank
FROM runs LEFT JOIN w ON w.wid = runs.run_id LEFT JOIN rm ON rm.rid = runs.run_id"""

RUN_RECORDS_SQL = score_jobs.SCORES_SQL_PREFIX + """,
kept AS (SELECT * FROM pairs WHERE cpm <= (SELECT t FROM threshold) AND date >= DATE '2019-06-23'),
rm AS (SELECT run_id AS rid, count(*) AS n_scored, sqrt(avg((prediction - cpm / (SELECT std FROM moments)) ^ 2)) AS rmse
       FROM kept GROUP BY run_id),
lp AS (""" + LATEST_RUN_PARAMETERS_SQL + """),
w AS (SELECT run_id AS wid, max(value) FILTER (WHERE name = 'n_estimators') AS n_estimators,
             max(value) FILTER (WHERE name = 'max_depth') AS max_depth,
             max(value) FILTER (WHERE name = 'learning_rate') AS learning_rate,
             max(value) FILTER (WHERE name = 'random_state') AS random_state,
             max(value) FILTER (WHERE name = 'max_bin') AS max_bin,
             max(text) FILTER (WHERE name = 'cutoff_date') AS cutoff_date FROM lp GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM slot_scores)
SELECT run_id, n_estimators, max_depth, learning_rate, random_state, max_bin, cutoff_date, rmse, n_scored
FROM runs LEFT JOIN w ON w.wid = runs.run_id LEFT JOIN rm ON rm.rid = runs.run_id"""

RUN_METRICS_SQL = score_jobs.SCORES_SQL_PREFIX + """,
kept AS (SELECT * FROM pairs WHERE cpm <= (SELECT t FROM threshold) AND date >= DATE '2019-06-23'),
rm AS (SELECT run_id AS rid, sqrt(avg((prediction - cpm / (SELECT std FROM moments)) ^ 2)) AS rmse
       FROM kept GROUP BY run_id),
lp AS (""" + LATEST_RUN_PARAMETERS_SQL + """),
runs AS (SELECT DISTINCT run_id FROM slot_scores),
uri AS (SELECT run_id AS uid, text AS model_uri FROM lp WHERE name = 'model_artifact'),
m AS (SELECT lp.run_id, lp.name, lp.value FROM lp JOIN runs USING (run_id) WHERE lp.value IS NOT NULL
      UNION ALL SELECT runs.run_id, 'rmse', rm.rmse FROM runs LEFT JOIN rm ON rm.rid = runs.run_id)
SELECT m.run_id, m.name, m.value, uri.model_uri FROM m LEFT JOIN uri ON uri.uid = m.run_id"""
