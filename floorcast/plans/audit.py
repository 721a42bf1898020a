"""Score audit: each score beside the auction row as it stood when the score was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.operators.running import running_totals
from floorcast.operators.trimming import with_cpm
from floorcast.sources.tables import auctions, scores
from floorcast.sql import PRICED_ROWS_SQL


def row_versions(rows: DataFrame) -> DataFrame:
    """``row_key, loaded_at, cpm``: one row per time at which a row_key was loaded, with its greatest known CPM."""
    return with_cpm(rows).groupBy("row_key", "loaded_at").agg(F.max("cpm").alias("cpm"))


def with_version_then(scored: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to each score the latest of its row's ``versions`` loaded by then, and the latest of all.

    Scores and versions are put into one order by time and the versions counted on
    the way, so the number reached at a score names its version.  That leaves plain
    joins on keys, and a row_key with many scores and versions is spread over tasks.
    """
    at = [F.asc("at"), F.desc("is_version")]
    timeline = (versions.select("row_key", F.col("loaded_at").alias("at"), F.lit(1).alias("is_version"), "cpm",
                                F.lit(None).cast("long").alias("score_id"), F.lit(None).cast("string").alias("run_id"))
                .unionByName(scored.select("row_key", F.col("scored_at").alias("at"), F.lit(0).alias("is_version"),
                                           F.lit(None).cast("double").alias("cpm"), "score_id", "run_id")))
    counted = running_totals(timeline, ["row_key"], at, {"nth": F.col("is_version")})
    numbered = counted.where("is_version = 1").select("row_key", "nth", F.col("at").alias("loaded_at_then"),
                                                      F.col("cpm").alias("cpm_then"))
    latest = numbered.groupBy("row_key").agg(F.max("nth").alias("n_versions"), F.max_by("cpm_then", "nth").alias("cpm_now"))
    return (counted.where("is_version = 0").select("score_id", "run_id", "row_key", F.col("at").alias("scored_at"), "nth")
            .join(latest, "row_key", "left").join(numbered, ["row_key", "nth"], "left"))


def score_audit_as_of(spark: SparkSession, root: str) -> DataFrame:
    """For every score the price that its auction row had then, and whether it has changed since."""
    found = with_version_then(scores(spark, root), row_versions(auctions(spark, root)))
    status = (F.when(F.col("n_versions").isNull(), "orphan").when(F.col("nth") == 0, "early")
              .when(~F.col("cpm_then").eqNullSafe(F.col("cpm_now")), "changed").otherwise("same"))
    return found.select("score_id", "run_id", "row_key", "scored_at", "loaded_at_then", "cpm_then", "cpm_now",
                        F.coalesce(F.col("n_versions") - F.col("nth"), F.lit(0)).alias("n_later"), status.alias("status"))


SCORE_AUDIT_AS_OF_SQL = "WITH" + PRICED_ROWS_SQL + """,
v AS (SELECT row_key, loaded_at, max(cpm) AS cpm FROM priced GROUP BY ALL),
s AS (SELECT s.*, count(v.row_key) AS n, count(v.row_key) FILTER (WHERE loaded_at > scored_at) AS n_later,
             max(loaded_at) FILTER (WHERE loaded_at <= scored_at) AS loaded_then, max(loaded_at) AS loaded_last
      FROM slot_scores s LEFT JOIN v USING (row_key) GROUP BY ALL)
SELECT score_id, run_id, s.row_key, scored_at, loaded_then, a.cpm, b.cpm, n_later,
       CASE WHEN n = 0 THEN 'orphan' WHEN loaded_then IS NULL THEN 'early'
            WHEN a.cpm IS DISTINCT FROM b.cpm THEN 'changed' ELSE 'same' END
FROM s LEFT JOIN v a ON a.row_key = s.row_key AND a.loaded_at = loaded_then
       LEFT JOIN v b ON b.row_key = s.row_key AND b.loaded_at = loaded_last"""
