"""Stored model scores: de-duplication, pairing with auction rows, and errors.

Scores and auction rows meet on ``row_key``.  Both sides are first reduced by
grouped aggregations that combine map-side (one score per run and key, one
auction row per key), so a hot key never reaches the join as many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.config import DEFAULT, PriceConfig
from floorcast.functions.measures import vm_ratio
from floorcast.sources.schemas import SCORED_OUTPUT_COLUMNS


# What comparing predictions with prices needs of an auction row; other columns need not be read.
PRICE_COLUMNS = ["row_key", "loaded_at", "date", "cpm"]


def usable_scores(scores: DataFrame) -> DataFrame:
    """Scores with a real (non-null, non-NaN) prediction."""
    p = F.col("prediction")
    return scores.where(p.isNotNull() & ~F.isnan(p))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One usable score per ``(run_id, row_key)``: the latest ``scored_at``, then larger ``score_id``."""
    best = F.max(F.struct("scored_at", "score_id", "prediction")).alias("_best")
    # Combined map-side, so a key scored many times costs one row per task before the shuffle.
    return (usable_scores(scores).groupBy("run_id", "row_key").agg(best)
            .select("run_id", "row_key", "_best.score_id", "_best.prediction", "_best.scored_at"))


def null_count(cols: list[str]) -> F.Column:
    """How many of ``cols`` are null in a row."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def first_arrival_order(rows: DataFrame, key: str = "row_key", arrival: str = "loaded_at") -> F.Column:
    """Sort struct choosing a key's first arrival: earliest ``arrival``, then fewest nulls, then smallest values."""
    others = [c for c in rows.columns if c not in (key, arrival)]
    return F.struct(F.col(arrival).alias(arrival), null_count(others).alias("_nulls"), *[F.col(c) for c in others])


def first_arrivals(rows: DataFrame, key: str = "row_key", arrival: str = "loaded_at") -> DataFrame:
    """The earliest-loaded row of every key.

    Copies loaded at the same instant are told apart by completeness (fewest
    nulls), then by their values, so the choice is deterministic.
    """
    others = [c for c in rows.columns if c not in (key, arrival)]
    first = F.min(first_arrival_order(rows, key, arrival)).alias("_first")
    return (rows.groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in [arrival] + others])
            .select(*rows.columns))


def scored_pairs(scores: DataFrame, priced: DataFrame) -> DataFrame:
    """Latest usable scores joined to the earliest-loaded auction row of their key.

    Scores whose key has no auction row are dropped.
    """
    return latest_scores(scores).join(first_arrivals(priced), "row_key", "inner")


def scored_output(pairs: DataFrame, std: float | None) -> DataFrame:
    """Scored-row output: original non-constant columns, CPM, viewability and predicted CPM."""
    return (pairs.withColumn("vm_ratio", vm_ratio())
            .withColumn("predicted_cpm", F.col("prediction") * F.lit(std).cast("double"))
            .select(*SCORED_OUTPUT_COLUMNS))


def kept_test_pairs(pairs: DataFrame, threshold: float | None, cfg: PriceConfig = DEFAULT) -> DataFrame:
    """Pairs whose auction row is a trimmed row of the test period."""
    return pairs.where(F.col("cpm").isNotNull() & (F.col("cpm") <= F.lit(threshold).cast("double"))
                       & (F.col(cfg.date) >= F.lit(cfg.cutoff)))


def rmse_by_run(kept: DataFrame, std: float | None) -> DataFrame:
    """Per run: kept pairs and RMSE of the scaled prediction against ``cpm / std``."""
    err = F.col("prediction") - F.col("cpm") / F.lit(std).cast("double")
    return kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_scored"),
                                      F.sqrt(F.avg(err * err)).alias("rmse"))


def segment_error(rows: DataFrame, segments: list[str]) -> DataFrame:
    """RMSE and bias of predicted against actual CPM per run and segment."""
    err = F.col("predicted_cpm") - F.col("cpm")
    return rows.groupBy("run_id", *segments).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse_cpm"), F.avg(err).alias("bias_cpm"))


def cleared_revenue(rows: DataFrame) -> DataFrame:
    """Per run and ad slot: the mean floor, and what would have sold with each prediction as floor price."""
    revenue = F.coalesce("total_revenue", F.lit(0.0))
    clears = F.coalesce(F.col("cpm") >= F.col("predicted_cpm"), F.lit(False))
    return rows.groupBy("run_id", "ad_unit_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("predicted_cpm").alias("avg_floor_cpm"),
        F.count_if(clears).alias("n_cleared"), F.sum(revenue).alias("revenue"),
        F.sum(F.when(clears, revenue).otherwise(0.0)).alias("revenue_cleared"))


def score_coverage(scores: DataFrame, auctions: DataFrame, cfg: PriceConfig = DEFAULT) -> DataFrame:
    """Per run: expected, scored, missing, rescored, orphaned and unusable score counts."""
    keys = auctions.groupBy(cfg.key).agg(
        F.max(F.coalesce(F.col(cfg.date) >= F.lit(cfg.cutoff), F.lit(False))).alias("_expected"))
    n_expected = keys.agg(F.count_if("_expected")).first()[0]
    p = F.col("prediction")
    per_pair = (scores.groupBy("run_id", cfg.key)
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_if(p.isNull() | F.isnan(p)).alias("_unusable")))
    tagged = per_pair.join(keys, cfg.key, "left")
    return (tagged.groupBy("run_id")
            .agg(F.count_if(F.coalesce(F.col("_expected"), F.lit(False))).alias("n_scored"),
                 F.count_if(F.col("_rows") > 1).alias("n_rescored"),
                 F.sum(F.when(F.col("_expected").isNull(), F.col("_rows")).otherwise(0)).alias("n_orphan"),
                 F.sum("_unusable").alias("n_unusable"))
            .select("run_id", F.lit(n_expected).cast("long").alias("n_expected"), "n_scored",
                    (F.lit(n_expected) - F.col("n_scored")).cast("long").alias("n_missing"), "n_rescored",
                    F.col("n_orphan").cast("long").alias("n_orphan"),
                    F.col("n_unusable").cast("long").alias("n_unusable")))
