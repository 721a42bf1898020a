"""Prediction error per run and report day, kept current as scores and auction rows stream in.

A stream-stream join on ``row_key`` matches scores with auction rows, whichever
comes first.  Of a run's scores of a row the latest counts, and of a row's copies the
one loaded first.  What arrives later but takes precedence replaces what was counted:
each batch takes out the old errors of the pairs it touches and puts in the new ones,
and the current table is the sum of these changes.  Pairs and changes are written to
one folder per batch id, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.functions.measures import cpm
from floorcast.sources.schemas import SCHEMAS
from floorcast.streaming.first_arrival import use_disk_backed_state, write_batch
from floorcast.streaming.sources import auction_stream, file_options

# Fields are compared in this order: the greatest score and the smallest arrival take precedence.
PAIRS_SCHEMA = ("run_id string, row_key bigint, "
                "score struct<scored_at:timestamp_ntz,score_id:bigint,prediction:double>, "
                "arrival struct<loaded_at:timestamp_ntz,no_date:boolean,date:date,no_cpm:boolean,cpm:double>")
CHANGES_SCHEMA = "run_id string, date date, n bigint, squared double, error double"


def score_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scores from Parquet files landing in ``folder``."""
    return spark.readStream.schema(SCHEMAS["slot_scores"]).options(**file_options(max_files_per_trigger)).parquet(folder)


def matched_pairs(scores: DataFrame, auctions: DataFrame) -> DataFrame:
    """Every usable score with every copy of its auction row."""
    usable = scores.where(F.col("prediction").isNotNull() & ~F.isnan("prediction")).select(
        "run_id", "row_key", F.struct("scored_at", "score_id", "prediction").alias("score"))
    price = cpm()
    arrivals = auctions.select("row_key", F.struct(
        "loaded_at", F.col("date").isNull().alias("no_date"), "date", price.isNull().alias("no_cpm"),
        price.alias("cpm")).alias("arrival"))
    return usable.join(arrivals, "row_key").select("run_id", "row_key", "score", "arrival")


def _earlier(spark: SparkSession, folder: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What the batches before ``batch_id`` wrote, or all of them."""
    try:
        written = spark.read.schema(f"{schema}, batch_id bigint").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing written yet
    return (written if batch_id is None else written.where(F.col("batch_id") < batch_id)).drop("batch_id")


def changes(batch: DataFrame, counted: DataFrame, threshold: float, std: float) -> DataFrame:
    """How the ``batch`` of pairs changes the sums per run and day, given the pairs ``counted`` before."""
    key = ["run_id", "row_key"]
    touched = counted.join(batch.select(*key).distinct(), key, "left_semi").withColumn("old", F.lit(True))
    old = F.col("old")
    best = touched.unionByName(batch.withColumn("old", F.lit(False))).groupBy(*key).agg(
        F.struct(F.max("score").alias("score"), F.min("arrival").alias("arrival"), F.lit(1).alias("sign")).alias("new"),
        F.struct(F.max(F.when(old, F.col("score"))).alias("score"), F.min(F.when(old, F.col("arrival"))).alias("arrival"),
                 F.lit(-1).alias("sign")).alias("old"))
    error = F.col("p.score.prediction") * F.lit(std) - F.col("p.arrival.cpm")
    return (best.select("run_id", F.explode(F.array("new", "old")).alias("p"))
            .where(F.col("p.arrival.cpm") <= F.lit(threshold))
            .groupBy("run_id", F.col("p.arrival.date").alias("date"))
            .agg(F.sum("p.sign").alias("n"), F.sum(F.col("p.sign") * error * error).alias("squared"),
                 F.sum(F.col("p.sign") * error).alias("error")))


def start_errors(spark: SparkSession, scores: str, auctions: str, out: str, checkpoint: str, threshold: float, std: float,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream scores and auction rows landing in two folders into the error table under ``out``.

    Errors are in CPM: predictions are multiplied by ``std``, and rows whose CPM is above ``threshold`` don't count.
    """
    use_disk_backed_state(spark)
    pairs = matched_pairs(score_stream(spark, scores, max_files_per_trigger),
                          auction_stream(spark, auctions, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The best of the batch's pairs is all that later batches need of them.
        best = batch.groupBy("run_id", "row_key").agg(F.max("score").alias("score"), F.min("arrival").alias("arrival"))
        write_batch(best, f"{out}/pairs", batch_id)
        written = batch.sparkSession.read.schema(PAIRS_SCHEMA).parquet(f"{out}/pairs/batch_id={batch_id}")
        counted = _earlier(batch.sparkSession, f"{out}/pairs", PAIRS_SCHEMA, batch_id)
        write_batch(changes(written, counted, threshold, std), f"{out}/changes", batch_id)

    writer = pairs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_errors(spark: SparkSession, out: str) -> DataFrame:
    """Current ``run_id, date, n, rmse_cpm, bias_cpm``."""
    sums = _earlier(spark, f"{out}/changes", CHANGES_SCHEMA).groupBy("run_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("n", "squared", "error")]).where("n > 0")
    # Taking errors out again can leave a sum of squares just below zero.
    return sums.select("run_id", "date", "n", F.sqrt(F.greatest(F.col("squared"), F.lit(0.0)) / F.col("n")).alias("rmse_cpm"),
                       (F.col("error") / F.col("n")).alias("bias_cpm"))
