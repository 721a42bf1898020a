"""First arrival of every auction row key, exactly once, from a stream.

The state store keeps, per ``row_key``, the earliest-loaded row seen so far
(``min`` of a struct led by ``loaded_at``, then completeness and values, as in
:func:`floorcast.operators.scores.first_arrivals`) and the first and last micro-batch
in which the key appeared (the batch timestamp, which Spark records in its
offset log and reuses when a batch is replayed).  A key whose first and last
batch are the current one is new; its earliest-loaded row in that batch is
its first arrival.  Within a batch the earliest copy wins, so the result does
not depend on how arrivals are split into batches.

Sinks write one folder per batch id with overwrite, so a batch replayed after
a failure rewrites the same folder: every key lands exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.config import DEFAULT
from floorcast.operators.scores import first_arrival_order
from floorcast.sources.schemas import AUCTION_SCHEMA

AUCTION_COLUMNS = AUCTION_SCHEMA.fieldNames()


def first_arrival_updates(stream: DataFrame, key: str = DEFAULT.key, arrival: str = DEFAULT.arrival) -> DataFrame:
    """Per-key running state: earliest-loaded row and first/last batch seen (update mode)."""
    return (stream.withColumn("_batch", F.current_timestamp()).groupBy(key)
            .agg(F.min(first_arrival_order(stream, key, arrival)).alias("_first"),
                 F.min("_batch").alias("_first_batch"), F.max("_batch").alias("_last_batch")))


def new_first_rows(updates: DataFrame, key: str = DEFAULT.key) -> DataFrame:
    """Rows of keys first seen in this batch, as flat auction rows."""
    fresh = updates.where(F.col("_first_batch") == F.col("_last_batch"))
    return fresh.select(key, "_first.*").drop("_nulls").select(*AUCTION_COLUMNS)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the folder of one batch id (idempotent when a batch is replayed)."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All batch folders written so far, as one table."""
    try:
        return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing written yet


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep per-key state in RocksDB unless the session chose a provider.

    The first-arrival state has one entry per key ever seen, which outgrows
    executor heap on large tables; RocksDB keeps it on local disk with the
    checkpoint as its durable copy.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def start_first_arrivals(stream: DataFrame, on_batch, checkpoint: str, name: str | None = None,
                         available_now: bool = True):
    """Start the first-arrival query; ``on_batch(new_rows, batch_id)`` handles each batch."""
    use_disk_backed_state(stream.sparkSession)
    updates = first_arrival_updates(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_batch(new_first_rows(batch), batch_id)

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
