"""Streaming load of auction rows into a table with one row per ``row_key``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorcast.sources.schemas import AUCTION_SCHEMA
from floorcast.streaming.first_arrival import read_batches, start_first_arrivals, write_batch
from floorcast.streaming.sources import auction_stream


def start_dedup(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                max_files_per_trigger: int | None = None):
    """Stream rows landing in ``source`` into ``table``, keeping each key's first arrival."""
    return start_first_arrivals(auction_stream(spark, source, max_files_per_trigger),
                                lambda rows, batch_id: write_batch(rows, table, batch_id),
                                checkpoint, available_now=available_now)


def read_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated auction table."""
    return read_batches(spark, table, AUCTION_SCHEMA)
