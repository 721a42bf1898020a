"""Readers for the auction tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def plain_path(path: Column) -> Column:
    """A file path as Spark reports it, without its URL encoding; a plus sign stands for itself there."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def auctions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "auction_results")


def scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "slot_scores")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_lines")
