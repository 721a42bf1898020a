"""Date ordering, global row numbering and previews.

Numbering uses Spark's range partitioning: rows are range-partitioned and
sorted by ``(date, row_key)``, each partition numbers its rows locally, and a
table with one count per partition supplies the offsets.  No step puts all
rows, or all rows of one day, into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorcast.session import pinned

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def date_order(date: str = "date", key: str = "row_key") -> list[F.Column]:
    return [F.col(date).asc_nulls_first(), F.col(key).asc()]


def _with_tiebreak(df: DataFrame) -> DataFrame:
    """Add ``_tb``, the row's position in its input, so rows with equal sort keys can be split.

    Without it a range partitioner keeps every copy of one (date, key) pair,
    however many, in a single partition.
    """
    return df.withColumn("_tb", F.monotonically_increasing_id())


def sort_by_date(df: DataFrame, date: str = "date", key: str = "row_key") -> DataFrame:
    """Global sort by date (nulls first) then key; Spark range-partitions the sort."""
    return _with_tiebreak(df).orderBy(*date_order(date, key), F.col("_tb")).drop("_tb")


def preview_rows(df: DataFrame, n: int = 20, date: str = "date", key: str = "row_key") -> DataFrame:
    """First ``n`` rows in date order: a top-k per partition, merged into one small result."""
    return df.orderBy(*date_order(date, key)).limit(n)


def row_ordinal(df: DataFrame, date: str = "date", key: str = "row_key", name: str = "num_id",
                partitions: int | None = None) -> DataFrame:
    """Number rows ``1..n`` in ``(date, key)`` order, distributed across partitions."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = date_order(date, key) + [F.col("_tb")]
    ordered = pinned(_with_tiebreak(df).repartitionByRange(n_parts, *order)
                     .sortWithinPartitions(*order)
                     .withColumn("_mid", F.monotonically_increasing_id())
                     .withColumn("_pid", F.shiftrightunsigned("_mid", _LOCAL_BITS))
                     .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a table whose size is the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("long"))
            .drop("_mid", "_pid", "_idx", "_off", "_tb"))
