"""Running totals in a global order, computed without a single-task window.

A plain ``Window.partitionBy(group).orderBy(...)`` running sum sends every row
of a group to one task.  Here rows are range-partitioned on
``(group, order)``; each partition computes running sums of the slice it
holds, and a small table of per-partition, per-group totals supplies the
offsets that make them global.  A group spread over many partitions is
therefore processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorcast.session import pinned


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                   sums: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add, for each name in ``sums``, the running sum of its column in ``order_cols`` order.

    Sums run within ``group_cols`` (null keys are their own group) and include
    the current row, so a column of ones yields positions 1, 2, ....
    """
    g = list(group_cols)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(sums)
    base = df.select("*", *[c.alias(f"_v_{k}") for k, c in sums.items()])
    ranged = (base.repartitionByRange(n_parts, *[F.col(c) for c in g], *order_cols)
              .withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *g).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = pinned(ranged.select("*", *[F.sum(f"_v_{k}").over(local_w).alias(f"_c_{k}") for k in names]))
    totals = local.groupBy("_pid", *g).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in names])
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *g, *[F.sum(f"_t_{k}").over(before).alias(f"_o_{k}") for k in names])
    # Only the first group of a partition can have begun in an earlier one: at most one row per partition.
    offsets = F.broadcast(offsets.where(F.coalesce(*[F.col(f"_o_{k}") for k in names]).isNotNull()))
    cond = F.col("L._pid") == F.col("O._pid")
    for c in g:
        cond = cond & F.col(f"L.{c}").eqNullSafe(F.col(f"O.{c}"))
    joined = local.alias("L").join(offsets.alias("O"), cond, "left")
    keep = [F.col(f"L.{c}").alias(c) for c in df.columns]
    return joined.select(*keep, *[(F.col(f"L._c_{k}") + F.coalesce(F.col(f"O._o_{k}"), F.lit(0))).alias(k) for k in names])
