"""Distribution summaries: histograms, box plots, numeric describe, correlation.

Quantiles here are exact.  Columns are turned into one long
``(column_name, value)`` table so a single range-partitioned pass ranks all
of them (see :mod:`floorcast.operators.ranks`); nothing is gathered into one
task.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.operators.ranks import interpolated_quantiles

QUARTILES = [Fraction(1, 4), Fraction(1, 2), Fraction(3, 4)]


def long_values(df: DataFrame, cols: list[str], value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows, nulls dropped."""
    return (df.select(*[F.col(c).cast(value_type).alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value")
            .where(F.col("value").isNotNull()))


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over ``[min, max]`` with the last bin closed.

    The range is one scalar pair; every bin is reported, empty ones with 0.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    w = (hi - lo) / bins
    lo_l, w_l = F.lit(lo), F.lit(w)
    bin_expr = (F.lit(0) if hi == lo
                else F.least(F.floor((F.col("x") - lo_l) / w_l), F.lit(bins - 1))).cast("int")
    counts = vals.groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", (lo_l + F.col("bin") * w_l).alias("bin_lo"),
                    (lo_l + (F.col("bin") + 1) * w_l).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def histograms(df: DataFrame, cols: list[str], bins: int) -> DataFrame:
    """Equal-width histograms of several columns in two passes, each over its own ``[min, max]``.

    Only finite values count.  Every bin is reported, empty ones with 0; a
    column without values has no rows.
    """
    values = long_values(df, cols).where(~F.isnan("value") & (F.abs("value") != float("inf")))
    ranges = values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = F.col("hi") - F.col("lo")
    number = F.when(width == 0, 0).otherwise(F.least(
        F.floor((F.col("value") - F.col("lo")) * bins / F.nullif(width, F.lit(0.0))), F.lit(bins - 1))).cast("int")
    # One row per column.
    counts = (values.join(F.broadcast(ranges), "column_name")
              .groupBy("column_name", number.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    edge = lambda i: F.col("lo") + i * width / bins
    return (ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
            .join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", edge(F.col("bin")).alias("bin_lo"), edge(F.col("bin") + 1).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def quartiles(long_df: DataFrame) -> DataFrame:
    """``column_name, n, q1, median, q3`` from a long table, interpolated exactly."""
    q = interpolated_quantiles(long_df, "value", QUARTILES, ["column_name"])
    return (q.groupBy("column_name")
            .agg(F.first("n").alias("n"),
                 F.max(F.when(F.col("p_index") == 0, F.col("q"))).alias("q1"),
                 F.max(F.when(F.col("p_index") == 1, F.col("q"))).alias("median"),
                 F.max(F.when(F.col("p_index") == 2, F.col("q"))).alias("q3")))


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR of the box, and outlier counts per column."""
    long_df = long_values(df, cols)
    q = quartiles(long_df).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select("column_name", (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_fence"),
                      (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_fence"))
    # One fence row per column: a fixed-size table.
    tails = (long_df.join(F.broadcast(fences), "column_name")
             .groupBy("column_name")
             .agg(F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("lower_whisker"),
                  F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("upper_whisker"),
                  F.count_if(F.col("value") < F.col("lo_fence")).alias("n_low"),
                  F.count_if(F.col("value") > F.col("hi_fence")).alias("n_high")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(q, "column_name", "left").join(tails, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3",
                    "lower_whisker", "upper_whisker",
                    F.coalesce("n_low", F.lit(0)).cast("long").alias("n_low"),
                    F.coalesce("n_high", F.lit(0)).cast("long").alias("n_high")))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column."""
    long_df = long_values(df, cols)
    moments = long_df.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = quartiles(long_df).select("column_name", F.col("q1").alias("p25"), F.col("median").alias("p50"),
                                  F.col("q3").alias("p75"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(moments, "column_name", "left").join(q, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "std",
                    "min", "p25", "p50", "p75", "max"))


_PAIR_STATS = "a int, b int, n double, sa double, saa double, sab double, lo double, hi double"


def _pair_moments(k: int, means: list[float]):
    """Per-partition co-moments of every column pair over rows where both are present."""
    mu = np.asarray(means, dtype="float64")
    bit = (1 << np.arange(k, dtype="int64"))

    def partial(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        for pdf in batches:
            if pdf.empty:
                continue
            present = (pdf["_nulls"].to_numpy(dtype="int64")[:, None] & bit) == 0
            x = pdf.iloc[:, :k].to_numpy(dtype="float64") - mu
            x0 = np.where(present, x, 0.0)
            m = present.astype("float64")
            n += m.T @ m
            sa += x0.T @ m
            saa += (x0 * x0).T @ m
            sab += x0.T @ x0
            for j in range(k):
                rows = present[:, j]
                if rows.any():
                    sub, mask = x[rows], present[rows]
                    with np.errstate(all="ignore"):
                        lo[:, j] = np.minimum(lo[:, j], np.min(sub, axis=0, initial=np.inf, where=mask))
                        hi[:, j] = np.maximum(hi[:, j], np.max(sub, axis=0, initial=-np.inf, where=mask))
        a, b = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"a": a.ravel().astype("int32"), "b": b.ravel().astype("int32"), "n": n.ravel(),
                            "sa": sa.ravel(), "saa": saa.ravel(), "sab": sab.ravel(), "lo": lo.ravel(),
                            "hi": hi.ravel()})

    return partial


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Values are centred on their column means (one aggregate pass); each
    partition then accumulates, with NumPy on Arrow batches, the counts,
    sums, squares and cross products of every pair over rows where both are
    present, and Spark sums those k x k partials.  A pair with fewer than two
    rows, or a column constant over the pair's rows, gives null.
    """
    k = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")) for c in cols]).first()
    mu = [0.0 if m is None or m != m else float(m) for m in means]
    nulls = sum((F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)),
                F.lit(0)).cast("long")
    data = df.select(*[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)], nulls.alias("_nulls"))
    parts = data.mapInPandas(_pair_moments(k, mu), _PAIR_STATS)
    tot = parts.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("saa").alias("saa"),
                                      F.sum("sab").alias("sab"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    t = tot.alias("t")
    u = tot.alias("u")
    # k x k partial sums: a fixed-size table joined with its transpose.
    joined = t.join(F.broadcast(u), (F.col("t.a") == F.col("u.b")) & (F.col("t.b") == F.col("u.a")))
    n = F.col("t.n")
    cov = n * F.col("t.sab") - F.col("t.sa") * F.col("u.sa")
    var_a = n * F.col("t.saa") - F.col("t.sa") * F.col("t.sa")
    var_b = n * F.col("u.saa") - F.col("u.sa") * F.col("u.sa")
    usable = (n >= 2) & ~(F.col("t.lo") == F.col("t.hi")) & ~(F.col("u.lo") == F.col("u.hi"))
    r = F.when(usable, F.try_divide(cov, F.sqrt(var_a * var_b)))
    names = F.array(*[F.lit(c) for c in cols])
    return joined.select(F.element_at(names, F.col("t.a") + 1).alias("a"), F.element_at(names, F.col("t.b") + 1).alias("b"),
                         r.alias("r"))
