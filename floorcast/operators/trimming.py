"""CPM derivation and outlier trimming.

The trim threshold is the exact discrete quantile of CPM: the smallest
observed CPM with at least 95% of non-null CPM values at or below it.  It is
one scalar, so it is fetched once and applied as a literal filter.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.config import DEFAULT, PriceConfig
from floorcast.functions.measures import cpm
from floorcast.operators.ranks import discrete_quantiles, interpolated_quantiles


def with_cpm(df: DataFrame, cfg: PriceConfig = DEFAULT, name: str = "cpm") -> DataFrame:
    """Append the guarded CPM column."""
    return df.withColumn(name, cpm(cfg.revenue, cfg.measurable, cfg.revenue_scale, cfg.per_mille))


def cpm_threshold_frame(priced: DataFrame, p: Fraction = DEFAULT.trim_quantile,
                        col: str = "cpm") -> DataFrame:
    """One row ``threshold, n_cpm``: the exact discrete ``p`` quantile of ``col``."""
    q = discrete_quantiles(priced.select(col), col, p)
    return q.select(F.col(col).alias("threshold"), F.col("n").alias("n_cpm"))


def approx_cpm_threshold_frame(priced: DataFrame, p: float = 0.95, relative_error: float = 0.001,
                               col: str = "cpm") -> DataFrame:
    """One row ``threshold, n_cpm`` from Spark's quantile sketch.

    The sketch returns an observed value whose rank is within
    ``relative_error * n`` of the requested rank, in bounded memory.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    return (priced.where(F.col(col).isNotNull())
            .agg(F.percentile_approx(col, p, accuracy).alias("threshold"),
                 F.count(F.lit(1)).alias("n_cpm")))


def cpm_threshold(priced: DataFrame, p: Fraction = DEFAULT.trim_quantile, col: str = "cpm") -> float | None:
    """The exact trim threshold as a Python float (None when no CPM is known)."""
    row = cpm_threshold_frame(priced, p, col).first()
    return None if row is None else row["threshold"]


def trim_outliers(priced: DataFrame, threshold: float | None = None,
                  p: Fraction = DEFAULT.trim_quantile, col: str = "cpm") -> DataFrame:
    """Keep rows whose CPM is at most the threshold; null CPM rows go.

    Ties at the threshold, zero and negative CPM stay.  When ``threshold`` is
    not given it is computed exactly from ``priced``.
    """
    if threshold is None:
        threshold = cpm_threshold(priced, p, col)
    if threshold is None:
        return priced.where(F.lit(False))
    return priced.where(F.col(col) <= F.lit(float(threshold)))


def trimmed_auctions(auctions: DataFrame, cfg: PriceConfig = DEFAULT) -> DataFrame:
    """Auction rows with CPM, trimmed at the exact ``cfg.trim_quantile`` threshold."""
    return trim_outliers(with_cpm(auctions, cfg), p=cfg.trim_quantile)


def trim_outliers_strict(priced: DataFrame, p: Fraction = DEFAULT.trim_quantile,
                         col: str = "cpm") -> DataFrame:
    """Exploratory trim: non-negative CPM rows strictly below the interpolated ``p`` quantile.

    The quantile is taken over the non-negative rows only, interpolating
    linearly at position ``(n - 1) * p``.
    """
    nonneg = priced.where(F.col(col) >= 0)
    q = strict_threshold(priced, p, col)
    if q is None:
        return nonneg.where(F.lit(False))
    return nonneg.where(F.col(col) < F.lit(float(q)))


def strict_threshold(priced: DataFrame, p: Fraction = DEFAULT.trim_quantile, col: str = "cpm") -> float | None:
    """Interpolated ``p`` quantile of the non-negative values of ``col``."""
    nonneg = priced.where(F.col(col) >= 0).select(col)
    row = interpolated_quantiles(nonneg, col, [p]).first()
    return None if row is None else row["q"]


def trimmed_scale(auctions: DataFrame, cfg: PriceConfig = DEFAULT) -> tuple[float | None, float | None]:
    """The trim threshold, and the sample standard deviation of the CPM it keeps, by which predictions are scaled."""
    priced = with_cpm(auctions, cfg)
    threshold = cpm_threshold(priced, cfg.trim_quantile)
    return threshold, trim_outliers(priced, threshold).agg(F.stddev_samp("cpm")).first()[0]
