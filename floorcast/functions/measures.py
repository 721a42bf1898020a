"""Scalar price measures as native Spark column expressions.

All are null-aware and never divide by zero, so they stay valid under ANSI
mode and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorcast.config import DEFAULT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(n: str | Column, d: str | Column) -> Column:
    """``n / d`` as a double, 0 when ``d`` is zero or null; null when ``n`` is null."""
    n, d = _col(n), _col(d)
    return (F.when(d.isNull() | (d == 0), F.lit(0.0))
            .otherwise(n.cast("double") / d.cast("double")))


def cpm(revenue: str | Column = DEFAULT.revenue, measurable: str | Column = DEFAULT.measurable,
        revenue_scale: float = DEFAULT.revenue_scale, per_mille: float = DEFAULT.per_mille) -> Column:
    """Cost per thousand impressions: ``(revenue * 100 / measurable) * 1000``.

    The operation order is kept as written so results are bit-identical to
    other engines evaluating the same formula.  Zero or missing measurable
    impressions give 0; missing revenue otherwise gives null.
    """
    r, m = _col(revenue), _col(measurable)
    return (F.when(m.isNull() | (m == 0), F.lit(0.0))
            .otherwise(r * F.lit(revenue_scale) / m * F.lit(per_mille)))


def cpm_eda(revenue: str | Column = DEFAULT.revenue, measurable: str | Column = DEFAULT.measurable) -> Column:
    """Exploratory CPM, ``revenue * 100 / measurable / 1000``, without a zero guard.

    Zero impressions give signed infinity for non-zero revenue and null for
    zero revenue (0/0); a null input gives null.
    """
    r, m = _col(revenue), _col(measurable)
    return (F.when(r.isNull() | m.isNull(), F.lit(None).cast("double"))
            .when(m != 0, r * F.lit(100) / m / F.lit(1000))
            .when(r > 0, F.lit(float("inf")))
            .when(r < 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))


def vm_ratio(viewable: str | Column = DEFAULT.viewable, measurable: str | Column = DEFAULT.measurable) -> Column:
    """Viewable over measurable impressions; 0 when nothing was measurable."""
    return safe_divide(viewable, measurable)
