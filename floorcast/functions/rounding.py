"""Percentage rounding decided exactly on integer counts.

Shares are computed as ``n * 100 / total`` and rounded to two decimals with
decimal tie rules: a share of exactly 1.005% rounds half up to 1.01 and half
to even to 1.00, with no binary floating-point drift.  Both helpers take
column names so the integer division stays a native ``div`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_up(n: str, total: str) -> Column:
    """``n * 100 / total`` rounded half up to two decimals."""
    return F.expr(f"CAST((20000 * `{n}` + `{total}`) div (2 * `{total}`) AS DOUBLE) / 100")


def pct_half_even(n: str, total: str) -> Column:
    """``n * 100 / total`` rounded half to even to two decimals."""
    q = f"((10000 * `{n}`) div `{total}`)"
    r = f"((10000 * `{n}`) % `{total}`)"
    return F.expr(
        f"CAST({q} + CASE WHEN 2 * {r} > `{total}` THEN 1 "
        f"WHEN 2 * {r} = `{total}` AND {q} % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100")
