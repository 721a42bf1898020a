"""Exact order statistics without gathering a column into one task.

Spark's exact ``percentile``/``percentile_disc`` aggregates merge every
distinct value of a group into a single buffer, which does not survive a
large table.  Here the distinct values (with their multiplicities) are
range-partitioned and sorted by Spark, each partition computes running
counts, and a small table of per-partition totals supplies the offsets that
turn local counts into global ranks.  A value that holds a third of all rows
is a single (value, count) row after the partial aggregation, so hot values
do not skew the sort.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcast.operators.running import running_totals


def _null_safe_keys(left: str, right: str, keys: list[str]) -> Column | None:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def value_counts_ranked(values: DataFrame, value_col: str, group_cols: list[str]) -> DataFrame:
    """Distinct non-null values per group with ``_lo`` < rank <= ``_hi`` bounds.

    Returns ``group_cols, value_col, _n, _lo, _hi`` where ``_hi`` is the number of
    values at or below the value within its group and ``_lo = _hi - _n``.
    """
    g = list(group_cols)
    vc = (values.where(F.col(value_col).isNotNull())
          .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n")))
    ranked = running_totals(vc, g, [F.col(value_col).asc()], {"_hi": F.col("_n")})
    return ranked.select(*g, value_col, "_n", (F.col("_hi") - F.col("_n")).alias("_lo"), "_hi")


def values_at_ranks(values: DataFrame, value_col: str, group_cols: list[str],
                    ranks: DataFrame, rank_col: str = "rank") -> DataFrame:
    """The ``rank``-th smallest non-null value (1-based) for each row of ``ranks``.

    ``ranks`` holds ``group_cols`` and ``rank_col``; the result adds
    ``value_col`` holding the value at that rank within the group.  ``ranks``
    holds a few ranks per group and is broadcast, so the large ranked side is
    never shuffled by group (a group may hold most of the values).
    """
    g = list(group_cols)
    ranked = value_counts_ranked(values, value_col, g)
    r = F.broadcast(ranks).alias("R")
    cond = (F.col(f"R.{rank_col}") > F.col("V._lo")) & (F.col(f"R.{rank_col}") <= F.col("V._hi"))
    keys = _null_safe_keys("R", "V", g)
    if keys is not None:
        cond = keys & cond
    return r.join(ranked.alias("V"), cond, "inner").select(
        *[F.col(f"R.{c}").alias(c) for c in ranks.columns], F.col(f"V.{value_col}").alias(value_col))


def discrete_quantiles(values: DataFrame, value_col: str, p: Fraction,
                       group_cols: list[str] = (), bracket_min_rows: int | None = None) -> DataFrame:
    """Smallest value with at least ``p`` of a group's non-null values at or below it.

    Returns ``group_cols, n, rank, value_col``.  The rank is ``ceil(n * p)``,
    computed in integer arithmetic so no floating-point rounding can move it.
    """
    g = list(group_cols)
    p = Fraction(p)
    counts = (values.where(F.col(value_col).isNotNull()).groupBy(*g)
              .agg(F.count(F.lit(1)).alias("n")))
    ranks = counts.withColumn(
        "rank", F.expr(f"(n * {p.numerator} + {p.denominator - 1}) div {p.denominator}")).withColumn(
        "p_index", F.lit(0))
    found = bracketed_values_at_ranks(values, value_col, g, ranks, [p],
                                      min_rows=BRACKET_MIN_ROWS if bracket_min_rows is None else bracket_min_rows)
    return found.select(*g, "n", "rank", value_col)


def interpolated_quantiles(values: DataFrame, value_col: str, probs: list[Fraction],
                           group_cols: list[str] = (), bracket_min_rows: int | None = None) -> DataFrame:
    """Linear-interpolation quantiles at position ``(n - 1) * p`` of each group's sorted values.

    Returns one row per group and probability: ``group_cols, p_index, n, q``
    where ``p_index`` is the position of the probability in ``probs``.
    """
    g = list(group_cols)
    counts = (values.where(F.col(value_col).isNotNull()).groupBy(*g)
              .agg(F.count(F.lit(1)).alias("n")))
    fracs = [Fraction(p) for p in probs]
    spec = F.array(*[F.struct(F.lit(i).alias("p_index"), F.lit(f.numerator).alias("num"),
                              F.lit(f.denominator).alias("den")) for i, f in enumerate(fracs)])
    per_p = (counts.select(*g, "n", F.explode(spec).alias("s"))
             .select(*g, "n", "s.p_index", "s.num", "s.den")
             .withColumn("pos", F.expr("((n - 1) * num) div den"))
             .withColumn("frac", F.expr("CAST(((n - 1) * num) % den AS DOUBLE) / den")))
    targets = (per_p.select(*g, "p_index", "n", (F.col("pos") + 1).alias("rank"))
               .unionByName(per_p.select(*g, "p_index", "n", F.least(F.col("pos") + 2, F.col("n")).alias("rank")))
               .distinct())
    found = bracketed_values_at_ranks(values, value_col, g, targets, fracs,
                                      min_rows=BRACKET_MIN_ROWS if bracket_min_rows is None else bracket_min_rows)
    found = found.select(*g, "p_index", "rank", value_col)
    lo = found.alias("lo")
    hi = found.alias("hi")
    base = per_p.alias("b")

    def on(side, rank_expr):
        cond = (F.col("b.p_index") == F.col(f"{side}.p_index")) & (F.col(f"{side}.rank") == rank_expr)
        for c in g:
            cond = cond & F.col(f"b.{c}").eqNullSafe(F.col(f"{side}.{c}"))
        return cond

    out = (base.join(lo, on("lo", F.col("b.pos") + 1))
           .join(hi, on("hi", F.least(F.col("b.pos") + 2, F.col("b.n")))))
    x0 = F.col(f"lo.{value_col}").cast("double")
    x1 = F.col(f"hi.{value_col}").cast("double")
    return out.select(*[F.col(f"b.{c}").alias(c) for c in g], F.col("b.p_index").alias("p_index"),
                      F.col("b.n").alias("n"), (x0 + F.col("b.frac") * (x1 - x0)).alias("q"))


# Groups with at least this many values are narrowed with a sketch before exact ranking.
BRACKET_MIN_ROWS = 1_000_000


def _null_safe(left: str, right: str, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def bracketed_values_at_ranks(values: DataFrame, value_col: str, group_cols: list[str], targets: DataFrame,
                              probs: list[Fraction], relative_error: float = 1e-4,
                              min_rows: int = BRACKET_MIN_ROWS) -> DataFrame:
    """Exact values at ranks, sorting only a thin slice of each large group.

    ``targets`` holds ``group_cols, p_index, n, rank`` where ``rank`` lies near
    ``n * probs[p_index]``.  For groups of at least ``min_rows`` values, a
    quantile sketch brackets each target between the values at
    ``p - 2e`` and ``p + 2e``; one pass counts the values below and inside the
    bracket, and only the values inside are ranked exactly.  A bracket that
    does not contain its rank (the sketch's guarantee failing) falls back to
    ranking the whole group, so the result is always exact.
    """
    g = list(group_cols)
    eps = 2 * relative_error
    accuracy = max(1, int(round(1 / relative_error)))
    percentages = [x for p in probs for x in (max(0.0, float(p) - eps), min(1.0, float(p) + eps))]
    targets = targets.persist()
    large = targets.where(F.col("n") >= min_rows)
    small = targets.where(F.col("n") < min_rows)
    if large.limit(1).count() == 0:
        return values_at_ranks(values, value_col, g, targets)

    nonnull = values.where(F.col(value_col).isNotNull()).select(*g, value_col)
    big_groups = large.select(*g).distinct()
    sketched = (nonnull.alias("v").join(F.broadcast(big_groups).alias("b"), _null_safe("v", "b", g), "left_semi")
                .groupBy(*g).agg(F.percentile_approx(value_col, percentages, accuracy).alias("_q")))
    brackets = sketched.select(*g, F.posexplode(F.arrays_zip(
        F.sequence(F.lit(0), F.lit(len(probs) - 1)),
        F.transform(F.sequence(F.lit(0), F.lit(len(probs) - 1)), lambda i: F.col("_q")[2 * i]),
        F.transform(F.sequence(F.lit(0), F.lit(len(probs) - 1)), lambda i: F.col("_q")[2 * i + 1]))).alias("_i", "_b"))
    brackets = brackets.select(*g, F.col("_b.0").cast("int").alias("p_index"),
                               F.col("_b.1").alias("_lo"), F.col("_b.2").alias("_hi"))
    # One row per large group and probability: small enough to broadcast to the value rows.
    tagged = nonnull.alias("v").join(F.broadcast(brackets).alias("k"), _null_safe("v", "k", g), "inner").select(
        *[F.col(f"v.{c}").alias(c) for c in g], F.col("k.p_index").alias("p_index"),
        F.col(f"v.{value_col}").alias(value_col), F.col("k._lo").alias("_lo"), F.col("k._hi").alias("_hi"))
    counts = tagged.groupBy(*g, "p_index").agg(
        F.count_if(F.col(value_col) < F.col("_lo")).alias("_below"),
        F.count_if((F.col(value_col) >= F.col("_lo")) & (F.col(value_col) <= F.col("_hi"))).alias("_inside"))
    checked = (large.alias("t").join(counts.alias("c"), _null_safe("t", "c", g + ["p_index"]), "left")
               .select(*[F.col(f"t.{c}").alias(c) for c in large.columns],
                       F.col("c._below").alias("_below"), F.col("c._inside").alias("_inside"))
               .withColumn("_ok", F.coalesce((F.col("rank") > F.col("_below"))
                                             & (F.col("rank") <= F.col("_below") + F.col("_inside")), F.lit(False))))
    checked = checked.persist()
    ok = checked.where("_ok")
    failed = checked.where("NOT _ok").select(*targets.columns)
    inside = tagged.where((F.col(value_col) >= F.col("_lo")) & (F.col(value_col) <= F.col("_hi"))).select(
        *g, "p_index", value_col)
    local = ok.select(*g, "p_index", (F.col("rank") - F.col("_below")).alias("_rank"))
    found = values_at_ranks(inside, value_col, g + ["p_index"], local, "_rank")
    narrowed = (ok.alias("t").join(found.alias("f"), _null_safe("t", "f", g + ["p_index"])
                                   & (F.col("t.rank") - F.col("t._below") == F.col("f._rank")), "inner")
                .select(*[F.col(f"t.{c}").alias(c) for c in targets.columns], F.col(f"f.{value_col}").alias(value_col)))
    rest = small.unionByName(failed)
    if rest.limit(1).count() == 0:
        return narrowed
    return narrowed.unionByName(values_at_ranks(values, value_col, g, rest))
