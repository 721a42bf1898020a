"""Category counts, shares and encodings of id columns.

Counts are grouped aggregations (combined map-side, so a value holding a
large share of rows costs one row per task before the shuffle).  Encodings
join those counts back to the rows; the count tables are broadcast only
after their row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.functions.rounding import pct_half_up
from floorcast.operators.running import running_totals

# Count tables up to this many rows are broadcast to the row side of a join.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def long_ids(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot id columns into ``(column_name, value bigint)``, nulls kept."""
    return (df.select(*[F.col(c).cast("long").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value"))


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per value of each column, null forming its own group."""
    return long_ids(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def ranked_value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null values ranked by count descending, then value ascending, per column."""
    counts = category_counts(df, cols).where(F.col("value").isNotNull())
    return running_totals(counts, ["column_name"], [F.col("n").desc(), F.col("value").asc()],
                          {"rank": F.lit(1).cast("long")})


def cumulative_share(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pareto table: rank, share rounded half to even, and the running sum of rounded shares.

    Shares are kept in integer hundredths of a percent, so the running sum is
    exact and independent of how the rows are partitioned.
    """
    counts = category_counts(df, cols).where(F.col("value").isNotNull())
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    q = F.expr("(10000 * n) div _total")
    r = F.expr("(10000 * n) % _total")
    hundredths = q + F.when((2 * r > F.col("_total")) | ((2 * r == F.col("_total")) & (q % 2 == 1)), 1).otherwise(0)
    # One total per column: a table of fixed size.
    shared = counts.join(F.broadcast(totals), "column_name").withColumn("_h", hundredths.cast("long"))
    ranked = running_totals(shared, ["column_name"], [F.col("n").desc(), F.col("value").asc()],
                            {"rank": F.lit(1).cast("long"), "_cum_h": F.col("_h")})
    return ranked.select("column_name", "value", "n", "rank", (F.col("_h") / 100.0).alias("pct"),
                         (F.col("_cum_h") / 100.0).alias("agg_pct"))


def category_share(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` and their share of all rows, rounded half up to 2 decimals."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.withColumn("_total", F.lit(total).cast("long"))
            .select(col, "n", pct_half_up("n", "_total").alias("pct")))


def frequent_values(share: DataFrame, col: str, min_pct: float) -> DataFrame:
    """Values whose rounded share is strictly above ``min_pct`` percent.

    At most ``100 / min_pct`` values qualify, so the result is small enough to
    broadcast whatever the table size.
    """
    return share.where(F.col("pct") > F.lit(min_pct)).select(col, "n", "pct")


def bucket_rare(df: DataFrame, col: str, frequent: DataFrame, out: str, other: int = 0) -> DataFrame:
    """``out`` = ``col`` for frequent values (null included when frequent), else ``other``."""
    f = F.broadcast(frequent.select(F.col(col).alias("_fv")).withColumn("_hit", F.lit(True)))
    joined = df.join(f, df[col].eqNullSafe(f["_fv"]), "left")
    return joined.withColumn(out, F.when(F.col("_hit"), F.col(col)).otherwise(F.lit(other).cast(df.schema[col].dataType))
                             ).drop("_fv", "_hit")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``value, n`` per value of ``col`` with null as its own value."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def frequency_encode(df: DataFrame, col: str, counts: DataFrame, out: str | None = None,
                     unseen: int = 0) -> DataFrame:
    """Add ``<col>_freq``: the fitted row count of the row's value; unseen values get ``unseen``."""
    out = out or f"{col}_freq"
    c = broadcast_if_small(counts.select(F.col("value").alias("_fv"), F.col("n").alias("_fn")))
    joined = df.join(c, df[col].eqNullSafe(c["_fv"]), "left")
    return joined.withColumn(out, F.coalesce(F.col("_fn"), F.lit(unseen)).cast("long")).drop("_fv", "_fn")


def frequency_decode_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """For each column and count: the greatest value with that count and how many share it."""
    counts = (long_ids(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return (counts.groupBy("column_name", "n")
            .agg(F.max("value").alias("decoded_value"), F.count(F.lit(1)).alias("n_candidates")))
