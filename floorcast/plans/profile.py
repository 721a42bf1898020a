"""Profiling, cleaning and ordering jobs over the auction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.config import DEFAULT
from floorcast.operators import ordering, profiling
from floorcast.operators.distribution import correlation_matrix as correlation_of
from floorcast.operators.distribution import describe
from floorcast.sources.schemas import AUCTION_SCHEMA
from floorcast.sources.tables import auctions

AUCTION_COLUMNS = [f.name for f in AUCTION_SCHEMA.fields]
NUMERIC_TYPES = ("int", "bigint", "double")
ID_COLUMNS = [c for c in AUCTION_COLUMNS if c.endswith("_id") and c != "row_key"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in NUMERIC_TYPES]


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count and each column's position, name and type."""
    return profiling.table_shape(auctions(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values of every column, null counted as a value."""
    return profiling.distinct_counts(auctions(spark, root))


def _distinct_sql(cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM (SELECT DISTINCT {c} FROM auction_results)) AS n_distinct"
        for c in cols)


DISTINCT_COUNTS_SQL = _distinct_sql(AUCTION_COLUMNS)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counts per column, exact for small columns."""
    return profiling.approx_distinct_counts(auctions(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column."""
    return profiling.null_counts(auctions(spark, root))


NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM auction_results"
    for c in AUCTION_COLUMNS)


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Modelling role of each profiled column from its name and distinct count."""
    return profiling.column_roles(auctions(spark, root))


PROFILED_COLUMNS = [c for c in AUCTION_COLUMNS if c not in DEFAULT.unprofiled]

COLUMN_ROLES_SQL = "WITH d AS (" + _distinct_sql(PROFILED_COLUMNS) + """)
SELECT column_name, n_distinct,
  CASE WHEN n_distinct = 1 THEN 'constant'
       WHEN contains(column_name, '_id') THEN CASE WHEN n_distinct > 15 THEN 'high' ELSE 'low' END
       WHEN column_name = 'date' THEN 'time' ELSE 'numeric' END AS role
FROM d"""


def auction_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per column: type, distinct count, null count and role."""
    df = auctions(spark, root)
    return (profiling.schema_frame(df)
            .join(profiling.distinct_counts(df), "column_name", "left")
            .join(profiling.null_counts(df), "column_name", "left")
            .join(profiling.column_roles(df).select("column_name", "role"), "column_name", "left")
            .select("position", "column_name", "data_type", "n_distinct", "n_null", "role"))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column."""
    df = auctions(spark, root)
    return describe(df, numeric_columns(df))


def _describe_sql(cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM auction_results"""
        for c in cols)


DESCRIBE_NUMERIC_SQL = _describe_sql([c for c in AUCTION_COLUMNS if c not in ("date", "loaded_at")])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns other than the key."""
    df = auctions(spark, root)
    return correlation_of(df, [c for c in numeric_columns(df) if c != "row_key"])


def _corr_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
                f"OR isnan(corr({b}::DOUBLE, {a}::DOUBLE)) THEN NULL "
                f"WHEN var_pop({a}::DOUBLE) FILTER (WHERE {b} IS NOT NULL) = 0 THEN NULL "
                f"WHEN var_pop({b}::DOUBLE) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
                f"ELSE corr({b}::DOUBLE, {a}::DOUBLE) END AS r FROM auction_results")
    return "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql([c for c in AUCTION_COLUMNS if c not in ("row_key", "date", "loaded_at")])


def auction_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each data check the CPM model depends on."""
    return profiling.validation_counts(auctions(spark, root))


AUCTION_VALIDATION_SQL = """
SELECT 'null_date' AS "check", count(*) FILTER (WHERE date IS NULL) AS n_rows FROM auction_results
UNION ALL SELECT 'null_revenue', count(*) FILTER (WHERE total_revenue IS NULL) FROM auction_results
UNION ALL SELECT 'no_measurable', count(*) FILTER (WHERE measurable_impressions IS NULL OR measurable_impressions = 0) FROM auction_results
UNION ALL SELECT 'no_measurable_no_revenue', count(*) FILTER (WHERE (measurable_impressions IS NULL OR measurable_impressions = 0)
      AND (total_revenue IS NULL OR total_revenue = 0)) FROM auction_results
UNION ALL SELECT 'negative_revenue', count(*) FILTER (WHERE total_revenue < 0) FROM auction_results
UNION ALL SELECT 'viewable_over_measurable', count(*) FILTER (WHERE viewable_impressions > measurable_impressions) FROM auction_results
UNION ALL SELECT 'repeated_key', count(*) - count(DISTINCT row_key) FROM auction_results
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM auction_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM auction_results))"""


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How many days after their report day rows arrive."""
    return profiling.arrival_lateness(auctions(spark, root))


ARRIVAL_LATENESS_SQL = """
SELECT floor(epoch_us(loaded_at - date::TIMESTAMP) / 86400000000)::INT AS lateness_days,
       count(*) AS n, count(DISTINCT row_key) AS n_keys
FROM auction_results WHERE date IS NOT NULL GROUP BY 1"""


def _roles(spark: SparkSession, root: str) -> dict[str, str]:
    df = auctions(spark, root)
    return {r["column_name"]: r["role"] for r in profiling.column_roles(df).collect()}


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every row without the columns that hold a single value (null counting as one)."""
    df = auctions(spark, root)
    return profiling.drop_constant_columns(df, profiling.infer_roles(df))


def fill_nulls_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Categorical ids as text with 'Unknown' for null, numeric nulls as 0."""
    df = auctions(spark, root)
    return profiling.fill_nulls_by_role(df, _roles(spark, root))


def exclude_correlated(spark: SparkSession, root: str) -> DataFrame:
    """Numeric feature columns left after removing the correlated measures."""
    df = auctions(spark, root)
    kept = profiling.feature_numeric_columns(df, _roles(spark, root))
    return spark.createDataFrame([(c, df.columns.index(c) + 1) for c in kept], "column_name string, position int")


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test label of every dated row at the cutoff day."""
    cutoff = F.lit(DEFAULT.cutoff)
    return (auctions(spark, root).where(F.col("date").isNotNull())
            .select("row_key", "date",
                    F.when(F.col("date") < cutoff, F.lit("train")).otherwise(F.lit("test")).alias("split")))


TIME_SPLIT_SQL = """
SELECT row_key, date, CASE WHEN date < DATE '2019-06-23' THEN 'train' ELSE 'test' END AS split
FROM auction_results WHERE date IS NOT NULL"""


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    """All rows globally sorted by date (nulls first), then row key."""
    return ordering.sort_by_date(auctions(spark, root))


SORT_BY_DATE_SQL = "SELECT * FROM auction_results ORDER BY date ASC NULLS FIRST, row_key ASC"


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 rows in date order."""
    return ordering.preview_rows(auctions(spark, root), 20)


def row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Rows numbered 1..n in date order, row key breaking ties."""
    return ordering.row_ordinal(auctions(spark, root).select("row_key", "date")).select("num_id", "row_key", "date")


ROW_ORDINAL_SQL = """
SELECT row_number() OVER (ORDER BY date ASC NULLS FIRST, row_key ASC) AS num_id, row_key, date FROM auction_results"""
