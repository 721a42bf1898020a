"""Column profiling: shape, distinct and null counts, roles and data checks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorcast.config import DEFAULT, PriceConfig

# Modelling roles of profiled columns.
CONSTANT, LOW, HIGH, TIME, NUMERIC = "constant", "low", "high", "time", "numeric"


def schema_frame(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` for every column, 1-based, in table order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column with the table's row and column counts."""
    n_rows = df.count()
    return schema_frame(df).select(
        "position", "column_name", "data_type",
        F.lit(n_rows).cast("long").alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _as_text(df: DataFrame, c: str) -> F.Column:
    """A column's values as text for counting distinct values across types.

    Doubles have -0.0 folded into 0.0 first, as Spark's grouping does.
    """
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def _sketchable(df: DataFrame, c: str) -> F.Column:
    """A column in a type the HyperLogLog sketch accepts, one-to-one with its values."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return col
    return _as_text(df, c)


def sketch_distinct(df: DataFrame, c: str, lg_k: int = 14) -> F.Column:
    """Estimated distinct non-null values of ``c`` (about 1% error at ``lg_k`` 14)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k))


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact distinct values per column, null counted as one more value.

    All columns are unpivoted into one ``(column_name, value)`` table and
    de-duplicated by one shuffle; partial aggregation collapses repeats
    before it.
    """
    cols = list(cols or df.columns)
    long_df = (df.select(*[_as_text(df, c).alias(c) for c in cols])
               .unpivot([], cols, "column_name", "value"))
    per_col = (long_df.select("column_name", "value").distinct()
               .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(per_col, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def approx_distinct_counts(df: DataFrame, cols: list[str] | None = None, lg_k: int = 14,
                           exact_below: int = 1000) -> DataFrame:
    """Distinct counts from HyperLogLog sketches, exact for small columns.

    One pass builds a HyperLogLog sketch per column; columns estimated below
    ``exact_below`` are then counted exactly, so the second pass is bounded by
    the estimate.
    Null counts as a value, as in :func:`distinct_counts`.
    """
    cols = list(cols or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [sketch_distinct(df, c, lg_k).alias(f"a{i}"), F.count_if(F.col(c).isNull()).alias(f"z{i}")]
    est = df.agg(*aggs).first()
    approx = {c: int(est[f"a{i}"]) + (1 if est[f"z{i}"] > 0 else 0) for i, c in enumerate(cols)}
    small = [c for c in cols if approx[c] <= exact_below]
    exact = {}
    if small:
        exact = {r["column_name"]: r["n_distinct"] for r in distinct_counts(df, small).collect()}
    rows = [(c, int(exact.get(c, approx[c]))) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, n_distinct_approx bigint")


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Nulls per column in one pass; NaN is a value, not a null."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "n_null").select(
        "column_name", F.col("n_null").cast("long").alias("n_null"))


def role_expr(name: F.Column, n_distinct: F.Column, limit: int = DEFAULT.cardinality_limit) -> F.Column:
    """First matching rule: constant, low/high id, time, else numeric."""
    return (F.when(n_distinct == 1, F.lit(CONSTANT))
            .when(name.contains("_id"), F.when(n_distinct > limit, F.lit(HIGH)).otherwise(F.lit(LOW)))
            .when(name == "date", F.lit(TIME))
            .otherwise(F.lit(NUMERIC)))


def column_roles(df: DataFrame, cfg: PriceConfig = DEFAULT) -> DataFrame:
    """``column_name, n_distinct, role`` for every profiled column, from exact counts."""
    cols = [c for c in df.columns if c not in cfg.unprofiled]
    return distinct_counts(df, cols).select(
        "column_name", "n_distinct",
        role_expr(F.col("column_name"), F.col("n_distinct"), cfg.cardinality_limit).alias("role"))


def role_of(name: str, n_distinct: int, limit: int = DEFAULT.cardinality_limit) -> str:
    if n_distinct == 1:
        return CONSTANT
    if "_id" in name:
        return HIGH if n_distinct > limit else LOW
    if name == "date":
        return TIME
    return NUMERIC


def few_values(df: DataFrame, cols: list[str], limit: int) -> dict[str, set]:
    """The distinct values of each column as text, null included; of a column with more than ``limit``, only some above it."""
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {c: set() for c in cols}
        for batch in batches:
            for c in cols:
                if len(seen[c]) <= limit:
                    seen[c].update(batch.column(c).unique()[:limit + 1].cast(pa.string()).to_pylist())
        pairs = [(c, v) for c in cols for v in seen[c]]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["column_name", "value"])

    whole = (T.IntegerType, T.LongType)
    rows = df.select(*[F.col(c) if isinstance(df.schema[c].dataType, whole) else _as_text(df, c).alias(c) for c in cols])
    seen = {c: set() for c in cols}
    # At most a few dozen values of each column from a task.
    for r in rows.mapInArrow(values, "column_name string, value string").distinct().collect():
        seen[r["column_name"]].add(r["value"])
    return seen


def infer_roles(df: DataFrame, cfg: PriceConfig = DEFAULT) -> dict[str, str]:
    """Roles of profiled columns, exact, from two scans.

    The roles only need to know whether a column is constant and whether an
    id column exceeds the cardinality limit.  Constancy follows from ``min = max``
    and null counts; of an id column each task remembers values until they exceed
    the limit, null counting as a value.
    """
    cols = [c for c in df.columns if c not in cfg.unprofiled]
    ids = [c for c in cols if "_id" in c]
    others = [c for c in cols if c not in ids]
    seen = few_values(df, ids, cfg.cardinality_limit)
    roles = {c: role_of(c, max(1, len(seen[c])), cfg.cardinality_limit) for c in ids}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(others):
        aggs += [F.count(c).alias(f"c{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    s = df.agg(*aggs).first()
    for i, c in enumerate(others):
        nonnull = s[f"c{i}"]
        constant = nonnull == 0 or (nonnull == s["_rows"] and s[f"lo{i}"] == s[f"hi{i}"])
        roles[c] = CONSTANT if constant else role_of(c, 2, cfg.cardinality_limit)
    return {c: roles[c] for c in cols}


def roles_frame(spark, roles: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(list(roles.items()), "column_name string, role string")


# Rows that one task compares as a whole.
ROWS_COMPARED = 500_000


def validation_counts(df: DataFrame, cfg: PriceConfig = DEFAULT) -> DataFrame:
    """Rows failing each data check the CPM model depends on, all checks reported.

    Whole rows are compared apart from the other checks, in as many partitions as
    their number needs, so that a task's memory does not grow with the table.
    """
    rev, meas, view = F.col(cfg.revenue), F.col(cfg.measurable), F.col(cfg.viewable)
    no_meas = meas.isNull() | (meas == 0)
    checks = {
        "null_date": F.count_if(F.col(cfg.date).isNull()),
        "null_revenue": F.count_if(rev.isNull()),
        "no_measurable": F.count_if(no_meas),
        "no_measurable_no_revenue": F.count_if(no_meas & (rev.isNull() | (rev == 0))),
        "negative_revenue": F.count_if(rev < 0),
        "viewable_over_measurable": F.count_if(view.isNotNull() & meas.isNotNull() & (view > meas)),
        "repeated_key": F.count(F.lit(1)) - F.count_distinct(F.col(cfg.key)),
        "repeated_row": F.count(F.lit(1)),
    }
    wide = df.agg(*[v.cast("long").alias(k) for k, v in checks.items()])
    different = df.repartition(df.count() // ROWS_COMPARED + 1, *df.columns).distinct().agg(F.count(F.lit(1)).alias("different"))
    # One row each.
    return (wide.crossJoin(different).withColumn("repeated_row", F.col("repeated_row") - F.col("different"))
            .unpivot([], list(checks), "check", "n_rows"))


def arrival_lateness(df: DataFrame, cfg: PriceConfig = DEFAULT) -> DataFrame:
    """Rows and distinct keys by whole days between report day and arrival."""
    lateness = F.datediff(F.to_date(F.col(cfg.arrival)), F.col(cfg.date)).cast("int")
    return (df.where(F.col(cfg.date).isNotNull())
            .groupBy(lateness.alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(cfg.key).alias("n_keys")))


def drop_constant_columns(df: DataFrame, roles: dict[str, str],
                          keep: tuple[str, ...] = ("row_key", "date", "loaded_at")) -> DataFrame:
    """Drop columns whose role is constant, never the key, date or arrival columns."""
    return df.select(*[c for c in df.columns if c in keep or roles.get(c) != CONSTANT])


def fill_nulls_by_role(df: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Categorical ids become text with 'Unknown' for null; numeric nulls become 0."""
    out = []
    for c in df.columns:
        role = roles.get(c)
        if role in (LOW, HIGH):
            out.append(F.coalesce(F.col(c).cast("string"), F.lit("Unknown")).alias(c))
        elif role == NUMERIC:
            out.append(F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def feature_numeric_columns(df: DataFrame, roles: dict[str, str], cfg: PriceConfig = DEFAULT) -> list[str]:
    """Numeric-role columns in table order, minus those excluded as correlated."""
    return [c for c in df.columns if roles.get(c) == NUMERIC and c not in cfg.correlated]
