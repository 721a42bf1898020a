"""How the market and the model's inputs change: thresholds by period, id turnover, drift and association."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcast.config import DEFAULT
from floorcast.ml.price_model import fit_feature_model
from floorcast.operators.ranks import value_counts_ranked
from floorcast.operators.running import running_totals
from floorcast.operators.trimming import trimmed_auctions, with_cpm
from floorcast.plans.features import FREQUENCY_COLUMNS, ID_COLUMNS, bucketed_sql
from floorcast.session import new_work_dir
from floorcast.sources.tables import auctions
from floorcast.sql import TRIMMED_ROWS_SQL

# ---------------------------------------------------------------- thresholds from daily summaries

# Size of a day's KLL sketch: ranks are off by about 0.5% at most.
KLL_K = 1000


class DailyPrices:
    """One quantile sketch of CPM per report day, kept under ``path``.

    Rows that arrive later are merged into their day's sketch, so earlier rows are
    never read again.  Each update writes a version of its own and readers take the
    latest complete one; a day takes a few kilobytes whatever its number of rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.version = spark, path, None

    def add(self, priced: DataFrame) -> None:
        """Take in rows with ``date`` and ``cpm``; rows that lack either are ignored."""
        fresh = (priced.where(F.col("date").isNotNull() & F.col("cpm").isNotNull())
                 .groupBy("date").agg(F.kll_sketch_agg_double("cpm", F.lit(KLL_K)).alias("prices")))
        if self.version:
            fresh = (self.days().unionByName(fresh)
                     .groupBy("date").agg(F.kll_merge_agg_double("prices", F.lit(KLL_K)).alias("prices")))
        version = f"{self.path}/{uuid.uuid4().hex}"
        fresh.write.parquet(version)
        self.version = version

    def days(self) -> DataFrame:
        return self.spark.read.schema("date date, prices binary").parquet(self.version)

    def thresholds(self, quantile: float) -> DataFrame:
        """``first_date, last_date, n_cpm, threshold`` for every span of days, from the sketches alone.

        The spans that start on one day grow day by day, each with one more merge.
        """
        days = self.days()
        firsts = days.select(F.col("date").alias("first_date"))
        # One row per pair of days, as the result has.
        spans = days.join(F.broadcast(firsts), F.col("first_date") <= F.col("date"))
        so_far = Window.partitionBy("first_date").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        merged = spans.select("first_date", F.col("date").alias("last_date"),
                              F.kll_merge_agg_double("prices", F.lit(KLL_K)).over(so_far).alias("prices"))
        return merged.select("first_date", "last_date", F.kll_sketch_get_n_double("prices").alias("n_cpm"),
                             F.kll_sketch_get_quantile_double("prices", F.lit(quantile)).alias("threshold"))


def trim_threshold_by_range(spark: SparkSession, root: str) -> DataFrame:
    """The outlier threshold for any span of report days, from one stored summary per day.

    Rows that were loaded more than a day after their date come as a second delivery.
    """
    priced = with_cpm(auctions(spark, root))
    late = F.datediff(F.to_date("loaded_at"), "date") > 1
    summaries = DailyPrices(spark, new_work_dir(spark, "daily_prices"))
    summaries.add(priced.where(~late))
    summaries.add(priced.where(late))
    return summaries.thresholds(float(DEFAULT.trim_quantile))


# ---------------------------------------------------------------- ids that appear or disappear

# log2 of the entries of a Theta sketch: exact up to that many ids, then off by about 1% of the two weeks' ids.
THETA_LG_K = 14


def id_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith("_id")]


def id_turnover(rows: DataFrame) -> DataFrame:
    """Ids of each id column of ``rows`` that appear or disappear from one week to the next.

    A sketch per column and week stands for its ids, so weeks are compared without their rows.
    """
    rows = rows.where(F.col("date").isNotNull())
    ids = id_columns(rows)
    weeks = (rows.select(F.date_trunc("week", "date").cast("date").alias("week_start"), *[F.col(c).cast("long") for c in ids])
             .unpivot(["week_start"], ids, "column_name", "value")
             .groupBy("column_name", "week_start").agg(F.theta_sketch_agg("value", F.lit(THETA_LG_K)).alias("ids")))
    before = weeks.select("column_name", F.date_add("week_start", 7).alias("week_start"), F.col("ids").alias("ids_before"))

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long")
    none_before = F.col("ids_before").isNull()
    return weeks.join(before, ["column_name", "week_start"], "left").select(
        "column_name", "week_start", size(F.col("ids")).alias("n_ids"),
        F.when(none_before, size(F.col("ids"))).otherwise(size(F.theta_difference("ids", "ids_before"))).alias("n_new"),
        F.when(none_before, F.lit(0)).otherwise(size(F.theta_difference("ids_before", "ids"))).alias("n_gone"))


def weekly_id_turnover(spark: SparkSession, root: str) -> DataFrame:
    """How many advertisers, orders, ad slots and other ids come and go each week."""
    return id_turnover(auctions(spark, root))


WEEKLY_ID_TURNOVER_SQL = "WITH w AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS c, date_trunc('week', date)::DATE AS w, {c} AS v FROM auction_results WHERE date IS NOT NULL"
    for c in ID_COLUMNS) + """)
SELECT c, w, count(v) AS n_ids,
       count(v) FILTER (WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.c = w.c AND b.w = w.w - 7 AND b.v = w.v)) AS n_new,
       (SELECT count(v) FROM w b WHERE b.c = w.c AND b.w = w.w - 7
        AND NOT EXISTS (SELECT 1 FROM w a WHERE a.c = w.c AND a.w = w.w AND a.v = b.v)) AS n_gone
FROM w GROUP BY c, w"""


# ---------------------------------------------------------------- association between columns

PRICE_BANDS = 10
SMALLEST = 1e-9


def price_band(priced: DataFrame) -> Column:
    """The tenth of the rows, from 0, that a row's CPM falls in by the number of rows with a smaller one.

    Each band begins at one price, so ten numbers are enough to tell a row's band.
    """
    ranked = value_counts_ranked(priced, "cpm", [])
    n = F.lit(priced.count())
    starts = ranked.groupBy((F.lit(PRICE_BANDS) * F.col("_lo") / n).cast("int").alias("band")).agg(F.min("cpm").alias("start"))
    band = F.lit(0)
    for row in starts.orderBy("band").collect():
        band = F.when(F.col("cpm") >= F.lit(row["start"]), row["band"]).otherwise(band)
    return band


# Rows that a task counts at once.
COUNTED_ROWS = 500_000


def pair_counts(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``pair, x, y, n``: how many rows hold each two values of each pair of integer columns.

    A task counts its rows with NumPy, many at once, so only their different
    values are shuffled instead of one row for every row and pair.
    """
    columns, most = sorted({c for pair in pairs for c in pair}), COUNTED_ROWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            # Codes of the values, null among them.
            coded = {c: pc.dictionary_encode(table[c].combine_chunks(), null_encoding="encode") for c in columns}
            codes = {c: v.indices.to_numpy().astype(np.int64) for c, v in coded.items()}
            for i, (a, b) in enumerate(pairs):
                x, y = coded[a].dictionary, coded[b].dictionary
                both, n = np.unique(codes[a] * len(y) + codes[b], return_counts=True)
                yield pa.RecordBatch.from_pydict({"pair": pa.array(np.full(len(n), i, np.int32)), "x": x.take(pa.array(both // len(y))),
                                                  "y": y.take(pa.array(both % len(y))), "n": pa.array(n.astype(np.int64))})
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= most:
                yield from counted(held)
                held, size = [], 0
        if size:
            yield from counted(held)

    return (rows.select([F.col(c).cast("long").alias(c) for c in columns]).mapInArrow(count, "pair int, x long, y long, n long")
            .groupBy("pair", "x", "y").agg(F.sum("n").alias("n")))


def associations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Mutual information of every ordered pair of integer ``columns``, in nats; null is a value."""
    spark = rows.sparkSession
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = pair_counts(rows, pairs).groupBy("pair").agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("rows"),
                                        F.sum(F.col("n") * F.log("n")).alias("n_log_n"))
    entropy, distinct, n = {}, {}, 0
    for r in sums.collect():  # one row per pair of columns
        n, pair = r["rows"], pairs[r["pair"]]
        distinct[pair] = r["distinct"]
        entropy[pair] = math.log(n) - r["n_log_n"] / n if r["distinct"] > 1 else 0.0

    def settled(x: float) -> float:
        return x if x >= SMALLEST else 0.0
    out = []
    for a, b in ((a, b) for a in columns for b in columns if a != b and n):
        joint = entropy[(a, b) if (a, b) in entropy else (b, a)]
        shared, own = settled(entropy[a, a] + entropy[b, b] - joint), entropy[b, b]
        out.append((a, b, shared, settled(shared / own) if own else None,
                    settled((distinct[a, a] - 1) * (distinct[b, b] - 1) / (2 * n))))
    return spark.createDataFrame(out, "a string, b string, mutual_information double, explained double, chance double")


def id_association(spark: SparkSession, root: str) -> DataFrame:
    """How much each id column tells about every other and about the price, over trimmed rows."""
    trimmed = trimmed_auctions(auctions(spark, root))
    return associations(trimmed.withColumn("cpm_band", price_band(trimmed)), [*id_columns(trimmed), "cpm_band"])


def _association_sql() -> str:
    columns = [*ID_COLUMNS, "cpm_band"]
    pairs = " UNION ALL ".join(f"SELECT '{a}' AS a, '{b}' AS b, {a} AS x, {b} AS y, count(*) AS n FROM t GROUP BY x, y"
                               for a in columns for b in columns)
    return "WITH" + TRIMMED_ROWS_SQL + f""",
t AS (SELECT *, (10 * (rank() OVER (ORDER BY cpm) - 1)) // count(*) OVER () AS cpm_band FROM trimmed),
h AS (SELECT a, b, -sum(n / s.total * ln(n / s.total)) AS h, count(*) AS d, any_value(s.total) AS total
      FROM ({pairs}), (SELECT count(*) AS total FROM trimmed) s GROUP BY a, b),
m AS (SELECT p.a, p.b, x.h + y.h - p.h AS i, y.h AS hb, y.d AS db, (x.d - 1) * (y.d - 1) / (2 * p.total) AS chance
      FROM h p JOIN h x ON x.a = p.a AND x.b = p.a JOIN h y ON y.a = p.b AND y.b = p.b WHERE p.a <> p.b)
SELECT a, b, CASE WHEN i < 1e-9 THEN 0 ELSE i END, CASE WHEN db > 1 THEN CASE WHEN i < 1e-9 THEN 0 ELSE i / hb END END, chance
FROM m"""


ID_ASSOCIATION_SQL = _association_sql()


# ---------------------------------------------------------------- drift of the model's inputs

def _distances(rows: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """How far the values of each column differ between the rows with and without ``is_test``.

    Categories are compared by their shares; numbers by the greatest distance of their cumulative shares.
    """
    values = (rows.select("is_test", *[F.col(c).cast("double").alias(c) for c in columns])
              .unpivot(["is_test"], columns, "column_name", "value").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count_if(~F.col("is_test")).alias("train"), F.count_if("is_test").alias("test")))
    totals = values.groupBy("column_name").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))
    if kind == "number":
        values = running_totals(values, ["column_name"], [F.asc("value")], {"train_so_far": F.col("train"), "test_so_far": F.col("test")})
        values = values.select("column_name", F.col("train_so_far").alias("train"), F.col("test_so_far").alias("test"))
    # One row per column: small enough to broadcast.
    apart = F.abs(F.try_divide("train", "n_train") - F.try_divide("test", "n_test"))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    measured = (values.join(F.broadcast(totals), "column_name").groupBy("column_name", "n_train", "n_test")
                .agg((F.max(apart) if kind == "number" else F.sum(apart) / 2).alias("drift")))
    return names.join(measured, "column_name", "left").select(
        "column_name", F.lit(kind).alias("kind"), F.coalesce("n_train", F.lit(0)).alias("n_train"),
        F.coalesce("n_test", F.lit(0)).alias("n_test"), "drift")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input and CPM moved between the train and the test period."""
    model, trimmed = fit_feature_model(auctions(spark, root))
    dated = model.transform(trimmed.where(F.col("date").isNotNull())).withColumn("is_test", F.col("date") >= F.lit(DEFAULT.cutoff))
    layout = model.layout
    return _distances(dated, layout.one_hot, "category").unionByName(
        _distances(dated, [*layout.frequency_out, *layout.numeric, "cpm"], "number"))


def _drift_sql() -> str:
    numbers = ["geo_id_freq", "order_id_freq", "ad_unit_id_freq", "measurable_impressions", "cpm"]
    freq = ", ".join(f"count(*) OVER (PARTITION BY {c}) AS {c}_freq" for c in FREQUENCY_COLUMNS)
    return bucketed_sql() + f""",
e AS (SELECT *, date >= DATE '2019-06-23' AS test FROM (SELECT *, {freq} FROM trimmed) WHERE date IS NOT NULL),
k AS (SELECT column_name, value, date >= DATE '2019-06-23' AS test FROM cells JOIN (SELECT row_key AS rk, any_value(date) AS date
      FROM trimmed GROUP BY row_key) ON rk = row_key WHERE date IS NOT NULL AND value IS NOT NULL),
c AS (SELECT column_name, value, count(*) FILTER (WHERE NOT test) AS a, count(*) FILTER (WHERE test) AS b FROM k GROUP BY ALL),
ct AS (SELECT column_name, sum(a) AS na, sum(b) AS nb FROM c GROUP BY ALL),
x AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v, test FROM e WHERE {c} IS NOT NULL" for c in numbers) + """),
gv AS (SELECT column_name, v, count(*) FILTER (WHERE NOT test) AS a, count(*) FILTER (WHERE test) AS b FROM x GROUP BY ALL),
r AS (SELECT column_name, sum(a) OVER w AS a, sum(b) OVER w AS b FROM gv WINDOW w AS (PARTITION BY column_name ORDER BY v)),
rt AS (SELECT column_name, sum(a) AS na, sum(b) AS nb FROM gv GROUP BY ALL)
SELECT column_name, 'category', na::BIGINT, nb::BIGINT, sum(abs(a / na - b / nb)) / 2 FROM c JOIN ct USING (column_name) GROUP BY ALL
UNION ALL
SELECT column_name, 'number', na::BIGINT, nb::BIGINT, max(abs(a / na - b / nb)) FROM r JOIN rt USING (column_name) GROUP BY ALL"""


FEATURE_DRIFT_SQL = _drift_sql()
