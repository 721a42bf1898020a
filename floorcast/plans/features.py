"""Feature jobs: each block of the model's feature vector, and the full build.

Every job fits the feature pipeline on the trimmed auction rows and reports
one block in long or array form, so the encoders can be checked one by one.
"""

from __future__ import annotations

import json

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.config import DEFAULT
from floorcast.ml.features import features_array, one_hot_widths, scaled_label, stage
from floorcast.ml.price_model import FeatureModel, fit_feature_model
from floorcast.ml.stages import NullableStdScaler
from floorcast.operators.trimming import trimmed_auctions
from floorcast.session import new_work_dir
from floorcast.sources.tables import auctions
from floorcast.sql import TRIMMED_ROWS_SQL


def _trimmed_and_fitted(spark: SparkSession, root: str) -> tuple[FeatureModel, DataFrame]:
    return fit_feature_model(auctions(spark, root))


def _fitted(spark: SparkSession, root: str) -> tuple[FeatureModel, DataFrame]:
    model, trimmed = _trimmed_and_fitted(spark, root)
    return model, model.transform(trimmed)


def string_index(spark: SparkSession, root: str) -> DataFrame:
    """Index of each one-hot column's values by descending frequency among trimmed rows."""
    model, rows = _fitted(spark, root)
    layout = model.layout
    labels = stage(model.pipeline, StringIndexerModel).labelsArray
    index = spark.createDataFrame(
        [(c, int(v), i, len(ls)) for c, ls in zip(layout.one_hot, labels) for i, v in enumerate(ls)],
        "column_name string, value bigint, idx int, k int")
    counts = (rows.select(*[F.col(c).cast("long").alias(c) for c in layout.one_hot])
              .unpivot([], layout.one_hot, "column_name", "value").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return counts.join(F.broadcast(index), ["column_name", "value"]).select("column_name", "value", "n", "idx", "k")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Per trimmed row and one-hot column: block width and hot position (null when all zeros)."""
    model, rows = _fitted(spark, root)
    layout = model.layout
    widths = one_hot_widths(model.pipeline, layout)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(widths[c]).alias("width"),
                        F.col(f"{c}_idx").cast("int").alias("idx")) for c in layout.one_hot]
    return (rows.select("row_key", F.explode(F.array(*entries)).alias("e"))
            .select("row_key", "e.column_name", "e.width",
                    F.when(F.col("e.idx") < F.col("e.width"), F.col("e.idx")).alias("hot_pos")))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled frequency encodings, one row per trimmed row and column."""
    model, rows = _fitted(spark, root)
    names = model.layout.frequency_out
    arr = vector_to_array(F.col("minmax_features"))
    entries = [F.struct(F.lit(n).alias("column_name"), arr[i].alias("value")) for i, n in enumerate(names)]
    return rows.select("row_key", F.explode(F.array(*entries)).alias("e")).select("row_key", "e.column_name", "e.value")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Measurable impressions divided by their sample standard deviation over trimmed rows."""
    rows, c = trimmed_auctions(auctions(spark, root)), DEFAULT.measurable
    scaler = NullableStdScaler(inputCols=[c], outputCols=["scaled"]).fit(rows)
    return scaler.transform(rows).select("row_key", c, "scaled")


def scale_target(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed CPM divided by its sample standard deviation: the training label."""
    trimmed = trimmed_auctions(auctions(spark, root))
    std = trimmed.agg(F.stddev_samp("cpm")).first()[0]
    return trimmed.select("row_key", "cpm", scaled_label(F.col("cpm"), std).alias("label"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The full feature vector of every trimmed row, as an array."""
    model, rows = _fitted(spark, root)
    return rows.select("row_key", features_array(model.layout).alias("features"))


def features_long(spark: SparkSession, root: str) -> DataFrame:
    """Every trimmed row's feature vector flattened to one row per position."""
    model, rows = _fitted(spark, root)
    return rows.select("row_key", F.posexplode(features_array(model.layout)).alias("pos", "value"))


def build_features(rows: DataFrame, model: FeatureModel) -> DataFrame:
    """Feature rows ``row_key, date, features, label`` from trimmed rows."""
    return (model.with_label(model.transform(rows))
            .select("row_key", "date", features_array(model.layout).alias("features"), "label"))


def auction_feature_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trimmed rows with feature vector and scaled label; the fitted state is saved to ``out``."""
    model, trimmed = _trimmed_and_fitted(spark, root)
    out = out or new_work_dir(spark, "feature_state")
    model.pipeline.write().overwrite().save(f"{out}/features")
    save_feature_state(model, out)
    return build_features(trimmed, model)


def save_feature_state(model: FeatureModel, out: str) -> None:
    """Write the statistics that define trimming, roles and the label beside the pipeline."""
    spark = SparkSession.active()
    state = json.dumps(model.state.__dict__, sort_keys=True, default=str)
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").text(f"{out}/state")


# Result SQL.  One-hot columns follow the data: ids with 2..15 distinct values
# (null counted) other than the advertiser, plus the bucketed advertiser.
ID_COLUMNS = ["site_id", "ad_type_id", "geo_id", "device_category_id", "advertiser_id", "order_id",
              "line_item_type_id", "os_id", "integration_type_id", "monetization_channel_id", "ad_unit_id"]
FREQUENCY_COLUMNS = ["geo_id", "order_id", "ad_unit_id"]


def bucketed_sql() -> str:
    candidates = [c for c in ID_COLUMNS if c != "advertiser_id"] + ["advertiser_id_bucket"]
    return "WITH" + TRIMMED_ROWS_SQL + """,
g AS (SELECT advertiser_id, count(*) AS n FROM trimmed GROUP BY advertiser_id),
f AS (SELECT advertiser_id FROM g
      WHERE ((20000 * n + (SELECT sum(n) FROM g)) // (2 * (SELECT sum(n) FROM g)))::DOUBLE / 100 > 1),
b AS (SELECT trimmed.*, CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.advertiser_id IS NOT DISTINCT FROM trimmed.advertiser_id)
                             THEN advertiser_id ELSE 0 END AS advertiser_id_bucket FROM trimmed),
roles AS (""" + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM (SELECT DISTINCT {c} FROM auction_results)) AS n_distinct"
        for c in ID_COLUMNS) + """),
one_hot AS (SELECT column_name FROM roles WHERE n_distinct BETWEEN 2 AND 15 AND column_name <> 'advertiser_id'
            UNION ALL SELECT 'advertiser_id_bucket'),
cells AS (SELECT * FROM (""" + "\n  UNION ALL ".join(
        f"SELECT row_key, '{c}' AS column_name, {c}::BIGINT AS value FROM b" for c in candidates) + """)
          WHERE column_name IN (SELECT column_name FROM one_hot)),
idx AS (
  SELECT column_name, value, n,
         (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value::VARCHAR) - 1)::INT AS idx,
         (count(*) OVER (PARTITION BY column_name))::INT AS k
  FROM (SELECT column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY column_name, value))"""


STRING_INDEX_SQL = bucketed_sql() + "\nSELECT column_name, value, n, idx, k FROM idx"

ONE_HOT_ENCODE_SQL = bucketed_sql() + """,
widths AS (SELECT column_name, coalesce(max(k), 0) AS k FROM one_hot LEFT JOIN idx USING (column_name) GROUP BY column_name)
SELECT cells.row_key, cells.column_name, widths.k AS width, idx.idx AS hot_pos
FROM cells JOIN widths USING (column_name) LEFT JOIN idx ON idx.column_name = cells.column_name AND idx.value = cells.value"""


def _frequency_sql() -> str:
    return "WITH" + TRIMMED_ROWS_SQL + """,
enc AS (SELECT row_key, """ + ", ".join(
        f"count(*) OVER (PARTITION BY {c}) AS {c}_freq" for c in FREQUENCY_COLUMNS) + " FROM trimmed)"


MINMAX_SCALE_SQL = _frequency_sql() + "\n" + "UNION ALL\n".join(
    f"""SELECT row_key, '{c}_freq' AS column_name,
       CASE WHEN max({c}_freq) OVER () = min({c}_freq) OVER () THEN 0.5
            ELSE ({c}_freq - min({c}_freq) OVER ())::DOUBLE / (max({c}_freq) OVER () - min({c}_freq) OVER ()) END AS value
FROM enc
""" for c in FREQUENCY_COLUMNS)

STANDARD_SCALE_SQL = ("WITH" + TRIMMED_ROWS_SQL + """,
s AS (SELECT stddev_samp(measurable_impressions) AS s FROM trimmed)
SELECT row_key, measurable_impressions,
       CASE WHEN measurable_impressions IS NULL THEN NULL
            WHEN s.s IS NULL OR s.s = 0 THEN 0.0 ELSE measurable_impressions / s.s END AS scaled
FROM trimmed, s""")

SCALE_TARGET_SQL = ("WITH" + TRIMMED_ROWS_SQL + """,
s AS (SELECT stddev_samp(cpm) AS s FROM trimmed)
SELECT row_key, cpm, CASE WHEN s.s IS NULL OR s.s = 0 THEN 0.0 ELSE cpm / s.s END AS label FROM trimmed, s""")


# The encoders know the train period only.
UNSEEN_CATEGORY_SHARE_SQL = """WITH train_rows AS (SELECT * FROM auction_results WHERE date < DATE '2019-06-23'),
""" + bucketed_sql().removeprefix("WITH").replace("FROM auction_results", "FROM train_rows") + """,
s AS (SELECT a.*, CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.advertiser_id IS NOT DISTINCT FROM a.advertiser_id)
                       THEN a.advertiser_id ELSE 0 END AS advertiser_id_bucket
      FROM auction_results a WHERE a.date >= DATE '2019-06-23'),
scells AS (SELECT * FROM (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::BIGINT AS value, {c.removesuffix('_bucket')} IS NULL AS missing FROM s"
    for c in [c for c in ID_COLUMNS if c != "advertiser_id"] + ["advertiser_id_bucket"]) + """)
           WHERE column_name IN (SELECT column_name FROM one_hot)),
onehot AS (
  SELECT column_name, 'one_hot' AS block, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
         count(*) FILTER (WHERE NOT missing AND NOT EXISTS (
             SELECT 1 FROM idx WHERE idx.column_name = scells.column_name AND idx.value = scells.value)) AS n_unknown
  FROM scells GROUP BY column_name),
freq AS (""" + "\n  UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, 'frequency' AS block, count(*) AS n_rows,
         count(*) FILTER (WHERE {c} IS NULL) AS n_missing,
         count(*) FILTER (WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trimmed t WHERE t.{c} = s.{c})) AS n_unknown
  FROM s""" for c in FREQUENCY_COLUMNS) + """)
SELECT column_name, block, n_rows, n_missing, n_unknown, n_unknown / n_rows AS share
FROM (SELECT * FROM onehot UNION ALL SELECT * FROM freq)"""
