"""Custom pipeline stages for the reserve-price features.

Each is an MLlib ``Estimator``/``Model`` pair that can sit in a
``pyspark.ml.Pipeline`` and be saved with the rest of the fitted pipeline.
Fitting is a Spark aggregation; transforming is a join or a native column
expression, never a Python UDF.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.operators.categories import BROADCAST_ROWS, category_share, frequent_values
from floorcast.session import pinned


# ---------------------------------------------------------------- frequency encoding

class FrequencyEncoder(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace each id by the number of fitting rows holding it (null is a value).

    Values not seen at fit time encode to ``unseenCount`` (0 by default).
    All columns are counted in one pass over an unpivoted ``(column, value)``
    table, combined map-side, so a value holding most rows costs one row per
    task before the shuffle.
    """

    unseenCount = Param(Params._dummy(), "unseenCount", "count given to values unseen at fit time",
                        typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, unseenCount=0):
        super().__init__()
        self._setDefault(unseenCount=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FrequencyEncoderModel":
        cols = self.getInputCols()
        long_df = (dataset.select(*[F.col(c).cast("long").alias(c) for c in cols])
                   .unpivot([], cols, "column_name", "value"))
        # Materialised so the fitted model no longer depends on the fitting rows.
        table = pinned(long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        sizes = {r["column_name"]: r["rows"] for r in
                 table.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows")).collect()}
        model = FrequencyEncoderModel(tables={"counts": table}, sizesJson=json.dumps(sizes))
        return self._copyValues(model)


class TablesWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession,
                                         extraMetadata={"tables": sorted(self.instance.tables)})
        for name, table in self.instance.tables.items():
            table.write.mode("overwrite").parquet(f"{path}/tables/{name}")


class TablesReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        spark = self.sparkSession if isinstance(self.sparkSession, SparkSession) else SparkSession.active()
        tables = {n: spark.read.parquet(f"{path}/tables/{n}") for n in meta["tables"]}
        instance = self.cls(tables=tables)
        instance._resetUid(meta["uid"])
        DefaultParamsReader.getAndSetParams(instance, meta)
        return instance


class FrequencyEncoderModel(Model, HasInputCols, HasOutputCols, MLReadable, MLWritable):
    """Fitted counts: one ``(column_name, value, n)`` table covering every input column."""

    unseenCount = FrequencyEncoder.unseenCount
    sizesJson = Param(Params._dummy(), "sizesJson", "rows of each column's count table, as JSON",
                      typeConverter=TypeConverters.toString)
    broadcastRows = Param(Params._dummy(), "broadcastRows", "largest count table joined by broadcast",
                          typeConverter=TypeConverters.toInt)

    def __init__(self, tables: dict[str, DataFrame] | None = None, sizesJson: str = "{}"):
        super().__init__()
        self._setDefault(unseenCount=0, sizesJson="{}", broadcastRows=BROADCAST_ROWS)
        self._set(sizesJson=sizesJson)
        self.tables = dict(tables or {})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes = json.loads(self.getOrDefault(self.sizesJson))
        limit = self.getOrDefault(self.broadcastRows)
        counts = self.tables["counts"]
        out = dataset
        for c, o in zip(self.getInputCols(), self.getOutputCols()):
            t = counts.where(F.col("column_name") == c).select(F.col("value").alias("_fv"), F.col("n").alias("_fn"))
            # Size known from fitting: broadcast small tables, shuffle-join (with skew handling) the rest.
            t = F.broadcast(t) if sizes.get(c, limit + 1) <= limit else t
            out = (out.join(t, out[c].cast("long").eqNullSafe(t["_fv"]), "left")
                   .withColumn(o, F.coalesce(F.col("_fn"), F.lit(self.getOrDefault(self.unseenCount))).cast("long"))
                   .drop("_fv", "_fn"))
        return out

    def write(self) -> MLWriter:
        return TablesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return TablesReader(cls)


# ---------------------------------------------------------------- rare-value bucketing

class RareCategoryBucketer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Keep values whose rounded share of fitting rows is above ``minPct``; map the rest to ``other``.

    The kept set has at most ``100 / minPct`` values, so it is stored in the
    stage's parameters and applied as a broadcast lookup.
    """

    inputCol = Param(Params._dummy(), "inputCol", "input column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)
    minPct = Param(Params._dummy(), "minPct", "share in percent a value must exceed",
                   typeConverter=TypeConverters.toFloat)
    other = Param(Params._dummy(), "other", "value given to rare categories", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, minPct=1.0, other=0):
        super().__init__()
        self._setDefault(minPct=1.0, other=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RareCategoryBucketerModel":
        c = self.getOrDefault(self.inputCol)
        share = category_share(dataset, c)
        kept = [r[c] for r in frequent_values(share, c, self.getOrDefault(self.minPct)).collect()]
        model = RareCategoryBucketerModel(keptJson=json.dumps(kept))
        return self._copyValues(model)


class RareCategoryBucketerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted set of frequent values (null included when it was frequent)."""

    inputCol = RareCategoryBucketer.inputCol
    outputCol = RareCategoryBucketer.outputCol
    minPct = RareCategoryBucketer.minPct
    other = RareCategoryBucketer.other
    keptJson = Param(Params._dummy(), "keptJson", "frequent values as a JSON list",
                     typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, keptJson="[]"):
        super().__init__()
        self._setDefault(minPct=1.0, other=0, keptJson="[]")
        self._set(**self._input_kwargs)

    def kept(self) -> list:
        return json.loads(self.getOrDefault(self.keptJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        c, o = self.getOrDefault(self.inputCol), self.getOrDefault(self.outputCol)
        kept = self.kept()
        dtype = dataset.schema[c].dataType
        values = [v for v in kept if v is not None]
        hit = F.col(c).isin(values) if values else F.lit(False)
        if None in kept:
            hit = hit | F.col(c).isNull()
        return dataset.withColumn(o, F.when(hit, F.col(c)).otherwise(F.lit(self.getOrDefault(self.other)).cast(dtype)))


# ---------------------------------------------------------------- null-aware std scaling

class NullableStdScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Divide by the sample standard deviation of non-null values, without centring.

    Nulls stay null; a column whose deviation is 0 or undefined scales to 0.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "NullableStdScalerModel":
        cols = self.getInputCols()
        row = dataset.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
        stds = [row[c] for c in cols]
        return self._copyValues(NullableStdScalerModel(stdsJson=json.dumps(stds)))


class NullableStdScalerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted per-column sample standard deviations."""

    stdsJson = Param(Params._dummy(), "stdsJson", "standard deviations as a JSON list",
                     typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, stdsJson="[]"):
        super().__init__()
        self._setDefault(stdsJson="[]")
        self._set(**self._input_kwargs)

    def stds(self) -> list:
        return json.loads(self.getOrDefault(self.stdsJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for c, o, s in zip(self.getInputCols(), self.getOutputCols(), self.stds()):
            x = F.col(c).cast("double")
            usable = s is not None and s == s and s != 0
            scaled = x / F.lit(s) if usable else x * F.lit(0.0)
            out = out.withColumn(o, F.when(x.isNotNull(), scaled))
        return out
