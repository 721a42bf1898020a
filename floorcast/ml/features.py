"""The reserve-price feature pipeline and its column layout.

Feature vector, in order: one-hot vectors of the low-cardinality ids (table
order), the one-hot vector of the bucketed advertiser, the min-max scaled
frequency encodings of region, ad unit and order, and the standard-scaled
measurable impressions.  Nothing here reads revenue, so the
fitted pipeline scores rows whose revenue is unknown.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (MinMaxScaler, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler,
                                VectorSizeHint)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from floorcast.config import DEFAULT, PriceConfig
from floorcast.ml.stages import FrequencyEncoder, NullableStdScaler, RareCategoryBucketer
from floorcast.operators.profiling import LOW

BUCKET_SUFFIX = "_bucket"


@dataclass(frozen=True)
class FeatureLayout:
    """Which columns feed which block of the feature vector."""

    low: list[str]
    bucketed: str
    frequency: list[str]
    numeric: list[str]

    @property
    def bucket_col(self) -> str:
        return self.bucketed + BUCKET_SUFFIX

    @property
    def one_hot(self) -> list[str]:
        return self.low + [self.bucket_col]

    @property
    def frequency_out(self) -> list[str]:
        return [f"{c}_freq" for c in self.frequency]

    @property
    def numeric_out(self) -> list[str]:
        return [f"{c}_scaled" for c in self.numeric]

    def to_dict(self) -> dict:
        return asdict(self)


def feature_layout(columns: list[str], roles: dict[str, str], cfg: PriceConfig = DEFAULT) -> FeatureLayout:
    """Columns of each block: one-hot ids by their role, the others as configured, so a small table keeps the layout."""
    low = [c for c in columns if roles.get(c) == LOW]
    return FeatureLayout(low=low, bucketed=cfg.advertiser, frequency=[c for c in columns if c in cfg.frequency_columns],
                         numeric=[cfg.measurable])


def feature_pipeline(layout: FeatureLayout, cfg: PriceConfig = DEFAULT) -> Pipeline:
    """Unfitted pipeline producing ``features`` from auction columns."""
    stages = [
        FrequencyEncoder(inputCols=layout.frequency, outputCols=layout.frequency_out),
        RareCategoryBucketer(inputCol=layout.bucketed, outputCol=layout.bucket_col, minPct=cfg.rare_share_pct),
        StringIndexer(inputCols=layout.one_hot, outputCols=[f"{c}_idx" for c in layout.one_hot],
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in layout.one_hot],
                      outputCols=[f"{c}_ohe" for c in layout.one_hot], dropLast=True),
        VectorAssembler(inputCols=layout.frequency_out, outputCol="minmax_input"),
        MinMaxScaler(inputCol="minmax_input", outputCol="minmax_features"),
        VectorSizeHint(inputCol="minmax_features", size=len(layout.frequency), handleInvalid="error"),
        NullableStdScaler(inputCols=layout.numeric, outputCols=layout.numeric_out),
        # The trees need a number: a missing numeric input enters the model as 0.
        SQLTransformer(statement="SELECT *, " + ", ".join(
            f"coalesce(`{c}`, 0D) AS `{c}_filled`" for c in layout.numeric_out) + " FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_ohe" for c in layout.one_hot] + ["minmax_features"]
                        + [f"{c}_filled" for c in layout.numeric_out], outputCol="features"),
    ]
    return Pipeline(stages=stages)


def stage(model: PipelineModel, cls):
    return next(s for s in model.stages if isinstance(s, cls))


def features_array(layout: FeatureLayout, col: str = "features") -> Column:
    """The feature vector as ``array<double>``, with a missing numeric input shown as null."""
    arr = vector_to_array(F.col(col))
    head = F.slice(arr, 1, F.size(arr) - len(layout.numeric))
    return F.concat(head, F.array(*[F.col(c) for c in layout.numeric_out]))


def one_hot_widths(model: PipelineModel, layout: FeatureLayout) -> dict[str, int]:
    """Width of each one-hot block: the number of indexed values (the unknown slot is dropped)."""
    from pyspark.ml.feature import StringIndexerModel
    labels = stage(model, StringIndexerModel).labelsArray
    return {c: len(l) for c, l in zip(layout.one_hot, labels)}


def scaled_label(cpm: Column, std: float | None) -> Column:
    """``cpm / std``, or 0 when the deviation is 0 or undefined."""
    usable = std is not None and std == std and std != 0
    return cpm / F.lit(std) if usable else cpm * F.lit(0.0)
