"""The reserve-price model: fitted features, boosted trees and price statistics.

A saved model is a folder holding the fitted feature pipeline, the tree
ensemble and ``state.json`` (roles, trim threshold, target moments, layout,
training parameters), so scoring needs no refit and no revenue column.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.config import DEFAULT, PriceConfig
from floorcast.ml.boosting import BoostedTrees, BoostedTreesModel
from floorcast.ml.features import FeatureLayout, feature_layout, feature_pipeline, scaled_label
from floorcast.operators import trimming
from floorcast.operators.profiling import infer_roles

log = logging.getLogger(__name__)

# Boosting settings in tree-library terms (trees, depth, learning rate, bins, seed):
# the full production setting and a quicker exploratory one.
FULL_TREES = {"n_estimators": 250, "max_depth": 6, "learning_rate": 0.3, "max_bin": 256, "random_state": 42}
QUICK_TREES = {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.3, "max_bin": 256, "random_state": 42}

_ACCEPTED = {"n_estimators", "max_depth", "learning_rate", "max_bin", "random_state"}


def gbt_regressor(params: dict, features: str = "features", label: str = "label") -> BoostedTrees:
    """Boosted trees configured from tree-library style parameters."""
    unknown = set(params) - _ACCEPTED
    if unknown:
        raise ValueError(f"unsupported boosting parameters: {sorted(unknown)}")
    p = {**FULL_TREES, **params}
    return BoostedTrees(featuresCol=features, labelCol=label, maxIter=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
                        stepSize=float(p["learning_rate"]), maxBins=int(p["max_bin"]), seed=int(p["random_state"]))


@dataclass
class PriceState:
    roles: dict
    layout: dict
    threshold: float | None
    cpm_mean: float | None
    cpm_std: float | None
    cutoff: str
    run_id: str | None = None
    params: dict = field(default_factory=dict)


@dataclass
class FeatureModel:
    """Fitted feature pipeline plus the statistics that define trimming and the label."""

    pipeline: PipelineModel
    state: PriceState

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(**self.state.layout)

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(rows)

    def with_label(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("label", scaled_label(F.col("cpm"), self.state.cpm_std))


def fit_feature_model(auctions: DataFrame, cfg: PriceConfig = DEFAULT,
                      threshold: float | None = None) -> tuple[FeatureModel, DataFrame]:
    """Fit the feature pipeline on trimmed rows; return it and the trimmed rows.

    Roles come from the whole table; the threshold from all CPM values; every
    fitted table and statistic from the trimmed rows only.  Each stage reads just the
    columns it needs, which takes less time than caching whole rows.
    """
    roles = infer_roles(auctions, cfg)
    priced = trimming.with_cpm(auctions, cfg)
    t = trimming.cpm_threshold(priced, cfg.trim_quantile) if threshold is None else threshold
    trimmed = trimming.trim_outliers(priced, t)
    moments = trimmed.agg(F.avg("cpm"), F.stddev_samp("cpm")).first()
    layout = feature_layout(auctions.columns, roles, cfg)
    pipeline = feature_pipeline(layout, cfg).fit(trimmed)
    state = PriceState(roles=roles, layout=layout.to_dict(), threshold=t, cpm_mean=moments[0],
                       cpm_std=moments[1], cutoff=cfg.cutoff.isoformat())
    return FeatureModel(pipeline, state), trimmed


@dataclass
class PriceModel:
    """Feature model and fitted trees; predictions are in scaled units and CPM."""

    features: FeatureModel
    trees: BoostedTreesModel

    @property
    def state(self) -> PriceState:
        return self.features.state

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` (scaled) and ``predicted_cpm`` to ``rows``."""
        scored = self.trees.transform(self.features.transform(rows))
        std = self.state.cpm_std
        return scored.withColumn("predicted_cpm", F.col("prediction") * F.lit(std).cast("double"))

    def save(self, path: str) -> None:
        self.features.pipeline.write().overwrite().save(f"{path}/features")
        self.trees.write().overwrite().save(f"{path}/trees")
        spark = SparkSession.active()
        state = json.dumps(self.state.__dict__, sort_keys=True, default=str)
        spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").text(f"{path}/state")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        state = json.loads(spark.read.text(f"{path}/state").first()[0])
        pipeline = PipelineModel.read().session(spark).load(f"{path}/features")
        trees = BoostedTreesModel.read().session(spark).load(f"{path}/trees")
        return cls(FeatureModel(pipeline, PriceState(**state)), trees)


# Most training rows in one partition.
ROWS_PER_PARTITION = 250_000


def spread_for_training(rows: DataFrame) -> DataFrame:
    """Deal the training rows evenly over all cores.

    Every boosting iteration runs one job per tree level over the training
    rows; rows inherited from a scan of few large files would leave most cores
    idle in every one of them.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(1, -(-rows.count() // (cores * ROWS_PER_PARTITION))))


def run_id_at(ts: dt.datetime) -> str:
    """``model_YYYY_MM_DD_HH_MM_SS`` for a run started at ``ts``."""
    return ts.strftime("model_%Y_%m_%d_%H_%M_%S")


@dataclass
class TrainingResult:
    """A trained model and, if it was evaluated, its scored test rows, which stay cached until the caller releases them."""

    model: PriceModel
    n_train: int
    test_scores: DataFrame | None = None
    rmse: float | None = None
    n_test: int | None = None


def train_price_model(auctions: DataFrame, params: dict | None = None, cfg: PriceConfig = DEFAULT,
                      started: dt.datetime | None = None, fit_scope: str = "kept", evaluate: bool = True) -> TrainingResult:
    """Trim, build features, split by date, fit boosted trees and, to ``evaluate`` them, score the test rows.

    ``fit_scope="kept"`` fits the threshold, encoders and scalers on all kept
    rows, test period included; ``fit_scope="train"`` fits them on the
    train period only, so nothing about the test rows leaks into the model,
    and test rows are trimmed at the train-period threshold.
    """
    if fit_scope not in ("kept", "train"):
        raise ValueError(f"fit_scope must be 'kept' or 'train', not {fit_scope!r}")
    started = started or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    params = {**FULL_TREES, **(params or {})}
    cutoff = F.lit(cfg.cutoff)
    if fit_scope == "train":
        features, fitted_rows = fit_feature_model(auctions.where(F.col(cfg.date) < cutoff), cfg)
        test_rows = trimming.trim_outliers(
            trimming.with_cpm(auctions.where(F.col(cfg.date) >= cutoff), cfg), features.state.threshold)
        trimmed = fitted_rows.unionByName(test_rows)
    else:
        features, trimmed = fit_feature_model(auctions, cfg)
    data = features.with_label(features.transform(trimmed.where(F.col(cfg.date) < cutoff)))
    train = spread_for_training(data.select("features", "label")).persist()
    n_train = train.count()
    regressor = gbt_regressor(params)
    trees = regressor.fit(train)
    train.unpersist()
    features.state.run_id = run_id_at(started)
    features.state.params = params
    model = PriceModel(features, trees)
    log.info("trained %s on %d rows: %s", features.state.run_id, n_train,
             {p.name: v for p, v in regressor.extractParamMap().items()})
    if not evaluate:
        return TrainingResult(model, n_train)
    test = trimmed.where(F.col(cfg.date) >= cutoff)
    scored = model.score(test).select(*trimmed.columns, "prediction", "predicted_cpm",
                                      F.lit(features.state.run_id).alias("run_id")).persist()
    err = F.col("prediction") - F.col("label")
    stats = (scored.withColumn("label", scaled_label(F.col("cpm"), features.state.cpm_std))
             .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")).first())
    return TrainingResult(model, n_train, scored, stats["rmse"], stats["n"])
