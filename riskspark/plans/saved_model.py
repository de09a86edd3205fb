"""The fitted risk labelling and risk model, kept so that new data can be scored without fitting again."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import models
from riskspark.operators.risk import risk_label
from riskspark.operators.segment import KMeansModel, Segmentation, Standardizer
from riskspark.plans.risk_table import RiskLabelling, materialise
from riskspark.session import finished_folders


@dataclass(frozen=True)
class RiskModel:
    """Feature scaling, cluster means and the high-risk cluster, with the model that predicts its members."""

    segmentation: Segmentation
    high_risk_cluster: int
    classifier: PipelineModel

    def score(self, features: DataFrame) -> DataFrame:
        """``features`` (one row per customer) with ``is_high_risk`` and ``risk_probability``.

        Both are null for customers without a Recency.
        """
        labelled = self.segmentation.assign(features, "Cluster")
        labelled = labelled.withColumn("is_high_risk", risk_label(F.col("Cluster"), self.high_risk_cluster))
        inputs, names = models.model_features(labelled)
        scored = models.predict_probability(self.classifier, inputs.fillna(0.0, subset=names))
        probability = F.when(F.col("Recency").isNotNull(), F.col("risk_probability"))
        return scored.withColumn("risk_probability", probability).drop("Cluster", *names)


def fit_risk_model(labelling: RiskLabelling) -> RiskModel:
    """The labelling, and a logistic regression of its label on the training customers."""
    labelled = models.train_test_split(labelling.customers.where(F.col("is_high_risk").isNotNull()))
    train, features = models.model_features(materialise(labelled.where(F.col("split") == "train")))
    return RiskModel(labelling.segmentation, labelling.high_risk_cluster, models.fit_logistic(train, features))


def save_risk_model(spark: SparkSession, model: RiskModel, root: str) -> None:
    """Add a saved model to the folder ``root``; earlier ones stay.

    The classifier is written first. The small file that names it comes last, so a
    save that was cut short is never loaded.
    """
    name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    model.classifier.save(f"{root}/classifier-{name}")
    parts = {
        "scaler": asdict(model.segmentation.scaler),
        "clusters": asdict(model.segmentation.model),
        "high_risk_cluster": model.high_risk_cluster,
        "classifier": f"classifier-{name}",
    }
    spark.createDataFrame([(json.dumps(parts),)], "value string").coalesce(1).write.text(f"{root}/model-{name}")


def load_risk_model(spark: SparkSession, root: str) -> RiskModel | None:
    """The model saved last in ``root``, or None."""
    saved = [path for path in finished_folders(spark, root) if "/model-" in path]
    if not saved:
        return None
    parts = json.loads(spark.read.text(saved[-1]).first()["value"])
    scaler, clusters = ({k: _tuples(v) for k, v in parts[name].items()} for name in ("scaler", "clusters"))
    classifier = PipelineModel.load(f"{root}/{parts['classifier']}")
    return RiskModel(Segmentation(KMeansModel(**clusters), Standardizer(**scaler)), parts["high_risk_cluster"], classifier)


def _tuples(value):
    return tuple(map(_tuples, value)) if isinstance(value, list) else value
