"""Each risk model fitted on the training customers, saved, and applied to all labelled ones.

The functions take the labelled and split customer table, materialised, so that
several models can share one labelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators import models
from riskspark.plans.risk_table import materialise


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def logistic_scores(labelled: DataFrame, path: str) -> DataFrame:
    """Logistic regression on the numeric customer features."""
    data, features = models.model_features(labelled)
    model = models.fit_logistic(_train(data), features)
    model.write().overwrite().save(path)
    return models.score(model, data)


def boosted_scores(labelled: DataFrame, path: str) -> DataFrame:
    """Gradient-boosted trees on the numeric customer features."""
    data, features = models.model_features(labelled, log_rfm=False)
    model = models.fit_gbt(_train(data), features)
    model.write().overwrite().save(path)
    return models.score(model, data)


def scorecard_scores(labelled: DataFrame, path: str) -> DataFrame:
    """Logistic regression on Weight-of-Evidence encoded attributes, with scorecard points as ``score``.

    The encodings come from the training customers alone, so test customers are
    scored with encodings they did not shape.
    """
    woe = materialise(models.woe_table(_train(labelled)))
    encoded, features = models.woe_encode(labelled, woe)
    model = models.fit_logistic(_train(encoded), features)
    model.write().overwrite().save(path)
    return models.score(model, encoded, models.scorecard_points().alias("score"))
