"""Risk models trained on the labelled customer table.

* a reproducible train/test split from a keyed hash of the customer id;
* logistic regression and gradient-boosted trees (Spark MLlib), fitted on the
  training customers only, scoring every labelled customer;
* a confusion matrix of the logistic model on the test customers;
* Weight of Evidence / Information Value of the categorical attributes, and a
  scorecard: logistic regression on WoE-encoded attributes, turned into points.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.joins import join_checked
from riskspark.operators.segment import hashed_uniform
from riskspark.schema import CUSTOMER_ID, LATEST_ATTRIBUTES

LABEL = "is_high_risk"


def train_test_split(customers: DataFrame, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """``split`` = 'test' or 'train' from a hash of (seed, customer id) alone.

    Reruns, partitioning and added customers never move a customer.
    """
    u = hashed_uniform(seed, "split", CUSTOMER_ID)
    return customers.withColumn("split", F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def model_features(customers: DataFrame, log_rfm: bool = True) -> tuple[DataFrame, list[str]]:
    """Numeric model inputs; avg_amount null becomes 0; Frequency and Monetary optionally logged."""
    cols = {
        "f_total_amount": F.col("total_amount").cast("double"),
        "f_avg_amount": F.coalesce(F.col("avg_amount"), F.lit(0.0)),
        "f_std_amount": F.col("std_amount").cast("double"),
        "f_transaction_count": F.col("transaction_count").cast("double"),
        "f_recency": F.col("Recency").cast("double"),
    }
    if log_rfm:
        cols["f_log_frequency"] = F.log1p(F.col("Frequency").cast("double"))
        cols["f_log_monetary"] = F.log1p(F.col("Monetary"))
    else:
        cols["f_frequency"] = F.col("Frequency").cast("double")
        cols["f_monetary"] = F.col("Monetary").cast("double")
    return customers.withColumns(cols), list(cols)


def _probability(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("risk_probability", vector_to_array("probability")[1])


def fit_logistic(train: DataFrame, features: list[str]) -> PipelineModel:
    """Features standardised on the training rows, then logistic regression."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=200, regParam=0.0),
        ]
    )
    return pipeline.fit(train.withColumn(LABEL, F.col(LABEL).cast("double")))


def fit_gbt(train: DataFrame, features: list[str], seed: int = 42) -> PipelineModel:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=60, maxDepth=4, seed=seed),
        ]
    )
    return pipeline.fit(train.withColumn(LABEL, F.col(LABEL).cast("double")))


def score(model: PipelineModel, customers: DataFrame, *more: Column) -> DataFrame:
    """CustomerId, split, is_high_risk, risk_probability and ``more`` columns of every row."""
    scored = _probability(model.transform(customers.withColumn(LABEL, F.col(LABEL).cast("double"))))
    return scored.select(
        CUSTOMER_ID, "split", F.col(LABEL).cast("int").alias(LABEL), "risk_probability", *more
    )


def predict_probability(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Every input column plus risk_probability; needs only the model's feature columns, no label."""
    return _probability(model.transform(customers)).drop("_raw", "features", "rawPrediction", "probability", "prediction")


def model_explanation(model: PipelineModel, features: list[str], name: str) -> list[tuple]:
    """(model, feature, weight, rank) per input feature of a fitted pipeline.

    For logistic regression the weight is the coefficient on the standardised
    feature (signed; its size compares across features); for tree ensembles it
    is the feature importance (non-negative, summing to 1 when the trees
    split). Rank 1 is the largest absolute weight, ties to the earlier feature.
    Only one number per feature leaves the fitted model.
    """
    last = model.stages[-1]
    if hasattr(last, "coefficients"):
        weights = [float(w) for w in last.coefficients.toArray()]
    elif hasattr(last, "featureImportances"):
        weights = [float(w) for w in last.featureImportances.toArray()]
    else:
        raise ValueError(f"no per-feature weights in {type(last).__name__}")
    order = sorted(range(len(features)), key=lambda i: (-abs(weights[i]), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(name, features[i], weights[i], rank[i]) for i in range(len(features))]


EXPLANATION_SCHEMA = "model string, feature string, weight double, rank int"


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Four cells of (actual, predicted) over the test rows, empty cells included."""
    spark = scored.sparkSession
    test = scored.where(F.col("split") == "test").select(
        F.col(LABEL).cast("int").alias("actual"),
        (F.col("risk_probability") >= F.lit(threshold)).cast("int").alias("predicted"),
    )
    counts = test.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("customers"))
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    joined = cells.join(F.broadcast(counts), ["actual", "predicted"], "left").withColumn(
        "customers", F.coalesce("customers", F.lit(0)).cast("long")
    )
    return joined.select(
        "actual", "predicted", "customers", (F.col("customers") / total).cast("double").alias("share")
    )


def roc_auc(scored: DataFrame, split: str = "test") -> float:
    """Area under the ROC curve of risk_probability on one side of the split (MLlib metric)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = scored.where(F.col("split") == split).select(
        F.col("risk_probability").alias("rawPrediction"), F.col(LABEL).cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(rows)


# --- Weight of Evidence ------------------------------------------------------------------

MISSING = "<missing>"


def woe_table(customers: DataFrame, features=LATEST_ATTRIBUTES, smoothing: float = 0.5) -> DataFrame:
    """WoE per (feature, value) and IV per feature against the label.

    WoE = ln(share of low-risk customers / share of high-risk customers) for the
    value, with ``smoothing`` added to each count so that empty cells stay
    finite; a missing attribute is its own category. IV sums (low share - high
    share) * WoE over a feature's values.
    """
    labelled = customers.where(F.col(LABEL).isNotNull())
    totals = labelled.agg(
        F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("bad"),
        F.count(F.when(F.col(LABEL) == 0, F.lit(1))).alias("good"),
    ).collect()[0]
    bad_total, good_total = int(totals["bad"]), int(totals["good"])
    long = labelled.select(
        LABEL, *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in features]
    ).unpivot([LABEL], list(features), "feature", "value")
    counts = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("high_risk"),
        F.count(F.when(F.col(LABEL) == 0, F.lit(1))).alias("low_risk"),
    )
    n_values = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    with_k = join_checked(counts, n_values, "feature", "inner", row_bytes=64)
    bad_share = (F.col("high_risk") + smoothing) / (F.lit(bad_total) + smoothing * F.col("_k"))
    good_share = (F.col("low_risk") + smoothing) / (F.lit(good_total) + smoothing * F.col("_k"))
    woe = with_k.select(
        "feature",
        "value",
        "customers",
        "high_risk",
        "low_risk",
        good_share.alias("dist_low_risk"),
        bad_share.alias("dist_high_risk"),
        F.log(good_share / bad_share).alias("woe"),
    ).withColumn("iv_part", (F.col("dist_low_risk") - F.col("dist_high_risk")) * F.col("woe"))
    iv = woe.groupBy("feature").agg(F.sum("iv_part").alias("information_value"))
    return join_checked(woe, iv, "feature", "inner", row_bytes=64)


def woe_encode(customers: DataFrame, woe: DataFrame, features=LATEST_ATTRIBUTES) -> tuple[DataFrame, list[str]]:
    """Replace each categorical attribute by its WoE (0 for a value never seen)."""
    out = customers
    names = []
    widest = woe.agg(F.max(F.octet_length("value"))).first()[0] or 0
    for c in features:
        table = woe.where(F.col("feature") == c).select(F.col("value").alias(f"_v_{c}"), F.col("woe").alias(f"woe_{c}"))
        key = F.coalesce(F.col(c).cast("string"), F.lit(MISSING))
        out = join_checked(out.withColumn(f"_v_{c}", key), table, f"_v_{c}", "left", row_bytes=64 + widest)
        out = out.withColumn(f"woe_{c}", F.coalesce(F.col(f"woe_{c}"), F.lit(0.0))).drop(f"_v_{c}")
        names.append(f"woe_{c}")
    return out, names


# Scorecard scaling: 600 points at odds of 50 low-risk to 1 high-risk, and 20
# points to double the odds.
BASE_SCORE = 600.0
BASE_ODDS = 50.0
POINTS_TO_DOUBLE = 20.0


def scorecard_points() -> Column:
    """Points from a logistic model's log odds of low risk: higher points mean lower risk."""
    factor = POINTS_TO_DOUBLE / math.log(2.0)
    offset = BASE_SCORE - factor * math.log(BASE_ODDS)
    return F.lit(offset) + F.lit(factor) * vector_to_array("rawPrediction")[0]
