"""Decline-probability model for payments, trained and scored with Spark ML.

Training rows are current payments before a cut-off date with a known
``declined`` flag; scoring rows are those from the cut-off on. Features come
from the payment (amount, hour, weekday, channel, device, international
flag, distance, fees) and its merchant and card (category, card type). The
label, the decline reason, the load time and the id are never features.

The pipeline (string indexers, vector assembler, gradient-boosted trees and
a logistic calibration of their margin) is fitted by Spark ML, so training is
distributed over the training rows and scoring is a plain projection. The
fitted model is saved with ``save``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = dt.date(2023, 1, 1)
CATEGORICAL = ["channel", "device_type", "merchant_category", "card_type"]
NUMERIC = ["amount_d", "hour", "weekday", "international", "distance_km", "discount_d", "tax_d",
           "shipping_d", "has_campaign"]
PAYMENT_COLUMNS = ["card_id", "business_id", "timestamp", "amount", "declined", "channel", "device_type",
                   "is_international", "distance_km", "discount_amount", "tax_amount",
                   "shipping_amount", "campaign_id"]


def decline_features(current: DataFrame, merchants: DataFrame, cards: DataFrame) -> DataFrame:
    """Model inputs per payment: ``id``, ``declined``, ``timestamp`` and feature columns.

    Dimension attributes are attached by joins on the merchant and card ids
    (left joins: unknown ids give NULL attributes, indexed as their own value).
    Missing numeric values are set to -1.
    """
    merchant = merchants.select(F.col("company_id").alias("business_id"), "merchant_category")
    card = cards.select(F.col("id").alias("card_id"), "card_type")
    rows = current.join(merchant, "business_id", "left").join(card, "card_id", "left")
    numeric = rows.select(
        "id", "declined", "timestamp",
        F.col("amount").cast("double").alias("amount_d"),
        F.hour("timestamp").cast("double").alias("hour"),
        F.weekday("timestamp").cast("double").alias("weekday"),
        F.col("is_international").cast("double").alias("international"),
        F.col("distance_km"),
        F.col("discount_amount").cast("double").alias("discount_d"),
        F.col("tax_amount").cast("double").alias("tax_d"),
        F.col("shipping_amount").cast("double").alias("shipping_d"),
        F.col("campaign_id").isNotNull().cast("double").alias("has_campaign"),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL])
    # Trees split on a sentinel as well as on a flag, so missing numbers become -1.
    return numeric.fillna(-1.0, subset=NUMERIC)


def decline_pipeline(max_iter: int = 10, max_depth: int = 5, seed: int = 42, max_bins: int = 64) -> Pipeline:
    """Indexers, assembler, boosted trees, then Platt scaling: a logistic
    regression on the trees' margin, so the probabilities are calibrated to
    the training decline rate whatever the number of trees."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_ix" for c in CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    gbt = (GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                         maxBins=max_bins, seed=seed, predictionCol="gbt_prediction")
           .setRawPredictionCol("gbt_raw").setProbabilityCol("gbt_probability"))
    margin = VectorSlicer(inputCol="gbt_raw", outputCol="margin", indices=[1])
    platt = LogisticRegression(labelCol="label", featuresCol="margin", maxIter=50)
    return Pipeline(stages=[*indexers, assembler, gbt, margin, platt])


def _labelled(features: DataFrame) -> DataFrame:
    return features.filter(F.col("declined").isNotNull()).withColumn("label", F.col("declined").cast("double"))


def train_decline_model(features: DataFrame, cutoff: dt.date = CUTOFF, **params) -> PipelineModel:
    train = _labelled(features).filter(F.col("timestamp") < F.lit(cutoff))
    # Trees need a bin for every category, and one for those not seen in training.
    most = train.agg(F.greatest(*[F.count_distinct(c) for c in CATEGORICAL])).first()[0]
    return decline_pipeline(max_bins=max(64, most + 1), **params).fit(train)


def score_declines(model: PipelineModel, features: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """``id, p_declined`` (and the label) for the scoring rows."""
    rows = _labelled(features).filter(F.col("timestamp") >= F.lit(cutoff))
    return model.transform(rows).select(
        "id", vector_to_array("probability")[1].alias("p_declined"), "label")


def area_under_roc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_declined", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored)


def decline_classifier(current: DataFrame, merchants: DataFrame, cards: DataFrame, model_path: str,
                       cutoff: dt.date = CUTOFF) -> tuple[DataFrame, float]:
    """Train on rows before ``cutoff``, save the model at ``model_path``, score
    the rows from ``cutoff`` on. Returns the scores and their ROC AUC."""
    features = decline_features(current, merchants, cards).persist()
    train_decline_model(features, cutoff).write().save(model_path)
    # A fitted model holds its training summary and with it the session, which can't always be sent to tasks.
    scored = score_declines(PipelineModel.load(model_path), features, cutoff)
    return scored.select("id", "p_declined"), area_under_roc(scored)
