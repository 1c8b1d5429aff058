"""The daily anomaly classifier: training, evaluation and scoring with MLlib.

The saved model is one ``PipelineModel``: a SQL stage casts the fourteen
features to double, a mean ``Imputer`` fills NULLs (single-reading days have
no voltage spread), a ``VectorAssembler`` builds the vector and a weighted
``LogisticRegression`` fits it.  Because casting and imputing live inside the
model, scoring is just ``transform`` on a feature table.  Training and
scoring are distributed (L-BFGS over tree aggregates); nothing is collected.

Class weights rebalance the roughly 95/5 labels: each class carries half the
total weight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.columns import date_literal, round_half_away, ts_literal
from voltlake.operators.features import class_weights, split_bucket
from voltlake.schemas import MODEL_FEATURES

DEFAULT_MAX_ITER = 50
# A little L2 keeps the separable classes from saturating every probability.
DEFAULT_REG_PARAM = 0.01
CUTOFF = 0.5
LOG_LOSS_EPS = 1e-15

_VECTOR = "features_vector"
_HELPER_PREFIX = "f__"


def _stages(feature_cols: list[str], max_iter: int, reg_param: float):
    raw = [f"{_HELPER_PREFIX}{c}" for c in feature_cols]
    filled = [f"{_HELPER_PREFIX}{c}_filled" for c in feature_cols]
    casts = ", ".join(f"CAST(`{c}` AS DOUBLE) AS `{r}`" for c, r in zip(feature_cols, raw))
    return [
        SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
        Imputer(inputCols=raw, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol=_VECTOR, handleInvalid="keep"),
        LogisticRegression(
            featuresCol=_VECTOR,
            labelCol="label",
            weightCol="weight",
            maxIter=max_iter,
            regParam=reg_param,
            family="binomial",
        ),
    ]


def training_rows(features: DataFrame, eval_fraction: float = 0.2) -> tuple[DataFrame, dict]:
    """Labelled rows of the training split with label and class weight, and the weights.

    The per-class weights are one row per label value (at most two), so they
    are read back and applied as a literal expression instead of a join.
    """
    labelled = features.where(F.col("is_anomaly").isNotNull())
    bucket = split_bucket(F.col("vehicle_id"), F.col("event_date"))
    train = labelled.where(F.coalesce(bucket >= F.lit(100.0 * eval_fraction), F.lit(True)))
    weights = {r["is_anomaly"]: r["weight"] for r in class_weights(train).collect()}
    weight = F.when(F.col("is_anomaly"), F.lit(weights.get(True, 0.0))).otherwise(F.lit(weights.get(False, 0.0)))
    rows = train.withColumn("weight", weight).withColumn("label", F.col("is_anomaly").cast("double"))
    return rows, weights


def fit_classifier(
    rows: DataFrame,
    feature_cols: list[str] | None = None,
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG_PARAM,
) -> PipelineModel:
    """Fit the logistic classifier on feature rows with a ``label`` (0 or 1) and a ``weight``."""
    return Pipeline(stages=_stages(list(feature_cols or MODEL_FEATURES), max_iter, reg_param)).fit(rows)


def train_anomaly_model(
    features: DataFrame,
    path: str | None = None,
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG_PARAM,
    feature_cols: list[str] | None = None,
    eval_fraction: float = 0.2,
) -> PipelineModel:
    """Fit the weighted logistic classifier on the training split; replace the saved model.

    Raises ``ValueError`` when the training rows hold a single class, since
    such a model cannot separate anything.
    """
    train, weights = training_rows(features, eval_fraction)
    if len(weights) < 2:
        raise ValueError("training rows hold fewer than two label values")
    model = fit_classifier(train, feature_cols, max_iter, reg_param)
    if path is not None:
        model.write().overwrite().save(path)
    return model


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_coefficients(model: PipelineModel) -> DataFrame:
    """The fitted coefficients, one row per feature plus the intercept."""
    lr = model.stages[-1]
    cols = [c.removeprefix(_HELPER_PREFIX) for c in model.stages[2].getInputCols()]
    cols = [c.removesuffix("_filled") for c in cols]
    rows = [(c, float(w)) for c, w in zip(cols, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return SparkSession.active().createDataFrame(rows, "feature string, coefficient double")


def _scored(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(features)
    p_true = vector_to_array(F.col("probability")).getItem(1)
    helpers = [c for c in out.columns if c.startswith(_HELPER_PREFIX)]
    return out.withColumn("p_true", p_true).drop(*helpers)


def predict(model: PipelineModel, features: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Input columns plus ``predicted_is_anomaly`` and the per-class probabilities."""
    scored = _scored(model, features)
    probs = F.array(
        F.struct(F.lit(True).alias("label"), F.col("p_true").alias("prob")),
        F.struct(F.lit(False).alias("label"), (F.lit(1.0) - F.col("p_true")).alias("prob")),
    )
    return scored.select(
        *features.columns,
        (F.col("p_true") > F.lit(cutoff)).alias("predicted_is_anomaly"),
        probs.alias("predicted_is_anomaly_probs"),
    )


def true_probability(probs: F.Column) -> F.Column:
    """The probability of an anomaly from the per-class probabilities of ``predict``."""
    return F.get(F.filter(probs, lambda p: p["label"]), 0)["prob"]


def evaluate_model(model: PipelineModel, features: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One row of precision, recall, ROC AUC, accuracy, F1 and log loss over all labelled rows."""
    labelled = features.where(F.col("is_anomaly").isNotNull())
    scored = _scored(model, labelled).withColumn("label", F.col("is_anomaly").cast("double"))
    # numBins=0: the exact ROC curve over every distinct score (a distributed sort), not a binned one.
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(scored)
    y = F.col("is_anomaly")
    pred = F.col("p_true") > F.lit(cutoff)
    p = F.least(F.greatest(F.col("p_true"), F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    counts = scored.agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(~pred & ~y).alias("tn"),
        F.avg(-F.when(y, F.log(p)).otherwise(F.log(F.lit(1.0) - p))).alias("log_loss"),
    )
    precision = F.col("tp") / F.nullif(F.col("tp") + F.col("fp"), F.lit(0))
    recall = F.col("tp") / F.nullif(F.col("tp") + F.col("fn"), F.lit(0))
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select(
        precision.alias("precision"),
        recall.alias("recall"),
        F.lit(float(auc)).alias("roc_auc"),
        ((F.col("tp") + F.col("tn")) / F.nullif(total, F.lit(0))).alias("accuracy"),
        (F.lit(2.0) * precision * recall / F.nullif(precision + recall, F.lit(0.0))).alias("f1_score"),
        "log_loss",
        total.alias("rows"),
    )


def rank_anomalies(model: PipelineModel, features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vehicle-days with the highest anomaly probability, rounded to 4 decimals."""
    ranked = predict(model, features).select(
        "vehicle_id",
        "event_date",
        "predicted_is_anomaly",
        round_half_away(true_probability(F.col("predicted_is_anomaly_probs")), 4).alias("anomaly_probability"),
        "max_batt_temp",
        "avg_batt_temp",
        "health_score",
    )
    return ranked.orderBy(
        F.col("anomaly_probability").desc_nulls_last(),
        F.col("vehicle_id").asc_nulls_last(),
        F.col("event_date").asc_nulls_last(),
    ).limit(k)


def predictions_table(model: PipelineModel, features: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Every vehicle-day rescored, with ``refreshed_at``; the rows of the predictions table."""
    scored = predict(model, features)
    return scored.select(
        "vehicle_id",
        "event_date",
        "predicted_is_anomaly",
        round_half_away(true_probability(F.col("predicted_is_anomaly_probs")), 4).alias("anomaly_probability"),
        "max_batt_temp",
        "avg_batt_temp",
        "health_score",
        ts_literal(now).alias("refreshed_at"),
    )


def high_risk_count(predictions: DataFrame, run_date: str | dt.date, threshold: float = 0.6) -> DataFrame:
    """One row: that day's predictions with rounded probability strictly above ``threshold``."""
    day = predictions.where(F.col("event_date") == date_literal(run_date))
    return day.agg(F.count_if(F.col("anomaly_probability") > F.lit(threshold)).alias("high_risk_count"))


def prediction_summary(predictions: DataFrame, run_date: str | dt.date) -> DataFrame:
    """One row for one day: vehicle-days scored and the highest anomaly probability."""
    day = predictions.where(F.col("event_date") == date_literal(run_date))
    return day.agg(F.count("*").alias("vehicles"), F.max("anomaly_probability").alias("max_prob"))
