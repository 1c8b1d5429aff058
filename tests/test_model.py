"""The anomaly classifier: training, saving, scoring and its summaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from voltlake.operators import features, model
from voltlake.operators.warehouse import fact_telemetry, raw_telemetry
from voltlake.schemas import HEALTH_SCHEMA, LAKE_SCHEMA


@pytest.fixture(scope="module")
def feature_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lake = spark.read.schema(LAKE_SCHEMA).parquet(os.path.join(folder, "telemetry_raw.parquet"))
    health = spark.read.schema(HEALTH_SCHEMA).parquet(os.path.join(folder, "health_store.parquet"))
    return features.ml_features_filled(fact_telemetry(raw_telemetry(lake)), health)


@pytest.fixture(scope="module")
def fitted(feature_table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    model.train_anomaly_model(feature_table, path)
    return model.load_model(path)


def test_class_weights_balance_the_labels(feature_table):
    rows = {r.is_anomaly: r for r in features.class_weights(feature_table).collect()}
    total = sum(r.rows for r in rows.values())
    for r in rows.values():
        assert r.weight == pytest.approx(total / (2 * r.rows))
        assert r.rows * r.weight == pytest.approx(total / 2)


def test_split_is_repeatable_and_near_80_20(feature_table):
    a = features.train_eval_split(feature_table).collect()
    b = features.train_eval_split(feature_table.orderBy(F.rand(3))).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    share = sum(r.split == "eval" for r in a) / len(a)
    assert 0.1 < share < 0.3


def test_model_separates_the_labels(fitted, feature_table):
    metrics = model.evaluate_model(fitted, feature_table).first()
    assert metrics.roc_auc > 0.8
    for name in ("precision", "recall", "accuracy", "f1_score"):
        value = getattr(metrics, name)
        assert value is None or 0.0 <= value <= 1.0
    assert metrics.log_loss >= 0.0
    assert metrics.rows == feature_table.where("is_anomaly IS NOT NULL").count()


def test_predict_adds_label_and_probabilities(fitted, feature_table):
    scored = model.predict(fitted, feature_table)
    assert scored.columns == feature_table.columns + ["predicted_is_anomaly", "predicted_is_anomaly_probs"]
    row = scored.first()
    probs = {p.label: p.prob for p in row.predicted_is_anomaly_probs}
    assert probs[True] + probs[False] == pytest.approx(1.0)
    assert row.predicted_is_anomaly == (probs[True] > 0.5)


def test_rank_and_daily_summaries(fitted, feature_table):
    ranked = model.rank_anomalies(fitted, feature_table).collect()
    assert len(ranked) == 20
    probs = [r.anomaly_probability for r in ranked]
    assert probs == sorted(probs, reverse=True)
    table = model.predictions_table(fitted, feature_table, "2026-09-29 00:00:00")
    assert table.count() == feature_table.count()
    day = "2026-09-15"
    on_day = table.where(F.col("event_date") == F.lit(day).cast("date"))
    want = on_day.where("anomaly_probability > 0.6").count()
    assert model.high_risk_count(table, day).first().high_risk_count == want
    summary = model.prediction_summary(table, day).first()
    assert summary.vehicles == on_day.count()


def test_single_class_is_refused(spark, feature_table, tmp_path):
    one_class = feature_table.withColumn("is_anomaly", F.lit(False))
    with pytest.raises(ValueError):
        model.train_anomaly_model(one_class, str(tmp_path))


def test_scores_equal_the_fitted_formula(fitted, feature_table):
    """Recompute every probability from the coefficients and imputer means."""
    import math

    from voltlake.schemas import MODEL_FEATURES

    lr = fitted.stages[-1]
    means = fitted.stages[1].surrogateDF.first().asDict()
    weights = dict(zip(MODEL_FEATURES, lr.coefficients.toArray()))

    def prob(row):
        z = lr.intercept
        for name in MODEL_FEATURES:
            x = row[name]
            x = means[f"f__{name}"] if x is None or x != x else float(x)
            z += weights[name] * x
        return 1.0 / (1.0 + math.exp(-z))

    scored = model.predict(fitted, feature_table).collect()
    for row in scored:
        p_true = [p.prob for p in row.predicted_is_anomaly_probs if p.label][0]
        assert p_true == pytest.approx(prob(row), abs=1e-9)
        assert row.predicted_is_anomaly == (p_true > 0.5)
    best = sorted(scored, key=lambda r: (-round(prob(r) + 1e-9, 4), r.vehicle_id or "", r.event_date))[:20]
    ranked = model.rank_anomalies(fitted, feature_table).collect()
    assert [r.anomaly_probability for r in ranked] == pytest.approx([round(prob(r) + 1e-9, 4) for r in best], abs=1e-9)
