"""Predictive maintenance: how likely a vehicle runs hot on its next reporting day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import date_literal
from voltlake.functions.percentile import percentile
from voltlake.operators.model import fit_classifier, predict, true_probability
from voltlake.session import shared_dir


def day_pairs(features: DataFrame, split_date: str | dt.date, q: float = 0.95) -> DataFrame:
    """Feature rows with ``next_date`` and ``next_is_anomaly`` of the vehicle's next day.

    A day is hot when its highest battery temperature is strictly above the percentile
    ``q`` of the days before ``split_date``; without a temperature that is unknown.
    Rows without a vehicle are left out.
    """
    known = features.where("vehicle_id is not null")
    limit = percentile(known.where(F.col("event_date") < date_literal(split_date)), "max_batt_temp", q)
    hot = F.col("max_batt_temp") > F.lit(limit).cast("double")
    # One row per vehicle and day, so a partition is no longer than the days covered.
    days = Window.partitionBy("vehicle_id").orderBy("event_date")
    return known.withColumns({"next_date": F.lead("event_date").over(days), "next_is_anomaly": F.lead(hot).over(days)})


def forecast_anomalies(features: DataFrame, split_date: str | dt.date, q: float = 0.95) -> DataFrame:
    """The chance that each vehicle-day from ``split_date`` on is followed by a hot one.

    The classifier learns from pairs of consecutive days that both lie before
    ``split_date``, each counting alike so that probabilities match real shares, and
    scores a row by its own features only.  ``next_date`` and ``next_is_anomaly`` say
    what came, NULL where no later day is known.  Raises ``ValueError`` when the
    pairs to learn from are all hot or all not.
    """
    shared_dir(features.sparkSession)
    pairs = day_pairs(features, split_date, q).checkpoint()
    split = date_literal(split_date)
    past = pairs.where((F.col("next_date") < split) & F.col("next_is_anomaly").isNotNull())
    if past.select("next_is_anomaly").distinct().count() < 2:
        raise ValueError("the days before the split hold fewer than two label values")
    model = fit_classifier(past.withColumns({"label": F.col("next_is_anomaly").cast("double"), "weight": F.lit(1.0)}))
    return predict(model, pairs.where(F.col("event_date") >= split)).select(
        "vehicle_id",
        "event_date",
        "next_date",
        "next_is_anomaly",
        true_probability(F.col("predicted_is_anomaly_probs")).alias("anomaly_probability"),
    )
