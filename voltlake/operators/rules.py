"""The three anomaly rules, in their batch and stream forms.

Rules, in output order, all strict comparisons:

* ``battery_temp_high``: battery temperature above 38 degrees C;
* ``motor_temp_high``: motor temperature above 70 degrees C;
* ``low_soc_while_driving``: SOC below 15 %, speed above 0 and not charging.

The nightly batch form uses SQL three-valued logic, so a missing input can
leave the flag unknown, and writes ``''`` when no rule fires.  The stream form
gives missing inputs defaults (temperatures 0, SOC 100, speed 0, not
charging), so its flag is never NULL, and writes NULL when no rule fires.
NaN is treated as missing in both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import clean, date_literal, ts_literal
from voltlake.schemas import ENRICHED_COLUMNS

CODES = ("battery_temp_high", "motor_temp_high", "low_soc_while_driving")


@dataclass(frozen=True)
class Thresholds:
    battery_temp_max: float = 38.0
    motor_temp_max: float = 70.0
    low_soc_pct: float = 15.0


DEFAULT_THRESHOLDS = Thresholds()


def _stream_rules(t: Thresholds) -> list[F.Column]:
    bt = F.coalesce(clean("battery_temperature"), F.lit(0.0))
    mt = F.coalesce(clean("motor_temperature"), F.lit(0.0))
    soc = F.coalesce(clean("battery_soc"), F.lit(100.0))
    speed = F.coalesce(clean("speed"), F.lit(0.0))
    charging = F.coalesce(F.col("charging_status"), F.lit(False))
    return [
        bt > F.lit(t.battery_temp_max),
        mt > F.lit(t.motor_temp_max),
        (soc < F.lit(t.low_soc_pct)) & (speed > F.lit(0.0)) & ~charging,
    ]


def reason_codes(t: Thresholds = DEFAULT_THRESHOLDS) -> F.Column:
    """Ordered array of the codes that fire under the stream defaults; never NULL."""
    return F.array_compact(F.array(*[F.when(r, F.lit(c)) for r, c in zip(_stream_rules(t), CODES)]))


def detect_anomalies(df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each reading with ``anomaly_reasons``: the codes that fire, possibly empty."""
    return df.select(
        "vehicle_id",
        "timestamp",
        "battery_soc",
        "battery_temperature",
        "motor_temperature",
        "speed",
        "charging_status",
        reason_codes(thresholds).alias("anomaly_reasons"),
    )


def enrich_readings(
    parsed: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: str | dt.datetime | None = None,
) -> DataFrame:
    """Stream form: the enriched shape with a never-NULL flag.

    ``anomaly_reason`` is the comma-joined codes, NULL when none fires.
    ``processed_at`` is ``now`` when given, else the processing time.
    Position, voltage and odometer are dropped.
    """
    reasons = reason_codes(thresholds)
    processed = ts_literal(now) if now is not None else F.current_timestamp()
    out = parsed.select(
        "vehicle_id",
        "timestamp",
        *[clean(c).alias(c) for c in ("battery_soc", "battery_temperature", "motor_temperature", "speed", "power_consumption")],
        "charging_status",
        (F.size(reasons) > 0).alias("is_anomaly"),
        F.when(F.size(reasons) > 0, F.array_join(reasons, ",")).alias("anomaly_reason"),
        processed.alias("processed_at"),
    )
    return out.select(*ENRICHED_COLUMNS)


def batch_rules(t: Thresholds = DEFAULT_THRESHOLDS) -> list[F.Column]:
    """The rules under SQL NULL logic: each is true, false or unknown."""
    return [
        clean("battery_temperature") > F.lit(t.battery_temp_max),
        clean("motor_temperature") > F.lit(t.motor_temp_max),
        (clean("battery_soc") < F.lit(t.low_soc_pct))
        & (clean("speed") > F.lit(0.0))
        & ~F.col("charging_status"),
    ]


def enrich_batch(
    fact: DataFrame,
    run_date: str | dt.date,
    now: str | dt.datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    day_column: str = "event_date",
) -> DataFrame:
    """Nightly form: one lake day of fact rows flagged under SQL NULL logic.

    The day filter is on the partition column, so only that day is read.
    ``is_anomaly`` is NULL when no rule is true and some are unknown; the
    reason joins the codes of rules that are true, ``''`` when none is.
    """
    a, b, c = batch_rules(thresholds)
    day = fact.where(F.col(day_column) == date_literal(run_date))
    reason = F.concat_ws(",", *[F.when(r, F.lit(code)) for r, code in zip((a, b, c), CODES)])
    return day.select(
        "vehicle_id",
        "timestamp",
        *[clean(x).alias(x) for x in ("battery_soc", "battery_temperature", "motor_temperature", "speed", "power_consumption")],
        "charging_status",
        (a | b | c).alias("is_anomaly"),
        reason.alias("anomaly_reason"),
        ts_literal(now).alias("processed_at"),
    )
