"""Charging-session starts: charging readings whose predecessor is not charging.

A reading's predecessor is the previous reading of the same vehicle in the
order (timestamp, charging flag NULL < false < true, SOC), NULLs first; the
series runs across days, so a session may cross midnight.

A plain ``lag`` over ``partitionBy(vehicle_id)`` would put each vehicle's
whole history into one task, and one gateway can hold a tenth of the fleet's
rows.  Instead the series is cut into time chunks: the ``lag`` runs inside
each (vehicle, chunk), and only the first row of a chunk looks back to the
last row of the vehicle's previous non-empty chunk, through a ``lag`` over a
chunk-level frame with one row per chunk.  No task holds more than one chunk of one
vehicle, and the answer equals the unsplit window exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import clean, duration_seconds, round_half_away

DEFAULT_CHUNK = "1 hour"


def _flag_rank(c: F.Column) -> F.Column:
    return F.when(c.isNull(), 0).when(~c, 1).otherwise(2)


def _chunk(chunk: str) -> F.Column:
    """Number of a reading's time chunk, in the order of the series.

    Readings without a timestamp come first, in chunks by flag and SOC, which order them.
    """
    soc = F.floor(F.least(F.greatest("battery_soc", F.lit(-1e6)), F.lit(1e6)) * 100)
    untimed = _flag_rank(F.col("charging_status")) * F.lit(2**40) + F.coalesce(soc + F.lit(2**30), F.lit(0)) - F.lit(2**62)
    return F.coalesce(F.floor(F.unix_micros("timestamp") / F.lit(int(duration_seconds(chunk) * 1_000_000))), untimed)


def charging_session_starts(fact: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """One row per session start: ``vehicle_id, timestamp, battery_soc``.

    These are the first readings of ``charging_sessions``, found by the same single pass.
    """
    sessions = charging_sessions(fact, chunk)
    return sessions.select("vehicle_id", F.col("session_start").alias("timestamp"), F.col("soc_at_start").alias("battery_soc"))


def charging_sessions(
    fact: DataFrame, chunk: str = DEFAULT_CHUNK, interval_seconds: int = 300
) -> DataFrame:
    """One row per charging session: a start and the charging readings that follow it.

    A session runs from a start (see ``charging_session_starts``) through the
    vehicle's following readings while they stay flagged as charging.  Columns:
    ``vehicle_id, session_no`` (1-based per vehicle), ``session_start``,
    ``session_end`` (instant of its last reading), ``readings``,
    ``soc_at_start``, ``soc_at_end`` and ``energy_charged_kwh`` (interval times
    the sum of -power over its readings, NaN and NULL adding nothing).

    One linear plan, split like the starts: a window inside each (vehicle,
    chunk) numbers the sessions begun in the chunk, the readings collapse
    into one piece per (chunk, local session) plus one for the chunk's other
    readings, and windows over that small piece frame carry the previous
    chunk's last flag and the running count of earlier sessions.  Pieces of a
    session cut by a chunk boundary are merged at the end.
    """
    h = interval_seconds / 3600.0
    # Non-null vehicle key, so NULL ids form one series and every later step
    # can reuse the first shuffle's partitioning.
    rows = fact.select(
        "vehicle_id",
        "timestamp",
        "battery_soc",
        "charging_status",
        clean("power_consumption").alias("power"),
        F.coalesce(F.col("vehicle_id"), F.lit("")).alias("vkey"),
        F.col("vehicle_id").isNull().alias("vnull"),
        _chunk(chunk).alias("chunk"),
        _flag_rank(F.col("charging_status")).alias("flag_rank"),
    )
    order = [F.col("timestamp").asc_nulls_first(), F.col("flag_rank").asc(), F.col("battery_soc").asc_nulls_first()]
    in_chunk = Window.partitionBy("vkey", "vnull", "chunk").orderBy(*order)
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = rows.select(
        "*",
        F.coalesce(
            (
                F.col("charging_status")
                & (F.row_number().over(in_chunk) > 1)
                & ~F.coalesce(F.lag("charging_status").over(in_chunk), F.lit(False))
            ).cast("int"),
            F.lit(0),
        ).alias("inner_start"),
    )
    ordered = flagged.select(
        "*",
        F.sum("inner_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
        F.sum("inner_start").over(whole_chunk).alias("inner_total"),
        F.first("charging_status").over(whole_chunk).alias("first_cs"),
        F.last("flag_rank").over(whole_chunk).alias("last_rank"),
    )
    key = F.struct("timestamp", "flag_rank", "battery_soc")
    piece = F.when(F.col("charging_status"), F.col("run")).otherwise(F.lit(-1))
    pieces = ordered.groupBy("vkey", "vnull", "vehicle_id", "chunk", piece.alias("piece")).agg(
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        F.count("*").alias("readings"),
        F.sum(F.coalesce(-F.col("power"), F.lit(0.0))).alias("charged"),
        F.first("first_cs").alias("first_cs"),
        F.first("last_rank").alias("last_rank"),
        F.first("inner_total").alias("inner_total"),
    )
    along = Window.partitionBy("vkey", "vnull").orderBy("chunk", "piece")
    marked = pieces.select(
        "*",
        F.coalesce(F.lag("chunk").over(along) != F.col("chunk"), F.lit(True)).alias("chunk_opens"),
        F.coalesce(F.lag("last_rank").over(along), F.lit(0)).alias("prev_rank"),
    )
    upto = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunk_prev = F.last(F.when(F.col("chunk_opens"), F.col("prev_rank")), ignorenulls=True).over(upto)
    opened = marked.withColumn(
        "first_start", F.coalesce((F.col("first_cs") & (chunk_prev < 2)).cast("int"), F.lit(0))
    )
    chunk_starts = F.col("first_start") + F.col("inner_total")
    numbered = opened.withColumn(
        "offset", F.sum(F.when(F.col("chunk_opens"), chunk_starts).otherwise(F.lit(0))).over(upto) - chunk_starts
    ).where(F.col("piece") >= 0)
    sessions = numbered.withColumn("session_no", F.col("offset") + F.col("first_start") + F.col("piece"))
    merged = sessions.groupBy("vkey", "vnull", "vehicle_id", "session_no").agg(
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.sum("readings").alias("readings"),
        F.sum("charged").alias("charged"),
    )
    return merged.select(
        "vehicle_id",
        "session_no",
        F.col("first_key.timestamp").alias("session_start"),
        F.col("last_key.timestamp").alias("session_end"),
        "readings",
        F.col("first_key.battery_soc").alias("soc_at_start"),
        F.col("last_key.battery_soc").alias("soc_at_end"),
        round_half_away(F.col("charged") * F.lit(h), 2).alias("energy_charged_kwh"),
    )
