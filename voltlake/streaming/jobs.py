"""Structured Streaming jobs over the telemetry message source.

The enriching stream and the raw landing stream are stateless: read, decode,
flag, write.  There is no watermark and no deduplication, so a redelivered or
days-late message is appended like any other.

Writes go through ``foreachBatch``: each micro-batch replaces its own
``write_id`` directories in the target table (dynamic partition overwrite),
named by the query's persistent id and the batch id.  A batch replayed after a crash
therefore replaces what its first attempt wrote rather than adding to it, and
the nightly batch writer can share the same table.  Progress lives in the
checkpoint folder, which must be on shared storage.

The two alert streams keep no state in the state store: each micro-batch
lands its partial aggregates beside the alert table and recomputes only the
days it touched, so no late sample or run is ever dropped and the work per
trigger stays bounded however long the stream runs.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.operators import quality
from voltlake.operators.quality import period_means, sustained_from_means
from voltlake.operators.rules import DEFAULT_THRESHOLDS, Thresholds, enrich_readings
from voltlake.schemas import MESSAGE_SCHEMA, READING_COLUMNS
from voltlake.functions.columns import duration_seconds
from voltlake.sources.messages import decode_messages_loose, parse_messages
from voltlake.sources.tables import (
    BATCH_SALTS,
    TABLES,
    provision_table,
    replace_writer_batch,
    table_path,
)

DEFAULT_TRIGGER = {"availableNow": True}


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    options: dict | None = None,
    schema=MESSAGE_SCHEMA,
    body: str = "body",
    published: str = "publish_time",
    message_id: str | None = None,
) -> DataFrame:
    """The message source as an unbounded stream of ``value`` (bytes) and ``publish_time``.

    A file source (Parquet of broker deliveries) or Kafka.  Nothing is
    parsed or dropped here; progress is tracked by the consuming query's
    checkpoint, so a restart resumes after the last committed batch.  ``message_id``
    names a column to pass on under that name as well; Kafka has "offset" for it.
    """
    extra = [F.col(message_id).cast("string").alias("message_id")] if message_id else []
    reader = spark.readStream.format(format).options(**(options or {}))
    if format == "kafka":
        return reader.load().select(F.col("value"), F.col("timestamp").alias("publish_time"), *extra)
    stream = reader.schema(schema).load(path) if path else reader.schema(schema).load()
    return stream.select(F.col(body).alias("value"), F.col(published).alias("publish_time"), *extra)


def writer_name(batch: DataFrame, batch_id: int) -> str:
    """Name of what one micro-batch writes.

    Spark keeps the query's id in its checkpoint: a restart goes on under the same
    name, and a query with a fresh checkpoint never replaces an earlier one's rows.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{query}-{batch_id:010d}"


def start_batches(df: DataFrame, sink, checkpoint: str, trigger: dict | None, name: str | None, mode: str = "append"):
    """Start a query that hands each micro-batch to ``sink(batch, batch_id)``."""
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _require_table(spark: SparkSession, warehouse: str, name: str) -> None:
    try:
        spark.read.schema(TABLES[name].storage_schema).parquet(table_path(warehouse, name))
    except AnalysisException as err:
        raise ValueError(f"table {name} does not exist in {warehouse}; provision it first") from err


def enriched_stream(messages: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Decode and flag messages; ``processed_at`` is each micro-batch's processing time."""
    return enrich_readings(parse_messages(messages), thresholds)


def stream_enrich(
    messages: DataFrame,
    warehouse: str,
    checkpoint: str,
    trigger: dict | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    name: str | None = None,
) -> StreamingQuery:
    """Append flagged readings to ``telemetry_enriched``, exactly once per message delivery.

    The table must already exist; the job never creates it.  Invalid
    messages are dropped silently, so one bad message never stops the job.
    """
    spark = messages.sparkSession
    _require_table(spark, warehouse, "telemetry_enriched")

    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_writer_batch(batch, warehouse, "telemetry_enriched", writer_name(batch, batch_id), BATCH_SALTS)

    return start_batches(enriched_stream(messages, thresholds), sink, checkpoint, trigger, name)


def landed_stream(messages: DataFrame) -> DataFrame:
    """Every decodable object by field name, stamped with its landing time."""
    return decode_messages_loose(messages).select(*READING_COLUMNS, F.current_timestamp().alias("ingest_time"))


def stream_land_raw(
    messages: DataFrame,
    warehouse: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Land every decodable message into ``telemetry_stream``, partitioned by reading day."""
    spark = messages.sparkSession
    provision_table(spark, warehouse, "telemetry_stream")

    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_writer_batch(batch, warehouse, "telemetry_stream", writer_name(batch, batch_id), BATCH_SALTS)

    return start_batches(landed_stream(messages), sink, checkpoint, trigger, name)


def stream_fan_out(
    spark: SparkSession,
    source: dict,
    warehouse: str,
    checkpoints: dict[str, str],
    trigger: dict | None = None,
) -> dict[str, StreamingQuery]:
    """Two independent consumers of one source: the enriching and the raw landing stream.

    Each reads the whole source with its own checkpoint, so stopping,
    failing or restarting one neither stops nor rewinds the other.
    ``source`` holds the keyword arguments of ``read_messages``.
    """
    enriched = stream_enrich(read_messages(spark, **source), warehouse, checkpoints["enriched"], trigger)
    raw = stream_land_raw(read_messages(spark, **source), warehouse, checkpoints["raw"], trigger)
    return {"enriched": enriched, "raw": raw}


def drain(queries) -> None:
    """Process everything already available, then stop: rows in flight are written."""
    for q in queries:
        if q.isActive:
            q.processAllAvailable()
            q.stop()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


ALERT_DAY = "day"


def _replace_days(alerts: DataFrame, output: str, days: list, ts: str) -> None:
    """Rewrite the alert table's day directories for ``days``; an empty day is emptied."""
    dated = alerts.withColumn(ALERT_DAY, F.to_date(F.col(ts))).persist()
    try:
        for day in sorted(days):
            dated.where(F.col(ALERT_DAY) == F.lit(day)).drop(ALERT_DAY).write.mode("overwrite").parquet(
                f"{output.rstrip('/')}/{ALERT_DAY}={day.isoformat()}"
            )
    finally:
        dated.unpersist()


def _partials(output: str) -> str:
    """Partial aggregates of an alert table; readers of the table skip the folder."""
    return f"{output.rstrip('/')}/_partials"


def land_partials(partials: DataFrame, path: str, batch_id: str, ts: str) -> list:
    """Write one batch's partial aggregates under (day, batch); return the days it touched."""
    dated = partials.withColumn(ALERT_DAY, F.to_date(F.col(ts))).withColumn("batch", F.lit(batch_id))
    dated = dated.persist()
    try:
        (
            dated.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(ALERT_DAY, "batch")
            .parquet(path)
        )
        return [r[ALERT_DAY] for r in dated.select(ALERT_DAY).distinct().collect()]
    finally:
        dated.unpersist()


def read_partials(spark: SparkSession, path: str, days) -> DataFrame:
    """Partial aggregates of some days; no other day's folder is listed, however many there are."""
    named = ",".join(d.isoformat() for d in sorted(days))
    return spark.read.option("basePath", path).parquet(f"{path}/{ALERT_DAY}={{{named}}}")


def read_alerts(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """An alert table written by the alert streams, without its day directories."""
    try:
        return spark.read.schema(f"{schema}, {ALERT_DAY} date").parquet(output).drop(ALERT_DAY)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


SUSTAINED_ALERT_SCHEMA = "subscription string, period_start timestamp, mean_value double"
FAILURE_ALERT_SCHEMA = "job_name string, window_start timestamp, window_end timestamp, failures long"


def sustained_threshold_stream(
    samples: DataFrame,
    output: str,
    checkpoint: str,
    key: str = "subscription",
    ts: str = "sample_time",
    value: str = "undelivered_messages",
    threshold: float = 10000,
    period: str | float = "60 seconds",
    duration: str | float = "300 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """The backlog alert run continuously over samples as they arrive, late ones included.

    Stateless and incremental: each micro-batch lands its per-period sums and
    counts under ``<output>/_partials`` (one directory per day and batch,
    replaced if the batch is replayed), then recomputes the alerts of only the
    days it touched and the following ones that a run of ``duration`` can reach,
    from the partials of those days and as many before, and rewrites just those day
    directories of ``output``.  A query with a fresh checkpoint adds its samples to those
    of earlier ones; to read a source anew from the start, give it a new ``output``.  No sample is ever dropped for lateness, no
    state grows in the state store, and a restart neither repeats nor loses
    an alert.
    """
    partials_path = _partials(output)
    spark = samples.sparkSession
    reach = range(math.ceil(duration_seconds(duration) / 86_400) + 1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = land_partials(period_means(batch, key, ts, value, period), partials_path, writer_name(batch, batch_id), "period_start")
        if not touched:
            return
        days = {d + dt.timedelta(days=k) for d in touched for k in reach}
        needed = {d - dt.timedelta(days=k) for d in days for k in reach}
        stored = read_partials(spark, partials_path, needed)
        means = stored.groupBy(key, "period_start").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        _replace_days(sustained_from_means(means, key, threshold, period, duration), output, list(days), "period_start")

    return start_batches(samples, sink, checkpoint, trigger, None)


def failure_windows_stream(
    runs: DataFrame,
    output: str,
    checkpoint: str,
    key: str = "job_name",
    ts: str = "started_at",
    period: str | float = "3600 seconds",
    failed_state: str = "FAILED",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Failed runs per job and tumbling window over the run log as a stream.

    Like the backlog alert: each micro-batch lands its per-window failure
    counts under ``<output>/_partials``, then recounts only the days it
    touched and rewrites those day directories of ``output``, so a late run
    is still counted in its window and nothing is kept in the state store.
    Windows are aligned to the epoch and divide a day, so none crosses
    midnight.
    """
    period_s = int(duration_seconds(period))
    partials_path = _partials(output)
    spark = runs.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = quality.failure_windows(batch, key, ts, period, failed_state).select(
            "job_name", "window_start", "failures"
        )
        touched = land_partials(counts, partials_path, writer_name(batch, batch_id), "window_start")
        if not touched:
            return
        stored = read_partials(spark, partials_path, touched)
        windows = stored.groupBy("job_name", "window_start").agg(F.sum("failures").alias("failures"))
        alerts = windows.select(
            "job_name",
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {period_s} SECONDS")).alias("window_end"),
            "failures",
        )
        _replace_days(alerts, output, touched, "window_start")

    return start_batches(runs, sink, checkpoint, trigger, None)
