"""A live view of the fleet: one stored row per vehicle, kept current by a stream.

Every micro-batch merges its readings into the stored rows and writes the result as a new
version, so a batch moves its own readings and one row per vehicle, never the history.
The latest reading wins in whatever order messages come, so a batch that is replayed, or
a source that is read anew, changes nothing.

Versions take turns in a fixed number of folders.  A version counts once its number is
noted under ``latest``; until then readers see the one before, which stays in place
while the next few are written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.operators.rules import DEFAULT_THRESHOLDS, Thresholds, reason_codes
from voltlake.schemas import READING_COLUMNS, READING_SCHEMA
from voltlake.sources.messages import parse_messages
from voltlake.streaming.jobs import start_batches

#: Versions kept: a reader may take as long as all but one of them need to be written.
VERSIONS = 8
DELIVERY = ("publish_time", "message_id")


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per vehicle: its latest reading, of equally late ones the last published.

    Ties go to the greatest message id.  Tasks first reduce their own rows, so a busy
    vehicle sends one row per task to the shuffle.
    """
    rest = [c for c in READING_COLUMNS if c not in ("vehicle_id", "timestamp")]
    newest = F.max(F.struct("timestamp", *DELIVERY, *rest)).alias("newest")
    return readings.groupBy("vehicle_id").agg(newest).select("vehicle_id", "newest.*").select(*READING_COLUMNS, *DELIVERY)


def _version(spark: SparkSession, table: str) -> int | None:
    """Number of the last complete version, None before the first."""
    try:
        return spark.read.schema("version long").parquet(f"{table}/latest").agg(F.max("version")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _stored(spark: SparkSession, table: str, version: int) -> DataFrame:
    schema = f"{READING_SCHEMA.toDDL()}, publish_time timestamp, message_id string, is_anomaly boolean, anomaly_reason string"
    return spark.read.schema(schema).parquet(f"{table}/rows/slot={version % VERSIONS}")


def read_live_state(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every vehicle; none before the stream's first batch."""
    version = _version(spark, table)
    if version is None:
        return spark.createDataFrame([], f"{READING_SCHEMA.toDDL()}, is_anomaly boolean, anomaly_reason string")
    return _stored(spark, table, version).drop(*DELIVERY)


def live_vehicle_state(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    name: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` at one row per vehicle, its latest reading and anomaly flags.

    ``messages`` has value, publish_time and message_id.  Invalid messages are dropped.
    All columns come from the one latest reading, so its gaps stay NULL.  One query at a time
    may write a table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = _version(spark, table)
        if version is not None:
            batch = batch.unionByName(_stored(spark, table, version).select(*batch.columns))
        codes = reason_codes(thresholds)
        state = latest_readings(batch).withColumns(
            {"is_anomaly": F.size(codes) > 0, "anomaly_reason": F.when(F.size(codes) > 0, F.array_join(codes, ","))}
        )
        new = 0 if version is None else version + 1
        state.write.mode("overwrite").parquet(f"{table}/rows/slot={new % VERSIONS}")
        spark.range(new, new + 1, 1, 1).select(F.col("id").alias("version")).write.mode("overwrite").parquet(f"{table}/latest/slot={new % VERSIONS}")

    return start_batches(parse_messages(messages, keep_columns=DELIVERY), sink, checkpoint, trigger, name)
