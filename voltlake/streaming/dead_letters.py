"""Messages that the enriching stream drops, kept with the reason.

They show which units send faulty messages, and can be sent again once that is mended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.columns import utc_day
from voltlake.sources.messages import unusable_messages
from voltlake.streaming.jobs import start_batches, writer_name

COLUMNS = ("message_id", "publish_time", "body", "reason")
STORED_SCHEMA = "message_id string, publish_time timestamp, body binary, reason string, day date, write_id string"


def _stored(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(table)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED_SCHEMA)


def read_dead_letters(spark: SparkSession, table: str) -> DataFrame:
    """The dropped messages that ``stream_dead_letters`` has stored so far."""
    return _stored(spark, table).select(*COLUMNS)


def stream_dead_letters(
    messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Store each message that ``parse_messages`` drops once, however often it is delivered.

    ``messages`` has value, publish_time and message_id.  A redelivery has the id and publish
    time of the first delivery, so a batch looks for earlier ones only in the days it touches.
    A replayed batch replaces what it wrote before.  One query at a time may write a table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, writer = batch.sparkSession, writer_name(batch, batch_id)
        letters = batch.groupBy("message_id").agg(F.min(F.struct("publish_time", "body", "reason")).alias("first")).select("message_id", "first.*")
        dated = letters.withColumn("day", F.coalesce(utc_day("publish_time"), F.lit("1970-01-01").cast("date"))).persist()
        try:
            days = [r.day for r in dated.select("day").distinct().collect()]
            known = _stored(spark, table).where(F.col("day").isin(days) & (F.col("write_id") != writer)).select("day", "message_id")
            new = dated.join(known, ["day", "message_id"], "left_anti").withColumn("write_id", F.lit(writer))
            new.select(*COLUMNS, "day", "write_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "write_id").parquet(table)
        finally:
            dated.unpersist()

    dropped = unusable_messages(messages).withColumnRenamed("value", "body")
    return start_batches(dropped, sink, checkpoint, trigger, name)
