"""The telemetry lake: day directories of Parquet readings.

Layout: ``<root>/<zone>/<dataset>/date=YYYY-MM-DD/part-*.parquet``.  Files
hold the twelve reading columns; the day is carried only by the directory
name, so a filter on ``date`` prunes whole directories before any file is
opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.columns import date_literal, utc_day
from voltlake.schemas import LAKE_SCHEMA, READING_COLUMNS, READING_FIELDS, READING_SCHEMA
from voltlake.sources.messages import parse_messages


def lake_path(root: str, zone: str = "raw", dataset: str = "telemetry") -> str:
    return f"{root.rstrip('/')}/{zone}/{dataset}"


def read_lake(
    spark: SparkSession,
    root: str,
    zone: str = "raw",
    dataset: str = "telemetry",
    day: str | dt.date | None = None,
) -> DataFrame:
    """Scan the lake with the declared schema; ``date`` comes from the directory.

    With ``day`` only that day's directory is listed and read (partition
    pruning); without it every day is read.  Values are returned as stored.
    """
    df = spark.read.schema(LAKE_SCHEMA).parquet(lake_path(root, zone, dataset))
    if day is not None:
        df = df.where(F.col("date") == date_literal(day))
    return df


def merge_stream_into_lake(messages: DataFrame, root: str, zone: str = "raw", dataset: str = "telemetry") -> None:
    """Add streamed readings to the lake, under their UTC day, unless it has them already.

    ``messages`` has value, publish_time and message_id.  The lake has a reading if any of
    its rows shares vehicle and instant.  Of several streamed ones the last published
    counts, then that of the greatest message id.  Files are only added, and only to days that
    gain a reading, so a second run, or one after a failure, adds just what is missing.
    """
    rest = [c for c in READING_COLUMNS if c not in ("vehicle_id", "timestamp")]
    streamed = parse_messages(messages, keep_columns=("publish_time", "message_id"))
    newest = streamed.groupBy("vehicle_id", "timestamp").agg(F.max(F.struct("publish_time", "message_id", *rest)).alias("row"))
    # Only ids and times of the lake are read; both sides are dealt by instant, so no vehicle is too large.
    have = read_lake(messages.sparkSession, root, zone, dataset).select("vehicle_id", "timestamp")
    new = newest.join(have, ["vehicle_id", "timestamp"], "left_anti").select("vehicle_id", "timestamp", "row.*").select(*READING_COLUMNS, utc_day("timestamp").alias("date"))
    (
        new.repartitionByRange("date", "vehicle_id", "timestamp").sortWithinPartitions("date", "vehicle_id", "timestamp")
        .write.mode("append").partitionBy("date").parquet(lake_path(root, zone, dataset))
    )


def read_lake_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every Parquet file under a prefix, recursively, as the twelve reading columns.

    Directory names are not interpreted, so no ``date`` column is exposed, and
    files that are not Parquet are skipped.
    """
    return (
        spark.read.schema(READING_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(prefix)
    )


def conform_telemetry(df: DataFrame) -> DataFrame:
    """The twelve reading columns in canonical order and declared types.

    Extra columns are dropped; a missing reading column is an error.
    """
    missing = [f.name for f in READING_FIELDS if f.name not in df.columns]
    if missing:
        raise ValueError(f"readings lack columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in READING_FIELDS])


def write_lake(
    df: DataFrame,
    root: str,
    zone: str = "raw",
    dataset: str = "telemetry",
    compression: str = "snappy",
) -> str:
    """Write readings under the UTC day of their timestamp, replacing those days only.

    Days absent from ``df`` are left untouched (dynamic partition overwrite),
    so re-landing a day is idempotent.  Rows are range-partitioned by day,
    vehicle and time before writing: a large day is spread over many tasks
    and files, a very chatty vehicle is split by time rather than landing in
    one task, and each file holds a sorted run of vehicles so readers can skip
    row groups.  Rows without a timestamp land in the null-day directory.
    """
    path = lake_path(root, zone, dataset)
    out = conform_telemetry(df).withColumn("date", utc_day("timestamp"))
    (
        out.repartitionByRange("date", "vehicle_id", "timestamp")
        .sortWithinPartitions("date", "vehicle_id", "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy("date")
        .parquet(path)
    )
    return path
