"""On-demand battery health: every lake file to the stored health table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltlake.operators.health import battery_health, health_score
from voltlake.schemas import HEALTH_SCHEMA
from voltlake.session import configure_session
from voltlake.sources.lake import read_lake_files
from voltlake.sources.tables import replace_table


@dataclass
class HealthJobReport:
    rows_read: int
    rows_written: int
    table: str


def battery_health_job(spark: SparkSession, lake_prefix: str, output_table: str) -> HealthJobReport:
    """Scan every Parquet file under the prefix, score each vehicle, replace the table.

    Scan, aggregate, score and write run as one action.  The rows read are
    counted from the Parquet footers (no column is decoded) and the rows
    written from the new table, one row per vehicle.
    """
    configure_session(spark)
    readings = read_lake_files(spark, lake_prefix)
    replace_table(health_score(battery_health(readings)), output_table)
    rows_read = readings.count()
    rows_written = read_health_table(spark, output_table).count()
    return HealthJobReport(rows_read, rows_written, output_table)


def read_health_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HEALTH_SCHEMA).parquet(path).select(*HEALTH_SCHEMA.names)
