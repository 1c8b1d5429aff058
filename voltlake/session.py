"""Session settings and shared working storage for the fleet jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every fleet job relies on.  Timestamps are UTC instants, Parquet
# timestamps are written as standard INT64 microseconds, and adaptive query
# execution re-plans joins and coalesces or splits skewed shuffle partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure_session(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder the session names in ``spark.checkpoint.dir``.  Only a local
    session may leave it out and gets a fresh local one; on a cluster the executors
    could not see such a folder, so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/voltlake-{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate tables of one run, each written once to a new folder under the shared folder.

    The shuffle files behind a table go as soon as it is written, and the table itself
    when it is dropped, so disk holds what later steps need rather than all that was made.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, {}

    def store(self, frame: DataFrame) -> DataFrame:
        path, before = scratch_path(self.spark, self.name), self.spark.conf.get(self.CLEANUP, None)
        self.spark.conf.set(self.CLEANUP, "true")
        try:
            frame.write.parquet(path, compression="zstd")
        finally:
            self.spark.conf.unset(self.CLEANUP) if before is None else self.spark.conf.set(self.CLEANUP, before)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self.paths[id(table)] = table, path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object stored; nothing may read them afterwards."""
        for table in tables:
            _, path = self.paths.pop(id(table))
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
