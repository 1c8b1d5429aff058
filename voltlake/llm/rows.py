"""Keys that tell the rows of a table apart, whatever its own ids are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import scratch_path

ROW = "__row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a unique number each, written once so that later reads see the same ones."""
    path = scratch_path(docs.sparkSession, "rows")
    keyed = docs.withColumn(ROW, F.monotonically_increasing_id())
    keyed.write.parquet(path)
    return docs.sparkSession.read.schema(keyed.schema).parquet(path)
