"""The lake's curated zone: each reading once, doubtful ones set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import utc_day
from voltlake.operators.quality import PLAUSIBILITY_RULES
from voltlake.schemas import READING_COLUMNS
from voltlake.sources.lake import lake_path
from voltlake.sources.tables import swap_in


def curated_readings(lake: DataFrame) -> DataFrame:
    """Distinct readings with their UTC day and the problems each one has.

    Problems are ``missing_id``, ``missing_timestamp``, the plausibility rules it breaks,
    and ``conflicting`` where it has none of these but shares vehicle and instant with
    another such reading.  A reading without problems has an empty list.
    """
    checks = {"missing_id": F.coalesce(F.col("vehicle_id") == "", F.lit(True)), "missing_timestamp": F.col("timestamp").isNull()}
    checks |= {name: rule() for name, rule in PLAUSIBILITY_RULES.items()}
    found = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks.items()]))
    rows = lake.select(*READING_COLUMNS).distinct().withColumn("problems", found)
    # The key holds the instant, so even a very chatty vehicle spreads over all tasks.
    same = Window.partitionBy("vehicle_id", "timestamp", F.size("problems") == 0)
    conflict = (F.size("problems") == 0) & (F.count("*").over(same) > 1)
    return rows.select(
        *READING_COLUMNS,
        utc_day("timestamp").alias("date"),
        F.when(conflict, F.array(F.lit("conflicting"))).otherwise(F.col("problems")).alias("problems"),
    )


def curate_lake(lake: DataFrame, root: str) -> DataFrame:
    """Write the curated zone and the quarantine under ``root``, by UTC day; return both.

    They are the folders ``zone=curated`` and ``zone=quarantine`` of ``<root>/checked/telemetry``,
    written in one pass.  The raw zone is only read.  Running again replaces both by the
    same rows; a run that fails leaves the old ones.
    """
    rows, path = curated_readings(lake), lake_path(root, "checked")
    zoned = rows.withColumn("zone", F.when(F.size("problems") == 0, "curated").otherwise("quarantine"))
    order = ["zone", "date", "vehicle_id", "timestamp"]
    swap_in(zoned.repartitionByRange(*order).sortWithinPartitions(*order), path, ["zone", "date"])
    # Spark can read an empty list back from Parquet, so both zones have the same columns.
    return lake.sparkSession.read.schema(zoned.schema).parquet(path).select(*rows.columns)
