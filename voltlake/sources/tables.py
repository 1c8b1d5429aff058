"""Warehouse tables: declared schemas, layouts, reads and replacements.

A warehouse is a folder with one Parquet table per name.  Large tables are
partitioned by day; the enriched and stream tables derive that day from each
reading's timestamp and keep it hidden, so a day filter still prunes
directories.  Tables written by more than one writer also carry a hidden
``write_id`` sub-directory per writer and batch, which lets a replayed
streaming batch replace exactly what it wrote before instead of doubling it.

Plain Parquet has no transactions: two writers must not replace the same day
at the same moment, and no plan may overwrite a path it is reading.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake import schemas as S
from voltlake.functions.columns import date_literal, ts_literal, utc_day
from voltlake.session import scratch_path

WRITE_ID = "write_id"
SETTLED, TAKEN = "_settled", "taken_write_id"
#: The one partition of a table that has no other, so that it is swapped like any partition.
WHOLE = "content"
#: Tasks that a stream's batch is dealt to for each day.
BATCH_SALTS = 8


@dataclass(frozen=True)
class TableSpec:
    """How one warehouse table is stored.

    ``partition`` names the day directory column.  When ``day_from`` is set
    the day is derived from that timestamp column and hidden on read.
    ``multi_writer`` adds the hidden ``write_id`` sub-directory.
    """

    schema: T.StructType
    partition: str | None = None
    day_from: str | None = None
    multi_writer: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def storage_schema(self) -> T.StructType:
        fields = list(self.schema.fields)
        if self.partition and self.day_from:
            fields.append(T.StructField(self.partition, T.DateType()))
        if self.multi_writer:
            fields.append(T.StructField(WRITE_ID, T.StringType()))
        return T.StructType(fields)

    @property
    def partition_columns(self) -> list[str]:
        cols = [self.partition] if self.partition else []
        return cols + ([WRITE_ID] if self.multi_writer else [])


TABLES: dict[str, TableSpec] = {
    "telemetry": TableSpec(S.RAW_SCHEMA, partition="event_date"),
    "fact_telemetry": TableSpec(S.FACT_SCHEMA, partition="event_date"),
    "dim_vehicle": TableSpec(S.DIM_VEHICLE_SCHEMA),
    "telemetry_enriched": TableSpec(
        S.ENRICHED_SCHEMA, partition="event_date", day_from="timestamp", multi_writer=True
    ),
    "telemetry_stream": TableSpec(
        S.STREAM_RAW_SCHEMA, partition="event_date", day_from="timestamp", multi_writer=True
    ),
    "battery_health_spark": TableSpec(S.HEALTH_SCHEMA),
    "ml_features": TableSpec(S.FEATURES_SCHEMA),
    "predictions": TableSpec(S.PREDICTIONS_SCHEMA, partition="event_date"),
}


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _day_text(run_date: str | dt.date) -> str:
    if isinstance(run_date, dt.datetime):
        run_date = run_date.date()
    return dt.date.fromisoformat(str(run_date)).isoformat()


def to_storage(df: DataFrame, spec: TableSpec, write_id: str | None = None) -> DataFrame:
    """Rows in the table's columns plus its hidden partition columns."""
    out = df.select(*spec.columns)
    if spec.partition and spec.day_from:
        out = out.withColumn(spec.partition, utc_day(spec.day_from))
    if spec.multi_writer:
        out = out.withColumn(WRITE_ID, F.lit(write_id or "batch"))
    return out


def read_table(
    spark: SparkSession,
    warehouse: str,
    name: str,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Read a declared table, optionally one day of it.

    The day filter is on the partition column, so only that day's directory
    is read.  A table that was never written reads as zero rows with its
    declared schema.
    """
    spec = TABLES[name]
    path = table_path(warehouse, name)
    df = _read_or_none(spark, path, spec.storage_schema)
    if df is None:
        return spark.createDataFrame([], spec.schema)
    if spec.multi_writer:
        df = _live_rows(df, _read_or_none(spark, f"{path}/{SETTLED}", _settled_schema(spec)), spec)
    if run_date is not None:
        if not spec.partition:
            raise ValueError(f"table {name} has no day partition")
        df = df.where(F.col(spec.partition) == date_literal(run_date))
    return df.select(*spec.columns)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _settled_schema(spec: TableSpec) -> T.StructType:
    hidden = [T.StructField(TAKEN, T.StringType()), T.StructField(spec.partition, T.DateType())]
    return T.StructType(list(spec.schema.fields) + hidden)


def _live_rows(landed: DataFrame, settled: DataFrame | None, spec: TableSpec) -> DataFrame:
    """Settled rows, and landed ones of the writer batches that no settled day has taken."""
    if settled is None:
        return landed
    taken = settled.where(F.col(TAKEN).isNotNull()).select(spec.partition, F.col(TAKEN).alias(WRITE_ID))
    rows = settled.where(F.col(TAKEN).isNull()).drop(TAKEN)
    return rows.unionByName(landed.join(taken, [spec.partition, WRITE_ID], "left_anti").drop(WRITE_ID))


def _files(spark: SparkSession, path: str, schema: T.StructType) -> set[str]:
    """The table's data files, from folder listings alone."""
    df = _read_or_none(spark, path, schema)
    return set() if df is None else set(df.inputFiles())


def _empty_folders(spark: SparkSession, folders: set[str]) -> None:
    """Overwrite folders with no rows and no files; other folders of the table aren't touched."""
    # Planned away to no rows at all, so each write runs one task.
    none = spark.sql("SELECT 1 AS x, 1 AS part WHERE false")

    def empty(folder: str) -> None:
        writer = none.write.mode("overwrite").option("partitionOverwriteMode", "static").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.partitionBy("part").parquet(folder)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(empty, sorted(folders)))


def swap_in(df: DataFrame, path: str, by: list[str], scope: str = "") -> None:
    """Write ``df`` partitioned by ``by``; it then is all that ``path/scope`` holds.

    Spark writes the new partitions aside and swaps each for the old one when all are
    complete.  Old partitions without new rows are emptied after that.
    """
    spark, place = df.sparkSession, f"{path.rstrip('/')}/{scope}".rstrip("/")
    before = _files(spark, place, df.schema)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    stale = {unquote(f).rsplit("/", 1)[0] for f in before & _files(spark, place, df.schema)} if before else set()
    _empty_folders(spark, stale)


def replace_table(df: DataFrame, path: str) -> str:
    """Replace an unpartitioned table as a whole; the old rows stay until the new ones are complete.

    All rows lie in one folder, ``content=all``, which plain readers see as a further column.
    """
    swap_in(df.withColumn(WHOLE, F.lit("all")), path, [WHOLE])
    return path


def replace_clustered(
    df: DataFrame,
    path: str,
    partition: str = "event_date",
    cluster: str = "vehicle_id",
    order: str = "timestamp",
    shuffle: bool = True,
) -> str:
    """Replace a whole table, one directory per day, rows sorted by vehicle and time.

    The range shuffle on (day, vehicle, time) gives each task a contiguous
    key range, so a big day spreads over many files, a chatty vehicle is
    split by time, and each file's row groups carry tight vehicle min/max
    statistics for skipping.  Rows read from a table that is stored like this can do
    without the ``shuffle``: each task then sorts the files it reads.  Everything the
    table held before is gone in the end.
    """
    keys = list(dict.fromkeys([partition, cluster, order]))
    dealt = df.repartitionByRange(*keys) if shuffle else df
    swap_in(dealt.sortWithinPartitions(*keys), path, [partition])
    return path


def replace_day(
    df: DataFrame,
    path: str,
    run_date: str | dt.date,
    partition: str = "event_date",
    subpartitions: tuple[str, ...] = (),
) -> str:
    """Reload one day of a day-partitioned table; other days stay untouched.

    Only the directory ``<path>/<partition>=<run_date>`` is replaced, so an
    empty input leaves the day empty.  Rows of ``df`` carrying another day
    in ``partition`` do not belong to this day and are not written.
    """
    day = _day_text(run_date)
    rows = df.where(F.col(partition) == date_literal(day)) if partition in df.columns else df
    swap_in(rows.withColumn(partition, date_literal(day)), path, [partition, *subpartitions], f"{partition}={day}")
    return path


def replace_writer_batch(df: DataFrame, warehouse: str, name: str, write_id: str, salts: int | None = None) -> None:
    """Write one writer batch, replacing whatever an earlier attempt of it wrote.

    Dynamic partition overwrite replaces only the (day, write_id)
    directories present in ``df``, so running the same batch again is
    idempotent and other batches and writers are untouched.  Rows are grouped by day and
    sorted by vehicle first, so a batch adds few files to a day and a vehicle filter
    can skip parts of them.  A busy vehicle's day is split by time.

    Ranges of equal size take a first look at the rows, which computes them twice.  With
    ``salts`` each day is dealt to that many tasks by hash instead, and rows are computed once.
    """
    spec = TABLES[name]
    if not spec.multi_writer:
        raise ValueError(f"table {name} has one writer")
    rows = to_storage(df, spec, write_id)
    if salts:
        rows = rows.repartition(spec.partition, F.pmod(F.xxhash64("vehicle_id", F.date_trunc("hour", "timestamp")), F.lit(salts)))
    else:
        rows = rows.repartitionByRange(spec.partition, "vehicle_id", "timestamp")
    (
        rows.sortWithinPartitions(spec.partition, "vehicle_id", "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*spec.partition_columns)
        .parquet(table_path(warehouse, name))
    )


def settle_days(rows: DataFrame, warehouse: str, name: str, batches: DataFrame) -> None:
    """Replace whole days of a table with several writers by ``rows``, all at once.

    ``batches`` (day, write_id) names the landed batches that the rows take the place of; its
    days are the ones replaced, so a day may end up empty.  ``rows`` has the table's
    columns and day; rows of other days must not be among them.
    """
    spec = TABLES[name]
    schema = _settled_schema(spec)
    notes = batches.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields], F.col(WRITE_ID).alias(TAKEN), spec.partition)
    both = rows.withColumn(TAKEN, F.lit(None).cast("string")).select(*schema.names).unionByName(notes)
    keys = [spec.partition, "vehicle_id", "timestamp"]
    (
        both.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(spec.partition)
        .parquet(f"{table_path(warehouse, name)}/{SETTLED}")
    )


def landed_batches(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """(day, write_id) of every landed batch that still has files."""
    spec = TABLES[name]
    return spark.read.schema(spec.storage_schema).parquet(table_path(warehouse, name)).select(spec.partition, WRITE_ID).distinct()


def free_write_id(spark: SparkSession, warehouse: str, name: str, wanted: str) -> str:
    """``wanted``, or that with a number if a settled day has taken rows written under it.

    Rows that land under a taken name are ignored, as a stream's replayed batch must be.
    A writer that inserts them anew needs another name; what is left of its earlier
    rows in other days is emptied.
    """
    spec, path = TABLES[name], table_path(warehouse, name)
    settled = _read_or_none(spark, f"{path}/{SETTLED}", _settled_schema(spec))
    if settled is None:
        return wanted
    used = {r[0] for r in settled.where(F.col(TAKEN).startswith(wanted)).select(TAKEN).distinct().collect()}
    if not used:
        return wanted
    left = landed_batches(spark, warehouse, name).where(F.col(WRITE_ID).isin(sorted(used)) & F.col(spec.partition).isNotNull())
    _empty_folders(spark, {f"{path}/{spec.partition}={d.isoformat()}/{WRITE_ID}={w}" for d, w in left.collect()})
    return f"{wanted}-{1 + max(int(u[len(wanted) + 1 :] or 0) for u in used)}"


def compact_stream_table(spark: SparkSession, warehouse: str, name: str, now: str | dt.datetime) -> list[dt.date]:
    """Rewrite the closed days of a stream-written table into few files in vehicle order.

    A day is closed when it lies before the UTC day of ``now``.  Later days and rows without
    a timestamp stay as they landed.  Every row is kept, repeated ones too.  A day's new
    files appear together with the notes of the batches they hold, and only then are those
    batches' own files emptied, so a run stopped anywhere neither loses nor repeats a
    row, and the next run finishes its work.  Rows that arrive late for a closed day are
    taken up by the next run.  Returns the days rewritten.
    """
    spec, path = TABLES[name], table_path(warehouse, name)
    today = utc_day(ts_literal(now))
    day = F.col(spec.partition)
    closed = landed_batches(spark, warehouse, name).where(day < today)
    settled = _read_or_none(spark, f"{path}/{SETTLED}", _settled_schema(spec))
    new = closed
    if settled is not None:
        new = closed.join(settled.where(F.col(TAKEN).isNotNull()).select(spec.partition, F.col(TAKEN).alias(WRITE_ID)), [spec.partition, WRITE_ID], "left_anti")
    days = sorted(r[0] for r in new.select(spec.partition).distinct().collect())
    if days:
        landed = spark.read.schema(spec.storage_schema).parquet(path)
        rows = _live_rows(landed, settled, spec).where(day.isin(days)).select(*spec.columns, spec.partition)
        # The rows are read from the folder that they will replace, so they are written aside first.
        aside = scratch_path(spark, "settling")
        rows.write.parquet(aside)
        settle_days(spark.read.schema(rows.schema).parquet(aside), warehouse, name, closed.where(day.isin(days)))
    _empty_taken(spark, warehouse, name)
    return days


def _empty_taken(spark: SparkSession, warehouse: str, name: str) -> None:
    """Empty the folders of landed batches whose rows a settled day has taken."""
    spec, path = TABLES[name], table_path(warehouse, name)
    settled = _read_or_none(spark, f"{path}/{SETTLED}", _settled_schema(spec))
    if settled is None:
        return
    notes = settled.where(F.col(TAKEN).isNotNull()).select(spec.partition, F.col(TAKEN).alias(WRITE_ID))
    taken = landed_batches(spark, warehouse, name).join(notes, [spec.partition, WRITE_ID], "left_semi")
    _empty_folders(spark, {f"{path}/{spec.partition}={d.isoformat()}/{WRITE_ID}={w}" for d, w in taken.collect()})


def provision_table(spark: SparkSession, warehouse: str, name: str) -> str:
    """Create a declared table, empty, unless it already exists."""
    spec = TABLES[name]
    path = table_path(warehouse, name)
    empty = spark.createDataFrame([], spec.storage_schema)
    writer = empty.write.mode("ignore")
    if spec.partition_columns:
        writer = writer.partitionBy(*spec.partition_columns)
    writer.parquet(path)
    return path


def write_table(df: DataFrame, warehouse: str, name: str, shuffle: bool = True) -> str:
    """Replace a declared table in its own layout; for ``shuffle`` see ``replace_clustered``."""
    spec = TABLES[name]
    path = table_path(warehouse, name)
    if spec.multi_writer:
        out = to_storage(df, spec, "rebuild")
        (
            out.repartitionByRange(spec.partition, "vehicle_id", "timestamp")
            .sortWithinPartitions(spec.partition, "vehicle_id", "timestamp")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*spec.partition_columns)
            .parquet(path)
        )
        return path
    if spec.partition:
        order = "timestamp" if "timestamp" in spec.columns else "vehicle_id"
        return replace_clustered(df.select(*spec.columns), path, spec.partition, "vehicle_id", order, shuffle)
    return replace_table(df.select(*spec.columns), path)
