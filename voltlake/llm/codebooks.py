"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over integers, so that every run gives the same
bits.  The parts of all vectors live with the entry they belong to, dealt by (position,
entry, salt).  A round sums each entry's members where they are, moves the entries, and
sends only those parts through a shuffle that have changed to another entry.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.rows import ROW, with_row_keys
from voltlake.session import scratch_path

#: Components are clipped to this size, so that sums of squares fit 64 bits.
LARGEST = 65_536
#: An entry's members are dealt over at least so many tasks, and over more in large tables.
SALTS, SALT_ROWS = 32, 1_000_000

SCHEMA = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


def whole_vector(vector: Column, scale: int, largest: float) -> Column:
    """Every component x as floor(scale * x); NULL if the vector or a component is NULL or not finite."""
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    clipped = F.transform(vector, lambda v: F.floor(F.greatest(F.lit(-largest), F.least(F.lit(largest), v.cast("double"))) * scale).cast("int"))
    return F.when(sound, clipped)


def nearest_entry(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry; ties go to the lower index."""
    far = np.stack([((parts - entry) ** 2).sum(1) for entry in codebook], axis=1)
    near = far.argmin(1)
    return near, far[np.arange(len(parts)), near]


def _nearest(codebooks: np.ndarray):
    """Column function: (entry, error) of a part, given its position."""

    def assign(position: pa.Array, part: pa.Array) -> pa.Array:
        at = position.to_numpy(zero_copy_only=False)
        parts = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(at), -1)
        entry, error = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        for k in np.unique(at):
            own = at == k
            entry[own], error[own] = nearest_entry(parts[own], codebooks[k])
        return pa.StructArray.from_arrays([pa.array(entry), pa.array(error)], ["entry", "error"])

    return F.arrow_udf(assign, "struct<entry: int, error: long>")


def _stored(frame: DataFrame) -> DataFrame:
    path = scratch_path(frame.sparkSession, "parts")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Code of every vector: two hex digits per part, and what the code loses.

    ``vectors`` has vec_id, embedding and label.  Rows whose vector is NULL or holds NULL
    or non-finite components are left out.  Shorter vectors count as filled up with
    zeros, to a length that ``parts`` divides; components count as at most 65,536 in
    size.  Codebooks start as the vectors of the smallest vec_ids (fewer, if there are
    fewer; NULL ids last, repeated ids by their vectors).  ``error`` is the squared
    distance between a vector and its code, ``label_error`` its sum over equal labels,
    NULL ones together.  An empty table gives no rows.
    """
    if parts > 8 or entries > 256:
        raise ValueError("at most 8 parts of 256 entries fit a code")
    spark = vectors.sparkSession
    rows = with_row_keys(vectors.select("vec_id", "label", whole_vector(F.col("embedding"), scale, LARGEST).alias("whole")).where("whole is not null"))
    count, longest = rows.agg(F.count("*"), F.max(F.size("whole"))).first()
    if not count:
        return spark.createDataFrame([], SCHEMA)
    width = max(1, -(-longest // parts))
    filled = F.concat("whole", F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("whole")))
    first = rows.select("vec_id", filled.alias("whole")).orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()
    codebooks = np.array([r["whole"] for r in first], dtype=np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()

    salts = max(SALTS, count // SALT_ROWS)
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda k: F.slice(filled, k * width + 1, width))
    members = rows.select(ROW, F.pmod(F.xxhash64(ROW), F.lit(salts)).cast("int").alias("salt"), F.posexplode(cut).alias("position", "part"))
    home = ["position", "entry", "salt"]
    placed = members.withColumn("entry", _nearest(codebooks)("position", "part")["entry"]).repartition(*home)
    resident = _stored(placed)
    for _ in range(rounds):
        sums = [F.sum(F.col("part")[k]).alias(f"s{k}") for k in range(width)]
        owned = resident.groupBy(*home).agg(F.count("*").alias("n"), *sums)
        for r in owned.groupBy("position", "entry").agg(F.sum("n"), *[F.sum(f"s{k}") for k in range(width)]).collect():
            codebooks[r[0], r[1]] = [s // r[2] for s in r[3:]]
        moved = _stored(resident.withColumn("next", _nearest(codebooks)("position", "part")["entry"]))
        stay = moved.where("next = entry").drop("next")
        arrive = moved.where("next <> entry").drop("entry").withColumnRenamed("next", "entry").repartition(*home)
        resident = stay.unionByName(arrive)

    near = _nearest(codebooks)("position", "part")
    coded = resident.select(ROW, "position", near.alias("near")).groupBy(ROW).agg(
        F.bit_or(F.call_function("shiftleft", F.col("near.entry").cast("long"), 8 * (parts - 1 - F.col("position")))).alias("bits"), F.sum("near.error").alias("error")
    )
    code = F.lower(F.lpad(F.hex("bits"), 2 * parts, "0"))
    known = _stored(rows.select(ROW, "vec_id", "label").join(coded, ROW).select("vec_id", "label", code.alias("code"), "error"))
    by_label = known.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return known.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
